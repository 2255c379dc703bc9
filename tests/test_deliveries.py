"""Delivered-file parsing, the ledgered store and the streaming ingestion.

The lines below are made up for the tests: they imitate delivered monthly
files with every kind of defect the parser must set aside.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.plans import deliveries
from aerolap.sources.sinks import latest_snapshot_path
from aerolap.sources.delivered_files import classify_lines, newest_version_lines, rejected_lines, typed_flights
from aerolap.streaming import ingest as stream

HEADER = schemas.CSV_HEADER


def line(year=2016, month=4, day=5, carrier="AA", city='"Oakstead, MI"', dep="1652.00", arr_delay="12.00"):
    fields = [str(year), str(month), str(day), "2", carrier, "10100", "30100", "ATL", city, "MI", "Michigan",
              "10200", "30200", "DFW", '"Dallas/Fort Worth, TX"', "TX", "Texas", "1615.00", dep, "37.00",
              "1900.00", "1929.00", arr_delay, "0.00", "", "0.00", "", "", "", "", ""]
    return ",".join(fields)


V1 = dt.datetime(2016, 5, 3, 10, 0, 0, 123456)
V2 = dt.datetime(2016, 9, 1, 8, 30)
OTHER = dt.datetime(2016, 6, 1, 9, 0)

FILE_A_V1 = [HEADER, line(), line(arr_delay="5.00"), line(), "", line(day=30, month=2),
             line(dep="N/A"), line(dep="12:30"), "2016,4,5,2,AA", line(city='"Oakstead, MI'),
             line() + "\r", "  " + line(carrier="NA") + "  ", HEADER, line(city='"Say ""Hi"", MI"')]
FILE_A_V2 = [HEADER, line(arr_delay="99.00"), line(day=6)]
FILE_B = [HEADER, line(year=2016, month=5, day=1, carrier="ZQ"), line(dep="-0.50")]


def lines_frame(spark, files):
    rows = [(name, at, i, text) for name, at, texts in files for i, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, schemas.FLIGHT_LINES_SCHEMA)


ALL_FILES = [("ontime_2016_04_d000001.csv", V1, FILE_A_V1), ("ontime_2016_04_d000001.csv", V2, FILE_A_V2),
             ("ontime_2016_05_d000002.csv", OTHER, FILE_B)]


def test_classifier_kinds_and_reasons(spark):
    c = classify_lines(lines_frame(spark, ALL_FILES[:1])).orderBy("line_no").collect()
    kinds = [r["kind"] for r in c]
    assert kinds == ["header", "valid", "valid", "valid", "empty", "rejected", "rejected", "rejected",
                     "rejected", "rejected", "valid", "valid", "header", "valid"]
    reasons = {r["line_no"]: r["reason"] for r in c if r["kind"] == "rejected"}
    assert reasons[6] == "impossible date"
    assert reasons[7] == "not a number in DEP_TIME" and reasons[8] == "not a number in DEP_TIME"
    assert reasons[9].startswith("expected 31 fields") and reasons[10] == "unbalanced quotes"
    assert c[1]["ORIGIN_CITY_NAME"] == "Oakstead, MI" and c[1]["DEP_TIME"] == 1652 and c[1]["CANCELLATION_CODE"] is None
    assert c[11]["OP_UNIQUE_CARRIER"] == "NA"
    assert c[13]["ORIGIN_CITY_NAME"] == 'Say "Hi", MI'


def test_truncation_toward_zero(spark):
    c = typed_flights(classify_lines(lines_frame(spark, ALL_FILES[2:]))).orderBy("line_no").collect()
    assert [r["DEP_TIME"] for r in c] == [1652, 0]


def test_newest_version_only(spark):
    lines = lines_frame(spark, ALL_FILES)
    newest = newest_version_lines(lines)
    assert sorted(r[0] for r in newest.select("delivered_at").distinct().collect()) == [OTHER, V2]
    assert rejected_lines(classify_lines(newest)).count() == 0


def test_store_loads_each_version_once_and_replaces_older(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    v1 = lines_frame(spark, ALL_FILES[:1])
    assert deliveries.apply_deliveries(v1, store) == 1
    assert deliveries.current_flights(spark, store).count() == 6
    assert deliveries.apply_deliveries(v1, store) == 0  # re-applying changes nothing
    assert deliveries.current_flights(spark, store).count() == 6
    assert deliveries.current_quarantine(spark, store).count() == 5
    both = lines_frame(spark, ALL_FILES)
    assert deliveries.apply_deliveries(both, store) == 2
    cur = deliveries.current_flights(spark, store)
    assert cur.count() == 4
    assert sorted(r[0] for r in cur.where(F.col("file_name").endswith("1.csv")).select("ARR_DELAY").collect()) == [12, 99]
    assert deliveries.current_quarantine(spark, store).count() == 0
    # an older version arriving late is ignored
    assert deliveries.apply_deliveries(v1, store) == 0
    assert deliveries.current_flights(spark, store).count() == 4


def test_interrupted_load_is_invisible_and_redone(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    v1 = lines_frame(spark, ALL_FILES[:1])
    classified = classify_lines(v1)
    # data written, but the ledger commit never happened
    classified.where("kind = 'valid'").select("file_name", "delivered_at", "line_no", *schemas.FLIGHT_COLUMNS) \
        .write.partitionBy("YEAR").parquet(f"{store}/flights/load=crashed")
    assert deliveries.current_flights(spark, store).count() == 0
    assert deliveries.apply_deliveries(v1, store) == 1
    assert deliveries.current_flights(spark, store).count() == 6


def test_stream_spanning_batches_and_restart(spark, scratch_dir):
    """Lines arrive as three files in delivered_at order; a version spans two of them."""
    landing = f"{scratch_dir}/landing"
    rows = [(n, at, i, t) for n, at, ts in ALL_FILES for i, t in enumerate(ts, start=1)]
    rows.sort(key=lambda r: (r[1], r[2]))
    chunks = [rows[:6], rows[6:15], rows[15:]]  # file A's first version spans the first two chunks
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schemas.FLIGHT_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
    store, ckpt = f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    src = stream.read_line_stream(spark, f"{landing}/part*/*.parquet", landing, files_per_trigger=1)
    stream.run_ingest_stream(spark, src, store, ckpt, daily=True)
    got = stream.stream_current_flights(spark, store)
    batch = typed_flights(classify_lines(newest_version_lines(lines_frame(spark, ALL_FILES))))
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(got) == key(batch)
    daily = {r[0]: (r[1], r[2]) for r in stream.read_daily_counts(spark, store).collect()}
    assert daily == {dt.date(2016, 4, 5): (2, 0), dt.date(2016, 4, 6): (1, 0), dt.date(2016, 5, 1): (1, 0)}
    # restart from the checkpoint: nothing is counted twice
    src = stream.read_line_stream(spark, f"{landing}/part*/*.parquet", landing, files_per_trigger=1)
    stream.run_ingest_stream(spark, src, store, ckpt, daily=True)
    assert key(stream.stream_current_flights(spark, store)) == key(batch)
    # a replayed batch after a lost commit is skipped or deduplicated
    stream.apply_stream_batch(lines_frame(spark, ALL_FILES[2:]), 2, store, daily=True)
    assert key(stream.stream_current_flights(spark, store)) == key(batch)
    # a live reader sees file A's newest version only once it is known to be complete
    live = stream.stream_current_flights(spark, store, complete_only=True)
    older = typed_flights(classify_lines(lines_frame(spark, [ALL_FILES[0], ALL_FILES[2]])))
    assert key(live) == key(older)


def test_version_monitor_counts(spark):
    counts = {(r[0], r[1]): tuple(r)[2:] for r in stream.version_monitor(lines_frame(spark, ALL_FILES)).collect()}
    assert counts[("ontime_2016_04_d000001.csv", V1)] == (14, 2, 1, 6, 5)
    assert counts[("ontime_2016_04_d000001.csv", V2)] == (3, 1, 0, 2, 0)


def test_delivery_lag(spark, data_root):
    lag = deliveries.delivery_lag_report(spark, f"{data_root}/sf0.001").collect()
    for r in lag:
        month_after = (r["data_month"].replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        assert r["lag_days"] == (r["first_delivered_at"].date() - month_after).days
        assert r["late"] == (r["lag_days"] > 90)


def test_zipped_archives_round_trip(spark, scratch_dir):
    import zipfile

    folder = f"{scratch_dir}/zips"
    os.makedirs(folder)
    for name, _, texts in ALL_FILES[1:]:
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as zf:
            zf.writestr(name, "\r\n".join(texts) + "\r\n")
    got = deliveries.read_zipped_csv(spark, f"{folder}/*.zip")
    assert got.count() == 4
    assert sorted(r[0] for r in got.select("ARR_DELAY").collect()) == [12, 12, 12, 99]


def test_members_of_one_archive_are_read_by_tasks_of_their_own(spark, scratch_dir):
    import zipfile

    with zipfile.ZipFile(f"{scratch_dir}/year.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("notes.txt", "not a table")
        archive.writestr("empty.csv", "")
        for month in range(1, 11):
            archive.writestr(f"{month}.csv", "\n".join([HEADER] + [line(month=month)] * month))
    lines = deliveries.archive_lines(spark, f"{scratch_dir}/*.zip").withColumn("task", F.spark_partition_id())
    tasks = lines.groupBy("member").agg(F.count("*").alias("n"), F.collect_set("task").alias("tasks")).collect()
    assert {r.member: r.n for r in tasks} == {f"{m}.csv": m + 1 for m in range(1, 11)}
    assert len({t for r in tasks for t in r.tasks}) == 10
    assert deliveries.read_zipped_csv(spark, f"{scratch_dir}/*.zip").count() == 55


def test_history_replays_every_delivery(spark):
    gone = ("ontime_2016_05_d000002.csv", dt.datetime(2016, 10, 1), [HEADER, "cut off"])
    rows = deliveries.figures_history(lines_frame(spark, ALL_FILES + [gone])).orderBy("flight_month", "delivered_at").collect()
    april, may = dt.date(2016, 4, 1), dt.date(2016, 5, 1)
    first = [12, 5, 12, 12, 12, 12]
    assert [tuple(r) for r in rows] == [
        (april, V1, 1, 6, 0, pytest.approx(sum(first) / 6)), (april, OTHER, 2, 7, 0, pytest.approx((sum(first) + 12) / 7)),
        (april, V2, 3, 3, 0, pytest.approx((99 + 12 + 12) / 3)), (april, gone[1], 4, 2, 0, pytest.approx(111 / 2)),
        (may, OTHER, 1, 1, 0, 12.0), (may, gone[1], 2, 0, 0, None)]


def test_last_revision_equals_the_newest_versions(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/flight_lines.parquet")
    history = deliveries.published_figures_history(spark, sf0001).collect()
    last = {r.flight_month: r for r in sorted(history, key=lambda r: r.revision)}
    now = typed_flights(classify_lines(newest_version_lines(lines))).groupBy(F.make_date("YEAR", "MONTH", F.lit(1)).alias("m")).agg(
        F.count("*").alias("n"), F.count_if(F.col("CANCELLED") == 1).alias("c"), F.avg("ARR_DELAY").alias("d")).collect()
    assert {r.m: (r.n, r.c, r.d) for r in now} == {
        m: (r.flights, r.cancelled, pytest.approx(r.mean_arr_delay)) for m, r in last.items() if r.flights}


def test_csv_files_round_trip(spark, scratch_dir):
    from aerolap.sources import csv

    folder = f"{scratch_dir}/csv"
    os.makedirs(folder)
    with open(f"{folder}/ontime.csv", "w") as fh:
        fh.write("\n".join(FILE_A_V2 + [line(carrier="NA")]) + "\n")
    raw = csv.read_flights_csv(spark, f"{folder}/*.csv")
    assert raw.count() == 3 and dict(raw.dtypes)["DEP_TIME"] == "double"
    assert sorted(r[0] for r in raw.select("OP_UNIQUE_CARRIER").collect()) == ["AA", "AA", "NA"]
    assert raw.where("CANCELLATION_CODE IS NULL").count() == 3
    assert csv.read_csv_columns(spark, f"{folder}/*.csv", ["YEAR", "ORIGIN_CITY_NAME"]).first()[1] == "Oakstead, MI"
    path = csv.csv_to_parquet(spark, f"{folder}/*.csv", f"{scratch_dir}/parquet")
    out = spark.read.parquet(path)
    assert out.count() == 3 and dict(out.dtypes)["ARR_DELAY"] == "int"


def test_malformed_csv_lines_are_set_aside(spark, scratch_dir):
    from aerolap.sources import csv

    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/ontime.csv", "w", newline="") as fh:
        fh.write("\n".join(FILE_A_V1) + "\n")
    got = csv.load_flights_csv(spark, f"{scratch_dir}/csv/*.csv", scratch_dir)
    assert got.columns == ["file_name", *schemas.ANALYSIS_COLUMNS]
    assert got.count() == 6 and got.where("DEP_TIME IS NULL OR file_name <> 'ontime.csv'").count() == 0
    aside = spark.read.parquet(latest_snapshot_path(spark, f"{scratch_dir}/csv_quarantine")).collect()
    assert len(aside) == 5 and all(r["reason"] and r["file_name"] == "ontime.csv" for r in aside)


def test_corrections_between_versions(spark):
    """Made-up versions: one flight kept, one with a new delay, one gone, two new; then a version without flights."""
    old = [HEADER, line(), line(arr_delay="5.00"), line(day=7)]
    new = [HEADER, line(), line(arr_delay="8.00"), line(day=8, arr_delay=""), line(day=9, arr_delay="1.00")]
    files = [("a.csv", V1, old), ("a.csv", OTHER, new), ("a.csv", V2, [HEADER]), ("b.csv", V1, old)]
    got = deliveries.corrections(lines_frame(spark, files)).orderBy("delivered_at").collect()
    counts = [tuple(r[c] for c in ("file_name", "previous_delivered_at", "kept", "corrected", "removed", "added")) for r in got]
    assert counts == [("a.csv", V1, 1, 1, 1, 2), ("a.csv", OTHER, 0, 0, 4, 0)]
    assert got[0]["mean_arr_delay_before"] == 29 / 3 and got[0]["mean_arr_delay_after"] == 7
    assert got[1]["mean_arr_delay_before"] == 7 and got[1]["mean_arr_delay_after"] is None


def test_new_checkpoint_over_an_existing_store(spark, scratch_dir):
    """Lines that arrive after the checkpoint was replaced are stored, and older ones count once."""
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    for i, file in enumerate((ALL_FILES[0], ALL_FILES[2])):
        lines_frame(spark, [file]).coalesce(1).write.parquet(f"{landing}/part{i}")
        source = stream.read_line_stream(spark, f"{landing}/part*/*.parquet", landing)
        stream.run_ingest_stream(spark, source, store, f"{scratch_dir}/checkpoint{i}", daily=True)
    assert stream.stream_current_flights(spark, store).count() == 8
    assert sum(r["flights"] for r in stream.read_daily_counts(spark, store).collect()) == 8


def test_batch_with_two_versions_keeps_both(spark, scratch_dir):
    """A batch may end one version and begin the next; readers of complete versions still see all of the first."""
    first, second = lines_frame(spark, ALL_FILES[:1]), lines_frame(spark, ALL_FILES[1:2])
    store = f"{scratch_dir}/store"
    stream.apply_stream_batch(first.where("line_no <= 3"), 0, store)
    stream.apply_stream_batch(first.where("line_no > 3").unionByName(second.where("line_no = 1")), 1, store)
    assert stream.stream_current_flights(spark, store, complete_only=True).count() == 6
    stream.apply_stream_batch(second.where("line_no > 1"), 2, store)
    assert stream.stream_current_flights(spark, store).count() == 2


def test_streamed_line_monitor_matches_batch(spark, sf0001, scratch_dir):
    got = stream.stream_rejected_line_counts(spark, sf0001, scratch_dir)
    want = stream.version_monitor(spark.read.parquet(f"{sf0001}/flight_lines.parquet"))
    key = lambda df: sorted(map(tuple, df.select(*want.columns).collect()))
    assert key(got) == key(want)
    lines = want.agg(F.sum("lines")).first()[0]
    parts = want.agg(F.sum(F.col("headers") + F.col("empty") + F.col("valid") + F.col("rejected"))).first()[0]
    assert lines == parts
