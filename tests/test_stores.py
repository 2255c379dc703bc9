"""Compaction of delivered flights, and stored delay summaries.  Lines and flights here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.plans import compaction, delay_summaries, deliveries
from aerolap.plans.reports import analysis

VERSIONS = [dt.datetime(2016, m, 1) for m in (5, 6, 7, 8)]


def line(year=2016, delay="12.00"):
    return ",".join([str(year), "4", "5", "2", "AA", "10100", "30100", "ATL", "A", "MI", "Michigan", "10200", "30200", "DFW", "B", "TX",
                     "Texas", "1615.00", "1652.00", "37.00", "1900.00", "1929.00", delay, "0.00", "", "0.00", "", "", "", "", ""])


def lines(spark, files):
    rows = [(name, at, i, text) for name, at, texts in files for i, text in enumerate([schemas.CSV_HEADER, *texts], start=1)]
    return spark.createDataFrame(rows, schemas.FLIGHT_LINES_SCHEMA)


def flights(spark, store):
    return Counter((r.file_name, r.line_no, r.YEAR, r.ARR_DELAY) for r in deliveries.current_flights(spark, store).collect())


def test_readers_see_the_same_flights_through_compaction(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    compaction.load_each_version(lines(spark, [
        ("a.csv", VERSIONS[0], [line(), line(), line(2015)]), ("b.csv", VERSIONS[1], [line(delay="7.00"), "broken"]),
        ("a.csv", VERSIONS[2], [line(delay="1.00"), line(2015)]), ("c.csv", VERSIONS[2], ["broken"])]), store)
    assert deliveries.read_ledger(spark, store).select("load").distinct().count() == 4
    before = flights(spark, store)
    assert sorted(k[3] for k in before) == [1, 7, 12]

    # A copy that was cut short has rows but no ledger entry, so nobody sees it.
    current = deliveries.applied_versions(spark, store)
    cut = deliveries.stored_flights(spark, store, current).select(*compaction.ROW_COLUMNS)
    cut.write.partitionBy("YEAR").parquet(f"{store}/flights/load=20000101T000000000000Z-cut")
    assert flights(spark, store) == before

    assert compaction.compact(spark, store) and flights(spark, store) == before
    assert deliveries.applied_versions(spark, store).select("load").distinct().count() == 1
    assert not compaction.compact(spark, store)  # nothing new, so nothing is rewritten
    assert sorted(r.file_name for r in deliveries.current_quarantine(spark, store).collect()) == ["b.csv", "c.csv"]

    deliveries.apply_deliveries(lines(spark, [("b.csv", VERSIONS[3], [line(delay="70.00")])]), store)
    assert sorted(k[3] for k in flights(spark, store)) == [1, 12, 70]


def test_compaction_report_covers_the_ingested_flights(spark, sf0001, scratch_dir):
    got = {r.YEAR: r for r in compaction.compact_delivered_flights(spark, sf0001, scratch_dir).collect()}
    want = deliveries.ingest_flight_files(spark, sf0001, scratch_dir).groupBy("YEAR").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("ARR_DELAY"), F.lit(0))).collect()
    assert {y: (r.flights, r.total_arr_delay) for y, r in got.items()} == {r[0]: tuple(r)[1:] for r in want}
    assert all(1 <= r.files_after <= r.files_before for r in got.values())


def test_quantiles_of_periods_stay_within_their_rank_error(spark, sf0001, scratch_dir):
    got = delay_summaries.delay_quantiles_by_period(spark, sf0001, scratch_dir).collect()
    rows = analysis(spark, sf0001).select("fecha", "OP_UNIQUE_CARRIER", "total_delay").toPandas()
    starts = {"day": lambda d: d, "month": lambda d: d.replace(day=1), "year": lambda d: d.replace(month=1, day=1),
              "quarter": lambda d: d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1), "all": lambda d: dt.date(2011, 1, 1)}
    want = {}
    for period, start in starts.items():
        first = rows.fecha.map(start)
        for keys, own in rows.groupby([first, "OP_UNIQUE_CARRIER"]):
            want[period, *keys] = np.sort(own.total_delay)
        for key, own in rows.groupby(first):
            want[period, key, None] = np.sort(own.total_delay)
    assert {tuple(r)[:3] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        values, found = want[tuple(r)[:3]], tuple(r)[4:]
        assert r.flights == len(values) and list(found) == sorted(found)
        for v, p in zip(found, delay_summaries.QUANTILES.values()):
            assert v in values and (values < v).mean() <= p + 0.01 and (values <= v).mean() >= p - 0.01


def test_a_day_stored_again_replaces_its_summaries(spark, scratch_dir):
    def store(rows):
        delay_summaries.store_summaries(spark.createDataFrame(rows, "fecha date, OP_UNIQUE_CARRIER string, total_delay double"), scratch_dir)

    store([(dt.date(2016, 1, 1), "AA", 5.0), (dt.date(2016, 1, 1), "NA", 6.0), (dt.date(2016, 1, 2), "AA", 7.0)])
    store([(dt.date(2016, 1, 1), "AA", 50.0)])
    table = delay_summaries.period_quantiles(delay_summaries.read_summaries(spark, scratch_dir), "2011-01-01")
    whole = table.where("period = 'all'").collect()
    assert {r.OP_UNIQUE_CARRIER: (r.flights, r.q25, r.q95) for r in whole} == {"AA": (2, 7.0, 50.0), None: (2, 7.0, 50.0)}
