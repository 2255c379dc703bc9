"""Laws of the jobs that have no single right answer: samples, keys, writes and reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.plans import deliveries, statistics, tables, warehouse
from aerolap.plans.reports import analysis


def test_yearly_sample_laws(spark, sf001):
    cand = tables.operated_analysis_candidates(spark, sf001).where(F.col("YEAR").between(2011, 2021))
    sizes = {r[0]: r[1] for r in cand.groupBy("YEAR").count().collect()}
    s = tables.yearly_sample(spark, sf001, n=1000, seed=3)
    got = {r[0]: r[1] for r in s.groupBy("YEAR").count().collect()}
    assert got == {y: min(1000, m) for y, m in sizes.items()}
    assert s.exceptAll(cand.select(*schemas.ANALYSIS_COLUMNS)).count() == 0
    again = tables.yearly_sample(spark, sf001, n=1000, seed=3)
    assert s.exceptAll(again).count() == 0 and again.exceptAll(s).count() == 0


def test_clean_sample_laws(spark, sf001):
    c = tables.clean_sample(spark, sf001, n=1000, seed=3)
    assert c.where(F.col("ARR_TIME").isNull() | F.col("ARR_DELAY").isNull()).count() == 0
    assert c.count() == c.distinct().count()
    per_year = {r[0]: r[1] for r in c.groupBy("YEAR").count().collect()}
    assert all(n <= 1000 for n in per_year.values()) and set(per_year) <= set(range(2011, 2022))


def test_approx_describe_within_rank_tolerance(spark, sf001):
    a = analysis(spark, sf001)
    approx = {r["measure"]: r for r in statistics.approx_describe_delays(spark, sf001).collect()}
    for m in ("DEP_DELAY", "ARR_DELAY", "total_delay"):
        values = sorted(r[0] for r in a.select(m).where(F.col(m).isNotNull()).collect())
        n = len(values)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = approx[m][key]
            ranks = [i for i, v in enumerate(values, start=1) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_fact_keeps_every_flight_and_resolves_keys(spark, sf001):
    fact = warehouse.build_fact_flights(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/flight_records.parquet")
    assert fact.count() == raw.count()
    assert fact.select("flight_id").distinct().count() == raw.count()
    orphans = {r[0]: r[1] for r in warehouse.check_constraints(spark, sf001)
               .where("rule = 'orphan_carrier'").select("subject", "rows").collect()}
    assert fact.where("airline_id = 0").count() == sum(orphans.values())
    assert fact.where("origin_airport_id = 0 OR destination_airport_id = 0 OR fecha_id = 0").count() == 0


def test_load_warehouse_writes_and_replaces(spark, sf001, scratch_dir):
    first = {r[0]: (r[1], r[2]) for r in warehouse.load_warehouse(spark, sf001, scratch_dir).collect()}
    raw_rows = spark.read.parquet(f"{sf001}/flight_records.parquet").count()
    assert first["fact_flights"][0] == raw_rows and first["dim_airline"][1] == 0
    second = {r[0]: (r[1], r[2]) for r in warehouse.load_warehouse(spark, sf001, scratch_dir).collect()}
    assert first == second  # a rerun replaces, never appends
    with pytest.raises(warehouse.OrphanKeysError):
        warehouse.load_warehouse(spark, sf001, scratch_dir, allow_orphans=False)


def test_enrich_fact_columns(spark, sf0001, scratch_dir):
    e = warehouse.enrich_fact(spark, sf0001, scratch_dir)
    assert e.count() == spark.read.parquet(f"{sf0001}/flight_records.parquet").count()
    assert e.where("dia_festivo IS NOT NULL AND NOT (dia_festivo BETWEEN 1 AND 9)").count() == 0
    assert e.where("semana < 1 OR semana > 54 OR trimestre < 1 OR trimestre > 4").count() == 0


def test_convert_to_parquet_keeps_rows_and_types(spark, sf0001, scratch_dir):
    out = tables.convert_flights_to_parquet(spark, sf0001, scratch_dir)
    assert out.count() == spark.read.parquet(f"{sf0001}/flight_records.parquet").count()
    assert dict(out.dtypes)["DEP_TIME"] == "int" and dict(out.dtypes)["YEAR"] == "int"


def test_analysis_table_rerun_does_not_append(spark, sf0001, scratch_dir):
    a = tables.analysis_table(spark, sf0001, scratch_dir).count()
    b = tables.analysis_table(spark, sf0001, scratch_dir).count()
    assert a == b == spark.read.parquet(f"{sf0001}/flight_records.parquet").count()
    assert [f.dataType.simpleString() for f in spark.table("analysis_table").schema.fields][:4] == ["int"] * 4


def test_merge_deliveries_summary(spark, sf0001, scratch_dir):
    m = deliveries.merge_flight_deliveries(spark, sf0001, scratch_dir).collect()
    lines = spark.read.parquet(f"{sf0001}/flight_lines.parquet")
    assert {r["file_name"] for r in m} == {r[0] for r in lines.select("file_name").distinct().collect()}
    ingested = deliveries.ingest_flight_files(spark, sf0001, scratch_dir)
    assert sum(r["data_rows"] for r in m) == ingested.count()


def test_streamed_daily_counts_equal_batch_counts(spark, sf0001, scratch_dir):
    from aerolap import streaming

    got = streaming.stream_daily_flight_counts(spark, sf0001, scratch_dir)
    rows = deliveries.ingest_flight_files(spark, sf0001, scratch_dir)
    want = rows.groupBy(F.make_date("YEAR", "MONTH", "DAY_OF_MONTH").alias("full_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"))
    key = lambda df: sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 9)) for r in df.collect())
    assert key(got) == key(want)
    streamed = streaming.stream_ingest_flight_files(spark, sf0001, scratch_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, rows.collect()))


def test_publish_leaves_managed_tables_alone(spark, scratch_dir):
    from aerolap.sources.sinks import publish

    spark.createDataFrame([(1,)], "x int").write.saveAsTable("managed_for_test")
    with pytest.raises(ValueError):
        publish(spark, "managed_for_test", f"{scratch_dir}/elsewhere")
    assert spark.table("managed_for_test").count() == 1
