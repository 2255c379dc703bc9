"""Operators against brute-force results on small rows built here."""

from __future__ import annotations

import math
import statistics
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.operators import profiling, stats
from aerolap.operators.cleaning import (
    analysis_flights, dedupe_with_counts, distinct_rows, drop_invalid_clocks, invalid_clock_rows,
)
from aerolap.operators.partitioning import gather
from aerolap.operators.reports import head_tail, top_k_by_count
from aerolap.operators.sampling import stratified_sample


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 10.0
    assert math.isclose(r["stddev"], statistics.stdev([1, 2, 3, 10]))


def test_describe_single_value_has_no_stddev(spark):
    r = stats.describe(spark.createDataFrame([(5.0,), (None,)], "x double"), ["x"]).first()
    assert r["count"] == 1 and r["stddev"] is None


def brute_box(values):
    s = pd.Series(sorted(values), dtype=float)
    q25, q50, q75 = (s.quantile(p) for p in (0.25, 0.5, 0.75))
    lo, hi = q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)
    return (len(s), q25, q50, q75, s[s >= lo].min(), s[s <= hi].max(), int(((s < lo) | (s > hi)).sum()))


def test_box_stats_match_brute_force(spark):
    rows = [("A", v) for v in [1, 2, 2, 3, 4, 5, 100, -50]] + [("B", v) for v in [7]] + [("C", v) for v in [3, 3, 3, 3]]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r["k"]: tuple(r)[1:] for r in stats.box_stats(df, "k", "v").collect()}
    for key in "ABC":
        want = brute_box([v for k, v in rows if k == key])
        assert got[key] == pytest.approx(want), key


def test_approx_box_stats_quartiles_are_data_values(spark):
    rows = [("A", float(v)) for v in range(1000)]
    df = spark.createDataFrame(rows, "k string, v double")
    r = stats.box_stats(df, "k", "v", approx=True).first()
    for p, q in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
        assert q == int(q) and abs(q - p * 1000) <= 0.01 * 1000


def test_approximate_quartiles_of_many_tasks_merge_quickly(spark):
    def timed(tasks):
        df = spark.range(0, 3_000_000, 1, tasks).select((F.col("id") * 7919 % 3000).cast("double").alias("x"))
        start = time.monotonic()
        r = stats.describe(df, ["x"], approx=True).first()
        assert all(abs(q - p * 3000) <= 3 for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])))
        return time.monotonic() - start

    timed(4)  # the first run also compiles the code
    assert timed(200) < timed(4) + 20


def test_approximate_quartiles_skip_missing_values(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (None, None), (3.0, None), (5.0, None)], "x double, y double")
    x, y = stats.describe(df, ["x", "y"], approx=True).collect()
    assert (x["q25"], x["q50"], x["q75"]) == (1.0, 3.0, 5.0)
    assert y["count"] == 0 and y["q25"] is None


def test_histogram_counts_and_edges(spark):
    values = [0.0, 1.0, 2.0, 2.5, 10.0, 10.0]
    h = stats.histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 5).orderBy("bin").collect()
    assert [r["flights"] for r in h] == [2, 2, 0, 0, 2]
    assert h[0]["bin_start"] == 0.0 and h[-1]["bin_end"] == 10.0
    const = stats.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 5).orderBy("bin").collect()
    assert [r["flights"] for r in const] == [0, 0, 0, 0, 2]


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 5.0, 9.0]
    out = stats.gaussian_density(spark.createDataFrame([(v,) for v in values], "x double"), "x", 7, 50)
    n, sd = len(values), statistics.stdev(values)
    h = sd * n ** -0.2
    for r in out.collect():
        want = sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want)
        assert r["expected_flights"] == pytest.approx(want * n * (9 - 1) / 50)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2.0), (2.0, 0.0, 4.1), (3.0, 0.0, None), (4.0, 0.0, 7.9)], "a double, c double, b double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("a", "b")][0] == 3
    want = pd.Series([1.0, 2.0, 4.0]).corr(pd.Series([2.0, 4.1, 7.9]))
    assert got[("a", "b")][1] == pytest.approx(want)
    assert got[("a", "a")][1] == pytest.approx(1.0)


@pytest.mark.parametrize("table, stat, dof, p", [
    ([[10, 20, 30], [20, 20, 20]], 5.333333, 2, 0.069483),
    ([[10, 20], [20, 10]], 5.4, 1, 0.020137),
])
def test_chi_square_examples(spark, table, stat, dof, p):
    cells = [(f"r{i}", j + 1, n) for i, row in enumerate(table) for j, n in enumerate(row)]
    df = spark.createDataFrame(cells, "r string, c int, flights long")
    r = stats.chi_square_test(df, "r", "c").first()
    assert r["statistic"] == pytest.approx(stat, abs=1e-6) and r["dof"] == dof
    assert r["p_value"] == pytest.approx(p, abs=1e-6) and r["significant"] == (p < 0.05)


def test_chi2_tail_without_correction():
    assert stats.chi2_upper_tail_value(6.666667, 1) == pytest.approx(0.009823, abs=1e-6)
    assert stats.chi2_upper_tail_value(0.0, 3) == 1.0


def test_crosstab_fills_every_band(spark):
    df = spark.createDataFrame([("AA", "x"), ("AA", "y"), ("BB", "x")], "k string, b string")
    got = {(r[0], r[2]): r[3] for r in stats.crosstab(df, "k", "b", ["x", "y", "z"]).collect()}
    assert got == {("AA", "x"): 1, ("AA", "y"): 1, ("AA", "z"): 0, ("BB", "x"): 1, ("BB", "y"): 0, ("BB", "z"): 0}


def test_stratified_sample_laws(spark):
    rows = [(y, i % 7, float(i % 3)) for y in (2011, 2012, 2013) for i in range({2011: 50, 2012: 500, 2013: 2000}[y])]
    df = spark.createDataFrame(rows, "YEAR int, a int, b double")
    s1 = stratified_sample(df, "YEAR", 100, seed=7)
    counts = {r[0]: r[1] for r in s1.groupBy("YEAR").count().collect()}
    assert counts == {2011: 50, 2012: 100, 2013: 100}
    again = stratified_sample(df.repartition(5), "YEAR", 100, seed=7)
    key = lambda d: sorted(map(tuple, d.collect()))
    assert key(s1) == key(again)
    assert key(s1) != key(stratified_sample(df, "YEAR", 100, seed=8))
    # every sampled row is a candidate, taken at most as often as it occurs
    cand = pd.DataFrame(rows, columns=["YEAR", "a", "b"]).value_counts()
    got = s1.toPandas().value_counts()
    assert all(got[k] <= cand[k] for k in got.index)


def test_stratified_sample_of_repeated_rows(spark):
    """Few different rows, each a thousand times: ties on the hash neither add nor lose rows."""
    df = spark.range(40_000).selectExpr("cast(2011 + id % 2 as int) AS YEAR", "cast(id % 40 as int) AS a")
    sample = stratified_sample(df, "YEAR", 2500, seed=3)
    assert {r[0]: r[1] for r in sample.groupBy("YEAR").count().collect()} == {2011: 2500, 2012: 2500}
    assert max(r[0] for r in sample.groupBy("YEAR", "a").count().select("count").collect()) == 1000


def test_analysis_flights_dedupes_on_thirteen_columns(spark):
    base = {c: None for c in ["MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST",
                              "DEP_TIME", "ARR_TIME", "DEP_DELAY", "ARR_DELAY", "DIVERTED"]}
    rows = [dict(base, YEAR=2015, CANCELLED=0.0, ORIGIN_CITY_NAME="x"),
            dict(base, YEAR=2015, CANCELLED=0.0, ORIGIN_CITY_NAME="y"),  # differs outside the 13 columns
            dict(base, YEAR=2015, CANCELLED=1.0, ORIGIN_CITY_NAME="x"),
            dict(base, YEAR=2010, CANCELLED=0.0, ORIGIN_CITY_NAME="x")]
    schema = ("YEAR long, MONTH long, DAY_OF_MONTH long, DAY_OF_WEEK long, OP_UNIQUE_CARRIER string, ORIGIN string, "
              "DEST string, DEP_TIME double, ARR_TIME double, DEP_DELAY double, ARR_DELAY double, CANCELLED double, "
              "DIVERTED double, ORIGIN_CITY_NAME string")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    assert analysis_flights(df).count() == 1


def test_invalid_and_valid_clock_rows_partition_the_input(spark):
    rows = [(1.0, 2400.0, None, 5.0), (0.0, 100.0, 100.0, 100.0), (100.0, -5.0, 2460.0, 100.0), (None, None, None, None)]
    df = spark.createDataFrame(rows, "CRS_DEP_TIME double, DEP_TIME double, CRS_ARR_TIME double, ARR_TIME double")
    bad = invalid_clock_rows(df).collect()
    assert sorted(r["bad_columns"] for r in bad) == ["CRS_DEP_TIME", "DEP_TIME,CRS_ARR_TIME"]
    assert drop_invalid_clocks(df).count() + len(bad) == len(rows)


def test_profiles_count_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    nulls = {r[0]: r[1] for r in profiling.null_counts(df).collect()}
    assert nulls == {"x": 2, "s": 1}
    prof = {r[0]: (r[1], r[2], r[3], r[4], r[5]) for r in profiling.table_profile(df).collect()}
    assert prof["x"] == (1, "DOUBLE", 2, 3, 2) and prof["s"] == (2, "STRING", 2, 3, 2)


def test_quality_report_shares(spark):
    rows = [(100.0, 200.0), (100.0, 200.0), (0.0, None), (2500.0, 300.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r[0]: r[1] for r in profiling.quality_report(df, ["a", "b"]).collect()}
    assert got["missing:b"] == pytest.approx(0.25)
    assert got["invalid_clock_values"] == pytest.approx(2 / 7)
    assert got["consistent_rows"] == pytest.approx(0.5)
    assert got["duplicate_rows"] == pytest.approx(0.25)


def test_top_k_and_head_tail(spark):
    df = spark.createDataFrame([(k,) for k in "aabbbcdd"], "k string")
    top = [(r["rank"], r["k"], r["flights"]) for r in top_k_by_count(df, "k", 3).orderBy("rank").collect()]
    assert top == [(1, "b", 3), (2, "a", 2), (3, "d", 2)]
    ht = head_tail(spark.createDataFrame([(i,) for i in [3, None, 1, 2]], "v int"), ["v"], 2)
    got = {(r[0], r[1]): r[2] for r in ht.collect()}
    assert got == {("head", 1): None, ("head", 2): 1, ("tail", 1): 3, ("tail", 2): 2}


def test_update_from_keeps_unmatched_rows(spark):
    from aerolap.operators.joins import DuplicateKeyError, update_from

    target = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 0)], "k int, v string, n int")
    source = spark.createDataFrame([(1, 10), (3, 30)], "k int, m int")
    got = sorted(map(tuple, update_from(target, source, ["k"], {"n": "m"}).collect()))
    assert got == [(1, "a", 10), (2, "b", 0), (3, "c", 30)]
    with pytest.raises(DuplicateKeyError):
        update_from(target, source.unionByName(source), ["k"], {"n": "m"})


def test_rank_union_and_members(spark):
    from aerolap.operators.cleaning import distinct_members, union_all
    from aerolap.operators.reports import rank_by

    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0), ("d", 3.0)], "k string, m double")
    assert [r["k"] for r in rank_by(df, "m", "k").orderBy("rank").collect()] == ["c", "d", "a", "b"]
    u = union_all([df, df])
    assert u.count() == 8 and distinct_members(u, ["k"]).count() == 4


def test_reindex_fills_and_orders_labels(spark):
    from aerolap.operators.reports import reindex

    agg = spark.createDataFrame([("b", 2, 1.5), ("z", 9, 0.0)], "k string, flights long, m double")
    got = [tuple(r) for r in reindex(agg, "k", ["a", "b", "c"], "order", "label", {"flights": 0})
           .orderBy("order").select("order", "label", "flights", "m").collect()]
    assert got == [(1, "a", 0, None), (2, "b", 2, 1.5), (3, "c", 0, None)]


def test_read_catalog_by_name_or_query(spark, sf0001):
    from aerolap.sources.tables import read_catalog

    spark.read.parquet(f"{sf0001}/airport_zones.parquet").createOrReplaceTempView("zones_for_test")
    assert read_catalog(spark, "zones_for_test").count() == 35
    assert read_catalog(spark, "SELECT DISTINCT zone FROM zones_for_test").count() == 7


def _below_shuffle(df, capsys) -> str:
    """The part of the plan that runs before the only shuffle."""
    df.explain()
    parts = capsys.readouterr().out.split("+- Exchange ")
    assert len(parts) == 2
    return parts[1]


def test_repeats_are_removed_only_after_equal_rows_have_met(spark, capsys):
    flights = spark.createDataFrame([(None,) * len(schemas.FLIGHT_COLUMNS)], schemas.RAW_FLIGHT_SCHEMA)
    for df in (analysis_flights(flights), distinct_rows(flights, flights), dedupe_with_counts(flights, schemas.ANALYSIS_COLUMNS)):
        assert "Aggregate" not in _below_shuffle(df, capsys)


def test_gather_gives_no_partition_more_than_its_share(spark):
    rows = spark.range(400_000).select((F.col("id") % 300_000).alias("x"), F.lit(None).cast("string").alias("y"))
    found = gather(rows, ["x", "y"], 400_000).groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("x").alias("values")).collect()
    assert len(found) == 8 and max(r["n"] for r in found) < 60_000
    assert sum(r["values"] for r in found) == 300_000
