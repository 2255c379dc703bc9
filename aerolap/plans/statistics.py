"""Statistical profiles of the flights: summaries, distributions, box plots, correlations, tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions import BAND_NAMES, delay_band
from aerolap.operators import profiling, stats
from aerolap.operators.reports import top_k_by_count
from aerolap.plans.reports import ANALYSIS_CTE, analysis
from aerolap.sources.tables import flight_records

DELAY_MEASURES = ["DEP_DELAY", "ARR_DELAY", "total_delay"]


def describe_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max of the three delays."""
    return stats.describe(analysis(spark, tables_dir), DELAY_MEASURES)


DESCRIBE_DELAYS_SQL = ANALYSIS_CTE + " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS stddev,
       CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
       quantile_cont({m}, 0.75) AS q75, CAST(max({m}) AS DOUBLE) AS max FROM t"""
    for m in DELAY_MEASURES)


def approx_describe_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_delays, with sketch quartiles (rank error at most 1 / 10,000) for very large inputs."""
    return stats.describe(analysis(spark, tables_dir), DELAY_MEASURES, approx=True)


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 equal-width bins of total delay from its minimum to its maximum."""
    return stats.histogram(analysis(spark, tables_dir), "total_delay", 50)


DELAY_HISTOGRAM_SQL = ANALYSIS_CTE + """
, s AS (SELECT min(total_delay) AS lo, max(total_delay) AS hi FROM t),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 50
                  ELSE least(CAST(floor((total_delay - s.lo) / ((s.hi - s.lo) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM t, s),
c AS (SELECT bin, count(*) AS flights FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * (s.hi - s.lo) / 50 AS bin_start,
       s.lo + g.bin * (s.hi - s.lo) / 50 AS bin_end, coalesce(c.flights, 0) AS flights
FROM (SELECT range AS bin FROM range(1, 51)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def delay_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of total delay on 200 points, with its histogram-scale counts."""
    return stats.gaussian_density(analysis(spark, tables_dir), "total_delay", 200, 50)


DELAY_DENSITY_SQL = ANALYSIS_CTE + """
, s AS (SELECT count(*) AS n, min(total_delay) AS lo, max(total_delay) AS hi,
               stddev_samp(total_delay) * pow(count(*), -0.2) AS h FROM t),
g AS (SELECT CAST(range AS INTEGER) AS point, s.lo + (range - 1) * (s.hi - s.lo) / 199 AS x FROM range(1, 201), s),
k AS (SELECT g.point, sum(exp(-0.5 * pow((g.x - t.total_delay) / s.h, 2))) AS k FROM g, t, s GROUP BY g.point)
SELECT g.point, g.x, CASE WHEN s.h > 0 THEN k.k / (s.n * s.h * sqrt(2 * pi())) END AS density,
       CASE WHEN s.h > 0 THEN k.k / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 50 END AS expected_flights
FROM g JOIN k USING (point), s
"""


def carrier_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers of total delay per airline."""
    return stats.box_stats(analysis(spark, tables_dir), "OP_UNIQUE_CARRIER", "total_delay")


def _box_sql(key: str, source: str = "t", extra_select: str = "", extra_join: str = "") -> str:
    """DuckDB box-plot statistics of total_delay per ``key`` over ``source``."""
    return f"""
, q AS (SELECT {key}, count(*) AS flights, quantile_cont(total_delay, 0.25) AS q25,
               quantile_cont(total_delay, 0.5) AS median, quantile_cont(total_delay, 0.75) AS q75
        FROM {source} GROUP BY {key})
SELECT q.{key}, {extra_select} any_value(q.flights) AS flights, any_value(q.q25) AS q25,
       any_value(q.median) AS median, any_value(q.q75) AS q75,
       CAST(min(total_delay) FILTER (WHERE total_delay >= q.q25 - 1.5 * (q.q75 - q.q25)) AS DOUBLE) AS whisker_low,
       CAST(max(total_delay) FILTER (WHERE total_delay <= q.q75 + 1.5 * (q.q75 - q.q25)) AS DOUBLE) AS whisker_high,
       count_if(total_delay < q.q25 - 1.5 * (q.q75 - q.q25) OR total_delay > q.q75 + 1.5 * (q.q75 - q.q25)) AS outliers
FROM {source} JOIN q USING ({key}) {extra_join} GROUP BY q.{key}
"""


CARRIER_BOX_STATS_SQL = ANALYSIS_CTE + _box_sql("OP_UNIQUE_CARRIER")


def approx_carrier_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of total delay per airline from sketch quartiles; whiskers exact for them."""
    a = stats.materialize(analysis(spark, tables_dir).select("OP_UNIQUE_CARRIER", "total_delay"))
    return stats.box_stats(a, "OP_UNIQUE_CARRIER", "total_delay", approx=True)


def top_origin_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers of total delay for the ten busiest origin airports, with their rank."""
    a = stats.materialize(analysis(spark, tables_dir).select("ORIGIN", "total_delay"))
    top = top_k_by_count(a, "ORIGIN", 10).select("ORIGIN", "rank")
    top_b = F.broadcast(top)  # at most ten rows
    box = stats.box_stats(a.join(top_b.select("ORIGIN"), "ORIGIN", "left_semi"), "ORIGIN", "total_delay")
    return box.join(top_b, "ORIGIN").select(
        "ORIGIN", "rank", "flights", "q25", "median", "q75", "whisker_low", "whisker_high", "outliers")


TOP_ORIGIN_BOX_STATS_SQL = ANALYSIS_CTE + """
, top AS (SELECT ORIGIN, CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN) AS INTEGER) AS rank
          FROM t GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 10),
tt AS (SELECT t.* FROM t SEMI JOIN top USING (ORIGIN))
""" + _box_sql("ORIGIN", "tt", "any_value(top.rank) AS rank,", "JOIN top USING (ORIGIN)")

CORRELATION_VARIABLES = ["DEP_TIME", "ARR_TIME", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED", "total_delay"]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the numeric analysis variables."""
    return stats.correlation_matrix(analysis(spark, tables_dir), CORRELATION_VARIABLES)


CORRELATION_MATRIX_SQL = ANALYSIS_CTE + " UNION ALL ".join(
    f"""SELECT '{a}' AS row_var, '{b}' AS col_var, regr_count({b}, {a}) AS pairs,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS correlation FROM t"""
    for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES)


def carrier_band_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis flights by airline and delay band, every band present, zeros filled."""
    a = analysis(spark, tables_dir).withColumn("delay_band", delay_band(F.col("total_delay")))
    return stats.crosstab(a, "OP_UNIQUE_CARRIER", "delay_band", BAND_NAMES).select(
        "OP_UNIQUE_CARRIER", "band_order", "delay_band", "flights")


_BANDS_CASE = ("CASE WHEN total_delay <= 0 THEN 1 WHEN total_delay <= 15 THEN 2 WHEN total_delay <= 60 THEN 3 "
               "WHEN total_delay <= 180 THEN 4 ELSE 5 END")
CARRIER_BAND_CROSSTAB_SQL = ANALYSIS_CTE + f"""
, b AS (SELECT * FROM (VALUES (1, 'A tiempo'), (2, 'Leve'), (3, 'Moderado'), (4, 'Fuerte'), (5, 'Crítico')) v(band_order, delay_band)),
c AS (SELECT DISTINCT OP_UNIQUE_CARRIER FROM t),
n AS (SELECT OP_UNIQUE_CARRIER, {_BANDS_CASE} AS band_order, count(*) AS flights FROM t GROUP BY 1, 2)
SELECT c.OP_UNIQUE_CARRIER, CAST(b.band_order AS INTEGER) AS band_order, b.delay_band, coalesce(n.flights, 0) AS flights
FROM c CROSS JOIN b LEFT JOIN n ON n.OP_UNIQUE_CARRIER = c.OP_UNIQUE_CARRIER AND n.band_order = b.band_order
"""


def carrier_band_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence between airline and delay band."""
    return stats.chi_square_test(carrier_band_crosstab(spark, tables_dir), "OP_UNIQUE_CARRIER", "band_order")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw flights: position, type, non-NULL count, rows and column count."""
    return profiling.table_profile(flight_records(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw flights and their share."""
    return profiling.null_counts(flight_records(spark, tables_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL{' OR isnan(' + c + ')' if c in schemas.MEASURE_COLUMNS else ''}) "
    f"AS nulls, count_if({c} IS NULL{' OR isnan(' + c + ')' if c in schemas.MEASURE_COLUMNS else ''}) / count(*) "
    f"AS null_share FROM flight_records"
    for c in schemas.FLIGHT_COLUMNS)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, "
    f"'{'STRING' if c in schemas.STRING_COLUMNS else 'BIGINT' if c in schemas.KEY_COLUMNS else 'DOUBLE'}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows, 31 AS columns FROM flight_records"
    for i, c in enumerate(schemas.FLIGHT_COLUMNS, start=1))


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL{' OR isnan(' + c + ')' if c in schemas.MEASURE_COLUMNS else ''})"


QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'missing:{c}' AS metric, count_if({_missing_sql(c)}) / count(*) AS value FROM flight_records"
     for c in schemas.FLIGHT_COLUMNS]
    + ["SELECT 'invalid_clock_values', (" + " + ".join(
        f"count_if({c} IS NOT NULL AND NOT ({c} BETWEEN 1 AND 2400))" for c in schemas.CLOCK_COLUMNS)
       + ") / (" + " + ".join(f"count({c})" for c in schemas.CLOCK_COLUMNS) + ") FROM flight_records",
       "SELECT 'consistent_rows', count_if(" + " AND ".join(
           f"({c} IS NULL OR {c} BETWEEN 1 AND 2400)" for c in schemas.CLOCK_COLUMNS) + ") / count(*) FROM flight_records",
       "SELECT 'duplicate_rows', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records))) / count(*) "
       "FROM flight_records"])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shares per column, invalid clock share, consistent-row share and duplicate-row share."""
    return profiling.quality_report(flight_records(spark, tables_dir), schemas.CLOCK_COLUMNS)
