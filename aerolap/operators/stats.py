"""Distribution statistics, box plots, histograms, densities, correlations and tests.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps a value-to-count
map per group and merges partial maps across partitions; memory grows with the
number of distinct values, not rows, so a carrier holding a third of all
flights still aggregates map-side.  Box statistics and densities work from a
``(key, value, count)`` table, which is small for whole-minute measures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.functions.clocks import nan_to_null
from aerolap.operators.joins import bounded_broadcast
from aerolap.session import ensure_checkpoint_dir

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000  # relative rank error of at most 1 / 10,000
MOST_SKETCH_ACCURACY = 10_900  # finer ranks need a larger sketch than Spark builds


def _sketch_quartiles(c: Column, accuracy: int) -> Column:
    """Approximate quartiles of a whole table's ``c``; NULL where it has no value.

    The sketches of all tasks meet in one task.  These keep their size when merged;
    those of ``percentile_approx`` grow with every merge, so that this task takes
    ever longer the more tasks came before it.  With six times ``accuracy`` as size,
    ranks are off by about half of n / ``accuracy`` at most, with 99 % certainty.
    """
    c = nan_to_null(c.cast("double"))
    found = F.kll_sketch_get_quantile_double(
        F.kll_sketch_agg_double(c, max(8, 6 * accuracy)), F.array(*[F.lit(q) for q in QUARTILES]))
    return F.when(F.count(c) > 0, found)


def _quartiles(c: Column, approx: bool, accuracy: int = APPROX_ACCURACY,
               frequency: Column | None = None) -> Column:
    if approx:
        return F.percentile_approx(c, QUARTILES, accuracy)
    if frequency is not None:
        return F.percentile(c, F.array(*[F.lit(q) for q in QUARTILES]), frequency)
    return F.percentile(c, F.array(*[F.lit(q) for q in QUARTILES]))


def describe(df: DataFrame, measures: Sequence[str], approx: bool = False,
             accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per measure: count, mean, sample stddev, min, quartiles and max.

    All measures are summarised in a single aggregation pass.  Exact quartiles
    interpolate linearly between neighbours (rank p * (n - 1)); approximate
    ones return a data value whose rank is within n / ``accuracy`` of the target.
    """
    structs = []
    for m in measures:
        c = F.col(m).cast("double")
        one_size = approx and accuracy <= MOST_SKETCH_ACCURACY
        q = _sketch_quartiles(c, accuracy) if one_size else _quartiles(c, approx, accuracy)
        structs.append(F.struct(
            F.lit(m).alias("measure"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("stddev"),
            F.min(c).alias("min"),
            q.getItem(0).cast("double").alias("q25"),
            q.getItem(1).cast("double").alias("q50"),
            q.getItem(2).cast("double").alias("q75"),
            F.max(c).alias("max"),
        ))
    return df.agg(F.array(*structs).alias("_s")).select(F.inline("_s"))


def materialize(df: DataFrame) -> DataFrame:
    """Writes an intermediate table once to the shared checkpoint folder and reads it back.

    Later passes (ranges, quartiles, joins) then read the small table instead
    of recomputing it, and a lost executor re-reads it rather than re-running
    the aggregation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_counts(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """(keys..., value, cnt) for the non-NULL values of ``measure``."""
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy(*keys, F.col(measure).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def box_stats(df: DataFrame, key: str, measure: str, approx: bool = False,
              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Box-plot numbers per key: flights, q25, median, q75, whiskers and outlier count.

    Whiskers are the furthest values within 1.5 IQR of the quartiles; outliers
    are the values beyond them.  The exact path reduces the data to value
    counts in one pass and derives everything from that small table.  The
    approximate path keeps a quantile sketch per key, then makes one more pass
    over the rows against the broadcast quartiles.
    """
    if approx:
        base = df.where(F.col(measure).isNotNull()).select(
            F.col(key), F.col(measure).cast("double").alias("value"), F.lit(1).cast("long").alias("cnt"))
        quart = base.groupBy(key).agg(
            F.count(F.lit(1)).alias("flights"), _quartiles(F.col("value"), True, accuracy).alias("_q"))
        detail = base
    else:
        detail = materialize(value_counts(df, [key], measure))
        quart = detail.groupBy(key).agg(
            F.sum("cnt").alias("flights"),
            _quartiles(F.col("value"), False, frequency=F.col("cnt")).alias("_q"))
    quart = quart.select(
        key, F.col("flights").cast("long").alias("flights"),
        F.col("_q").getItem(0).cast("double").alias("q25"),
        F.col("_q").getItem(1).cast("double").alias("median"),
        F.col("_q").getItem(2).cast("double").alias("q75"),
    ).withColumns({
        "_lo": F.col("q25") - 1.5 * (F.col("q75") - F.col("q25")),
        "_hi": F.col("q75") + 1.5 * (F.col("q75") - F.col("q25")),
    })
    joined = detail.join(bounded_broadcast(quart), key)
    v = F.col("value")
    return joined.groupBy(key).agg(
        F.first("flights").alias("flights"),
        F.first("q25").alias("q25"),
        F.first("median").alias("median"),
        F.first("q75").alias("q75"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("cnt")).otherwise(0))
        .cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, measure: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from min to max with exactly ``bins`` rows.

    Bin b covers [lo + (b-1) w, lo + b w); the maximum falls in the last bin,
    and when min = max every value does.  The range is a one-row aggregate read
    back as two numbers; counting is a second pass with a 50-row result.
    """
    spark = df.sparkSession
    vc = materialize(value_counts(df, [], measure))
    lo, hi = vc.agg(F.min("value"), F.max("value")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_start"),
                           F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("long").alias("flights"))
    width = (hi - lo) / bins
    x = F.col("value")
    b = F.lit(bins) if hi == lo else F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1, F.lit(bins))
    counts = vc.groupBy(b.cast("int").alias("bin")).agg(F.sum("cnt").alias("flights"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_end"),
            F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"),
        )
    )


def gaussian_density(df: DataFrame, measure: str, points: int = 200, hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced grid points from min to max.

    Bandwidth h = s * n^(-1/5) (Scott's rule for one dimension).  Each distinct
    value contributes to every grid point, so work is distinct values x points
    and is spread by Spark; expected_flights rescales the density to counts per
    histogram bin.  The density is NULL when h is 0 or undefined.
    """
    spark = df.sparkSession
    vc = materialize(value_counts(df, [], measure))
    n, total, lo, hi = vc.agg(F.sum("cnt"), F.sum(F.col("value") * F.col("cnt")),
                              F.min("value"), F.max("value")).first()
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    if not n:
        return grid.select("point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"),
                           F.lit(None).cast("double").alias("expected_flights"))
    mean = total / n
    ss = vc.agg(F.sum(F.col("cnt") * (F.col("value") - F.lit(mean)) ** 2)).first()[0]
    sd = math.sqrt(ss / (n - 1)) if n > 1 else None
    h = sd * n ** (-0.2) if sd else None
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    gx = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    if h:
        contrib = (
            vc.select("value", "cnt", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
            .groupBy("point")
            .agg(F.sum(F.col("cnt") * F.exp(-0.5 * ((gx - F.col("value")) / F.lit(h)) ** 2)).alias("_k"))
        )
        dens = F.col("_k") / F.lit(n * h * math.sqrt(2 * math.pi))
        out = grid.join(F.broadcast(contrib), "point", "left")
    else:
        dens = F.lit(None).cast("double")
        out = grid
    return out.select(
        "point", gx.cast("double").alias("x"), dens.cast("double").alias("density"),
        (dens * F.lit(n * (hi - lo) / hist_bins)).cast("double").alias("expected_flights"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are non-NULL.

    Each row is expanded into its unordered variable pairs and co-moments are
    aggregated per pair: four aggregate functions that stay within code
    generation, with map-side partial aggregation leaving one row per pair
    and task for the exchange.  Both orders are emitted from each pair.  The
    result is NULL when a variable is constant over those rows or there are
    fewer than two pairs (Spark's ``corr`` would raise under ANSI mode).
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(cols[i]).cast("double").alias("x"), F.col(cols[j]).cast("double").alias("y"))
        for i, j in pairs])))
    moments = long.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    both = moments.select(F.col("i").alias("a"), F.col("j").alias("b"), "n", "sxx", "syy", "sxy").unionByName(
        moments.where(F.col("i") != F.col("j")).select(
            F.col("j").alias("a"), F.col("i").alias("b"), "n",
            F.col("syy").alias("sxx"), F.col("sxx").alias("syy"), "sxy"))
    names = F.array(*[F.lit(c) for c in cols])
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
    return both.select(
        F.element_at(names, F.col("a") + 1).alias("row_var"), F.element_at(names, F.col("b") + 1).alias("col_var"),
        n.cast("long").alias("pairs"), corr.cast("double").alias("correlation"))


def crosstab(df: DataFrame, row_key: str, col_key: str, col_values: Sequence[str],
             col_order_name: str = "band_order", count_name: str = "flights") -> DataFrame:
    """Zero-filled contingency table in long form: one row per (row key, column value).

    A pivot with the column values given up front is a single aggregation.
    """
    piv = df.groupBy(row_key).pivot(col_key, list(col_values)).agg(F.count(F.lit(1)))
    cells = [
        F.struct(F.lit(i).cast("int").alias(col_order_name), F.lit(v).alias(col_key),
                 F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(count_name))
        for i, v in enumerate(col_values, start=1)
    ]
    return piv.select(row_key, F.inline(F.array(*cells)))


def chi2_upper_tail_value(x: float | None, k: int | None) -> float | None:
    """P(X >= x) for a chi-square variable with integer ``k`` degrees of freedom."""
    if x is None or k is None or (isinstance(x, float) and math.isnan(x)) or k <= 0:
        return None
    if x <= 0:
        return 1.0
    m = x / 2.0
    if k % 2 == 0:
        terms = (math.exp(i * math.log(m) - m - math.lgamma(i + 1)) for i in range(k // 2))
        return min(1.0, sum(terms))
    terms = (math.exp((i - 0.5) * math.log(m) - m - math.lgamma(i + 0.5)) for i in range(1, (k - 1) // 2 + 1))
    return min(1.0, math.erfc(math.sqrt(m)) + sum(terms))


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised upper tail of the chi-square distribution."""
    return pd.Series(
        [chi2_upper_tail_value(None if pd.isna(s) else float(s), None if pd.isna(k) else int(k))
         for s, k in zip(stat, dof)],
        dtype="float64",
    )


def chi_square_test(cells: DataFrame, row_key: str, col_key: str, count_name: str = "flights",
                    alpha: float = 0.05, driver_p_value: bool = True) -> DataFrame:
    """Pearson chi-square test of independence over long-form cells, empty cells included.

    Expected = row total * column total / grand total; with one degree of
    freedom Yates' continuity correction applies (|o - e| reduced by up to 0.5).
    Row totals join back on the row key; column totals are bounded by the
    number of columns and broadcast.  The p-value is the closed-form upper
    tail; it is computed from the one-row statistic (two numbers) on the
    driver, or, with ``driver_p_value=False``, by a vectorised UDF.
    """
    cells = materialize(cells)  # a row per cell, read four times
    o = F.col(count_name).cast("double")
    row_tot = cells.groupBy(row_key).agg(F.sum(count_name).cast("double").alias("_row"))
    col_tot = cells.groupBy(col_key).agg(F.sum(count_name).cast("double").alias("_col"))
    col_tot = bounded_broadcast(col_tot, 10_000)
    grand = F.sum("_col").over(Window.partitionBy())  # over the few column totals only
    col_tot = col_tot.withColumn("_grand", grand)
    j = cells.join(row_tot, row_key).join(F.broadcast(col_tot), col_key)
    e = F.col("_row") * F.col("_col") / F.col("_grand")
    d = F.abs(o - e)
    plain = F.when(e > 0, (o - e) * (o - e) / e).otherwise(F.lit(0.0))
    yates = F.when(e > 0, (d - F.least(d, F.lit(0.5))) ** 2 / e).otherwise(F.lit(0.0))
    agg = j.agg(
        F.sum(plain).alias("_plain"), F.sum(yates).alias("_yates"),
        F.countDistinct(row_key).alias("_r"), F.countDistinct(col_key).alias("_c"),
    )
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    stat = F.when(dof == 1, F.col("_yates")).otherwise(F.col("_plain"))
    res = agg.select(stat.alias("statistic"), dof.alias("dof"))
    if not driver_p_value:
        res = res.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("dof")))
        return res.withColumn("significant", F.col("p_value") < alpha)
    row = res.first()  # the one-row statistic, computed once
    p = chi2_upper_tail_value(row["statistic"], row["dof"])
    return res.sparkSession.createDataFrame(
        [(row["statistic"], row["dof"], p, None if p is None else p < alpha)],
        "statistic double, dof int, p_value double, significant boolean")
