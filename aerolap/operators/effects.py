"""What each of several factors adds to a measure when the others are held equal.

An estimate is a base plus one effect per factor, fitted by least squares.  All that
the fit needs of the rows is how often two values occur together and the measure's
sum per value.  Every task adds up these moments for its own rows, whatever their
number, and the sums of all tasks give the exact solution in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE, MEASURE = 0, -1  # places beside those of the factors' values, which count from 1


@dataclass
class Moments:
    """Moments of some rows: ``together`` counts rows by two values, ``sums`` the measure, ``squares`` its squares."""

    values: list[tuple[str, str]]
    together: np.ndarray
    sums: np.ndarray
    squares: float

    @property
    def rows(self) -> int:
        return int(self.together[BASE, BASE])

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.values, self.together + other.together, self.sums + other.sums, self.squares + other.squares)

    def solve(self, penalty: float) -> np.ndarray:
        """Base and effects with the least squared error plus ``penalty`` times the squared effects."""
        ridge = np.full(len(self.sums), float(penalty))
        ridge[BASE] = 0 if self.rows else 1
        return np.linalg.solve(self.together + np.diag(ridge), self.sums)

    def error(self, effects: np.ndarray) -> float:
        """Mean squared difference between the measure and the estimates from ``effects``."""
        return (self.squares - 2 * effects @ self.sums + effects @ self.together @ effects) / max(self.rows, 1)


def moments(rows: DataFrame, factors: Sequence[str], measure: str, part: Column | None = None,
            listing: DataFrame | None = None) -> dict[int, Moments]:
    """Moments of ``measure`` over ``rows``, by the number ``part`` of each row (0 without it).

    ``factors`` are columns of text without NULL.  Their distinct values, and the
    pairs that occur together, fit on the driver: some thousand values at most.
    ``listing`` has the same values as ``rows``; where rows are costly to compute, it
    spares computing them a second time.
    """
    listed = (rows if listing is None else listing).select(F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])))
    values = [tuple(r) for r in listed.distinct().orderBy("factor", "value").collect()]
    places = {f: [i for i, (factor, _) in enumerate(values, start=1) if factor == f] for f in factors}
    known = {f: pa.array([values[i - 1][1] for i in own], pa.string()) for f, own in places.items()}
    first = {f: own[0] if own else 0 for f, own in places.items()}
    size = len(values) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            codes = [np.zeros(batch.num_rows, np.int64)]
            codes += [pc.index_in(batch.column(f), known[f]).to_numpy() + np.int64(first[f]) for f in factors]
            y, parts = batch.column("_measure").to_numpy(), batch.column("_part").to_numpy()
            for number in np.unique(parts).tolist():
                together, sums, squares = found.setdefault(number, (np.zeros((size, size), np.int64), np.zeros(size), np.zeros(1)))
                own = parts == number
                for k, a in enumerate(codes):
                    sums += np.bincount(a[own], y[own], size)
                    for b in codes[k:]:
                        low, high = int(a.min()), int(b.min())
                        width = int(b.max()) - high + 1
                        block = np.bincount((a[own] - low) * width + b[own] - high, minlength=(int(a.max()) - low + 1) * width)
                        together[low:int(a.max()) + 1, high:high + width] += block.reshape(-1, width)
                squares += y[own] @ y[own]
        for number, (together, sums, squares) in found.items():
            a, b = np.nonzero(together)
            one = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "part": number, "a": np.concatenate([a, one, [MEASURE]]),
                "b": np.concatenate([b, np.full(len(one) + 1, MEASURE)]),
                "sum": np.concatenate([together[a, b], sums[one], squares]).astype(float)}), preserve_index=False)

    given = rows.select(*factors, F.col(measure).cast("double").alias("_measure"),
                        (F.lit(0) if part is None else part).cast("int").alias("_part"))
    total = given.mapInArrow(add, "part bigint, a bigint, b bigint, sum double").groupBy("part", "a", "b").agg(
        F.sum("sum").alias("sum")).toPandas()
    out = {}
    for number, own in total.groupby("part"):
        together, sums = np.zeros((size, size)), np.zeros(size)
        pairs, ones = own[own.b != MEASURE], own[(own.b == MEASURE) & (own.a != MEASURE)]
        together[pairs.a, pairs.b] = pairs["sum"]
        together[pairs.b, pairs.a] = pairs["sum"]
        sums[ones.a] = ones["sum"]
        out[int(number)] = Moments(values, together, sums, float(own.loc[own.a == MEASURE, "sum"].sum()))
    return out


def estimate(rows: DataFrame, values: Sequence[tuple[str, str]], effects: np.ndarray) -> DataFrame:
    """Adds ``estimate`` to rows that have the factors as columns; a value that the fit never met adds nothing."""
    spark, total = rows.sparkSession, F.lit(float(effects[BASE]))
    out = rows
    for factor in dict.fromkeys(f for f, _ in values):
        own = [(value, float(e)) for (f, value), e in zip(values, effects[1:]) if f == factor]
        # As small as the list on the driver that it comes from.
        table = F.broadcast(spark.createDataFrame(own, f"`{factor}` string, `_{factor}` double"))
        out = out.join(table, factor, "left")
        total = total + F.coalesce(f"_{factor}", F.lit(0.0))
    return out.withColumn("estimate", total).select(*rows.columns, "estimate")
