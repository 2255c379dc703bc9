"""Column functions against plain-Python references over many generated values."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aerolap.functions import (
    band_order, calendar_columns, clock_minute, delay_band, total_delay_int, valid_clock,
)


def ref_clock_minute(x):
    if x is None or math.isnan(x):
        return None
    v = int(x)  # truncation toward zero
    if v < 0:
        return None
    hh, mm = v // 100, v % 100
    return (hh % 24) * 60 + mm if hh <= 24 and mm <= 59 else None


def ref_band(m):
    if m is None:
        return None
    for i, bound in enumerate((0, 15, 60, 180), start=1):
        if m <= bound:
            return i
    return 5


def test_clock_minute_matches_reference(spark):
    rng = random.Random(11)
    values = [rng.choice([rng.uniform(-100, 10000), float(rng.randint(0, 2500)), None]) for _ in range(3000)]
    values += [0.0, 2400.0, 2359.0, 2360.0, 2459.0, 2500.0, -0.5, 99.99, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(clock_minute(F.col("x"))).collect()]
    assert got == [ref_clock_minute(v) for v in values]
    valid = [r[0] for r in df.select(valid_clock(F.col("x"))).collect()]
    assert valid == [None if v is None or math.isnan(v) else 1 <= v <= 2400 for v in values]


def test_bands_and_totals_match_reference(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, rng.uniform(-60, 400)]), rng.choice([None, rng.uniform(-60, 400)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(total_delay_int(F.col("a"), F.col("b")).alias("t")).select(
        "t", band_order(F.col("t")), delay_band(F.col("t"))).collect()
    for (a, b), (t, order, name) in zip(rows, got):
        want = (int(a) if a is not None else 0) + (int(b) if b is not None else 0)
        assert t == want and order == ref_band(want)
        assert name == ["A tiempo", "Leve", "Moderado", "Fuerte", "Crítico"][order - 1]


def test_calendar_matches_reference_over_three_decades(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 366 * 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = calendar_columns(F.col("d"))
    got = df.select("d", cols["iso_week"], cols["sunday_week"], cols["quarter"], cols["day_of_year"],
                    cols["weekday"]).collect()
    for r in got:
        d = r[0]
        jan1 = dt.date(d.year, 1, 1)
        sunday_based = ((d - jan1).days + (jan1.isoweekday() % 7)) // 7 + 1
        assert r[1] == d.isocalendar()[1]
        assert r[2] == sunday_based, d
        assert r[3] == (d.month - 1) // 3 + 1
        assert r[4] == d.timetuple().tm_yday
        assert r[5] == d.isoweekday()
