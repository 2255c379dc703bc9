"""Factor effects and delay risk against plain least squares.  The flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from aerolap.operators.effects import BASE, estimate, moments
from aerolap.plans import factors


def plans(rng, year, n, late_at=("17",)):
    rows = []
    for _ in range(n):
        hour, carrier = rng.choice(["06", "12", "17"]), rng.choice(["AA", "NA"])
        risk = 0.7 if hour in late_at else 0.1
        day = dt.date(year, rng.randint(1, 12), rng.randint(1, 28))
        rows.append((day, carrier, rng.choice("PQR"), rng.choice("PQR"), float(f"{hour}15"), 1930.0, int(rng.random() < risk)))
    return rows


PLAN = "full_date date, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, CRS_DEP_TIME double, CRS_ARR_TIME double"


def test_effects_equal_penalised_least_squares(spark):
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"a": rng.choice(list("xyz"), 200), "b": rng.choice(list("pq"), 200), "part": rng.integers(0, 2, 200)})
    df["m"] = df.a.map({"x": 1, "y": 5, "z": -3}) + df.b.map({"p": 0, "q": 10}) + rng.normal(size=200)
    got = moments(spark.createDataFrame(df).repartition(5), ["a", "b"], "m", factors.F.col("part"))
    whole = got[0] + got[1]
    columns = [np.ones(200)] + [(df[f] == v).to_numpy(float) for f, v in whole.values]
    x = np.stack(columns, 1)
    ridge = np.diag([0.0] + [2.0] * (x.shape[1] - 1))
    want = np.linalg.solve(x.T @ x + ridge, x.T @ df.m)
    assert np.allclose(whole.solve(2.0), want) and whole.rows == 200
    assert whole.error(want) == pytest.approx(((df.m - x @ want) ** 2).mean())
    rows = estimate(spark.createDataFrame([("x", "q"), ("new", "p")], "a string, b string"), whole.values, want).collect()
    effect = dict(zip(whole.values, want[1:]))
    assert {r.a: pytest.approx(r.estimate) for r in rows} == {
        "x": want[BASE] + effect["a", "x"] + effect["b", "q"], "new": want[BASE] + effect["b", "p"]}


def test_risk_follows_the_plan_and_handles_what_it_never_met(spark):
    rng = random.Random(4)
    past = spark.createDataFrame(plans(rng, 2019, 2000) + plans(rng, 2020, 2000), PLAN + ", late int")
    odd = [(dt.date(2022, 5, 5), "??", "new", "P", 9999.0, None, 0), (None, None, None, None, None, None, 0)]
    planned = spark.createDataFrame([r[:-1] for r in plans(rng, 2022, 500) + odd], PLAN)
    rows = factors.late_probability(past, planned).collect()
    assert len(rows) == 502 and all(0 <= r.late_probability <= 1 for r in rows)
    late = [r.late_probability for r in rows if r.CRS_DEP_TIME == 1715]
    other = [r.late_probability for r in rows if r.CRS_DEP_TIME == 615]
    assert 0.6 < np.mean(late) < 0.8 and np.mean(other) < 0.2
    assert len({r.late_probability for r in rows if r.full_date == rows[0].full_date and tuple(r)[:-1] == tuple(rows[0])[:-1]}) == 1
    assert factors.late_probability(past.limit(0), planned).count() == 502


def test_risk_beats_the_constant_guess_on_the_next_year(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flight_records.parquet").where("CANCELLED = 0 AND YEAR BETWEEN 2011 AND 2022")
    rows = flights.selectExpr("make_date(YEAR, MONTH, DAY_OF_MONTH) AS full_date", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME",
                              "CRS_ARR_TIME", "CAST(coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) > 15 AS INT) AS late", "YEAR")
    past, planned = rows.where("YEAR < 2022").drop("YEAR"), rows.where("YEAR = 2022").drop("YEAR")
    guess = past.selectExpr("avg(late)").first()[0]
    error, constant = factors.late_probability(past, planned).selectExpr(
        "avg(pow(late - late_probability, 2))", f"avg(pow(late - {guess}, 2))").first()
    assert error < constant


def test_effects_of_no_flights(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    assert factors.factor_effects(flights.limit(0)).count() == 0


def test_effects_compute_the_flights_once_when_values_are_listed_elsewhere(spark):
    rows = [(2015, 3, day, "AA", "P", "Q", 615.0, 5.0, None) for day in (1, 2, 3)]
    flights = spark.createDataFrame(rows, "YEAR long, MONTH long, DAY_OF_MONTH long, OP_UNIQUE_CARRIER string, ORIGIN string, "
                                          "DEST string, CRS_DEP_TIME double, DEP_DELAY double, ARR_DELAY double")
    computed = spark.sparkContext.accumulator(0)

    @factors.F.udf("string")
    def counted(carrier):
        computed.add(1)
        return carrier

    found = factors.factor_effects(flights.withColumn("OP_UNIQUE_CARRIER", counted("OP_UNIQUE_CARRIER")), flights)
    assert {r.factor: r.flights for r in found.collect()}["airline"] == 3
    assert computed.value == 3
