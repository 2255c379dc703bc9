"""Seasons, forecasts and connections.  The flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aerolap.plans import connections, traffic

SERIES = "ORIGIN string, full_date date, flights bigint"


def days(first: str, n: int) -> list[dt.date]:
    return [dt.date.fromisoformat(first) + dt.timedelta(i) for i in range(n)]


def test_parts_sum_to_the_series_and_show_a_planted_week(spark):
    weekly = [("P", d, 20 if d.isoweekday() == 5 else 10) for d in days("2012-01-01", 1400)]
    gaps = [("Q", d, 3) for d in days("2015-03-01", 9)[::4]]
    rows = traffic.traffic_seasons(spark.createDataFrame(weekly + gaps, SERIES)).collect()
    parts = ("trend", "month_effect", "weekday_effect", "holiday_effect", "remainder")
    assert all(r.flights == pytest.approx(sum(r[p] for p in parts)) for r in rows)
    q = {r.full_date.day: r.flights for r in rows if r.ORIGIN == "Q"}
    assert q == {d: 3 if d in (1, 5, 9) else 0 for d in range(1, 10)}
    effect = {r.full_date.isoweekday(): r.weekday_effect for r in rows if r.ORIGIN == "P"}
    assert effect[5] == pytest.approx(60 / 7, abs=0.1) and effect[1] == pytest.approx(-10 / 7, abs=0.1)


def test_forecast_follows_season_and_latest_level(spark):
    def flights(d: dt.date) -> int:
        return (40 if d.month == 7 else 20) * (2 if d.year == 2021 else 1)

    past = [("P", d, flights(d)) for d in days("2018-01-01", 1461)] + [("Q", dt.date(2018, 5, 5), 1)]
    rows = traffic.expected_traffic(spark.createDataFrame(past, SERIES), 2018, 2022).collect()
    assert len(rows) == len({(r.ORIGIN, r.full_date) for r in rows}) == 730 and all(r.expected_flights >= 0 for r in rows)
    p = {r.full_date: r.expected_flights for r in rows if r.ORIGIN == "P"}
    assert p[dt.date(2022, 7, 13)] == pytest.approx(80, rel=0.15) and p[dt.date(2022, 3, 9)] == pytest.approx(40, rel=0.1)
    assert sum(r.expected_flights for r in rows if r.ORIGIN == "Q") < 2
    assert traffic.expected_traffic(spark.createDataFrame([], SERIES), 2018, 2022).count() == 0


def test_forecast_beats_the_mean_of_the_last_year(spark, data_root):
    folder = f"{data_root}/sf0.01"
    spark.read.parquet(f"{folder}/flight_records.parquet").distinct().selectExpr(
        "ORIGIN", "make_date(YEAR, MONTH, DAY_OF_MONTH) AS full_date", "YEAR").createOrReplaceTempView("planned")
    traffic.airport_traffic_forecast(spark, folder).createOrReplaceTempView("forecast")
    error, constant = spark.sql("""
        WITH actual AS (SELECT ORIGIN, full_date, count(*) AS n FROM planned WHERE YEAR = 2022 GROUP BY ALL),
             level AS (SELECT ORIGIN, count(*) / 365 AS mean FROM planned WHERE YEAR = 2021 GROUP BY ALL)
        SELECT avg(pow(expected_flights - coalesce(n, 0), 2)), avg(pow(coalesce(mean, 0) - coalesce(n, 0), 2))
        FROM forecast LEFT JOIN actual USING (ORIGIN, full_date) LEFT JOIN level USING (ORIGIN)""").first()
    assert error < constant


def test_connections_equal_a_comparison_of_all_pairs(spark):
    rng, start = random.Random(7), dt.datetime(2019, 3, 9, 12)
    rows = []
    for _ in range(400):
        dep = start + dt.timedelta(minutes=rng.randrange(2000))
        origin, dest = rng.sample("HHHPQR", 2)
        rows.append((rng.choice("XXY"), origin, dest, dep, dep + dt.timedelta(minutes=rng.randrange(40, 200)),
                     rng.choice([None, 0.0, 45.0]), rng.choice([None, -5.0, 90.0]), float(rng.random() < 0.1), float(rng.random() < 0.1)))
    rows += rows[:20] + [("X", "P", "H", None, None, None, None, 0.0, 0.0)]
    want: dict[tuple, list[int]] = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[2] == b[1] and a[1] != b[2] and a[4] and b[3]:
                minutes = int((b[3] - a[4]).total_seconds()) // 60
                if 30 <= minutes < 240:
                    count = want.setdefault((a[0], a[2], minutes // 30 * 30), [0, 0])
                    count[0] += 1
                    count[1] += bool(a[7] or a[8] or b[7] or minutes + (b[5] or 0) - (a[6] or 0) < 30)
    flights = spark.createDataFrame(rows, "OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, dep_utc timestamp_ntz, "
                                          "arr_utc timestamp_ntz, DEP_DELAY double, ARR_DELAY double, CANCELLED double, DIVERTED double")
    got = connections.broken_connections(flights).collect()
    assert {tuple(r)[:3]: [r.connections, r.missed] for r in got} == want
    assert all(r.missed_share == r.missed / r.connections for r in got)
    assert connections.broken_connections(flights.limit(0)).count() == 0
