"""Physical plans: joins broadcast, filters and projections reach the scan, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolap.plans import flights, reports, statistics, studies, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_resolves_keys_with_broadcast_joins(spark, sf0001):
    p = plan_of(warehouse.build_fact_flights(spark, sf0001))
    assert p.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p


def test_report_scan_is_filtered_and_pruned(spark, sf0001):
    df = reports.carrier_mean_delay(spark, sf0001)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(CANCELLED,0.0)" in p and "GreaterThanOrEqual(YEAR,2011)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "CARRIER_DELAY" not in scan and "ORIGIN_CITY_NAME" not in scan


def test_aggregations_are_partial_before_exchange(spark, sf0001):
    exec_plan = plan_of(reports.route_delay_summary(spark, sf0001))
    assert "partial_count" in exec_plan or "partial_avg" in exec_plan


@pytest.mark.parametrize("job", [
    reports.carrier_mean_delay, reports.month_mean_delay, reports.airline_punctuality_report,
    reports.seasonal_traffic_report, statistics.describe_delays, statistics.carrier_box_stats,
    statistics.correlation_matrix, statistics.carrier_band_crosstab, flights.flight_utc_times,
    flights.flight_features, warehouse.check_constraints,
])
def test_no_python_in_plan(spark, sf0001, job):
    p = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p, node


def test_utc_conversion_stays_in_generated_code(spark, sf0001):
    df = flights.flight_utc_times(spark, sf0001)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]  # final once this frame has run
    conversion = [line for line in final.splitlines() if "convert_timezone" in line]
    assert conversion and all(line.lstrip(" :+-").startswith("*(") for line in conversion)


def test_block_times_need_no_conversion_per_flight(spark, sf0001):
    p = plan_of(reports.route_block_times(spark, sf0001))
    assert "elapsed_minutes" in p and "convert_timezone" not in p


def test_study_reports_take_calendar_items_from_dates(spark):
    days = [dt.date(2015, 7, 4), dt.date(2015, 7, 4), dt.date(2016, 2, 29), None]
    prepared = spark.createDataFrame(
        [("AA", "JFK", d, delay) for d, delay in zip(days, (10.0, 30.0, -5.0, 0.0))],
        "OP_UNIQUE_CARRIER string, ORIGIN string, fecha date, total_delay double")
    out = studies.study_reports(prepared)
    got = {(r.report, r.item): (r.flights, r.mean_total_delay) for r in out.collect()}
    assert got["airline", "AA"] == got["origin", "JFK"] == (4, 8.75)
    assert got["year", "2015"] == got["iso_week", "27"] == got["weekday", "6"] == (2, 20.0)
    assert got["year", "2016"] == got["quarter", "1"] == (1, -5.0) and got["year", None] == (1, 0.0)
    reports = {report for report, _ in got}
    assert len(reports) == 9 and all(sum(n for (r, _), (n, _) in got.items() if r == report) == 4 for report in reports)
    plan = plan_of(out)
    assert "quarter(" in plan and "quarter(" not in plan.rpartition("HashAggregate")[2]  # not worked out for every flight
