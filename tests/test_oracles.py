"""Each job against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from aerolap.plans import connections, deliveries, flights, networks, reports, statistics, studies, tables, traffic, warehouse

CASES = {
    "operated_flights": (flights.operated_flights, flights.OPERATED_FLIGHTS_SQL),
    "parse_flight_clocks": (flights.parse_flight_clocks, flights.PARSE_FLIGHT_CLOCKS_SQL),
    "local_flight_times": (flights.local_flight_times, flights.LOCAL_FLIGHT_TIMES_SQL),
    "flight_utc_times": (flights.flight_utc_times, flights.FLIGHT_UTC_TIMES_SQL),
    "schedule_overrun": (flights.schedule_overrun, flights.SCHEDULE_OVERRUN_SQL),
    "delay_bands": (flights.delay_bands, flights.DELAY_BANDS_SQL),
    "calendar_attributes": (flights.calendar_attributes, flights.CALENDAR_ATTRIBUTES_SQL),
    "head_tail_flights": (flights.head_tail_flights, flights.HEAD_TAIL_FLIGHTS_SQL),
    "invalid_clock_rows": (flights.invalid_clock_rows, flights.INVALID_CLOCK_ROWS_SQL),
    "drop_invalid_clocks": (flights.drop_invalid_clocks, flights.DROP_INVALID_CLOCKS_SQL),
    "dedupe_flights": (flights.dedupe_flights, flights.DEDUPE_FLIGHTS_SQL),
    "zone_coverage_report": (flights.zone_coverage_report, flights.ZONE_COVERAGE_REPORT_SQL),
    "distinct_member_counts": (flights.distinct_member_counts, flights.DISTINCT_MEMBER_COUNTS_SQL),
    "airport_member_tuples": (flights.airport_member_tuples, flights.AIRPORT_MEMBER_TUPLES_SQL),
    "carrier_mean_delay": (reports.carrier_mean_delay, reports.CARRIER_MEAN_DELAY_SQL),
    "month_mean_delay": (reports.month_mean_delay, reports.MONTH_MEAN_DELAY_SQL),
    "weekday_mean_delay": (reports.weekday_mean_delay, reports.WEEKDAY_MEAN_DELAY_SQL),
    "year_mean_delay": (reports.year_mean_delay, reports.YEAR_MEAN_DELAY_SQL),
    "holiday_mean_delay": (reports.holiday_mean_delay, reports.HOLIDAY_MEAN_DELAY_SQL),
    "delay_band_counts": (reports.delay_band_counts, reports.DELAY_BAND_COUNTS_SQL),
    "elapsed_band_counts": (reports.elapsed_band_counts, reports.ELAPSED_BAND_COUNTS_SQL),
    "top_origins": (reports.top_origins, reports.TOP_ORIGINS_SQL),
    "flights_per_day": (reports.flights_per_day, reports.FLIGHTS_PER_DAY_SQL),
    "flights_per_month": (reports.flights_per_month, reports.FLIGHTS_PER_MONTH_SQL),
    "carrier_month_delay_matrix": (reports.carrier_month_delay_matrix, reports.CARRIER_MONTH_DELAY_MATRIX_SQL),
    "daily_carrier_punctuality": (reports.daily_carrier_punctuality, reports.DAILY_CARRIER_PUNCTUALITY_SQL),
    "recurring_holiday_traffic": (reports.recurring_holiday_traffic, reports.RECURRING_HOLIDAY_TRAFFIC_SQL),
    "route_delay_summary": (reports.route_delay_summary, reports.ROUTE_DELAY_SUMMARY_SQL),
    "airline_punctuality_report": (reports.airline_punctuality_report, reports.AIRLINE_PUNCTUALITY_REPORT_SQL),
    "airport_punctuality_report": (reports.airport_punctuality_report, reports.AIRPORT_PUNCTUALITY_REPORT_SQL),
    "seasonal_traffic_report": (reports.seasonal_traffic_report, reports.SEASONAL_TRAFFIC_REPORT_SQL),
    "delay_cause_breakdown": (reports.delay_cause_breakdown, reports.DELAY_CAUSE_BREAKDOWN_SQL),
    "cancellation_summary": (reports.cancellation_summary, reports.CANCELLATION_SUMMARY_SQL),
    "describe_delays": (statistics.describe_delays, statistics.DESCRIBE_DELAYS_SQL),
    "delay_histogram": (statistics.delay_histogram, statistics.DELAY_HISTOGRAM_SQL),
    "delay_density": (statistics.delay_density, statistics.DELAY_DENSITY_SQL),
    "carrier_box_stats": (statistics.carrier_box_stats, statistics.CARRIER_BOX_STATS_SQL),
    "top_origin_box_stats": (statistics.top_origin_box_stats, statistics.TOP_ORIGIN_BOX_STATS_SQL),
    "correlation_matrix": (statistics.correlation_matrix, statistics.CORRELATION_MATRIX_SQL),
    "carrier_band_crosstab": (statistics.carrier_band_crosstab, statistics.CARRIER_BAND_CROSSTAB_SQL),
    "table_profile": (statistics.table_profile, statistics.TABLE_PROFILE_SQL),
    "null_counts": (statistics.null_counts, statistics.NULL_COUNTS_SQL),
    "quality_report": (statistics.quality_report, statistics.QUALITY_REPORT_SQL),
    "route_network_changes": (networks.route_network_changes, networks.ROUTE_NETWORK_CHANGES_SQL),
    "build_dim_airline": (warehouse.build_dim_airline, warehouse.BUILD_DIM_AIRLINE_SQL),
    "build_dim_date": (warehouse.build_dim_date, warehouse.BUILD_DIM_DATE_SQL),
    "build_dim_airport": (warehouse.build_dim_airport, warehouse.BUILD_DIM_AIRPORT_SQL),
    "check_constraints": (warehouse.check_constraints, warehouse.CHECK_CONSTRAINTS_SQL),
    "delivery_lag_report": (deliveries.delivery_lag_report, deliveries.DELIVERY_LAG_REPORT_SQL),
    "departure_hour_delay": (reports.departure_hour_delay, reports.DEPARTURE_HOUR_DELAY_SQL),
    "carrier_year_delay_trend": (reports.carrier_year_delay_trend, reports.CARRIER_YEAR_DELAY_TREND_SQL),
    "analysis_table": (tables.analysis_table, tables.ANALYSIS_TABLE_SQL),
    "convert_flights_to_parquet": (tables.convert_flights_to_parquet, tables.CONVERT_FLIGHTS_TO_PARQUET_SQL),
    "load_warehouse": (warehouse.load_warehouse, warehouse.LOAD_WAREHOUSE_SQL),
    "route_block_times": (reports.route_block_times, reports.ROUTE_BLOCK_TIMES_SQL),
    "late_aircraft_share_by_hour": (reports.late_aircraft_share_by_hour, reports.LATE_AIRCRAFT_SHARE_BY_HOUR_SQL),
    "delay_study_reports": (studies.delay_study_reports, studies.DELAY_STUDY_REPORTS_SQL),
    "long_delay_patterns": (studies.long_delay_patterns, studies.LONG_DELAY_PATTERNS_SQL),
    "airport_congestion": (studies.airport_congestion, studies.AIRPORT_CONGESTION_SQL),
    "airport_traffic_seasons": (traffic.airport_traffic_seasons, traffic.AIRPORT_TRAFFIC_SEASONS_SQL),
    "missed_connections": (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    "disruption_days": (studies.disruption_days, studies.DISRUPTION_DAYS_SQL),
}

TABLES = ["flight_records", "flight_lines", "airline_codes", "airport_zones"]


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def _rows(df: pd.DataFrame) -> list:
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _folders(data_root: str) -> list[str]:
    out = [f"{data_root}/sf0.001"]
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, duck, name):
    job, sql = CASES[name]
    for folder, con in duck.items():
        got = job(spark, folder).toPandas()
        want = con.execute(sql).df()
        assert list(got.columns) == list(want.columns), name
        assert _rows(got) == _rows(want[list(got.columns)]), (name, folder)
