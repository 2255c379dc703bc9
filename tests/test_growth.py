"""The growing warehouse and its dashboard.  Delivered lines and carriers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.plans import deliveries, growth, warehouse
from aerolap.sources.tables import airline_codes, flight_records

MAY, JUNE, LATER = dt.datetime(2016, 5, 3, 10), dt.datetime(2016, 6, 3, 10), dt.datetime(2016, 9, 1, 8)


def line(day=5, carrier="AA", origin="10100", arr_delay="12.00"):
    return ",".join(["2016", "4", str(day), "2", carrier, origin, "30100", "ATL", '"Oakstead, MI"', "MI", "Michigan",
                     "10200", "30200", "DFW", '"Dallas, TX"', "TX", "Texas", "1615.00", "1652.00", "37.00", "1900.00",
                     "1929.00", arr_delay, "0.00", "", "0.00", "", "", "", "", ""])


def deliver(spark, folder, name, at, texts):
    rows = [(name, at, i, text) for i, text in enumerate([schemas.CSV_HEADER, *texts], start=1)]
    spark.createDataFrame(rows, schemas.FLIGHT_LINES_SCHEMA).write.mode("append").parquet(f"{folder}/flight_lines.parquet")


def lookup(spark, folder, rows):
    spark.createDataFrame(rows, "Code string, Description string").write.mode("append").parquet(f"{folder}/airline_codes.parquet")


def files(folder):
    return {os.path.join(where, f) for where, _, names in os.walk(folder) for f in names}


def test_each_file_replaces_its_own_facts(spark, scratch_dir):
    src, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    lookup(spark, src, [(" AA\t", "Made-up Air"), ("NA", "Made-up North")])
    deliver(spark, src, "a.csv", MAY, [line(), line(), line(day=6, arr_delay="5.00"), "broken"])
    deliver(spark, src, "b.csv", JUNE, [line(day=7, carrier="ZQ")])
    first = growth.append_deliveries_to_fact(spark, src, out)
    assert sorted(r.retraso_llegada for r in first.collect()) == [5, 12, 12, 12]
    assert first.where("airline_id = 0").count() == 1  # carrier ZQ has no lookup entry
    root = warehouse.warehouse_for(spark, src, out)
    members = {name: growth.Warehouse(spark, root).table(name).collect() for name in growth.DIMENSIONS}

    before = files(root)
    assert growth.append_deliveries_to_fact(spark, src, out).count() == 4
    assert files(root) == before  # nothing new was delivered, so nothing is written

    lookup(spark, src, [("AB", "Made-up Between"), ("NA", "Made-up Corrected")])
    deliver(spark, src, "a.csv", LATER, [line(arr_delay="99.00"), line(day=9, carrier="AB", origin="10050")])
    second = growth.append_deliveries_to_fact(spark, src, out)
    assert sorted(r.retraso_llegada for r in second.collect()) == [12, 12, 99]
    assert second.select("flight_id").distinct().count() == 3
    grown = growth.Warehouse(spark, root)
    for name, (key, id_column) in growth.DIMENSIONS.items():
        ids = {r[key]: r[id_column] for r in grown.table(name).collect()}
        assert all(ids[r[key]] == r[id_column] for r in members[name]) and len(set(ids.values())) == len(ids)
        assert sorted(set(ids.values()) - {r[id_column] for r in members[name]}) == [len(members[name]) + 1]
    assert {r.code: r.description for r in grown.table("dim_airline").collect()} == {
        "AA": "Made-up Air", "NA": "Made-up Corrected", "AB": "Made-up Between"}
    assert growth.missing_members(grown.facts(), {n: grown.table(n) for n in growth.DIMENSIONS}).isEmpty()
    store = deliveries.store_for(spark, src, out)
    assert [r.line for r in deliveries.current_quarantine(spark, store).collect()] == []
    assert spark.read.parquet(f"{store}/quarantine").count() == 1


def figures_of(facts: pd.DataFrame, period: list[str]) -> dict:
    out = {}
    for airline in (["airline_id"], []):
        groups = facts.groupby([*period, *airline]) if period or airline else [((), facts)]
        for key, own in groups:
            key = dict(zip([*period, *airline], key if isinstance(key, tuple) else (key,)))
            flown = own[~own.cancelled]
            out[tuple(key.get(c) for c in ("year", "quarter", "month", "airline_id"))] = (
                len(own), own.cancelled.sum(), own.diverted.sum(), own.holiday.sum(),
                pytest.approx(flown.total.mean()) if len(flown) else None, pytest.approx((flown.total > 180).mean()) if len(flown) else None)
    return out


def test_dashboard_equals_plain_totals(spark, sf0001, scratch_dir):
    got = growth.warehouse_dashboard(spark, sf0001, scratch_dir).collect()
    delivered = deliveries.ingest_flight_files(spark, sf0001, scratch_dir)
    columns = ["YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED"]
    both = flight_records(spark, sf0001).select(*columns).union(delivered.select(*columns)).toPandas()
    ids = {r.code: r.airline_id for r in warehouse.dim_airline(airline_codes(spark, sf0001)).collect()}
    holidays = {(1, 1), (5, 1), (6, 30), (9, 15), (10, 20), (11, 1), (12, 24), (12, 25), (12, 31)}
    facts = pd.DataFrame({
        "year": both.YEAR, "quarter": (both.MONTH + 2) // 3, "month": both.MONTH, "airline_id": both.OP_UNIQUE_CARRIER.map(ids).fillna(0).astype(int),
        "total": both.DEP_DELAY.fillna(0) + both.ARR_DELAY.fillna(0), "cancelled": both.CANCELLED == 1, "diverted": both.DIVERTED == 1,
        "holiday": [d in holidays for d in zip(both.MONTH, both.DAY_OF_MONTH)]})
    want = {}
    for period in ([], ["year"], ["year", "quarter"], ["year", "quarter", "month"]):
        want |= figures_of(facts, period)
    assert {tuple(r)[:4]: tuple(r)[5:] for r in got} == want and len(got) == len(want)
    members = {r.airline_id: r.description for r in warehouse.dim_airline(airline_codes(spark, sf0001)).collect()}
    assert all(r.airline_name == members.get(r.airline_id) for r in got)


def test_orphans_are_refused_before_anything_is_written(spark, sf0001, scratch_dir):
    with pytest.raises(warehouse.OrphanKeysError):
        warehouse.load_warehouse(spark, sf0001, scratch_dir, allow_orphans=False)
    assert files(scratch_dir) == set()


def test_facts_hold_the_measures_and_what_derives_from_them(spark):
    """One row with every measure, one with none, one cancelled: all made up."""
    schema = schemas.TYPED_FLIGHT_SCHEMA
    base = dict.fromkeys(schema.names) | {"YEAR": 2016, "DAY_OF_WEEK": 2, "ORIGIN_AIRPORT_ID": 7, "DEST_AIRPORT_ID": 3,
                                          "ORIGIN_CITY_NAME": "A, B", "DEST_CITY_NAME": "C", "OP_UNIQUE_CARRIER": "AA"}
    flights = spark.createDataFrame([
        base | {"MONTH": 12, "DAY_OF_MONTH": 25, "DEP_DELAY": 100, "ARR_DELAY": 90, "CARRIER_DELAY": 1, "WEATHER_DELAY": 2,
                "NAS_DELAY": 3, "SECURITY_DELAY": 4, "LATE_AIRCRAFT_DELAY": 5, "DIVERTED": 1, "CANCELLED": 0},
        base | {"MONTH": 1, "DAY_OF_MONTH": 2, "OP_UNIQUE_CARRIER": "XX"},
        base | {"MONTH": 1, "DAY_OF_MONTH": 3, "DEP_DELAY": -4, "CANCELLED": 1}], schema)
    codes = spark.createDataFrame([("AA", "Made-up Air")], "Code string, Description string")
    dates = warehouse.dim_date(flights)
    facts = warehouse.fact_flights(flights, warehouse.dim_airline(codes), warehouse.dim_airport(flights), dates)
    got = {r.fecha_id: tuple(r)[1:] for r in facts.collect()}
    assert got == {3: (1, 2, 1, 3, 100, 90, False, True, 1, 2, 3, 4, 5), 1: (0, 2, 1, 1, 0, 0, False, False, 0, 0, 0, 0, 0),
                   2: (1, 2, 1, 2, -4, 0, True, False, 0, 0, 0, 0, 0)}
    derived = {r.fecha_id: tuple(r)[2:] for r in warehouse.enriched_fact(facts, dates).collect()}
    assert derived == {3: (dt.date(2016, 12, 25), 190, "Crítico", 53, 4, 8), 1: (dt.date(2016, 1, 2), 0, "A tiempo", 1, 1, None),
                       2: (dt.date(2016, 1, 3), -4, "A tiempo", 2, 1, None)}
