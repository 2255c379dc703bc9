"""A warehouse that grows with the delivered files, and the dashboard's figures from it.

Facts of delivered flights are stored part by part beside those of the first load,
each row with its file and that file's version.  A small ledger names the version
of each file that counts, so a re-delivered file replaces its own facts and no
others.  New dimension members get the next ids; existing ids never change.  The
new parts, dimensions and ledger become visible together, with the release that
names them (see ``warehouse.RELEASE``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions import recurring_holiday_id
from aerolap.operators.joins import bounded_broadcast, update_from
from aerolap.operators.stats import materialize
from aerolap.plans.deliveries import applied_versions, apply_deliveries, store_for, stored_flights
from aerolap.plans.warehouse import (RELEASE, dim_airline, dim_airport, dim_date, fact_flights, load_warehouse,
                                     warehouse_for)
from aerolap.sources.sinks import latest_snapshot_path, write_snapshot
from aerolap.sources.tables import airline_codes, flight_lines

VERSION = ["file_name", "delivered_at"]
CRITICAL_MINUTES = 180
DIMENSIONS = {
    "dim_airline": ("code", "airline_id"),
    "dim_airport": ("code", "airport_id"),
    "dim_date": ("full_date", "date_id"),
}


class MissingMemberError(RuntimeError):
    """Raised when facts reference ids that no dimension member has."""


class Warehouse:
    """The tables that one release names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        path = latest_snapshot_path(spark, f"{root}/release")
        self.parts = [] if path is None else [tuple(r) for r in spark.read.schema(RELEASE).parquet(path).collect()]

    def paths(self, table: str) -> list[str]:
        return [path for name, path, *_ in self.parts if name == table]

    def table(self, name: str) -> DataFrame | None:
        """A dimension or the ledger; None before the first load."""
        paths = self.paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def delivered_facts(self) -> DataFrame | None:
        """Facts of the newest version of each delivered file, with the file's name and version."""
        facts = self.table("fact_deliveries")
        return facts if facts is None else facts.join(
            bounded_broadcast(self.table("fact_ledger"), materialize=False), VERSION, "left_semi")

    def facts(self) -> DataFrame:
        """All facts that count: those of the first load and the delivered ones."""
        loaded, delivered = self.table("fact_flights"), self.delivered_facts()
        if loaded is None or delivered is None:
            return delivered if loaded is None else loaded
        return loaded.unionByName(delivered.drop(*VERSION))

    def release(self, parts: list[tuple]) -> None:
        write_snapshot(self.spark.createDataFrame(parts, RELEASE).coalesce(1), f"{self.root}/release")
        self.parts = parts


def _extended(warehouse: Warehouse, name: str, fresh: DataFrame) -> tuple:
    """The dimension with the members of ``fresh`` that it lacks, numbered from its last id on; unchanged if there are none."""
    key, id_column = DIMENSIONS[name]
    old = warehouse.table(name)
    if old is None:
        old = warehouse.spark.createDataFrame([], fresh.schema)
    last = max((part[4] for part in warehouse.parts if part[0] == name), default=0)
    added = materialize(fresh.join(old.select(key), key, "left_anti").withColumn(
        id_column, (F.row_number().over(Window.orderBy(key)) + last).cast("int")).select(*old.columns))
    members = old
    if name == "dim_airline":  # the lookup corrects names; other members keep what they were first seen with
        members = materialize(update_from(old, fresh, [key], {"description": "description"}))
    n = added.count()
    changed = members is not old and not members.exceptAll(old).isEmpty()
    if warehouse.paths(name) and not n and not changed:
        return next(part for part in warehouse.parts if part[0] == name)
    merged = members.unionByName(added)
    return name, write_snapshot(merged, f"{warehouse.root}/{name}"), merged.count(), 0, last + n


def missing_members(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Ids in ``facts`` (0 aside) that no member of their dimension has, with the number of facts."""
    used = {"airline_id": "dim_airline", "origin_airport_id": "dim_airport", "destination_airport_id": "dim_airport",
            "fecha_id": "dim_date"}
    ids = facts.select(F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(column).alias("id"))
                                          for column, table in used.items()])))
    counts = ids.where("id <> 0").groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("facts"))
    known = None
    for name, (_, id_column) in DIMENSIONS.items():
        own = dimensions[name].select(F.lit(name).alias("table_name"), F.col(id_column).alias("id"))
        known = own if known is None else known.unionByName(own)
    return counts.join(known, ["table_name", "id"], "left_anti")


def grow_warehouse(spark: SparkSession, root: str, store: str, codes: DataFrame) -> int:
    """Adds the delivery store's file versions that the warehouse lacks; returns their number.

    Only the flights of these versions are read and resolved.  With nothing new no
    table is written.  A warehouse that was never loaded starts empty.
    """
    warehouse = Warehouse(spark, root)
    versions = applied_versions(spark, store)
    ledger = warehouse.table("fact_ledger")
    new = materialize(versions if ledger is None else versions.join(ledger, VERSION, "left_anti"))
    n_versions = new.count()
    if not n_versions:
        return 0
    flights = stored_flights(spark, store, new).select(*VERSION, *schemas.FLIGHT_COLUMNS)
    fresh = {"dim_airline": dim_airline(codes), "dim_airport": dim_airport(flights), "dim_date": dim_date(flights)}
    dimensions = {name: _extended(warehouse, name, members) for name, members in fresh.items()}
    stored = {name: spark.read.parquet(part[1]) for name, part in dimensions.items()}
    last = max((part[4] for part in warehouse.parts if part[0] in ("fact_flights", "fact_deliveries")), default=0)
    facts = fact_flights(flights, stored["dim_airline"], stored["dim_airport"], stored["dim_date"], materialize=False, keep=VERSION)
    path = write_snapshot(facts.withColumn("flight_id", F.col("flight_id") + last), f"{root}/fact_deliveries")
    written = spark.read.parquet(path)
    if lost := missing_members(written, stored).limit(5).collect():
        raise MissingMemberError(f"delivered facts reference missing members: {[tuple(r) for r in lost]}")
    keys = ["airline_id", "origin_airport_id", "destination_airport_id", "fecha_id"]
    rows, orphans, top = written.agg(F.count(F.lit(1)), F.count_if(F.least(*keys) == 0), F.coalesce(F.max("flight_id"), F.lit(last))).first()
    applied = write_snapshot(versions.select(*VERSION).coalesce(1), f"{root}/fact_ledger")
    kept = [part for part in warehouse.parts if part[0] not in (*DIMENSIONS, "fact_ledger")]
    warehouse.release([*dimensions.values(), *kept, ("fact_deliveries", path, rows, orphans, top), ("fact_ledger", applied, None, 0, 0)])
    return n_versions


def append_deliveries_to_fact(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Loads newly delivered files into the source's warehouse; returns the facts of all delivered flights.

    A file delivered again replaces its earlier facts.  Lines that cannot be parsed go
    to the delivery store's quarantine.
    """
    store, root = store_for(spark, tables_dir, out_root), warehouse_for(spark, tables_dir, out_root)
    apply_deliveries(flight_lines(spark, tables_dir), store)
    grow_warehouse(spark, root, store, airline_codes(spark, tables_dir))
    delivered = Warehouse(spark, root).delivered_facts()
    if delivered is None:  # nothing was ever delivered
        nothing = spark.createDataFrame([], schemas.TYPED_FLIGHT_SCHEMA)
        return fact_flights(nothing, dim_airline(airline_codes(spark, tables_dir)), dim_airport(nothing), dim_date(nothing))
    return delivered.drop(*VERSION)


def dashboard_figures(facts: DataFrame, dates: DataFrame, airlines: DataFrame) -> DataFrame:
    """Traffic and delay figures per period (all time, year, quarter, month) and airline, with totals over all airlines.

    Facts are summed per day and airline once; every level comes from these sums.
    """
    total = F.col("retraso_salida") + F.col("retraso_llegada")
    flown = ~F.col("cancelado")
    days = facts.groupBy("fecha_id", "airline_id").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelado").alias("cancelled"), F.count_if("desviado").alias("diverted"),
        F.count_if(flown).alias("_flown"), F.sum(F.when(flown, total)).alias("_minutes"),
        F.count_if(flown & (total > CRITICAL_MINUTES)).alias("_critical"))
    calendar = dates.select(
        F.col("date_id").alias("fecha_id"), F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), recurring_holiday_id(F.col("full_date")).isNotNull().alias("_holiday"))
    days = days.join(bounded_broadcast(calendar, materialize=False), "fecha_id", "left")
    periods = [[], ["year"], ["year", "quarter"], ["year", "quarter", "month"]]
    sums = days.groupingSets([[*p, *a] for p in periods for a in ([], ["airline_id"])], "year", "quarter", "month", "airline_id").agg(
        *[F.sum(c).alias(c) for c in ("flights", "cancelled", "diverted")],
        F.sum(F.when(F.col("_holiday"), F.col("flights")).otherwise(0)).alias("holiday_flights"),
        (F.sum("_minutes") / F.nullif(F.sum("_flown"), F.lit(0))).alias("mean_retraso_total"),
        (F.sum("_critical") / F.nullif(F.sum("_flown"), F.lit(0))).alias("critical_share"),
        F.grouping("year").alias("_whole"))
    # Facts without a date count in the whole time only.
    sums = sums.where((F.col("_whole") == 1) | F.col("year").isNotNull())
    names = bounded_broadcast(airlines.select("airline_id", F.col("description").alias("airline_name")), materialize=False)
    return sums.join(names, "airline_id", "left").select(
        "year", "quarter", "month", "airline_id", "airline_name", "flights", "cancelled", "diverted", "holiday_flights",
        "mean_retraso_total", "critical_share")


def warehouse_dashboard(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Loads the warehouse, adds the delivered files and writes the dashboard's table; returns its rows.

    The first load is repeated on every run, as the flights may have changed.  It
    replaces the earlier contents, so no fact is there twice.
    """
    store, root = store_for(spark, tables_dir, out_root), warehouse_for(spark, tables_dir, out_root)
    load_warehouse(spark, tables_dir, out_root)
    apply_deliveries(flight_lines(spark, tables_dir), store)
    grow_warehouse(spark, root, store, airline_codes(spark, tables_dir))
    warehouse = Warehouse(spark, root)
    figures = dashboard_figures(warehouse.facts(), warehouse.table("dim_date"), warehouse.table("dim_airline"))
    return spark.read.parquet(write_snapshot(figures, f"{root}/dashboard"))
