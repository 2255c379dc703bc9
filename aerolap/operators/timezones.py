"""UTC times of flights from local clocks and per-airport zones.

Intermediate instants are kept as named columns, so each zone conversion is
computed once per row and the generated code stays small; the expression
tree never repeats a conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions.clocks import clock_minute, local_timestamp, minutes_between
from aerolap.operators.joins import bounded_broadcast

DAY = 24 * 60  # minutes


def day_offsets(zones: DataFrame, first_year: int = schemas.FIRST_ANALYSIS_YEAR,
                last_year: int = schemas.LAST_ANALYSIS_YEAR) -> DataFrame:
    """Minutes that local time is ahead of UTC around each ``day`` of the years in each ``zone``.

    From the day before to the day after, local times from ``change`` on are ``after``
    minutes ahead and earlier ones ``before``; ``change`` counts minutes from the start
    of ``day`` and is NULL when no clock change is near.  No zone changes its clocks
    twice within five days.
    """
    def midnight(days: int) -> Column:
        return F.date_add("day", days).cast("timestamp_ntz")

    def ahead(utc: Column) -> Column:
        return minutes_between(utc, F.convert_timezone(F.lit("UTC"), F.col("zone"), utc))

    def listed(margin: int) -> DataFrame:
        first, last = F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31))
        days = F.sequence(F.date_sub(first, margin), F.date_add(last, margin))
        return zones.select("zone").distinct().select("zone", F.explode(days).alias("day"))

    minute = F.timestamp_add("MINUTE", F.col("minute"), midnight(0))
    changes = (listed(2).select("zone", "day", ahead(midnight(0)).alias("before"), ahead(midnight(1)).alias("after"))
               .where(F.col("before") != F.col("after"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(DAY))).alias("minute"))
               .where(ahead(minute) == F.col("after"))
               .groupBy("zone", "day", "before", "after").agg((F.min("minute") + F.col("after")).alias("change")))
    near = changes.select("*", F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("k")).select(
        "zone", F.date_add("day", F.col("k")).alias("day"), "before", "after", (F.col("change") - F.col("k") * DAY).alias("change"))
    return listed(0).join(near, ["zone", "day"], "left").select(
        "zone", "day", "change", "before", F.coalesce("after", ahead(midnight(0))).alias("after"))


def lookup_offsets(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds origin_offsets and dest_offsets, those of the flight date ``fecha``, to flights of the analysis years."""
    days = bounded_broadcast(day_offsets(zones))
    for end in ("origin", "dest"):
        own = days.select(F.col("zone").alias(f"{end}_zone"), F.col("day").alias("fecha"),
                          F.struct("change", "before", "after").alias(f"{end}_offsets"))
        flights = flights.join(own, [f"{end}_zone", "fecha"], "left")
    return flights


def _utc_minute(minute: Column, offsets: str) -> Column:
    """Minutes of UTC from the start of a day, for a local ``minute`` from its start."""
    return minute - F.when(minute < F.col(f"{offsets}.change"), F.col(f"{offsets}.before")).otherwise(F.col(f"{offsets}.after"))


def with_utc(df: DataFrame, local: str, zone: str, out: str) -> DataFrame:
    """Adds ``out``: the UTC instant of local TIMESTAMP_NTZ ``local`` in zone ``zone``.

    A time in the repeated autumn hour is read as standard time (the later
    instant): Spark picks the earlier one, so if one hour later still shows the
    same wall-clock time, the later instant is taken.  A time skipped in spring
    moves forward by the gap.  NULL time or zone gives NULL.
    """
    raw = f"{out}__raw"
    df = df.withColumn(raw, F.convert_timezone(F.col(zone), F.lit("UTC"), F.col(local)))
    later = F.timestamp_add("HOUR", F.lit(1), F.col(raw))
    same = F.convert_timezone(F.lit("UTC"), F.col(zone), later) == F.col(local)
    return df.withColumn(out, F.when(same, later).otherwise(F.col(raw))).drop(raw)


def with_utc_flight_times(df: DataFrame, dep_clock: str = "DEP_TIME", arr_clock: str = "ARR_TIME",
                          prefix: str = "", date: str = "fecha", origin_zone: str = "origin_zone",
                          dest_zone: str = "dest_zone", parity: bool = False, offsets: bool = False) -> DataFrame:
    """Adds ``<prefix>dep_utc``, ``<prefix>arr_utc`` and ``<prefix>elapsed_minutes``.

    The departure is the flight date plus the departure clock in the origin
    zone.  The arrival's date is not recorded, so among the arrival clock on
    the day before, the flight date and the day after, in the destination
    zone, the arrival is the first instant at or after the departure.  This
    keeps elapsed time in [0, 24h) across zones and midnight.  Conversions are
    CPU-bound: callers that start from a small table spread its scan first.

    With ``parity=True`` the arrival is instead the local arrival rolled to
    the next day when its clock is earlier than the departure clock, compared
    across zones (a compatibility mode), so a short westbound flight can
    gain a day.

    With ``offsets=True`` the columns of :func:`lookup_offsets` take the place of the
    conversions, which are slow: the same times from a few sums of minutes.
    """
    p = prefix
    h = f"_{p}utc"
    if offsets:
        df = df.withColumns({f"{h}_dep": clock_minute(F.col(dep_clock)), f"{h}_arr": clock_minute(F.col(arr_clock))})
        df = df.withColumn(f"{h}_dep", _utc_minute(F.col(f"{h}_dep"), "origin_offsets"))
        df = df.withColumns({f"{h}_e{i}": _utc_minute(F.col(f"{h}_arr") + k * DAY, "dest_offsets") - F.col(f"{h}_dep")
                             for i, k in enumerate((-1, 0, 1))})
        df = df.withColumn(f"{p}elapsed_minutes", F.least(*[F.when(F.col(f"{h}_e{i}") >= 0, F.col(f"{h}_e{i}")) for i in range(3)]))
        df = df.withColumns({f"{p}dep_utc": local_timestamp(F.col(date), F.col(f"{h}_dep")),
                             f"{p}arr_utc": local_timestamp(F.col(date), F.col(f"{h}_dep") + F.col(f"{p}elapsed_minutes"))})
        return df.drop(*[c for c in df.columns if c.startswith(h)])
    if parity:
        dep_local = local_timestamp(F.col(date), clock_minute(F.col(dep_clock)))
        arr_local = local_timestamp(F.col(date), clock_minute(F.col(arr_clock)))
        df = df.withColumns({f"{h}_dep_local": dep_local, f"{h}_arr_raw": arr_local})
        later = F.col(f"{h}_arr_raw") < F.col(f"{h}_dep_local")
        df = df.withColumn(f"{h}_arr_local", F.when(later, F.timestamp_add("DAY", F.lit(1), F.col(f"{h}_arr_raw")))
                           .otherwise(F.col(f"{h}_arr_raw")))
        df = with_utc(df, f"{h}_dep_local", origin_zone, f"{p}dep_utc")
        df = with_utc(df, f"{h}_arr_local", dest_zone, f"{p}arr_utc")
        df = df.withColumn(f"{p}elapsed_minutes", minutes_between(F.col(f"{p}dep_utc"), F.col(f"{p}arr_utc")))
        return df.drop(*[c for c in df.columns if c.startswith(h)])
    df = df.withColumn(f"{h}_dep_local", local_timestamp(F.col(date), clock_minute(F.col(dep_clock))))
    df = with_utc(df, f"{h}_dep_local", origin_zone, f"{p}dep_utc")
    df = df.withColumn(f"{h}_arr_min", clock_minute(F.col(arr_clock)))
    usable = []
    for i, k in enumerate((-1, 0, 1)):
        df = df.withColumn(f"{h}_a{i}_local",
                           local_timestamp(F.date_add(F.col(date), k), F.col(f"{h}_arr_min")))
        df = with_utc(df, f"{h}_a{i}_local", dest_zone, f"{h}_a{i}")
        e = minutes_between(F.col(f"{p}dep_utc"), F.col(f"{h}_a{i}"))
        df = df.withColumn(f"{h}_e{i}", F.when(e >= 0, e))
        usable.append(f"{h}_e{i}")
    df = df.withColumn(f"{h}_best", F.least(*[F.col(u) for u in usable]))
    best = F.col(f"{h}_best")
    arr = (F.when(best == F.col(usable[0]), F.col(f"{h}_a0"))
           .when(best == F.col(usable[1]), F.col(f"{h}_a1"))
           .when(best == F.col(usable[2]), F.col(f"{h}_a2")))
    df = df.withColumn(f"{p}arr_utc", arr).withColumn(f"{p}elapsed_minutes", best.cast("int"))
    return df.drop(*[c for c in df.columns if c.startswith(h)])
