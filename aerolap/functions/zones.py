"""Local-to-UTC conversion with per-row IANA zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def local_to_utc(ts: Column, zone: Column) -> Column:
    """UTC instant of a local TIMESTAMP_NTZ in ``zone``; NULL when either is NULL.

    A time in the repeated autumn hour is read as standard time (the later
    instant).  Spark picks the earlier one, so if one hour after Spark's answer
    still shows the same wall-clock time, that later instant is used.  A time
    skipped in spring moves forward by the gap (02:30 becomes 03:30 daylight).
    """
    utc = F.convert_timezone(zone, F.lit("UTC"), ts)
    later = F.timestamp_add("HOUR", F.lit(1), utc)
    same_wall_clock = F.convert_timezone(F.lit("UTC"), zone, later) == ts
    return F.when(same_wall_clock, later).otherwise(utc)
