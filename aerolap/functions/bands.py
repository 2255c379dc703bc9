"""Delay severity bands and total-delay measures."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolap.functions.clocks import truncate_int

# Delay bands in severity order: (name, inclusive upper bound in minutes).
# The last band has no upper bound.
DELAY_BANDS = [
    ("A tiempo", 0),
    ("Leve", 15),
    ("Moderado", 60),
    ("Fuerte", 180),
    ("Crítico", None),
]
DELAY_BANDS = [(unicodedata.normalize("NFC", name), bound) for name, bound in DELAY_BANDS]
BAND_NAMES = [name for name, _ in DELAY_BANDS]


def delay_band(minutes: Column, parity: bool = False) -> Column:
    """Band name of a delay in minutes; NULL stays NULL.

    With ``parity=True`` a missing value falls through every comparison into
    the last band (a compatibility mode for older reports).
    """
    expr = None
    for name, bound in DELAY_BANDS:
        cond = minutes <= bound if bound is not None else (F.lit(True) if parity else minutes.isNotNull())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def band_order(minutes: Column) -> Column:
    """1-5 position of the delay's band in severity order; NULL stays NULL."""
    expr = None
    for i, (_, bound) in enumerate(DELAY_BANDS, start=1):
        cond = minutes <= bound if bound is not None else minutes.isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def total_delay(dep_delay: Column, arr_delay: Column) -> Column:
    """Departure plus arrival delay with a missing part taken as 0 (DOUBLE)."""
    return F.coalesce(dep_delay.cast("double"), F.lit(0.0)) + F.coalesce(arr_delay.cast("double"), F.lit(0.0))


def total_delay_int(dep_delay: Column, arr_delay: Column) -> Column:
    """Departure plus arrival delay, each truncated to INT, a missing part taken as 0."""
    return F.coalesce(truncate_int(dep_delay), F.lit(0)) + F.coalesce(truncate_int(arr_delay), F.lit(0))
