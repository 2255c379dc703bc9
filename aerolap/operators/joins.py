"""Join helpers: size-checked broadcasting and lookups of small dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.session import ensure_checkpoint_dir

# Most rows a lookup side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = True) -> DataFrame:
    """Marks ``df`` for broadcast only after checking that it is small.

    A computed side (an aggregate, a distinct) is first materialised with a
    reliable checkpoint in the shared checkpoint folder, so counting it does
    not compute it twice, its lineage is cut, and a lost executor re-reads it
    instead of recomputing it.  A stored lookup table (``materialize=False``)
    is cheap to count and to read again, so it is only counted.  Above
    ``max_rows`` the side is returned unmarked and the planner falls back to a
    shuffled join.
    """
    small = df
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        small = df.checkpoint(eager=True)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def lookup_zones(flights: DataFrame, zones: DataFrame, origin: str = "ORIGIN",
                 dest: str = "DEST") -> DataFrame:
    """Adds origin_zone and dest_zone by exact airport code; unknown airports get NULL."""
    z = bounded_broadcast(zones.select(F.col("code"), F.col("zone")), materialize=False)
    o = z.select(F.col("code").alias("_o_code"), F.col("zone").alias("origin_zone"))
    d = z.select(F.col("code").alias("_d_code"), F.col("zone").alias("dest_zone"))
    return (
        flights.join(o, flights[origin] == o["_o_code"], "left")
        .join(d, F.col(dest) == d["_d_code"], "left")
        .drop("_o_code", "_d_code")
    )


class DuplicateKeyError(ValueError):
    """Raised when an update source has more than one row for a key."""


def update_from(target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str],
                check_unique: bool = True) -> DataFrame:
    """``UPDATE target SET col = source.expr FROM source JOIN ... ON keys`` as a new frame.

    Matched rows take the assigned source columns, others keep their values;
    the row count never changes because the source must hold one row per
    key (checked unless ``check_unique=False``).  Write the result to a new
    table rather than over the one it reads.
    """
    if check_unique:
        dups = source.groupBy(*on).count().where("count > 1").limit(1).count()
        if dups:
            raise DuplicateKeyError(f"update source has repeated keys on {on}")
    renamed = source.select(*on, *[F.col(src).alias(f"_new_{dst}") for dst, src in assignments.items()],
                            F.lit(True).alias("_matched"))
    joined = target.join(renamed, on, "left")
    updated = {dst: F.when(F.col("_matched"), F.col(f"_new_{dst}")).otherwise(F.col(dst))
               for dst in assignments}
    return joined.withColumns(updated).select(*target.columns)
