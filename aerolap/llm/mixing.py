"""Interleaves sources so that every stretch of the mix follows their target weights.

Each source is cut into blocks of equal size.  A source of weight w owes its
i-th block between times i/w and (i+1)/w; giving each time slot to the source
whose due block has the earliest deadline keeps every source less than one block
from its ideal share at all times (Pfair scheduling).  The order repeats after as
many slots as there are shares, so one cycle places any number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.session import ensure_checkpoint_dir


def cycle(shares: DataFrame) -> DataFrame:
    """One cycle of the mix: ``source``, ``turn`` (which of its blocks) and ``slot``.

    ``shares`` has one row per source with a positive whole ``share``; the cycle
    has as many slots as all shares together.
    """
    gathered = shares.agg(F.array_sort(F.collect_list(F.struct(F.col("share").cast("bigint").alias("share"), "source"))).alias("s"),
                          F.sum("share").cast("bigint").alias("slots")).where("slots > 0")
    # A fold over the slots; 'done' counts the blocks that each source has had.
    planned = gathered.withColumn("plan", F.expr("""
        aggregate(
            sequence(0L, slots - 1),
            named_struct('done', transform(s, x -> 0L), 'plan', cast(array() as array<int>)),
            (state, now) -> transform(
                array(array_min(transform(s, (x, i) ->
                    if(state.done[i] * slots <= now * x.share and state.done[i] < x.share,
                       named_struct('due', ((state.done[i] + 1) * slots + x.share - 1) div x.share, 'at', i), null))).at),
                pick -> named_struct(
                    'done', transform(state.done, (n, i) -> if(i = pick, n + 1, n)),
                    'plan', concat(state.plan, array(pick))))[0]
        ).plan"""))
    slots = planned.select("s", F.posexplode("plan").alias("slot", "at")).select(F.expr("s[at].source").alias("source"), "slot")
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return slots.withColumn("turn", turn)


def tempered_shares(documents: DataFrame, size: Column, power: float = 0.5, slots: int = 1000) -> DataFrame:
    """Whole shares, about ``slots`` in all, by each source's size to a ``power`` below 1.

    It is the usual way to let small sources count for more than their size.
    ``size`` is an expression over ``documents``, which has a source; every source
    gets a share of at least 1.
    """
    sizes = documents.groupBy("source").agg(F.pow(F.sum(F.coalesce(size, F.lit(0))) + 1, F.lit(power)).alias("size"))
    whole = sizes.agg(F.sum("size").alias("whole"))
    return sizes.join(F.broadcast(whole)).select(
        "source", F.greatest(F.lit(1), F.round(F.col("size") / F.col("whole") * slots)).cast("int").alias("share"))


def _named(source) -> Column:
    """A source's name as a join key: NULL equals NULL and differs from every text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix(documents: DataFrame, shares: DataFrame, size: Column, block: int = 100_000) -> DataFrame:
    """Gives every document a place in the mix.

    ``documents`` has doc_id and source beside any other columns, ``size`` is an
    expression over them, such as the length of the text.  Returns each row as
    the struct ``document``, with ``block`` (its number within the source),
    ``slot`` and ``place`` (what the block holds before it): sorted by slot and
    place, the documents follow the target shares.  A block is a run of one
    source, in random order, of ``block`` size; a document belongs to the block
    in which it starts.  No document is dropped or repeated: when a source ends,
    its slots stay free and the others go on in their proportions.  A NULL source
    is a source like any other, a NULL size counts as 0, and a source without a
    share is an error.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    shares = shares.select(_named(F.col("source")).alias("source"), "share").checkpoint()
    slots = shares.agg(F.sum("share")).first()[0] or 0
    # A source is numbered in parts of about the square root of all rows: no task holds a whole source.
    parts = int(documents.count() ** 0.5) + 1
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size")).select(
        "document", "size", _named(F.col("document.source")).alias("source"), F.xxhash64("document.doc_id").alias("random"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("random"), F.lit(parts)))

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy("source", "part").agg(F.sum("size").alias("held"))
              .select("source", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("begin"))
              .join(F.broadcast(shares), "source", "left").checkpoint())
    if missing := begins.where("share is null").select("source").first():
        raise ValueError(f"source {missing[0].removeprefix('=')!r} has no share")

    within = Window.partitionBy("source", "part").orderBy("random", "size").rowsBetween(Window.unboundedPreceding, -1)
    started = (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
               .join(begins, ["source", "part"])
               .withColumn("start", F.col("start") + F.col("begin"))
               .withColumn("block", F.expr(f"start div {block}")))
    planned = F.broadcast(cycle(shares))  # as many rows as a cycle has slots
    return (started.withColumn("turn", F.col("block") % F.col("share")).join(planned, ["source", "turn"])
            .select("document", "block", (F.expr("block div share") * slots + F.col("slot")).alias("slot"),
                    (F.col("start") % block).alias("place")))
