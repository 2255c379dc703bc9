"""Near-duplicate groups from SimHash fingerprints.

A fingerprint has one bit per majority vote over the hashes of a text's word
shingles, so texts with most shingles in common differ in few bits.  All pairs
within a distance are found by the pigeonhole principle: cut into ``blocks``
parts, fingerprints that differ in at most d bits agree in at least
``blocks - d`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.components import connected_components
from aerolap.session import ensure_checkpoint_dir

SEED = 42


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of one text, as a signed integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    if n <= shingle:
        hashes = xxhash.xxh64_digest(joined, SEED)
    else:
        lengths = np.fromiter(map(len, words), np.int64, n)
        ends = np.cumsum(lengths + 1) - 1
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in
                           zip((ends - lengths)[:n - shingle + 1].tolist(), ends[shingle - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(votes).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a long.

    Only A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; NULL and texts without a word get 0.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(text)


def _masks(distance: int, blocks: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of ``blocks - distance`` of the blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int.from_bytes(sum(c).to_bytes(8, "big"), "big", signed=True)
            for c in combinations(parts, blocks - distance)]


def near_pairs(fingerprints: DataFrame, distance: int = 4, blocks: int = 7, most: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Every group of values that share a key is searched in full, but yields only
    the links that connect it, never all its pairs.  Groups of over ``most``
    values are searched by a second exact way whose work grows with the number
    of values and not with its square: two values at most ``distance`` bits apart
    meet in a value that is half of this from both.  The result can hold a link
    more than once.  ``distance`` is even, so that the second way has a middle.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    masks = _masks(distance, blocks)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")))
                     for i, m in enumerate(masks)])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    ensure_checkpoint_dir(fingerprints.sparkSession)
    found = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_link_groups(distance, most), "a bigint, b bigint").distinct().checkpoint())
    crowded = found.where("b is null").select("a")
    links = found.where("b is not null")
    return links if crowded.isEmpty() else links.unionByName(_link_crowded(crowded, distance))


def _link_groups(distance: int, most: int):
    """Task: rows sorted by key in, links of each group out; a NULL partner marks values of larger groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([held_key, batch.column("key").to_numpy()])
            value = np.concatenate([held, batch.column("fingerprint").to_numpy()])
            # The last group may go on in the next batch, unless it is too large already.
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield from _emit(key[:cut], value[:cut], distance, most)
            held_key, held = key[cut:], value[cut:]
            if len(held) > 4 * most:
                yield _links(held, None)
                held_key, held = held_key[:most + 1], held[:most + 1]
        yield from _emit(held_key, held, distance, most)

    return run


def _links(a, b) -> pa.RecordBatch:
    b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b], ["a", "b"])


def _emit(key, value, distance: int, most: int) -> Iterator[pa.RecordBatch]:
    if len(key) < 2:
        return
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    two = starts[sizes == 2]
    near = np.bitwise_count((value[two] ^ value[two + 1]).view(np.uint64)) <= distance
    if near.any():
        yield _links(value[two][near], value[two + 1][near])
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        group = value[start:start + size]
        if size > most:
            yield _links(group, None)
        else:
            a, b = spanning_links(group, distance)
            if len(a):
                yield _links(a, b)


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what lies within ``distance`` bits, found by searching outwards."""
    left, a, b = values, [], []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count((front[:, None] ^ left).view(np.uint64)) <= distance
            hit = near.any(0)
            a.append(front[near[:, hit].argmax(0)])
            b.append(left[hit])
            front, left = left[hit], left[~hit]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def _link_crowded(values: DataFrame, distance: int) -> DataFrame:
    """Links between the given values through the values that lie half the distance from them."""
    flips = [0] + [sum(1 << i for i in c) for k in range(1, distance // 2 + 1)
                   for c in combinations(range(64), k)]
    flips = np.array(flips, np.uint64).view(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("a").to_numpy()
            for lo in range(0, len(own), 256):
                part = own[lo:lo + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part, len(flips))), pa.array((part[:, None] ^ flips).reshape(-1))], ["a", "meet"])

    met = values.distinct().mapInArrow(spread, "a bigint, meet bigint")
    least = met.groupBy("meet").agg(F.min("a").alias("b"), F.max("a").alias("_top")).where("b <> _top").drop("_top")
    return met.join(least, "meet").where("a <> b").select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every row of ``documents`` (doc_id, text).

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    linked texts share a group, whose ``component_id`` is its smallest doc_id.
    Equal fingerprints are worked on once, however many rows have them.  Rows
    keep their multiplicity; a NULL doc_id takes part, but names a group only if
    the group has no other id.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return (marked.join(linked.select("fingerprint", "root").join(names, "root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_first(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id, and among texts that share this id the
    one with the smallest hash; rows that repeat it are dropped.  A NULL doc_id
    comes last.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("document"))
    own = F.struct(F.col("document.doc_id").isNull().alias("late"), F.coalesce("document.doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("document.text").alias("text"))
    marked = rows.select(own.alias("own"), fingerprint(F.col("document.text"), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("own").alias("own"))
    roots = connected_components(near_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    kept = (distinct.join(roots, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint"))
            .agg(F.min("own").alias("own")).select("own.*"))
    keyed = rows.select("document", own.alias("own")).select("document", "own.*")
    return (keyed.join(kept, ["late", "id", "text"], "left_semi").dropDuplicates(["late", "id", "text"])
            .select("document.*"))
