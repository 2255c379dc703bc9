"""Document fingerprints from locally consistent parsing.

A text is cut into phrases at places that depend only on the few symbols around
them, so equal passages are cut alike wherever they stand.  Each phrase gets a
name from its contents; names are the symbols of the next level, and a few levels
up a phrase stands for a stretch of words.  The fingerprint samples these names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.llm.buffers import padded_bytes, steps

LEVELS = 2      # phrases of phrases: about ten bytes each
SAMPLE = 64     # names in a fingerprint, at least, if the text has as many
ONE_IN = 16     # long texts keep this share of their names, so short passages leave some
STEP = 500_000  # bytes parsed at a time

_LOWEST = np.array([8] + [(i & -i).bit_length() - 1 for i in range(1, 256)], np.uint8)
_ODD = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: where a label first differs from the one before it, and how.

    Neighbours that differ still differ afterwards, while the range of labels
    shrinks to about the logarithm of what it was.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    at = _LOWEST[labels ^ before]
    return (at << 1) | ((labels >> at) & 1)


def _parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts each text's names into phrases; returns the phrases' names and each text's first phrase."""
    # A run of equal symbols is one symbol, named after its length.
    new = np.empty(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    if len(at) < len(names):
        length = np.diff(np.append(at, len(names))).astype(np.uint64)
        names = names[at] + (length - np.uint64(1)) * np.uint64(0x9FB21C651E98DF25)
        first = np.searchsorted(at, first)

    # The first toss is over 64-bit names, the next ones over ever fewer labels.
    differ = np.empty_like(names)
    differ[1:] = names[1:] ^ names[:-1]
    differ[first] = 1
    lowest = differ & (~differ + np.uint64(1))
    bit = np.bitwise_count(lowest - np.uint64(1))
    labels = (bit << 1) | ((names & lowest) != 0)
    for _ in range(3):
        labels = _toss(labels, first)

    # A phrase begins at each label smaller than both neighbours, which the last one of a text lacks.
    cut = np.zeros(len(labels), bool)
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    cut[first - 1] = False
    cut[first] = True
    begin = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(begin, np.diff(np.append(begin, len(names))))
    phrase = np.add.reduceat((names ^ (names >> np.uint64(31))) * _ODD[place & 63], begin)
    phrase ^= phrase >> np.uint64(29)
    phrase *= np.uint64(0xBF58476D1CE4E5B9)
    phrase ^= phrase >> np.uint64(32)
    return phrase, np.searchsorted(begin, first)


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """For each text the smallest of its phrases' 32-bit names, ascending; none for an empty text."""
    out: list[np.ndarray] = []
    for part in steps(texts, STEP):
        data, starts, lengths = padded_bytes(part, 0)
        full = np.flatnonzero(lengths)
        found = [np.zeros(0, np.uint32)] * len(part)
        if len(full):
            names, first = data.astype(np.uint64) + np.uint64(1), starts[full]
            for _ in range(LEVELS):
                names, first = _parse(names, first)
            owner = np.repeat(np.arange(len(full), dtype=np.uint64), np.diff(np.append(first, len(names))))
            keys = np.unique(owner << np.uint64(32) | names >> np.uint64(32))
            edges = np.searchsorted(keys, np.arange(len(full) + 1, dtype=np.uint64) << np.uint64(32))
            low = keys.astype(np.uint32)
            for i, a, b in zip(full.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
                found[i] = low[a:min(b, a + max(SAMPLE, (b - a) // ONE_IN))]
        out += found
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, from their fingerprints: 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # Both sides know all their names up to the smaller of their largest; a short fingerprint knows all there are.
    known = min((p[-1] for p in (a, b) if len(p) >= SAMPLE), default=np.uint32(2 ** 32 - 1))
    a, b = a[a <= known], b[b <= known]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the next document."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def compare_with_next(documents: DataFrame, rows_per_task: int = 8_000) -> DataFrame:
    """Fingerprints every text, an edited version of it, and compares both with each other and the next text.

    ``documents`` has doc_id and text (NULL is empty).  Documents follow each
    other in descending doc_id, and the first follows the last; rows with equal
    ids are in descending order of text, and rows without one come last.  The
    edited version ends in the beginning of the next document, in place of its
    last third.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (hexadecimal), ``near_edited``
    and ``near_next``.  One row per row; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    tasks = max(1, -(-documents.count() // rows_per_task))
    bounds = np.unique(documents.approxQuantile("doc_id", [i / tasks for i in range(1, tasks)], 0.1 / tasks)
                       if tasks > 1 else [])

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(
            zero_copy_only=False), "right").astype(np.int32))

    placed = documents.select("doc_id", "text", range_of("doc_id").alias("task"))
    # The first document of each range is also the next one of the range before it.
    heads = sorted((r["task"], r["first"]) for r in placed.groupBy("task").agg(F.max("doc_id").alias("first")).collect())
    to = {task: heads[(i + 1) % len(heads)][0] for i, (task, _) in enumerate(heads)}
    first = spark.createDataFrame([(t, d, to[t]) for t, d in heads], "head_task int, head_id bigint, also int")
    marked = placed.join(F.broadcast(first), (F.col("task") == F.col("head_task")) & F.col("doc_id").eqNullSafe(F.col("head_id")), "left")
    copied = marked.select("doc_id", "text", F.explode(F.when(F.col("also").isNull(), F.array(F.struct(
        F.lit(False).alias("guest"), F.col("task").alias("task")))).otherwise(F.array(
            F.struct(F.lit(False).alias("guest"), F.col("task").alias("task")),
            F.struct(F.lit(True).alias("guest"), F.col("also").alias("task"))))).alias("at")).select("doc_id", "text", "at.*")
    ordered = copied.repartitionById(len(bounds) + 1, F.col("task")).sortWithinPartitions(
        "guest", F.col("doc_id").desc_nulls_last(), F.col("text").desc_nulls_last())
    return ordered.select("doc_id", "text", "guest").mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last row, whose next document has yet to come
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
            held = part.slice(part.num_rows - 1)
            own = rows.num_rows - 1 - int(np.sum(rows["guest"].to_numpy()[:-1]))
            if own <= 0:
                continue
            texts = [t or "" for t in rows["text"].to_pylist()[:own + 1]]
            edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
            prints, changed = fingerprints(pa.array(texts)), fingerprints(pa.array(edited))
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].combine_chunks().slice(0, own),
                pa.array([len(t) for t in texts[:own]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([p.astype(">u4").tobytes().hex() for p in prints[:own]]),
                pa.array([p.astype(">u4").tobytes().hex() for p in changed]),
                pa.array([likeness(a, b) for a, b in zip(prints, changed)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(prints, prints[1:])], pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
