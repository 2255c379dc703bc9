"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised where they lie.  Only their lengths travel: random
shares of the pieces are packed side by side, each by best fit and then by a
local search that swaps and moves pieces between sequences with room left, so
that some fill up and others empty.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.session import ensure_checkpoint_dir

NEAR = 256       # bins with most room, which a step tries before all others
PATIENCE = 1000  # steps without a bin emptied that end the search

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Distinct words whose ids a task keeps; beyond it starts anew, so memory stays bounded.
WORDS_KEPT = 500_000

# Text in which a word's ids can depend on what follows it: special tokens, and the Greek final sigma.
CONTEXT = "<\\||\u03a3"
# An ASCII letter or digit always ends its token before ASCII punctuation; others may be taken apart into signs.
BEFORE_PUNCTUATION = r"([A-Za-z0-9])([!-/:-@\[-`{-~])"


class WordTokenizer:
    """Token ids of whole texts, each distinct word being encoded once.

    It suits vocabularies whose tokens never span white space, and gives the ids
    of encoding the text as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._bounds, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        ids = [e.ids for e in self._encode(words, add_special_tokens=False)]
        self._known.update(zip(words, range(len(self._bounds) - 1, len(self._bounds) - 1 + len(words))))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) + len(self._ids)
        self._bounds = np.append(self._bounds, ends)
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.uint32))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        texts = texts.fill_null("")
        if not pc.any(pc.match_substring_regex(texts, CONTEXT)).as_py():
            # Tokens end at punctuation and ignore case: this leaves fewer distinct words.
            texts = pc.ascii_lower(pc.replace_substring_regex(texts, BEFORE_PUNCTUATION, r"\1 \2"))
        words = pc.ascii_split_whitespace(texts)
        counts = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        if len(self._known) > WORDS_KEPT:
            self._forget()
        spelled = coded.dictionary.to_pylist()
        if new := [w for w in spelled if w not in self._known]:
            self._learn(new)
        places = np.fromiter(map(self._known.__getitem__, spelled), np.int64, len(spelled))
        first, length = self._bounds[places], self._bounds[places + 1] - self._bounds[places]
        order = coded.indices.to_numpy()
        first, length = first[order], length[order]
        ends = np.cumsum(length)
        flat = self._ids[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.append(0, np.cumsum(counts))
        return flat, np.diff(np.append(0, ends)[edges])


def document_pieces(documents: DataFrame, tokenizer_file: str, most: int = 2048, end_id: int = 0,
                    place: Column | None = None) -> DataFrame:
    """Tokenises ``documents`` (doc_id, text) and cuts those of over ``most`` tokens.

    Each document ends with ``end_id``, so an empty or NULL text is one token
    long.  Returns per piece its document, number, start in the document's ids,
    length, a CRC-32 of its ids as little-endian 32-bit integers, and the
    document's ``place``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, counts = words.ids(part.column("text"))
                rows, begin = [], 0
                for doc_id, at_place, n in zip(part.column("doc_id").to_pylist(), part.column("place").to_pylist(), counts.tolist()):
                    own = np.append(ids[begin:begin + n], np.uint32(end_id)).astype("<u4")
                    begin += n
                    rows += [(doc_id, i, s, min(most, n + 1 - s), zlib.crc32(own[s:s + most]), at_place)
                             for i, s in enumerate(range(0, n + 1, most))]
                doc, piece, start, length, crc, places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(places, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    place = F.lit(None) if place is None else place
    return documents.select("doc_id", "text", place.cast("bigint").alias("place")).mapInArrow(cut, PIECES + ", place bigint")


def pack_lengths(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Packs positions of ``lengths`` into as few bins of ``size`` as the search finds.

    Best fit, longest first, makes a start.  Then pieces of an underfull bin, least
    filled first, move into others, or are exchanged one for one or two for one,
    whenever that raises the sum of squared fills: some bins fill up, others empty.  The search ends once there are no more bins than the
    pieces need, when no bin offers such a step, or after PATIENCE steps in vain.
    """
    length = np.asarray(lengths, np.int64)
    place, fill = _best_fit(length, size)
    members = [set() for _ in fill]
    for i, b in enumerate(place.tolist()):
        members[b].add(i)
    left, least = len(fill), -(-int(length.sum()) // size)
    resisted, patience = np.zeros(len(fill), bool), PATIENCE
    while left > least and patience:
        free = np.where(resisted | (fill == 0), 0, size - fill)
        source = int(free.argmax())
        if not free[source]:
            break
        patience -= 1
        step = _best_step(source, members[source], place, fill, length, size)
        if step is None:
            resisted[source] = True
            continue
        target, given, back = step
        for i, a, b in [*((i, source, target) for i in given), *((i, target, source) for i in back)]:
            members[a].remove(i)
            members[b].add(i)
            place[i] = b
            fill[a] -= length[i]
            fill[b] += length[i]
        resisted[[source, target]] = False
        if not members[source]:
            left, patience, resisted[:] = left - 1, PATIENCE, False
    return [sorted(b) for b in members if b]


def _best_fit(length: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece, and the bins' fills, when each goes where it leaves least room, longest first."""
    place, fill = np.zeros(len(length), np.int64), []
    room: list[tuple[int, int]] = []  # (space left, bin), ascending
    for i in np.argsort(-length, kind="stable").tolist():
        n = int(length[i])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            space, b = room.pop(at)
        else:
            space, b = size, len(fill)
            fill.append(0)
        fill[b] += n
        place[i] = b
        if space > n:
            insort(room, (space - n, b))
    return place, np.array(fill, np.int64)


def _best_step(source: int, own: set[int], place: np.ndarray, fill: np.ndarray, length: np.ndarray, size: int):
    """The step out of ``source`` that raises the squared fills most: (target, pieces given, pieces taken back)."""
    pieces = np.array(sorted(own))
    pieces = pieces[np.argsort(length[pieces], kind="stable")]
    some = pieces[np.arange(min(len(pieces), 32)) * len(pieces) // min(len(pieces), 32)]
    first, second = np.triu_indices(len(some), 1)
    giving = np.concatenate([np.stack([pieces, np.full(len(pieces), -1)], 1), np.stack([some[first], some[second]], 1)])
    weights = length[giving[:, 0]] + np.where(giving[:, 1] < 0, 0, length[giving[:, 1]])
    order = np.argsort(weights, kind="stable")
    giving, weights = giving[order], weights[order]

    free = np.where(fill == 0, 0, size - fill)
    free[source] = 0
    for most in (NEAR, len(fill)):
        bins = np.argpartition(-free, most)[:most] if most < len(fill) else np.arange(len(fill))
        bins = bins[free[bins] > 0]
        # Each of these bins may take pieces into its room, or return one of its own to make more.
        near = np.zeros(len(fill), bool)
        near[bins] = True
        back = np.flatnonzero(near[place])
        target = np.concatenate([bins, place[back]])
        returned = np.concatenate([np.zeros(len(bins), np.int64), length[back]])
        at = np.searchsorted(weights, free[target] + returned, "right") - 1
        gain = np.where(at < 0, 0, np.maximum(weights[at] - returned, 0))
        raised = gain * (fill[target] + gain - fill[source])
        if len(raised) and raised[k := int(raised.argmax())] > 0:
            given = tuple(i for i in giving[at[k]].tolist() if i >= 0)
            return int(target[k]), given, (int(back[k - len(bins)]),) if k >= len(bins) else ()
        if most >= len(fill):
            return None


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
         share: int = 20_000, place: Column | None = None) -> DataFrame:
    """Places every piece of ``documents`` (doc_id, text) in a sequence of at most ``size`` tokens.

    Adds to the pieces ``sequence_id`` and ``offset``, the piece's place there;
    offsets follow each other without a gap.  Pieces are dealt out at random in
    shares of about ``share``, each packed by one task, so no task's work grows
    with the input; a share wastes less than one sequence more than packing all
    at once would.  Rows that repeat are packed as often as they occur.

    With ``place``, the number of each row in an order of training, a share is a
    stretch of this order instead, and ``sequence_id`` ascends along it.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = document_pieces(documents, tokenizer_file, size, end_id, place).checkpoint()
    ordered = place is not None

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("place", "doc_id", "piece", "start", "length", "ids_crc32")])
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        base = table["share"][0].as_py() << 32
        bins = pack_lengths(lengths, size)
        if ordered:
            bins.sort(key=lambda members: sum(members) / len(members))
        for k, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = base + k, at
                at += lengths[i]
        return table.drop_columns(["share", "place"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    if ordered:
        # Short runs of the order are counted and strung together, so no task numbers all pieces.
        run = F.floor(F.col("place") / max(1, share // 20)).alias("run")
        before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        begins = pieces.groupBy(run).agg(F.count("*").alias("held")).select(
            "run", F.floor(F.coalesce(F.sum("held").over(before), F.lit(0)) / share).alias("share"))
        dealt = pieces.select("*", run).join(begins, "run").drop("run")
    else:
        shares = max(1, -(-pieces.count() // share))
        dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    return dealt.groupBy("share").applyInArrow(fill, PIECES + ", sequence_id bigint, offset bigint")
