"""Language-model scores of whole documents by prediction by partial matching.

The model predicts each byte from the longest context that it has seen before.
If the byte never followed this context, it pays for an escape and asks the next
shorter context, leaving out the bytes that the longer one would have predicted.
The contexts come from counts over the whole training corpus and stay in stored
tables, whatever their number: a task looks up the most frequent sequences in
place, and all others are joined.  Beside it stands a plain word-frequency score
as a base line.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.buffers import padded_bytes, steps
from aerolap.llm.hashtable import HashTable
from aerolap.session import checkpoint_dir

ORDER = 5               # bytes of context at most
PAD = ORDER + 1
# What travels to every task; rarer sequences and words are joined.
MOST_SEQUENCES = 1_000_000
MOST_WORDS = 500_000


def _grams(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes up to each byte of each text and its end, packed, and where each text begins."""
    code = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        code[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    inside = np.ones(len(data), bool)
    # Of the padding before a text only the first byte counts: it ends the text before.
    for shift in range(1, PAD):
        inside[starts - shift] = False
    inside[starts[0] - PAD] = False
    inside[starts[-1] + lengths[-1] + 1:] = False
    return code[inside], np.cumsum(lengths + 1) - lengths - 1


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x2545F4914F6CDD1D
END = np.uint64(1)  # stands for the end of a text among the word hashes


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of every text, and the number of the text it is in.

    A-Z are lower-cased and words end at ASCII white space.  Each text has one
    more token, its end.
    """
    word = ~_SPACE[data]
    for gap in range(1, PAD + 1):  # nor is there a word in the padding before a text
        word[starts - gap] = False
    word[starts[-1] + lengths[-1]:] = False
    edge = np.diff(np.concatenate([[False], word, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _powers(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[_LOWER[data]] * up[:-1], dtype=np.uint64))
    words = (sums[end] - sums[begin]) * down[begin]
    words ^= words >> np.uint64(32)
    texts = np.searchsorted(starts, begin, "right") - 1
    return np.append(words, np.full(len(starts), END)), np.append(texts, np.arange(len(starts)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)


def corpus_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of all words (``kind`` 0) and byte sequences (``kind`` 1) of ``text``, by 64-bit ``key``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {0: [], 1: []}

        def add(kind, keys):
            held[kind].append(np.unique(keys, return_counts=True))
            if len(held[kind]) >= 16:
                held[kind] = [_merged(held[kind])]

        for batch in batches:
            for part in steps(batch.column("text")):
                data, starts, lengths = padded_bytes(part, PAD)
                add(0, word_hashes(data, starts, lengths)[0])
                add(1, _grams(data, starts, lengths)[0])
        for kind, parts in held.items():
            if parts:
                keys, n = _merged(parts)
                for lo in range(0, len(keys), 100_000):
                    k = keys[lo:lo + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(k), kind, np.int32)), pa.array(k), pa.array(n[lo:lo + 100_000])],
                        ["kind", "key", "n"])

    return (documents.select("text").mapInArrow(count, "kind int, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _stored(df: DataFrame, *partitions: str) -> DataFrame:
    """Writes a table to the shared checkpoint folder and reads it back: compact, and safe from lost executors."""
    path = f"{checkpoint_dir(df.sparkSession)}/counts-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partitions) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The keys with the highest counts, at most ``most`` of them: all keys above the count where they fit."""
    if counts.count() <= most:
        return counts
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, kept = None, 0
    for row in sizes:
        kept += row["count"]
        if kept > most:
            break
        least = row["n"]
    return counts.where(F.col("n") >= least) if least else counts.limit(0)


def _table(values: DataFrame) -> HashTable:
    """Look-up table of a frame of keys and their values."""
    keys, numbers = values.toArrow().columns
    return HashTable(keys.to_numpy().view(np.uint64), numbers.to_numpy())


def _suffix(key: Column, length: int) -> Column:
    return key.bitwiseAND(F.lit((1 << (8 * length)) - 1))


def _joined(contexts: DataFrame, length: int) -> DataFrame:
    """Contexts of up to two bytes are few in any corpus, and each is asked for often."""
    return F.broadcast(contexts) if length <= 3 else contexts


def context_tables(counts: DataFrame) -> dict[int, DataFrame]:
    """What follows every context, by the length of context and next byte together.

    ``counts`` has the longest byte sequences (``key``, last byte lowest) and how
    often they occur (``n``).  A shorter context only learns from what the longer
    ones did not predict (update exclusion): it counts each longer sequence once.
    Each table has ``context``, ``following`` (probability by next byte) and
    ``escape`` (log10 price of asking the next shorter context).
    """
    levels = {ORDER + 1: counts}
    for length in range(ORDER, 0, -1):
        levels[length] = _stored(levels[length + 1].groupBy(_suffix(F.col("key"), length).alias("key"))
                                 .agg(F.count("*").alias("n")))
    single = counts.sparkSession.range(256).withColumnRenamed("id", "key").join(levels[1], "key", "left").select(
        F.col("key").cast("int").alias("byte"), (F.coalesce("n", F.lit(0)) + 1).alias("n"))
    tables = {1: _stored(single.agg(F.collect_list(F.struct("byte", "n")).alias("bytes"), F.sum("n").alias("total")).select(
        F.lit(0).cast("bigint").alias("context"),
        F.expr("map_from_entries(transform(bytes, x -> struct(x.byte, x.n / double(total))))").alias("following"),
        F.lit(0.0).alias("escape")))}
    for length in range(2, ORDER + 2):
        grouped = levels[length].groupBy(F.shiftright("key", 8).alias("context")).agg(
            F.collect_list(F.struct(_suffix(F.col("key"), 1).cast("int").alias("byte"), "n")).alias("bytes"),
            F.sum("n").alias("total"))
        shorter = tables[length - 1].select(F.col("context").alias("shorter"), F.col("following").alias("fallback"))
        # All that follows a context also follows the shorter one, so its probability there needs no escape.
        tables[length] = _stored(
            grouped.withColumn("shorter", _suffix(F.col("context"), length - 2))
            .join(_joined(shorter, length - 1), "shorter").select(
                "context",
                F.expr("map_from_entries(transform(bytes, x -> struct(x.byte, (x.n - 0.5D) / total)))").alias("following"),
                F.expr("""log10(size(bytes) / (2D * total)
                          / greatest(1D - aggregate(bytes, 0D, (sum, x) -> sum + fallback[x.byte]), 1e-9D))""").alias("escape")))
    return tables


def known_sequences(tables: dict[int, DataFrame]) -> DataFrame:
    """Log10 probability (``value``) of the last byte of every longest sequence of the corpus (``key``)."""
    return tables[ORDER + 1].select("context", F.explode("following").alias("byte", "share")).select(
        (F.shiftleft("context", 8) + F.col("byte")).alias("key"), F.log10("share").alias("value"))


def sequence_probabilities(keys: DataFrame, tables: dict[int, DataFrame]) -> DataFrame:
    """Log10 probability (``value``) of the last byte of any sequences (``key``) after the others."""
    out = keys.select("key", F.lit(0.0).alias("value"), F.lit(False).alias("found"))
    for length in range(ORDER + 1, 0, -1):
        share = F.element_at("following", _suffix(F.col("key"), 1).cast("int"))
        price = F.when(F.col("found"), 0.0).otherwise(F.coalesce(F.log10(share), "escape", F.lit(0.0)))
        out = (out.withColumn("context", F.shiftright(_suffix(F.col("key"), length), 8))
               .join(_joined(tables[length], length), "context", "left")
               .select("key", (F.col("value") + price).alias("value"), (F.col("found") | share.isNotNull()).alias("found")))
    return out.select("key", "value")


def _occurrences(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key of each text once, the text, and how often the key occurs in it."""
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]))[:len(keys)])
    return keys[first], texts[first], np.diff(np.append(first, len(keys)))


SCORED = ("doc_id bigint, row bigint, kind int, key bigint, times bigint, n_tokens bigint, n_known bigint, "
          "base double, score double")


def score_documents(documents: DataFrame, training: DataFrame, most_sequences: int = MOST_SEQUENCES,
                    most_words: int = MOST_WORDS) -> DataFrame:
    """Scores every row of ``documents`` (doc_id, text) by what ``training`` (text) holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in
    the training texts), ``train_tokens``, ``base_score`` (sum of the tokens'
    log10 frequencies, each count raised by one) and ``score`` (log10
    probability of the text's bytes under the context model).  NULL is empty
    text; repeated rows are scored each.  All training text is counted and the
    model keeps every context.  The ``most_sequences`` most frequent byte
    sequences and the ``most_words`` most frequent words are looked up in place,
    all others are joined; the scores do not depend on these numbers.
    """
    counts = _stored(corpus_counts(training), "kind")
    words = counts.where("kind = 0").select("key", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(total[0]), int(total[1])
    sequences = counts.where("kind = 1").select("key", "n")
    tables = context_tables(sequences)
    known = known_sequences(tables)
    likely = _table(_most_frequent(sequences, most_sequences).select("key").join(known, "key")
                    .select("key", F.col("value").cast("float")))
    frequent = _table(_most_frequent(words, most_words))
    floor = float(np.log10(tokens + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names = [field.split()[0] for field in SCORED.split(", ")]
        types = [{"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[field.split()[1]] for field in SCORED.split(", ")]

        def rows_of(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in zip(names, types)], names)

        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids = batch.column("doc_id")
            at = 0
            for part in steps(batch.column("text")):
                data, starts, lengths = padded_bytes(part, PAD)
                size = len(part)
                rows = row + np.arange(size)
                keys, texts = word_hashes(data, starts, lengths)
                n, found = frequent.find(keys)
                codes, _ = _grams(data, starts, lengths)
                value, likely_found = likely.find(codes)
                owners = np.repeat(np.arange(size), lengths + 1)
                # One row has what is known here; the rest of its words and sequences follow, to be joined.
                yield rows_of(size, doc_id=ids.slice(at, size), row=rows, n_tokens=np.bincount(texts, minlength=size),
                              n_known=np.bincount(texts, found, size).astype(np.int64),
                              base=np.bincount(texts, np.log10(n + 1.0), size), score=np.bincount(owners, value, size))
                for kind, rare, rare_texts in ((0, keys[~found], texts[~found]),
                                               (1, codes[~likely_found], owners[~likely_found])):
                    rare, rare_texts, times = _occurrences(rare, rare_texts)
                    for lo in range(0, len(rare), 100_000):
                        cut = slice(lo, lo + 100_000)
                        yield rows_of(len(rare[cut]), row=rows[rare_texts[cut]], kind=np.full(len(rare[cut]), kind),
                                      key=rare[cut].view(np.int64), times=times[cut])
                row, at = row + size, at + size

    scored = _stored(documents.select("doc_id", "text").mapInArrow(score, SCORED))
    rare = scored.where("kind is not null").select("row", "kind", "key", "times")
    new = rare.where("kind = 1").select("key").distinct().join(sequences, "key", "left_anti")
    values = (words.select(F.lit(0).alias("kind"), "key", F.log10(F.col("n") + 1).alias("value"))
              .unionByName(known.unionByName(sequence_probabilities(new, tables)).withColumn("kind", F.lit(1))))
    worth = F.col("times") * F.col("value")
    joined = rare.join(values, ["kind", "key"], "left").select(
        "row", F.when(F.expr("kind = 0 and value is not null"), F.col("times")).alias("n_known"),
        F.when(F.col("kind") == 0, worth).alias("base"), F.when(F.col("kind") == 1, worth).alias("score"))
    own = scored.where("kind is null").select("row", "doc_id", "n_tokens", "n_known", "base", "score")
    summed = own.unionByName(joined, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base"), F.sum("score").alias("score"))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * floor).alias("base_score"), "score")
