"""Fill-in-the-middle examples: a text's middle moves to its end, behind markers.

Both cuts fall between words (or lines).  Each byte of a text gets a class by what
it is and whether it ends a word, and a wavelet matrix over the classes counts any
of them up to any place.  Sums of such counts number the words, and bisection on
them finds where a word ends, so no list of words is ever built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.llm.buffers import padded_bytes, steps

# Classes of bytes.  A character of several bytes is one WORD byte and its TAIL.
WORD, WORD_END, TAIL, TAIL_END, SPACE, LINE = range(6)
CLASS_BITS = 3
# The classes whose last byte ends a unit.
UNITS = {"word": (WORD_END, TAIL_END), "line": (LINE,)}

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"


class WaveletMatrix:
    """Counts of small symbols in any beginning of a sequence, in time that depends on the symbols' bits only."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((bit, words, before, len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each of the places ``ends``."""
        first = np.zeros(1, np.int64)
        for bit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                    for at in (first, ends)]
            first, ends = (zeros + n for n in ones) if symbol >> bit & 1 else (first - ones[0], ends - ones[1])
        return ends - first


def _byte_classes() -> np.ndarray:
    table = np.full(256, WORD, np.uint8)
    table[128:192] = TAIL
    table[[32, 9, 11, 12, 13]] = SPACE
    table[10] = LINE
    return table


BYTE_CLASSES = _byte_classes()


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> np.ndarray:
    """Per text: its number of units, and the characters before the first and before the second cut.

    ``first`` and ``second`` are draws: with n units, a cut falls after (draw mod n + 1) of them.
    """
    data, starts, lengths = padded_bytes(texts, 0)
    classes, ends = BYTE_CLASSES[data], starts + lengths
    word = classes < SPACE
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[ends[lengths > 0] - 1] = word[ends[lengths > 0] - 1]
    matrix = WaveletMatrix(classes + closes, CLASS_BITS)

    def count(symbols: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in symbols)

    begun = count(UNITS[unit], starts)
    last_closed = count(UNITS[unit], ends) - count(UNITS[unit], np.maximum(ends - 1, starts))
    units = count(UNITS[unit], ends) - begun + ((lengths > 0) & (last_closed == 0))
    draws = np.stack([first, second]) % (units + 1)
    out = [units]
    for number in (draws.min(0), draws.max(0)):
        low, high = starts.copy(), ends.copy()  # the cut is the first place with so many units before it
        while (low < high).any():
            middle = (low + high) // 2
            enough = count(UNITS[unit], middle) - begun >= number
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        tails = count((TAIL, TAIL_END), low) - count((TAIL, TAIL_END), starts)
        out.append(low - starts - tails)
    return np.stack(out)


def _cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    @F.arrow_udf("units bigint, first bigint, second bigint")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found, at = [np.zeros((3, 0), np.int64)], 0
        for part in steps(texts):
            own = slice(at, at := at + len(part))
            found.append(cut_places(part, first.to_numpy()[own], second.to_numpy()[own], unit))
        return pa.StructArray.from_arrays(list(np.concatenate(found, 1)), ["units", "first", "second"])

    return cut(text, first, second)


def rearrange(documents: DataFrame, unit: str = "word", percent: int = 50, suffix_first_percent: int = 80,
              seed: int = 42) -> DataFrame:
    """Turns about ``percent`` of the texts into fill-in-the-middle examples.

    ``documents`` has doc_id and text.  Words take the white space before them
    along, and white space at the end of a text is a unit of its own; a line ends
    with its line feed.  All draws come from a hash of ``seed`` and doc_id, so a
    document is always cut alike.  Form ``psm`` has the prefix first and ``spm``
    the suffix; texts that are empty or hold a marker stay ``plain``, and so does
    the rest.  NULL texts count as empty, a NULL doc_id as an empty one.

    Returns one row per row: ``document`` (all its columns), ``units``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain), and ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("document.doc_id").cast("string"), F.lit(""))), 256)
    draws = {f"draw{i}": F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)}
    drawn = (documents.select(F.struct("*").alias("document"))
             .select("document", F.coalesce("document.text", F.lit("")).alias("text"), digest.alias("digest"))
             .select("document", "text", *[draw.alias(name) for name, draw in draws.items()]))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = drawn.select("document", "text", form.alias("form"),
                       _cuts(F.col("text"), F.col("draw0"), F.col("draw1"), unit).alias("cut"))

    def part(start: Column | int, end: Column) -> Column:
        return F.substring("text", F.lit(1) + start, end - start)

    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second, F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select(
        "document", F.col("cut.units").alias("units"), "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` turned into ``output``."""
    parts = F.split(output, MARKERS, 4)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
