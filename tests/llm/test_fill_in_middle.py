"""Fill-in-the-middle examples against plain cutting.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolap.llm.fill_in_middle import WaveletMatrix, rearrange, restore
from aerolap.llm.queries import fill_in_middle_examples

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


def plain_example(doc_id, text, unit):
    """Number of units, form, characters of prefix and middle, and output, from a list of the units."""
    text = text or ""
    found = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(found) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(found[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(found), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    alphabet = list("ab<PSM> \t\n\r\x0b\x0c\x00") + ["é", "漢", "😀", "\u00a0", "\u2003"]
    rows = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "  "), (403, "a<P>b c"), (404, "é" * 100_000), (405, "a " * 100_000),
             (None, "no id here"), (1, rows[1][1]), (1, "another text")]
    return rows


@pytest.mark.parametrize("unit", ["word", "line"])
def test_examples_equal_plain_cutting_and_can_be_undone(spark, texts, unit):
    # Columns named like those of the result must not get in the way.
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id bigint, text string, form string, units int")
    got = rearrange(df, unit).select("document.doc_id", "document.text", "document.units", F.struct(
        "units", "form", "prefix_chars", "middle_chars", "output").alias("made"),
        restore(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row.made) == plain_example(row.doc_id, row.text, unit)
        assert row.back == (row.text or "")
    assert {row.made.form for row in got} == {"plain", "spm", "psm"}


def test_wavelet_matrix_counts_every_beginning():
    symbols = np.random.default_rng(3).integers(0, 6, 333).astype(np.uint8)
    places = np.arange(334)
    matrix = WaveletMatrix(symbols, 3)
    for symbol in range(8):
        assert (matrix.rank(symbol, places) == np.append(0, np.cumsum(symbols == symbol))).all()
    assert WaveletMatrix(symbols[:0], 3).rank(1, np.zeros(1, np.int64)) == 0


def test_whole_table_query_gives_digests(spark, texts, scratch_dir):
    unique = [(i, t) for i, t in texts if i is not None and i > 1]
    spark.createDataFrame(unique, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in fill_in_middle_examples(spark, scratch_dir).collect()}
    assert len(got) == len(unique)
    for doc_id, text in unique:
        n, form, prefix, middle, output = plain_example(doc_id, text, "word")
        row = got[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    assert rearrange(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
