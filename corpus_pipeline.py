"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept, as a written table,
and the folder of the source tables.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.llm import mixing, packing, personal_data, simhash, toxicity
from aerolap.llm.queries import tokenizer_file
from aerolap.operators.joins import bounded_broadcast
from aerolap.session import checkpoint_dir
from aerolap.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that are likelier clean than toxic; texts that are NULL or empty stay."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(F.coalesce(F.length("text"), F.lit(0)).eqNullSafe(0) | (model.score(F.col("text")) < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Texts without a word, NULL among them, are copies of each other.  Rows that
    share an id and their text count as one; among different texts with one id,
    those of different groups all stay.
    """
    return simhash.keep_first(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and keeps ``n_chars`` true to the text."""
    finder = personal_data.fit(docs)
    redacted = docs.withColumn("text", finder.redact(F.col("text")))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents in the order in which training should meet them, by target weights of the sources."""
    size = F.length("text")
    mixed = mixing.mix(docs, mixing.tempered_shares(docs, size), size)
    return mixed.orderBy("slot", "place").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences, along the order in which they were written; returns each piece's place."""
    file = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("int").alias("file")
    rows = docs.select("doc_id", "text", file, F.col("_metadata.row_index").alias("row"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("file").agg((F.max("row") + 1).alias("held")).select(
        "file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("begin"))
    return packing.pack(rows.join(bounded_broadcast(begins), "file"), tokenizer_file(), place=F.col("begin") + F.col("row"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each one's result is written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
