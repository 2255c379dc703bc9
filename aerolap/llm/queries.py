"""The training-data operators applied to the corpus tables, with production settings.

Every function takes the session and the folder of the tables, reads the whole
table and returns a result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.llm import (conversations, fill_in_middle, language_model, languages, mixing, neighbours, packing,
                         personal_data, phrases, simhash, toxicity, url_filter, whitening)
from aerolap.sources.tables import read_table


def _remainder(divisor: int) -> Column:
    """A stable split of documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix where sources count by the square root of their size."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.length("text").alias("size"))
    shares = mixing.tempered_shares(documents, F.col("size"))
    return mixing.mix(documents, shares, F.col("size")).select("document.doc_id", "document.source", "block", "slot", "place")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return conversations.render_conversations(read_table(spark, tables_dir, "conversations"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of well-formed spans, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = personal_data.fit(documents).spans(F.col("text"))
    exact = F.filter("found", lambda s: ~s["learned"])

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal_data.KINDS]
    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = language_model.score_documents(documents, documents.where(_remainder(7) != 2))
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences of 2048."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file())


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document."""
    return phrases.compare_with_next(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels; a fifth of the documents is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(_remainder(5) != 0))
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; a third of them is held out of the training."""
    documents = read_table(spark, tables_dir, "documents")
    model = languages.fit(documents.where(_remainder(3) != 1))
    return (documents.select("doc_id", "text").select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), model.predict(F.col("text")).alias("found"))
        .select("doc_id", "held_out", "found.*"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example or plain text: its cuts, and digests of the result and of the way back."""
    examples = fill_in_middle.rearrange(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return examples.select(
        "document.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rules and by what labelled texts its host shows."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    judged = url_filter.judge(read_table(spark, tables_dir, "pages"), "html", read_table(spark, tables_dir, "documents"), labels,
                              ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "bad_share", "least_bad_share")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, each in a row of its own."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    white = whitening.whiten(vectors, whitening.fixed_point(F.col("embedding"), 1024, 100_000), components=8)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vector.vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
