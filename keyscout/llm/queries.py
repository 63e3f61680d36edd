"""Ready-to-run jobs over a folder of Parquet tables.

Each takes the session and the folder that holds ``documents``, ``embeddings``, ``pages`` and
``conversations``, and works on the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.llm import bpe, decontaminate, html_text, language_id, mixing, pii, quality, repeated_text, shingle_join, vector_links
from keyscout.llm.storage import saved

WORDS = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model fitted to four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_path())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    measures = saved(quality.measured(_table(spark, folder, "documents")).drop("text"), "quality-measures")
    return quality.judged(measures).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, folder, "pages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2 and 3 in turn."""
    docs = _table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
    mixed = mixing.mix(docs.select("doc_id", "source", size.alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def surrogate_key() -> str:
    """The secret in ``SURROGATE_KEY``; without one, a new secret that nobody keeps."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def replace_personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data, by ``key`` or :func:`surrogate_key`."""
    return pii.replace_entities(_table(spark, folder, "documents"), key or surrogate_key())


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.95."""
    return vector_links.near_duplicates(_table(spark, folder, "embeddings"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    rule = shingle_join.SimilarityRule(words=4, percent=85)
    return shingle_join.similar_documents(_table(spark, folder, "documents"), rule)


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from benchmark items, in windows of ten words."""
    found = decontaminate.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
