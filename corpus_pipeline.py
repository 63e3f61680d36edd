"""From raw documents to token ids, in five stages that each work on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscout.llm import bpe, mixing, pii, quality, shingle_join
from keyscout.llm.queries import WORDS, surrogate_key, tokenizer_path
from keyscout.sources import fs


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.judge(docs).filter("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates: five-word shingles, 80% alike."""
    groups = shingle_join.similar_documents(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts surrogates in place of personal data; ``SURROGATE_KEY`` makes them the same in every run."""
    replaced = pii.replace_entities(docs, surrogate_key()).withColumn("n_chars", F.length("text").cast("bigint"))
    return replaced.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that the sources' words reach their target shares."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
    copies = mixing.mix(docs.select("doc_id", "source", size.alias("size"))).filter("copies > 0")
    taken = copies.select("doc_id", F.expr("explode(sequence(1L, copies))").alias("copy"))
    return docs.join(taken, "doc_id").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids``: every text as token ids."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path()).select(
        "doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; each stage's rows are written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fs.fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
