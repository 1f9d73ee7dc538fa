"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.llm import language_id, line_quality, minhash_dedup, packing
from kiezmarkt.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a recognised language; the identifier learns from the labelled ones."""
    model = language_id.fit_language_model(docs.filter(language_id.in_training_part()))
    return language_id.recognised_documents(docs, model)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist of boilerplate lines.

    Ids may be null or repeat with other texts, so verdicts are matched by all that they depend on.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "source", F.lit(0), "text"))
    rejected = line_quality.judge_documents(keyed, key="_row").filter("not kept").select(F.col("doc_id").alias("_row"))
    return keyed.join(rejected.distinct(), on="_row", how="left_anti").select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of each repeated row.

    Ids may be null or repeat with other texts, so groups are formed of rows, not of ids.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.lit(0), "text"))
    groups = minhash_dedup.find_near_duplicates(keyed.drop("doc_id"), key="_row").select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = keyed.select("_row", "doc_id").join(groups.distinct(), on="_row").groupBy("group").agg(first.alias("_row")).select("_row")
    return keyed.join(kept, on="_row", how="left_semi").dropDuplicates(["_row"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_corpus(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", one_per_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; each is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
