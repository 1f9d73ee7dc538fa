"""Lines that many documents share, kept in one of them and removed from all others.

Every line is normalised and hashed, and the distinct documents of each hash are counted. Only
hashes travel between tasks: a document learns the positions of the lines that it loses and is
put together again from the stretches between them. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import stored

BLANKS = " \t\n\v\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Shorter lines, such as headings and greetings, repeat by chance.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Stands for a missing document id, below every other one.
NO_ID = -(1 << 63)


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def small_letters(line: Column) -> Column:
    """A-Z in lower case and all else as it is; lines of ASCII alone take the faster built-in way."""
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, CAPITALS, SMALL))


def long_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """``doc``, ``body`` (a hash of the whole text), ``at`` and two hashes of each line's key.

    Two independent 64-bit hashes tell lines apart even among a trillion of them.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(_text(text)).alias("body"),
                       F.split(_text(text), "\n").alias("lines"))
    # Hashed before they are exploded, so each line is normalised once and no text is copied per line.
    bare = F.transform("lines", lambda line: F.btrim(line, F.lit(BLANKS)))
    folded = F.transform(bare, lambda line: F.when(F.length(line) >= min_chars, small_letters(line)))
    hashes = F.transform(folded, lambda line: F.when(line.isNotNull(), F.struct(
        F.xxhash64(line).alias("code"), F.xxhash64(F.lit(1), line).alias("check"))))
    return rows.select("doc", "body", F.posexplode(hashes).alias("at", "line")).filter("line is not null").select(
        "doc", "body", "at", "line.code", "line.check")


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without the lines that it shares with ``min_documents`` others or more.

    Lines end at line feeds. They are compared without ASCII white space at either end and
    without regard to the case of A-Z; those of at least ``min_chars`` characters that at least
    ``min_documents`` documents hold stay only in the document with the largest id. Returns
    ``doc_id``, ``text`` (the lines left, joined by line feeds), ``n_lines`` (before) and
    ``n_dropped``. A null or empty text is one empty line. Rows with the same id count as one
    document and are each returned; rows without an id count as one document below all others.
    Other columns are ignored, and an empty table gives no rows.
    """
    lines = stored(long_lines(docs, key, text, min_chars), "line-hashes")
    shared = stored(lines.groupBy("code", "check").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                    .filter(F.col("n") >= min_documents), "shared-lines")
    # A line may stand in a third of all documents; the rows of such lines are dealt to many tasks.
    found = spread_join(lines, shared.withColumnRenamed("check", "_check").drop("n"), "code", hot_keys(shared, "code"),
                        by=["doc", "at"])
    lost = (found.filter((F.col("check") == F.col("_check")) & (F.col("doc") < F.col("keeper")))
            .groupBy("doc", "body").agg(F.sort_array(F.collect_set("at")).alias("lost")))
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc"),
                       _text(text).alias("text")).withColumn("body", F.xxhash64("text"))
    rows = rows.join(lost, on=["doc", "body"], how="left").select(
        "doc_id", "text", F.split("text", "\n").alias("lines"), F.coalesce("lost", F.array().cast("array<int>")).alias("lost"))
    n_lost = F.size("lost")
    start = lambda i: F.when(i == 0, 0).otherwise(F.get("lost", i - 1) + 1)
    stop = lambda i: F.when(i == n_lost, F.size("lines")).otherwise(F.get("lost", i))
    stretches = F.transform(F.sequence(F.lit(0), n_lost), lambda i: F.slice("lines", start(i) + 1, stop(i) - start(i)))
    kept = F.when(n_lost == 0, F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return rows.select("doc_id", kept.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       n_lost.cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted and dropped per document, with a checksum of the text that is left."""
    kept = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
