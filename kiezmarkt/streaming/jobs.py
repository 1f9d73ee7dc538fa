"""Continuous jobs: listings and buyer messages read as file streams.

Each job keeps its progress in a checkpoint folder, so a restart resumes where it stopped.
Repeats that arrive in a later micro-batch are dropped with streaming de-duplication state,
bounded by a watermark on the event time; aggregates that must accept late rows keep their
windows open for the allowed lateness.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.functions.text import (add_category, brand_of, condition_of, defects_of, intent_of,
                                      joined_text, lower_text)
from kiezmarkt.session import job_folder
from kiezmarkt.sources import schemas, store
from kiezmarkt.sources.changes import NEW_REPLIES, Market, market_of
from kiezmarkt.sources.tables import read_table, table_path

# Messages sent before this moment are left to the stream where both kinds of jobs answer.
SWITCH_AT = datetime(2026, 1, 1)


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream of new files, in file order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    p, fs = store._fs_path(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _event_time(df: DataFrame, column: str, lateness: str) -> DataFrame:
    """Watermark on a wall-clock column; the zone-less column itself stays for grouping."""
    return df.withColumn("_event", F.col(column).cast("timestamp")).withWatermark("_event", lateness)


def _run(query) -> None:
    query.awaitTermination()


def enrich_listings(listings: DataFrame) -> DataFrame:
    """Rule results for each listing from its title and description joined by a space."""
    text = joined_text(F.col("title"), F.col("description"))
    staged = listings.select("id", text.alias("_t"))
    staged = staged.select("id", brand_of("_t").alias("rule_brand"),
                           defects_of("_t").alias("rule_defects"), "_t")
    staged = add_category(staged, "_t", prefix="rule_")
    return staged.select("id", "rule_category", "rule_subcategory",
                         F.col("rule_category_confidence").alias("rule_confidence"), "rule_brand",
                         "rule_defects",
                         condition_of("_t", "rule_defects")["condition"].alias("rule_condition"))


def _unique_listings(stream: DataFrame, lateness: str | None) -> DataFrame:
    """Each listing id once. Without ``lateness`` every id seen stays in state (exact for any
    arrival order); with it, ids leave the state once their created_at is that far behind
    the newest one, which bounds the state when repeats are known to arrive within it."""
    if lateness is None:
        return stream.dropDuplicates(["id"])
    return _event_time(stream, "created_at", lateness).dropDuplicatesWithinWatermark(["id"])


def stream_listing_enrichment(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str | None = None) -> DataFrame:
    """Enrich listings as they arrive and append them to a sink table, each id once.

    The stream runs until the available files are processed, and the sink is read back.
    """
    stream = read_stream(spark, source, schemas.LISTINGS)
    unique = _unique_listings(stream, lateness)
    q = (enrich_listings(unique).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    _run(q)
    return spark.read.parquet(sink)


def _updates_sink(counts: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an aggregate in update mode, writing each micro-batch's changed rows to its epoch.

    Keys are calendar days or hours times a small label set, so the state stays small; late
    rows within the allowed lateness still change their counts, and the latest row of each key
    is its current value.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{sink}/epoch={epoch}")

    q = (counts.writeStream.foreachBatch(write).outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value of every key of an update-mode sink: its row from the latest epoch."""
    from pyspark.sql import Window

    rows = spark.read.option("basePath", sink).parquet(f"{sink}/epoch=*").dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "epoch")


def stream_new_listings_daily(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str = "90 days") -> DataFrame:
    """Distinct new listings per calendar day and category, accepting rows up to ``lateness`` late."""
    stream = _event_time(read_stream(spark, source, schemas.LISTINGS), "created_at", lateness)
    unique = stream.dropDuplicatesWithinWatermark(["id"])
    counts = (unique.groupBy(F.to_date("created_at").alias("day"), "category")
              .agg(F.count("*").alias("new_listings"),
                   F.count_if(F.col("status") == "active").alias("active")))
    _updates_sink(counts, sink, checkpoint)
    return latest_rows(spark, sink, ["day", "category"])


def stream_message_intents_hourly(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                  lateness: str = "30 days") -> DataFrame:
    """Distinct messages per hour and reply type, with messages up to ``lateness`` late counted."""
    stream = _event_time(read_stream(spark, source, schemas.MESSAGES), "sent_at", lateness)
    unique = stream.dropDuplicatesWithinWatermark(["request_id"])
    typed = (unique.withColumn("_text", lower_text(F.col("buyer_message")))
             .withColumn("reply_type", intent_of("_text")).drop("_text"))
    counts = (typed.groupBy(F.date_trunc("hour", "sent_at").alias("window_start"), "reply_type")
              .agg(F.count("*").alias("messages")))
    _updates_sink(counts, sink, checkpoint)
    return latest_rows(spark, sink, ["window_start", "reply_type"])


def stream_marketplace_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str | None = None) -> DataFrame:
    """Market totals kept current while listings stream in.

    The stream maintains per-id rows once (de-duplication state) and, per micro-batch, merges
    count, price sum and the seller and category sets of that batch into running totals; the
    sets stay bounded by distinct sellers and categories. The running state is a small table
    rewritten per batch under the checkpoint folder.
    """
    stream = _unique_listings(read_stream(spark, source, schemas.LISTINGS), lateness)
    active = stream.filter(F.col("status") == "active").select("id", "seller_id", "category", "price_cents")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # read several times below
        parts = (batch.select(F.lit("seller").alias("kind"), F.col("seller_id").cast("string").alias("value"))
                 .filter(F.col("value").isNotNull())
                 .unionByName(batch.select(F.lit("category").alias("kind"), F.col("category").alias("value"))
                              .filter(F.col("value").isNotNull()))
                 .dropDuplicates())
        parts.write.mode("append").parquet(f"{sink}/distinct/epoch={epoch}")
        (batch.agg(F.count("*").alias("n"), F.sum(F.col("price_cents").cast("double")).alias("s"),
                   F.count("price_cents").alias("c"))
         .write.mode("append").parquet(f"{sink}/sums/epoch={epoch}"))
        batch.unpersist()

    q = (active.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return totals_from_sink(spark, sink)


def totals_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The single totals row from the per-batch partial results of the totals stream.

    A batch that was retried after a failure wrote its epoch folder again with the same
    content, so each epoch is counted once.
    """
    if not store.exists(spark, f"{sink}/sums"):
        return spark.createDataFrame([(0, None, 0, 0)], "total long, avg_price_cents double, sellers long, categories long")
    sums = (spark.read.parquet(f"{sink}/sums").dropDuplicates(["epoch"])
            .select(F.lit("sum").alias("kind"), F.lit(None).cast("string").alias("value"), "n", "s", "c"))
    distinct = (spark.read.parquet(f"{sink}/distinct").select("kind", "value").dropDuplicates()
                .select("kind", "value", *[F.lit(None).cast(t).alias(c)
                                           for c, t in (("n", "long"), ("s", "double"), ("c", "long"))]))
    both = sums.unionByName(distinct)
    return both.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                    F.try_divide(F.sum("s"), F.sum("c")).alias("avg_price_cents"),
                    F.count_if(F.col("kind") == "seller").alias("sellers"),
                    F.count_if(F.col("kind") == "category").alias("categories"))


def stream_auto_reply(spark: SparkSession, source: str, market: Market, sellers: DataFrame, checkpoint: str,
                      now: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Answer messages as they arrive and log each reply exactly once; with ``until``, those sent before.

    Every micro-batch is answered by the batch job against the listings as they were at the start.
    Both use one reply log and skip messages it answers already, so a retried micro-batch, a
    re-delivery in a later one or a batch job on the same messages adds nothing.
    """
    from kiezmarkt.plans.jobs import REPLY_OUTPUT, answer_and_log

    stream, listings = read_stream(spark, source, schemas.MESSAGES), market.listings()
    if until is not None:
        stream = stream.filter(F.col("sent_at") < F.lit(until.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))

    def answer(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # read several times below
        if not batch.isEmpty():
            answer_and_log(market, batch, listings, sellers, now or datetime.now())
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    out = market.new_replies()
    if out is None:
        out = spark.createDataFrame([], NEW_REPLIES)
    return out.withColumnRenamed("id", "log_id").select(*REPLY_OUTPUT)


# --- (spark, folder) wrappers: each run streams the folder's table into its job folder ----

def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = job_folder(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def listing_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listings through the keyword rules into a sink table."""
    sink, ckpt = _folders(spark, "stream-enrichment")
    return stream_listing_enrichment(spark, table_path(folder, "listings"), sink, ckpt)


def new_listings_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream daily new-listing counts per category, accepting late rows."""
    sink, ckpt = _folders(spark, "stream-daily")
    return stream_new_listings_daily(spark, table_path(folder, "listings"), sink, ckpt)


def message_intents_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly message counts per reply type, accepting late rows."""
    sink, ckpt = _folders(spark, "stream-intents")
    return stream_message_intents_hourly(spark, table_path(folder, "messages"), sink, ckpt)


def marketplace_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running market totals over the listings."""
    sink, ckpt = _folders(spark, "stream-totals")
    return stream_marketplace_totals(spark, table_path(folder, "listings"), sink, ckpt)


def auto_reply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream auto-replies to buyer messages, logging each reply once."""
    from kiezmarkt.plans.jobs import BATCH_NOW

    _, ckpt = _folders(spark, "stream-replies")
    return stream_auto_reply(spark, table_path(folder, "messages"), market_of(spark, folder, "logged-replies"),
                             read_table(spark, folder, "sellers"), ckpt, BATCH_NOW)


def answer_by_stream_and_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Answer earlier messages by the stream and the rest by the batch job, into one reply log."""
    from kiezmarkt.plans.jobs import BATCH_NOW, answer_and_log

    market = market_of(spark, folder, "logged-replies")
    messages, sellers = read_table(spark, folder, "messages"), read_table(spark, folder, "sellers")
    _, ckpt = _folders(spark, f"stream-replies-{SWITCH_AT:%Y-%m-%d}")
    stream_auto_reply(spark, table_path(folder, "messages"), market, sellers, ckpt, BATCH_NOW, until=SWITCH_AT)
    answered = answer_and_log(market, messages, market.listings(), sellers, BATCH_NOW)
    sent = messages.select("request_id", F.when(F.col("sent_at") < F.lit(f"{SWITCH_AT}").cast("timestamp_ntz"), "stream")
                           .otherwise("batch").alias("answered_by")).distinct()
    return answered.join(sent, on="request_id").select("request_id", "listing_id", "log_id", "answered_by", "reply_type", "confidence")
