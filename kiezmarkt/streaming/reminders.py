"""Reminders for buyer messages that got no reply within a day, as a continuous job."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.operators.common import active_listings, frequent_keys, spread_join, with_existing_seller
from kiezmarkt.session import job_folder
from kiezmarkt.sources import schemas
from kiezmarkt.sources.changes import current_tables
from kiezmarkt.sources.tables import read_table, table_path
from kiezmarkt.streaming.jobs import _event_time, read_stream

# How late a message or reply may arrive and still count.
LATENESS = timedelta(days=10)
REPLY_WITHIN = timedelta(hours=24)
REMINDERS = "request_id long, listing_id long, seller_id long, due_at timestamp_ntz"
# Listing id of clock rows; no listing has it.
CLOCK = -1


def _advance(spark: SparkSession, clock: str, now: datetime | None) -> None:
    """Add a row to the clock, or none, which makes sure that its folder exists."""
    rows = [] if now is None else [(f"{now:%Y-%m-%d %H:%M:%S.%f}",)]
    (spark.createDataFrame(rows, "at string").select(F.col("at").cast("timestamp_ntz").alias("at"))
     .coalesce(1).write.mode("append").parquet(clock))


def stream_reply_reminders(spark: SparkSession, messages: str, replies: str, listings: DataFrame, sellers: DataFrame,
                           folder: str, now: datetime | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One reminder for each message about an available listing that got no reply within 24 hours.

    ``messages`` and ``replies`` are streams joined on listing, text and time. A message waits in the
    join's state until no reply in time can arrive any more; if none came, its reminder is written,
    once. Progress and state lie below ``folder``, so a later run carries on where the last one
    stopped. Time moves on with the rows that arrive. When the streams have ended, ``now`` tells how
    late it is, which settles the messages still waiting; rows older than that by more than
    ten days no longer count afterwards.
    """
    clock, sink = f"{folder}/clock", f"{folder}/reminders"
    _advance(spark, clock, None)
    offers = with_existing_seller(active_listings(listings, "seller_id"), sellers).withColumnRenamed("id", "listing_id")
    hot = frequent_keys(spark.read.schema(schemas.MESSAGES).parquet(messages), "listing_id")

    def run() -> None:
        ticks = spark.readStream.schema("at timestamp_ntz").parquet(clock)
        text = F.coalesce("buyer_message", F.lit("")).alias("text")
        sent = read_stream(spark, messages, schemas.MESSAGES, files_per_batch).select("request_id", "listing_id", text, "sent_at")
        sent = sent.union(ticks.select(F.lit(None).cast("long"), F.lit(CLOCK).cast("long"), F.lit(""), "at"))
        sent = _event_time(sent, "sent_at", f"{LATENESS.days} days").dropDuplicatesWithinWatermark(["request_id"])
        waiting = spread_join(sent, offers, "listing_id", hot, by=["request_id"])
        logged = read_stream(spark, replies, schemas.REPLY_LOG, files_per_batch).select(
            F.col("listing_id").alias("about"), text.alias("answered"), "created_at")
        logged = logged.union(ticks.select(F.lit(CLOCK).cast("long"), F.lit(""), "at"))
        logged = _event_time(logged, "created_at", f"{LATENESS.days} days").withColumnRenamed("_event", "_reply")
        hours = int(REPLY_WITHIN.total_seconds() // 3600)
        in_time = F.col("_reply").between(F.col("_event"), F.col("_event") + F.expr(f"INTERVAL {hours} HOURS"))
        same = (F.col("listing_id") == F.col("about")) & (F.col("text") == F.col("answered"))
        late = waiting.join(logged, on=same & in_time, how="left").filter("about is null")
        due = F.col("sent_at") + F.expr(f"INTERVAL {hours} HOURS")
        (late.select("request_id", "listing_id", "seller_id", due.alias("due_at")).writeStream.format("parquet")
         .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append").trigger(availableNow=True)
         .start(sink).awaitTermination())

    run()
    if now is not None:
        _advance(spark, clock, now)
        run()
    return spark.read.schema(REMINDERS).parquet(sink)


def reply_reminders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reminders for all messages of the folder, once its tables have ended and time has run on."""
    listings, sellers = current_tables(spark, folder, "listings", "sellers")
    ends = [read_table(spark, folder, t).agg(F.date_format(F.max(c), "yyyy-MM-dd HH:mm:ss")).collect()[0][0]
            for t, c in (("messages", "sent_at"), ("reply_log", "created_at"))]
    last = max((datetime.fromisoformat(e) for e in ends if e), default=datetime(2024, 1, 1))
    return stream_reply_reminders(spark, table_path(folder, "messages"), table_path(folder, "reply_log"), listings, sellers,
                                  job_folder(spark, "reply-reminders"), last + LATENESS + 2 * REPLY_WITHIN)
