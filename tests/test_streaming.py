"""Streams fed file by file, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from kiezmarkt.operators import replies
from kiezmarkt.plans import jobs
from kiezmarkt.sources.changes import Market
from kiezmarkt.sources.tables import read_table
from kiezmarkt.streaming import jobs as streams
from tests.conftest import assert_same_rows, data_dir

NOW = dt.datetime(2027, 1, 1, 12, 0, 0)


def split_into_files(df, folder: str, parts: int, key: str):
    """Write ``df`` as ``parts`` Parquet files, ordered by ``key``; returns the file folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_files(spark, paths, target: str):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(target)


def test_hourly_intents_survive_restart(spark, scratch):
    messages = read_table(spark, data_dir("sf0.001"), "messages")
    # Re-deliveries in a later file than the first copy.
    again = messages.orderBy("request_id").limit(30)
    parts = split_into_files(messages, f"{scratch}/parts", 3, "request_id")
    copy_files(spark, parts[:2], f"{scratch}/stream")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    streams.stream_message_intents_hourly(spark, f"{scratch}/stream", sink, ckpt)
    copy_files(spark, parts[2:], f"{scratch}/stream")
    again.coalesce(1).write.mode("append").parquet(f"{scratch}/stream")
    out = streams.stream_message_intents_hourly(spark, f"{scratch}/stream", sink, ckpt)
    typed = replies.classify_intent(messages).join(messages.dropDuplicates(["request_id"]), "request_id")
    want = (typed.groupBy(F.date_trunc("hour", "sent_at").alias("window_start"), "reply_type")
            .agg(F.count("*").alias("messages")))
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in want.collect()])


def test_enrichment_drops_later_repeats(spark, scratch):
    listings = read_table(spark, data_dir("sf0.001"), "listings")
    parts = split_into_files(listings, f"{scratch}/parts", 2, "id")
    copy_files(spark, parts[:1], f"{scratch}/stream")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    streams.stream_listing_enrichment(spark, f"{scratch}/stream", sink, ckpt)
    copy_files(spark, parts[1:] + parts[:1], f"{scratch}/stream")
    out = streams.stream_listing_enrichment(spark, f"{scratch}/stream", sink, ckpt)
    assert out.count() == listings.select("id").distinct().count() == out.select("id").distinct().count()


def test_stream_replies_match_batch_after_restart(spark, scratch):
    folder = data_dir("sf0.001")
    messages, listings, sellers = (read_table(spark, folder, n) for n in ("messages", "listings", "sellers"))
    parts = split_into_files(messages, f"{scratch}/parts", 3, "request_id")
    market, ckpt = Market(spark, folder, scratch), f"{scratch}/ckpt"
    copy_files(spark, parts[:1], f"{scratch}/stream")
    streams.stream_auto_reply(spark, f"{scratch}/stream", market, sellers, ckpt, NOW)
    copy_files(spark, parts[1:] + parts[:1], f"{scratch}/stream")
    out = streams.stream_auto_reply(spark, f"{scratch}/stream", market, sellers, ckpt, NOW)
    batch = jobs.answer_and_log(Market(spark, folder, f"{scratch}/batch"), messages, listings, sellers, NOW)
    cols = ["request_id", "listing_id", "reply_type", "confidence", "negotiable", "offer_eur", "reply"]
    assert_same_rows([tuple(r) for r in out.select(*cols).collect()],
                     [tuple(r) for r in batch.select(*cols).collect()])
    assert out.select("log_id").distinct().count() == out.count()


def test_stream_totals_equal_batch_totals(spark, scratch):
    from kiezmarkt.operators.catalog import marketplace_totals

    listings = read_table(spark, data_dir("sf0.001"), "listings")
    parts = split_into_files(listings, f"{scratch}/parts", 2, "id")
    copy_files(spark, parts[:1], f"{scratch}/stream")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    streams.stream_marketplace_totals(spark, f"{scratch}/stream", sink, ckpt)
    copy_files(spark, parts[1:] + parts[:1], f"{scratch}/stream")
    out = streams.stream_marketplace_totals(spark, f"{scratch}/stream", sink, ckpt)
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in marketplace_totals(listings).collect()])


def test_enrichment_with_bounded_state_keeps_each_id_once(spark, scratch):
    listings = read_table(spark, data_dir("sf0.001"), "listings")
    parts = split_into_files(listings, f"{scratch}/parts", 2, "id")
    copy_files(spark, parts + parts[:1], f"{scratch}/stream")
    out = streams.stream_listing_enrichment(spark, f"{scratch}/stream", f"{scratch}/sink", f"{scratch}/ckpt",
                                            lateness="3650 days")
    assert out.count() == listings.select("id").distinct().count() == out.select("id").distinct().count()
