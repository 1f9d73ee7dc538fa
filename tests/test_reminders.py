"""Reminders from message and reply files that arrive in parts, with a restart between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kiezmarkt.sources import schemas
from kiezmarkt.streaming.reminders import stream_reply_reminders

START = dt.datetime(2026, 1, 1)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def append(spark, rows, columns: str, schema, folder: str) -> None:
    """Store rows with some columns of ``schema``; the others are null."""
    short = spark.createDataFrame(rows, columns)
    full = [F.col(f.name) if f.name in short.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    short.select(*full).coalesce(1).write.mode("append").parquet(folder)


def test_each_unanswered_message_gets_one_reminder(spark, scratch):
    """The messages and replies are made up for this test."""
    listings = spark.createDataFrame([(1, 5, "active"), (1, 5, "active"), (2, 5, "sold"), (3, 9, "active")],
                                     "id long, seller_id long, status string")
    sellers = spark.createDataFrame([(5,)], "id long")
    sent, logged = f"{scratch}/messages", f"{scratch}/replies"

    def messages(*rows):
        append(spark, list(rows), "request_id long, listing_id long, buyer_message string, sent_at timestamp_ntz", schemas.MESSAGES, sent)

    def replies(*rows):
        append(spark, list(rows), "id long, listing_id long, buyer_message string, created_at timestamp_ntz", schemas.REPLY_LOG, logged)

    def run(now=None):
        out = stream_reply_reminders(spark, sent, logged, listings, sellers, f"{scratch}/job", now)
        return sorted(tuple(r) for r in out.collect())

    messages((1, 1, "Noch da?", at(0)), (2, 1, "Noch da?", at(1)), (3, 1, None, at(0)), (4, 1, "Preis?", at(0)),
             (5, 2, "Noch da?", at(0)), (6, 3, "Noch da?", at(0)), (7, 1, "noch da?", at(0)))
    # The first reply comes after exactly 24 hours for message 1 and within them for message 2.
    replies((1, 1, "Noch da?", at(24)), (2, 1, "", at(3)), (3, 1, "Preis?", at(24.1)))
    assert run() == []
    # Days later: a re-delivery, a reply that arrives late but was given in time, and new messages.
    messages((4, 1, "Preis?", at(0)), (8, 1, "Farbe?", at(150)), (9, 1, "Abholung?", at(150)))
    replies((4, 1, "Farbe?", at(151)), (5, 1, "noch da?", at(2)))
    assert run() == []
    want = [(4, 1, 5, at(24)), (9, 1, 5, at(174))]
    assert run(now=at(2000)) == want
    assert run(now=at(2000)) == want
