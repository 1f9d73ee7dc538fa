"""Sale times, sale chances and message threads on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kiezmarkt.operators import sales
from kiezmarkt.plans import market
from kiezmarkt.sources import schemas
from kiezmarkt.sources.tables import read_table
from tests.conftest import data_dir

DAY = dt.datetime(2026, 1, 1)


def at(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def listing_rows(spark, rows):
    """Listings from (id, category, price_cents, created_at); every other column is null."""
    names = ["id", "category", "price_cents", "created_at"]
    short = spark.createDataFrame(rows, "id long, category string, price_cents long, created_at timestamp_ntz")
    return short.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.LISTINGS])


def test_time_to_sale_ignores_sales_that_fell_through(spark):
    listings = listing_rows(spark, [(1, "Sport", 999, DAY), (1, "Sport", 999, DAY), (2, "Sport", 500, DAY),
                                    (3, "Sport", 0, DAY), (4, None, 1000, DAY), (5, "Sport", None, DAY)])
    changes = spark.createDataFrame(
        [(1, 1, "sold", at(1.5)), (1, 1, "sold", at(1.5)), (2, 2, "sold", at(4)), (3, 3, "sold", at(1)),
         (4, 3, "active", at(1)), (5, 4, "sold", at(-1)), (6, 2, None, at(9))], schemas.STATUS_CHANGES)
    got = {tuple(r) for r in sales.time_to_sale(listings, changes).collect()}
    assert got == {("Sport", 0, 3, 2, 2.75, 2.75), (None, 10, 1, 0, None, None)}


def test_sale_chance_agrees_with_the_share_sold_per_band(spark):
    folder = data_dir("sf0.01")
    chance = market.learn_sale_chance(spark, folder)
    listings, changes = (read_table(spark, folder, n) for n in ("listings", "status_changes"))
    priced = listings.filter("price_cents IS NOT NULL").select("id", "price_cents", "created_at").distinct()
    end = changes.agg(F.max("changed_at")).collect()[0][0]
    rows = (sales.with_sale_days(priced, changes).filter(F.col("created_at") <= F.lit(end - dt.timedelta(days=30)))
            .join(chance, "id").groupBy(sales.price_band().alias("band"))
            .agg(F.count("*").alias("n"), F.avg("sale_chance").alias("mean"),
                 F.avg(F.coalesce(F.col("days") <= 30, F.lit(False)).cast("int")).alias("share")).collect())
    assert chance.count() == priced.count()
    assert any(r.n >= 1000 for r in rows)
    assert all(abs(r["mean"] - r.share) < 0.03 for r in rows if r.n >= 1000)


def test_sale_chance_without_any_sale_history(spark):
    listings = listing_rows(spark, [(1, "Sport", 999, DAY)])
    changes = spark.createDataFrame([], schemas.STATUS_CHANGES)
    assert [tuple(r) for r in sales.learn_sale_chance(listings, changes).collect()] == [(1, 0.5)]


def test_threads_tell_follow_ups_from_repeat_buyers(spark):
    rows = [(1, 10, at(2)), (2, 10, at(1)), (3, 11, at(1)), (4, 10, at(3)), (4, 10, at(3)), (5, 10, at(0))]
    messages = spark.createDataFrame(rows, "request_id long, listing_id long, sent_at timestamp_ntz")
    senders = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None)], schemas.MESSAGE_SENDERS)
    got = {r.request_id: (r.kind, r.position, r.previous_request_id)
           for r in sales.message_threads(messages, senders).collect()}
    assert got == {2: ("new_buyer", 1, None), 3: ("repeat_buyer", 1, None), 1: ("follow_up", 2, 2),
                   4: ("unknown", None, None), 5: ("unknown", None, None)}
