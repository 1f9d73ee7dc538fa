"""Approximate statistics stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiezmarkt.operators import approx, pricing
from kiezmarkt.sources.tables import read_table
from tests.conftest import data_dir


def test_median_rank_within_one_percent(spark):
    listings = read_table(spark, data_dir("sf0.01"), "listings")
    got = {r.category: r for r in approx.approx_category_median_price(listings).collect()}
    priced = (listings.filter(F.col("status") == "active").dropDuplicates(["id"])
              .filter(F.col("price_cents").isNotNull()))
    groups: dict = {}
    for r in priced.select("category", "price_cents").collect():
        groups.setdefault(r.category, []).append(r.price_cents)
    assert got.keys() == groups.keys()
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat].listings == n
        value = got[cat].approx_median_cents
        ranks = [i + 1 for i, p in enumerate(prices) if p == value]
        assert ranks, cat
        allowed = max(1.0, 0.01 * n)
        middle = (n + 1) / 2
        assert min(abs(r - middle) for r in ranks) <= allowed, cat


def test_distinct_counts_within_five_percent(spark):
    listings = read_table(spark, data_dir("sf0.01"), "listings")
    got = {r.category: r for r in approx.approx_distinct_sellers(listings).collect()}
    exact = (listings.filter(F.col("status") == "active").groupBy("category")
             .agg(F.count_distinct("seller_id").alias("s"), F.count_distinct("city").alias("c")).collect())
    assert len(got) == len(exact)
    for r in exact:
        for want, have in ((r.s, got[r.category].sellers), (r.c, got[r.category].cities)):
            if want < 100:
                assert have == want
            else:
                assert abs(have - want) <= 0.05 * want


def test_positions_agree_away_from_thresholds(spark):
    listings = read_table(spark, data_dir("sf0.01"), "listings")
    exact = {r.id: r for r in pricing.peer_price_position(listings).collect()}
    got = {r.id: r for r in approx.approx_peer_price_position(listings).collect()}
    assert exact.keys() == got.keys()
    for k, e in exact.items():
        assert got[k].peers == e.peers
        if e.position is not None and abs(e.deviation_pct - 30) > 5 and abs(e.deviation_pct + 30) > 5:
            assert got[k].position == e.position, k


def test_one_method_for_small_and_large_categories(spark):
    """Hand-made prices: a category below the grid's resolution and one above it."""
    rows = [(i, "klein", 100 * (i + 1)) for i in range(12)] + [(100 + i, "gross", 1 + i % 4001) for i in range(9000)]
    listings = spark.createDataFrame([(i, c, p, "active", i % 7000, "x") for i, c, p in rows],
                                     "id long, category string, price_cents long, status string, seller_id long, city string")
    exact = {r.id: r for r in pricing.peer_price_position(listings).collect()}
    for r in approx.approx_peer_price_position(listings).collect():
        allowed = 0 if r.category == "klein" else 0.01 * 4001
        assert r.peers == exact[r.id].peers and abs(r.median_cents - exact[r.id].median_cents) <= allowed
    counts = {r.category: r.sellers for r in approx.approx_distinct_sellers(listings).collect()}
    assert counts["klein"] == 12 and abs(counts["gross"] - 7000) <= 350
