"""Monthly totals: within the stated error of exact values, and only new months are read."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from kiezmarkt.operators import totals
from kiezmarkt.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


def test_last_month_describes_the_whole_table(spark, scratch):
    listings = read_table(spark, data_dir("sf0.01"), "listings")
    out = totals.update_market_totals(listings, f"{scratch}/totals").collect()
    rows = listings.filter("status = 'active'").select("id", "category", "seller_id", "price_cents").distinct().collect()
    last = {r.category: r for r in out if r.month == max(r.month for r in out)}
    assert set(last) == {r.category for r in rows}
    for category, got in last.items():
        own = [r for r in rows if r.category == category]
        prices = sorted(r.price_cents for r in own if r.price_cents is not None)
        sellers = len({r.seller_id for r in own if r.seller_id is not None})
        assert got.listings == len(own)
        assert abs(got.avg_price_cents - sum(prices) / len(prices)) < 1e-6
        assert got.sellers == sellers if sellers < 100 else abs(got.sellers - sellers) <= 0.05 * sellers
        middle, slack = (len(prices) + 1) / 2, max(1, 0.01 * len(prices))
        first, end = bisect_left(prices, got.median_price_cents) + 1, bisect_right(prices, got.median_price_cents)
        assert first <= end and first - slack <= middle <= end + slack


def test_later_months_use_stored_summaries(spark, scratch):
    listings = read_table(spark, data_dir("sf0.001"), "listings")
    early = listings.filter("created_at < timestamp_ntz'2025-03-01'")
    exact = ["month", "category", "listings", "avg_price_cents", "sellers"]
    once = totals.update_market_totals(listings, f"{scratch}/once").select(*exact).collect()
    totals.update_market_totals(early, f"{scratch}/steps")
    # A write that stopped leaves files without a marker.
    totals.summarise_months(listings).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/steps/months-stopped")
    # Earlier listings are not needed any more: other ones in their place change nothing.
    later = listings.filter("created_at >= timestamp_ntz'2025-03-01'").unionByName(early.withColumn("id", -F.col("id")))
    for _ in range(2):
        steps = totals.update_market_totals(later, f"{scratch}/steps").select(*exact).collect()
        assert_same_rows([tuple(r) for r in steps], [tuple(r) for r in once])
