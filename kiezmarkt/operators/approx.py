"""Fast estimates of market statistics with stated error bounds.

Sketches merge map-side, so a category holding a large share of all listings costs one small
sketch per partition. They are exact for small groups by construction, so one method serves
every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import RULES
from kiezmarkt.operators.common import active_listings, distinct_listings, join_small
from kiezmarkt.operators.pricing import PEER_COLUMNS
from kiezmarkt.session import checkpointed

# Quantile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Distinct counts keep 2 ** THETA_BITS hashes: exact below that, 0.8% standard error above.
THETA_BITS = 14
# Steps of the price grid per category; up to as many prices it holds every single one.
GRID_STEPS = 2_000


def approx_category_median_price(listings: DataFrame) -> DataFrame:
    """Per category: exact count of priced active listings and an approximate median price."""
    priced = active_listings(listings, "category", "price_cents").filter(F.col("price_cents").isNotNull())
    return (priced.groupBy("category")
            .agg(F.count("*").alias("listings"),
                 F.percentile_approx("price_cents", 0.5, ACCURACY).alias("approx_median_cents")))


def approx_distinct_sellers(listings: DataFrame) -> DataFrame:
    """Per category: estimated distinct sellers and cities of active listings.

    Repeated rows do not change distinct counts, so no de-duplication shuffle is needed.
    """
    def distinct(column: str) -> Column:
        return F.coalesce(F.expr(f"theta_sketch_estimate(theta_sketch_agg({column}, {THETA_BITS}))"), F.lit(0)).cast("long")

    active = listings.filter(F.col("status") == "active").select("category", "seller_id", "city")
    return active.groupBy("category").agg(distinct("seller_id").alias("sellers"), distinct("city").alias("cities"))


def approx_peer_price_position(listings: DataFrame) -> DataFrame:
    """Peer price positions against a category median looked up in a grid of estimated quantiles.

    Leaving a listing out of its category moves every rank from its own price on by one, so its
    peers' median is read one rank further there.
    """
    rows = checkpointed(distinct_listings(listings, *PEER_COLUMNS))
    active = rows.filter((F.col("status") == "active") & F.col("category").isNotNull())
    grids = active.groupBy("category").agg(
        F.count("*").alias("n"), F.count("price_cents").alias("m"),
        F.percentile_approx("price_cents", [i / GRID_STEPS for i in range(GRID_STEPS + 1)], ACCURACY).alias("grid"))
    j = join_small(rows, grids, on="category", how="left")
    own = F.coalesce(F.col("status") == "active", F.lit(False))
    price, m = F.col("price_cents"), F.col("m")
    others = m - F.when(own & price.isNotNull(), 1).otherwise(0)

    def at(rank: Column) -> Column:
        """The price at a rank (from 1) of the whole category."""
        return F.get("grid", F.floor(F.least(rank, m) * GRID_STEPS / m).cast("int"))

    def without_own(rank: Column) -> Column:
        return F.when(own & price.isNotNull() & (at(rank) >= price), at(rank + 1)).otherwise(at(rank))

    median = F.when(others > 0, (without_own(F.floor((others + 1) / 2)) + without_own(F.floor(others / 2) + 1)) / 2)
    peers = F.coalesce(F.col("n") - F.when(own, 1).otherwise(0), F.lit(0)).cast("long")
    found = j.select("id", "category", price, peers.alias("peers"), median.cast("double").alias("median_cents"))
    med = F.col("median_cents")
    deviation = F.when((F.col("peers") >= RULES.min_peers) & med.isNotNull() & price.isNotNull(),
                       F.when(med <= 0, F.lit(0.0)).otherwise((price - med) / med * F.lit(100.0)))
    return found.withColumn("deviation_pct", deviation).withColumn(
        "position", F.when(F.col("deviation_pct") > RULES.over_pct, "over")
        .when(F.col("deviation_pct") < RULES.under_pct, "under")
        .when(F.col("deviation_pct").isNotNull(), "in_range"))
