"""Market totals that are kept up to date from stored monthly summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import distinct_listings
from kiezmarkt.sources import store

# 0.7% standard error for distinct sellers; a few hundred are counted exactly.
SELLER_BITS = 14
# Rank error of a median, about 0.1%.
PRICE_ITEMS = 3000


def summarise_months(listings: DataFrame) -> DataFrame:
    """One row per month of creation and category: counts and mergeable sketches of the active listings."""
    active = F.col("status") == "active"
    rows = distinct_listings(listings, "category", "status", "seller_id", "price_cents", "created_at")
    price = F.when(active, F.col("price_cents"))
    return rows.groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("month"), "category").agg(
        F.count_if(active).alias("listings"), F.count(price).alias("priced"), F.coalesce(F.sum(price), F.lit(0)).alias("cents"),
        F.hll_sketch_agg(F.when(active, F.col("seller_id")), SELLER_BITS).alias("sellers"),
        F.kll_sketch_agg_bigint(price, PRICE_ITEMS).alias("prices"))


def stored_summaries(listings: DataFrame, folder: str) -> DataFrame:
    """The summaries below ``folder``, after adding those of all later months.

    Only listings created after the last month stored are read. A summary counts once its write has
    finished; what a stopped run left is ignored and summarised anew. Run it when a month is over.
    """
    spark = listings.sparkSession

    def finished() -> list[str]:
        return [f for f in store.subfolders(spark, folder, "months-") if store.committed(spark, f)]

    if finished():
        last = spark.read.parquet(*finished()).agg(F.date_format(F.add_months(F.max("month"), 1), "yyyy-MM-dd")).collect()[0][0]
        if last is not None:
            listings = listings.filter(F.col("created_at") >= F.lit(last).cast("timestamp_ntz"))
    fresh = summarise_months(listings)
    fresh.write.parquet(f"{folder}/months-{uuid.uuid4().hex}")
    return spark.read.schema(fresh.schema).parquet(*finished())


def totals_by_month(summaries: DataFrame) -> DataFrame:
    """Totals per category over all months up to each one that has a listing.

    Sketches are merged in order of the months, once each; a month in which a category got no
    listing repeats the totals of the month before.
    """
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    median = F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("prices").over(so_far), F.lit(0.5))
    priced = F.sum("priced").over(so_far)
    merged = summaries.select(
        "month", "category", F.sum("listings").over(so_far).alias("listings"),
        F.try_divide(F.sum("cents").over(so_far).cast("double"), priced).alias("avg_price_cents"),
        F.hll_sketch_estimate(F.hll_union_agg("sellers").over(so_far)).alias("sellers"),
        F.when(priced > 0, median).alias("median_price_cents"),
        F.lead("month").over(Window.partitionBy("category").orderBy("month")).alias("next"))
    end = F.add_months(F.max("month").over(Window.partitionBy(F.lit(0))), 1)  # one row per month and category
    merged = merged.withColumn("until", F.add_months(F.coalesce("next", end), -1))
    return (merged.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))).drop("next", "until")
            .join(summaries.select("month").distinct(), on="month", how="left_semi").filter("listings > 0"))


def update_market_totals(listings: DataFrame, folder: str) -> DataFrame:
    """How the market stood after each month, from the summaries in ``folder`` and the months not yet there."""
    return totals_by_month(stored_summaries(listings, folder))
