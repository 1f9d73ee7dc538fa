"""The market over time, from the creation of listings and the log of their status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import distinct_listings


def market_size_by_day(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings on offer at the end of each day in each category, with the sum of their prices.

    A listing counts from its creation until its latest status is no longer ``active``. Only the days
    on which that changes are kept, as one more or one fewer; running sums over the days, a few
    numbers per category, give the rest.
    """
    rows = distinct_listings(listings, "category", "price_cents", "created_at")
    created = rows.select("id", F.col("created_at").alias("at"), F.lit(-1).cast("long").alias("change_id"), F.lit(True).alias("on"))
    counted = (changes.filter("new_status is not null").withColumnRenamed("listing_id", "id")
               .join(rows.select("id", "created_at"), on="id").filter(F.col("changed_at") >= F.col("created_at"))
               .select("id", F.col("changed_at").alias("at"), "change_id", (F.lower("new_status") == "active").alias("on")))
    daily = created.unionByName(counted).groupBy("id", F.to_date("at").alias("day")).agg(
        F.max(F.struct("at", "change_id", "on"))["on"].alias("on"))
    by_day = Window.partitionBy("id").orderBy("day")
    step = F.col("on").cast("int") - F.coalesce(F.lag("on").over(by_day).cast("int"), F.lit(0))
    steps = (daily.withColumn("step", step).join(rows.select("id", "category", "price_cents"), on="id")
             .groupBy("category", "day").agg(F.sum("step").alias("listings"),
                                             F.sum(F.col("step") * F.coalesce("price_cents", F.lit(0))).alias("cents")))
    days = steps.groupBy("category").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = Window.partitionBy(F.lit(0))  # one row per category
    grid = days.select("category", F.min("first").over(every).alias("first"), F.max("last").over(every).alias("last"))
    grid = grid.select("category", F.explode(F.sequence("first", "last")).alias("day"))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day"))
    filled = grid.join(steps.withColumnsRenamed({"category": "_category", "day": "_day"}), on=same, how="left")
    so_far = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", "category", F.coalesce(F.sum("listings").over(so_far), F.lit(0)).alias("on_offer"),
                         F.coalesce(F.sum("cents").over(so_far), F.lit(0)).alias("value_cents"))
