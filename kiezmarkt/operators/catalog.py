"""Market summaries over active listings: category counts, totals and trend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import RULES
from kiezmarkt.functions.text import brand_of, joined_text
from kiezmarkt.operators.common import (active_listings, chosen_listings, distinct_listings,
                                        lookup_join, rank_rows, top_k_per_group,
                                        with_existing_seller)


def subcategory_counts(listings: DataFrame) -> DataFrame:
    """Active listings per (category, subcategory) as stored; null is its own group."""
    return (active_listings(listings, "category", "subcategory")
            .groupBy("category", "subcategory").agg(F.count("*").alias("listings")))


def _digest(none_label: str):
    """Aggregate expression: ``name (count)`` items joined by ', ', largest first, then by name.

    It runs over the per-subcategory rows of one category, so what it gathers is bounded by
    the number of subcategories, not by the number of listings.
    """
    name = F.coalesce(F.col("subcategory"), F.lit(none_label))
    items = F.array_sort(F.collect_list(F.struct((-F.col("listings")).alias("k"), name.alias("name"),
                                                 F.col("listings").alias("n"))))
    text = F.transform(items, lambda s: F.concat(s["name"], F.lit(" ("), s["n"].cast("string"),
                                                 F.lit(")")))
    return F.array_join(text, ", ")


def category_summary(listings: DataFrame) -> DataFrame:
    """Per category: active count, mean price and distinct non-null subcategories."""
    return category_overview(listings).drop("digest")


def subcategory_digest(listings: DataFrame, none_label: str = RULES.null_subcategory_label) -> DataFrame:
    """Per category: ``name (count)`` items of its subcategories, largest first."""
    return category_overview(listings, none_label).select("category", "digest")


def category_overview(listings: DataFrame,
                      none_label: str = RULES.null_subcategory_label) -> DataFrame:
    """Per category: active count, mean price, distinct subcategories and a subcategory digest.

    One de-duplicating shuffle feeds a (category, subcategory) aggregate that carries price
    sums; the per-category roll-up then works on that small table.
    """
    groups = (active_listings(listings, "category", "subcategory", "price_cents")
              .groupBy("category", "subcategory")
              .agg(F.count("*").alias("listings"),
                   F.sum(F.col("price_cents").cast("double")).alias("_sum"),
                   F.count("price_cents").alias("_priced")))
    return (groups.groupBy("category")
            .agg(F.sum("listings").cast("long").alias("listings"),
                 F.try_divide(F.sum("_sum"), F.sum("_priced")).alias("avg_price_cents"),
                 F.count("subcategory").alias("subcategories"),
                 _digest(none_label).alias("digest")))


def marketplace_totals(listings: DataFrame) -> DataFrame:
    """One row over active listings: count, mean price, distinct sellers and categories."""
    return (active_listings(listings, "seller_id", "category", "price_cents")
            .agg(F.count("*").alias("total"),
                 F.avg("price_cents").alias("avg_price_cents"),
                 F.count_distinct("seller_id").alias("sellers"),
                 F.count_distinct("category").alias("categories")))


def newest_listings(listings: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """The k newest active listings whose seller exists, with the seller's username."""
    cand = with_existing_seller(active_listings(listings, "seller_id", "created_at"), sellers)
    top = rank_rows(cand, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], k)
    rows = chosen_listings(listings, top.select("id", "rank"), "seller_id", "title", "price_cents", "category",
                           "condition", "listing_quality_score")
    names = sellers.select(F.col("id").alias("seller_id"), "username")
    return (names.join(F.broadcast(rows), on="seller_id")
            .select("rank", "id", "title", "price_cents", "category", "condition",
                    "listing_quality_score", "username"))


def top_quality_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k best-scored active listings, unscored first, with or without a seller."""
    cand = active_listings(listings, "listing_quality_score")
    top = rank_rows(cand, [F.col("listing_quality_score").desc_nulls_first(), F.col("id").asc()], k)
    rows = chosen_listings(listings, top.select("id", "rank"), "title", "price_cents", "listing_quality_score",
                           "category")
    return rows.select("rank", "id", "title", "price_cents", "listing_quality_score", "category")


def active_counts_per_seller(listings: DataFrame) -> DataFrame:
    """Active listing count per non-null seller_id (partial aggregation absorbs hot sellers)."""
    return (active_listings(listings, "seller_id").filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id").agg(F.count("*").alias("active_listings")))


def top_sellers(listings: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """The k most trusted sellers with at least one active listing, with that count.

    Listings are counted per seller before the join, so the join sees one row per seller.
    """
    counts = active_counts_per_seller(listings)
    cand = (sellers.select(F.col("id").alias("seller_id"), "username", "trust_score",
                           "friendly_score", "total_sales")
            .join(counts, on="seller_id", how="inner"))
    top = rank_rows(cand, [F.col("trust_score").desc_nulls_first(), F.col("seller_id").asc()], k)
    return top.select("rank", "seller_id", "username", "trust_score", "friendly_score",
                      "total_sales", "active_listings")


def seller_recent_listings(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each seller's k newest active listings, ranked 1..k within the seller."""
    cand = (active_listings(listings, "seller_id", "title", "price_cents", "condition", "category",
                            "created_at")
            .filter(F.col("seller_id").isNotNull()))
    ranked = top_k_per_group(cand, "seller_id",
                             [F.col("created_at").desc_nulls_first(), F.col("id").asc()], k)
    return ranked.select("seller_id", "rank", "id", "title", "price_cents", "condition", "category")


def trending_report(listings: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """Three top-k sections in one table: newest, top_quality and top_sellers."""
    newest = newest_listings(listings, sellers, k).select(
        F.lit("newest").alias("section"), "rank", F.col("id").alias("listing_id"), "title",
        "price_cents", "category", "listing_quality_score", "username",
        F.lit(None).cast("double").alias("trust_score"),
        F.lit(None).cast("long").alias("active_listings"))
    quality = top_quality_listings(listings, k).select(
        F.lit("top_quality").alias("section"), "rank", F.col("id").alias("listing_id"), "title",
        "price_cents", "category", "listing_quality_score",
        F.lit(None).cast("string").alias("username"),
        F.lit(None).cast("double").alias("trust_score"),
        F.lit(None).cast("long").alias("active_listings"))
    top = top_sellers(listings, sellers, k).select(
        F.lit("top_sellers").alias("section"), "rank",
        F.lit(None).cast("long").alias("listing_id"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("long").alias("price_cents"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("listing_quality_score"), "username", "trust_score",
        "active_listings")
    return newest.unionByName(quality).unionByName(top)


def orphan_listings(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Listings of any status whose seller is null or unknown, with the reason."""
    cand = distinct_listings(listings, "seller_id", "status")
    orphans = lookup_join(cand, sellers.select(F.col("id").alias("seller_id")), "seller_id", how="left_anti")
    return orphans.select("id", "seller_id", "status",
                          F.when(F.col("seller_id").isNull(), "null_seller")
                          .otherwise("unknown_seller").alias("reason"))


def eco_share_by_district(listings: DataFrame) -> DataFrame:
    """Per city value as stored: active listings and how many are European or sustainable."""
    return (active_listings(listings, "city", "is_european_product", "is_sustainable")
            .groupBy("city")
            .agg(F.count("*").alias("listings"),
                 F.count_if(F.col("is_european_product") == F.lit(True)).alias("european"),
                 F.count_if(F.col("is_sustainable") == F.lit(True)).alias("sustainable")))


def brand_presence_by_category(listings: DataFrame) -> DataFrame:
    """Active listings per category and brand found in title and description by the brand rule."""
    cand = active_listings(listings, "category", "title", "description", "is_european_product")
    branded = (cand.withColumn("_text", joined_text(F.col("title"), F.col("description")))
               .select("category", brand_of("_text").alias("brand"), "is_european_product"))
    return (branded.groupBy("category", "brand")
            .agg(F.count("*").alias("listings"),
                 (F.count_if(F.col("is_european_product") == F.lit(True)) / F.count("*"))
                 .alias("european_share")))


def monthly_price_trend(listings: DataFrame) -> DataFrame:
    """Per month of creation and category: listings created, priced ones, mean and exact median price.

    Over distinct listings of any status, so the trend shows what was offered each month.
    Prices are reduced to a (month, category, price) histogram before the percentile, so a
    month or category holding a large share of listings costs one row per distinct price.
    """
    from kiezmarkt.functions.stats import interpolated

    rows = distinct_listings(listings, "created_at", "category", "price_cents")
    hist = (rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "category", "price_cents")
            .agg(F.count("*").alias("cnt")))
    priced = F.when(F.col("price_cents").isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    return (hist.groupBy("month", "category")
            .agg(F.sum("cnt").cast("long").alias("listings"),
                 F.sum(priced).cast("long").alias("priced"),
                 F.try_divide(F.sum(F.col("price_cents").cast("double") * F.col("cnt")), F.sum(priced))
                 .alias("mean_price_cents"),
                 interpolated("price_cents", 0.5).alias("median_price_cents")))
