"""Seller lookups, seller profiles and listing detail lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.functions.text import like_exact
from kiezmarkt.operators.common import (active_listings, distinct_listings, join_small, lookup_join,
                                        split_hot_key_join, top_k_per_group)
from kiezmarkt.session import stored


def _substrings(text: Column, n: int) -> Column:
    """All substrings of length ``n`` (empty when the text is shorter)."""
    starts = F.sequence(F.lit(1), F.length(text) - n + 1)
    return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, n))).otherwise(
        F.array().cast("array<string>"))


def _first_of_fixed_length(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """The lowest id per pattern without ``%``.

    Such a pattern fixes the name's length and the places that may hold anything. Blanking those
    places in the names of that length turns the match into an equality.
    """
    masked = patterns.withColumn("_mask", F.regexp_replace("_pat", "[^_]", "x")).withColumn("_len", F.length("_pat"))
    masks = masked.select("_mask", "_len").distinct()
    blank = lambda i: F.when(F.substring("_mask", i, 1) == "_", "_").otherwise(F.substring("_name", i, 1))
    names = (join_small(names.withColumn("_len", F.length("_name")), masks, on="_len").filter(F.col("_len") > 0)
             .withColumn("_pat", F.array_join(F.transform(F.sequence(F.lit(1), "_len"), blank), ""))
             .groupBy("_mask", "_pat").agg(F.min("id").alias("id")))
    return masked.join(names, on=["_mask", "_pat"]).select("_pat", "id")


def _first_of_open_length(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """The lowest id per pattern with ``%``, by way of the pattern's longest literal piece."""
    pieces = F.transform(F.split("_pat", "[%_]"), lambda p: F.struct(F.length(p).alias("n"), p.alias("p")))
    keyed = patterns.withColumn("_key", F.array_max(pieces)["p"]).withColumn("_len", F.length("_key"))
    # One row per length that occurs, at most as many as a pattern has letters.
    lengths = keyed.filter("_len > 0").agg(F.sort_array(F.collect_set("_len"))).collect()[0][0]
    cuts = [_substrings(F.col("_name"), n) for n in lengths]
    parts = F.array_distinct(F.flatten(F.array(F.array().cast("array<string>"), *cuts)))
    parts = join_small(names.select("id", "_name", F.explode(parts).alias("_key")),
                       keyed.select("_key").distinct(), on="_key", how="left_semi")
    with_piece = (keyed.join(parts, on="_key").filter(F.like(F.col("_name"), like_exact(F.col("_pat"))))
                  .groupBy("_pat").agg(F.min("id").alias("id")))
    # Without a literal piece any name with a letter per ``_`` matches.
    sizes = names.groupBy(F.length("_name").alias("_size")).agg(F.min("id").alias("id"))
    longest = sizes.agg(F.explode(F.sequence(F.lit(0), F.max("_size"))).alias("_size"))
    at_least = longest.join(sizes, on="_size", how="left").withColumn("id", F.min("id").over(
        Window.orderBy(F.col("_size").desc()).rowsBetween(Window.unboundedPreceding, 0)))
    bare = keyed.filter("_len = 0").select("_pat", F.length(F.replace("_pat", F.lit("%"), F.lit(""))).alias("_size"))
    return with_piece.unionByName(bare.join(at_least, on="_size").filter("id is not null").select("_pat", "id"))


def _first_username_matches(patterns: DataFrame, sellers: DataFrame) -> DataFrame:
    """The lowest seller id (``id``) for each distinct lower-case username pattern (``_pat``).

    Case is ignored; ``%`` stands for any run and ``_`` for any one character.
    """
    names = sellers.select("id", F.lower(F.col("username")).alias("_name"))
    wild, is_open = F.col("_pat").rlike("[%_]"), F.col("_pat").contains("%")
    plain = (patterns.filter(~wild).join(names, F.col("_name") == F.col("_pat"))
             .groupBy("_pat").agg(F.min("id").alias("id")))
    return (plain.unionByName(_first_of_fixed_length(patterns.filter(wild & ~is_open), names))
            .unionByName(_first_of_open_length(patterns.filter(is_open), names)))


def find_sellers(lookups: DataFrame, sellers: DataFrame) -> DataFrame:
    """At most one seller per lookup: by id when given (non-zero), else by username pattern.

    Of several username matches the lowest id wins. ``found`` is false when nothing matches
    or neither key is given. Many lookups may ask for one seller, so those are dealt out.
    """
    by_id = F.coalesce(F.col("seller_id"), F.lit(0)) != 0
    asked = lookups.select("request_id", F.when(by_id, F.col("seller_id")).alias("id"),
                           F.when(~by_id, F.lower(F.nullif(F.col("username"), F.lit("")))).alias("_pat"))
    ids = sellers.select("id", "username")
    id_hits = split_hot_key_join(asked.filter("id is not null").select("request_id", "id"), ids, "id").select(
        "request_id", F.lit("id").alias("matched_by"), "id", "username")
    asked = asked.filter("_pat is not null").select("request_id", "_pat")
    named = _first_username_matches(asked.select("_pat").distinct(), sellers).join(ids, on="id")
    name_hits = split_hot_key_join(asked, named, "_pat").select(
        "request_id", F.lit("username").alias("matched_by"), "id", "username")
    out = lookups.select("request_id").join(id_hits.unionByName(name_hits), on="request_id", how="left")
    return out.select("request_id", F.col("id").isNotNull().alias("found"), "matched_by",
                      F.col("id").alias("seller_id"), "username")


def seller_profile_lookup(lookups: DataFrame, sellers: DataFrame, listings: DataFrame,
                          k: int = 10) -> DataFrame:
    """Each lookup's seller profile with the ids of the seller's k newest active listings.

    Only listings of matched sellers are ranked (a semi-join narrows the listing scan first);
    the per-seller ranking keeps k rows per group before and after its shuffle.
    """
    found = stored(find_sellers(lookups, sellers), "found-sellers")
    matched = found.filter("found").select("seller_id").dropDuplicates(["seller_id"])
    # Narrow the listings to matched sellers before de-duplicating them.
    narrowed = lookup_join(listings.filter(F.col("status") == "active"), matched, "seller_id", "left_semi")
    own = active_listings(narrowed, "seller_id", "created_at")
    counts = own.groupBy("seller_id").agg(F.count("*").alias("active_listings"))
    recent = (top_k_per_group(own, "seller_id",
                              [F.col("created_at").desc_nulls_first(), F.col("id").asc()], k)
              .groupBy("seller_id")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))),
                               lambda s: s["id"]).alias("recent_listing_ids")))
    profile = sellers.select(F.col("id").alias("seller_id"), "trust_score", "friendly_score",
                             "total_sales", "total_purchases", "avg_response_time_min", "city",
                             "created_at")
    # Many lookups ask for one seller, and all that found nobody share the null id.
    known = profile.join(matched, on="seller_id").join(recent, on="seller_id", how="left").join(counts, on="seller_id", how="left")
    out = split_hot_key_join(found, known, "seller_id", how="left")
    hit = F.col("found")
    return out.select(
        "request_id", "found", "seller_id", "username", "trust_score", "friendly_score",
        "total_sales", "total_purchases", "avg_response_time_min", "city", "created_at",
        F.when(hit, F.coalesce("recent_listing_ids", F.array().cast("array<bigint>")))
        .alias("recent_listing_ids"),
        F.when(hit, F.coalesce("active_listings", F.lit(0).cast("long"))).alias("active_listings"))


def listing_details(ids: DataFrame, listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each requested listing id: the listing of any status with its seller's profile.

    Listings are narrowed to the requested ids by a semi-join before de-duplication, so the
    full table is never shuffled for a short request list.
    """
    wanted = ids.select(F.col("listing_id").alias("id")).dropDuplicates(["id"])
    cols = ["seller_id", "title", "description", "category", "subcategory", "condition", "status",
            "city", "price_cents", "tags", "created_at"]
    found = distinct_listings(listings.join(wanted, on="id", how="left_semi"), *cols)
    seller = sellers.select(F.col("id").alias("seller_id"), "username", "trust_score",
                            "friendly_score", "total_sales", "total_purchases",
                            "avg_response_time_min", F.col("city").alias("seller_city"))
    detail = lookup_join(found, seller, "seller_id").withColumnRenamed("id", "listing_id")
    out = split_hot_key_join(ids.select("request_id", "listing_id"), detail, "listing_id", how="left")
    return out.select(
        "request_id", "listing_id", F.col("seller_id").isNotNull().alias("found"), "title",
        "description", "category", "subcategory", "condition", "status", "city",
        (F.col("price_cents") / F.lit(100.0)).alias("price_eur"), "tags", "created_at", "username",
        "trust_score", "friendly_score", "total_sales", "total_purchases", "avg_response_time_min",
        "seller_city")
