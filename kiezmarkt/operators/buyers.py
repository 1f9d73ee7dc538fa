"""What buyers do: listings that the same people ask about, and accounts that write to very many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import (active_listings, distinct_requests, join_small, lookup_join, split_hot_key_join,
                                        top_k_per_group, with_existing_seller)
from kiezmarkt.session import stored

# Buyers who asked about more listings than this are compared by sets, not by pairs of listings.
PAIRED_LISTINGS = 500


def also_asked_about(messages: DataFrame, senders: DataFrame, listings: DataFrame, sellers: DataFrame, k: int = 5,
                     min_buyers: int = 2, paired_listings: int = PAIRED_LISTINGS) -> DataFrame:
    """The ``k`` available listings that most of a listing's buyers asked about too, ties by lowest id.

    Pairs of listings are formed only within buyers who asked about a limited number of them. The
    others, dealers for instance, are a set of buyers on each listing: what two sets have in common
    is added to the pairs, and a listing's best partners by sets alone are found once for all
    listings with the same set. A partner that is not among those is beaten by ``k`` others, so
    the result is exact and no buyer's listings are paired with one another.
    """
    known = senders.filter("buyer_id is not null").select("request_id", "buyer_id")
    asked = stored(messages.select("request_id", "listing_id").join(known, on="request_id")
                   .select("buyer_id", "listing_id").distinct(), "asked")
    many = stored(asked.groupBy("buyer_id").agg(F.count("*").alias("n")).filter(F.col("n") > paired_listings)
                  .select("buyer_id", F.lit(True).alias("many")), "busy-buyers")
    asked = stored(lookup_join(asked, many, "buyer_id", how="left"), "asked-by-kind")
    available = with_existing_seller(active_listings(listings, "seller_id"), sellers).select(F.col("id").alias("listing_id"))
    offered = stored(split_hot_key_join(asked, available, "listing_id", how="left_semi")
                     .select("buyer_id", F.col("listing_id").alias("other"), "many"), "asked-available")

    pairs = stored(asked.filter("many is null").select("buyer_id", "listing_id")
                   .join(offered.filter("many is null").select("buyer_id", "other"), on="buyer_id")
                   .filter("listing_id <> other").groupBy("listing_id", "other").agg(F.count("*").alias("n")), "shared-buyers")
    sets = stored(asked.filter("many").groupBy("listing_id").agg(F.sort_array(F.collect_set("buyer_id")).alias("busy")), "busy-sets")
    both = split_hot_key_join(pairs, sets, "listing_id", how="left")
    other_sets = sets.select(F.col("listing_id").alias("other"), F.col("busy").alias("other_busy"))
    both = split_hot_key_join(both, other_sets, "other", how="left", counted=pairs)
    common = F.coalesce(F.size(F.array_intersect("busy", "other_busy")), F.lit(0))
    paired = both.select("listing_id", "other", (F.col("n") + F.when(F.col("busy").isNull() | F.col("other_busy").isNull(), 0)
                                                 .otherwise(common)).alias("buyers"))

    large = sets.filter(F.size("busy") >= min_buyers)
    kinds = large.select("busy").distinct().select("busy", F.explode("busy").alias("buyer_id"))
    alike = (kinds.join(kinds.withColumnRenamed("busy", "other_busy"), on="buyer_id").groupBy("busy", "other_busy")
             .agg(F.count("*").alias("buyers")).filter(F.col("buyers") >= min_buyers))
    reachable = large.join(offered.filter("many").select(F.col("other").alias("listing_id")).distinct(), on="listing_id")
    # One more than k, as a listing may come upon itself.
    first = top_k_per_group(reachable, "busy", [F.col("listing_id")], k + 1).select(
        F.col("busy").alias("other_busy"), F.col("listing_id").alias("other"))
    best = top_k_per_group(alike.join(first, on="other_busy"), "busy", [F.col("buyers").desc(), F.col("other")], k + 1)
    best = best.groupBy("busy").agg(F.collect_list(F.struct("other", "buyers")).alias("best"))
    by_sets = join_small(large, best, on="busy").select("listing_id", F.inline("best")).filter("listing_id <> other")

    found = (paired.filter(F.col("buyers") >= min_buyers).unionByName(by_sets)
             .groupBy("listing_id", "other").agg(F.max("buyers").alias("buyers")))
    return top_k_per_group(found, "listing_id", [F.col("buyers").desc(), F.col("other")], k).select(
        "listing_id", "rank", F.col("other").alias("recommended_id"), "buyers")


def buyer_message_bursts(messages: DataFrame, senders: DataFrame) -> DataFrame:
    """Per buyer, the most listings written to within any 24 hours, and when that span first began.

    A message is its listing's first one in every span that begins after the previous message about
    that listing and no more than 24 hours before it. So each message opens and closes a stretch of
    such beginnings, and a running sum over openings and closings counts the listings. A stretch
    touches two calendar days at most and is cut there, so sums run over one buyer's day, and a
    dealer's messages are dealt to as many tasks as there are days.
    """
    known = senders.filter("buyer_id is not null").select("request_id", "buyer_id")
    rows = distinct_requests(messages.select("request_id", "listing_id", "sent_at")).join(known, on="request_id")
    thread = Window.partitionBy("buyer_id", "listing_id").orderBy("sent_at")
    opened = F.greatest(F.col("sent_at") - F.expr("INTERVAL 24 HOURS"), F.lag("sent_at").over(thread))
    rows = rows.withColumn("opened", opened).withColumn("day", F.to_date("sent_at"))

    def event(day, at, turn: int, step: int, sent: int = 0):
        """``turn`` orders what happens at one moment: carried over, counted, then opened and closed."""
        return F.struct(day.alias("day"), at.alias("at"), F.lit(turn).alias("turn"), F.lit(step).alias("step"),
                        F.lit(sent).alias("sent"))

    day, at, start = F.col("day"), F.col("sent_at"), F.col("opened")
    carried = F.when(F.to_date(start) < day, event(day, day.cast("timestamp_ntz"), 0, 1))
    events = F.array(event(day, at, 1, 0, 1), event(day, at, 2, -1), event(F.to_date(start), start, 2, 1), carried)
    steps = (rows.select("buyer_id", F.explode(events).alias("e")).filter("e is not null").select("buyer_id", "e.*")
             .groupBy("buyer_id", "day", "at", "turn").agg(F.sum("step").alias("step"), F.sum("sent").alias("sent")))
    so_far = Window.partitionBy("buyer_id", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("listings", F.sum("step").over(so_far)).filter("turn = 1")
    peak = F.min(F.struct((-F.col("listings")).alias("less"), "at"))
    return (counted.groupBy("buyer_id").agg(F.sum("sent").alias("messages"), peak.alias("peak"))
            .select("buyer_id", "messages", (-F.col("peak.less")).alias("peak_listings"), F.col("peak.at").alias("peak_from")))
