"""Similar things: listings posted twice, alternatives by price, listings by words, mistyped usernames.

Each is a join on what similar rows must share, so no row is compared with all others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import (active_listings, distinct_listings, join_small, split_hot_key_join, top_k_per_group,
                                        with_existing_seller)
from kiezmarkt.operators.replies import unanswered_messages
from kiezmarkt.operators.saved_searches import pieces
from kiezmarkt.operators.sellers import find_sellers
from kiezmarkt.session import checkpointed, stored

# Titles are alike from this share of common pieces on, in percent; prices within 1/20 of the higher one.
ALIKE_PERCENT, PRICE_PART = 70, 20


# Sellers with more distinct titles than this have only those compared that share a rare piece.
FEW_TITLES = 200


def title_pieces(title: str) -> Column:
    """The distinct runs of three characters of a title column, as numbers; a shorter title is its own piece.

    A number holds the three code points side by side, so different pieces have different numbers; those
    of shorter titles are negative.
    """
    def number(text: Column) -> Column:
        points = [F.ascii(F.substring(text, i, 1)).cast("long") for i in (1, 2, 3)]
        return F.shiftleft(points[0], 42) + F.shiftleft(points[1], 21) + points[2]

    short = F.array(-number(F.col(title)))
    return F.when(F.length(title) < 3, short).otherwise(F.transform(pieces(F.col(title), [3]), number))


def similar_titles(titles: DataFrame) -> DataFrame:
    """Pairs of different titles of one seller that are alike: ``seller_id``, ``title``, ``other``, ``similarity``.

    A seller's few titles are compared each with each. Of a seller with many, only titles that meet in one of
    the few rarest pieces of each are compared: two titles that share 70% of their pieces share one of those.
    """
    sets = stored(titles.withColumn("pieces", title_pieces("title")), "title-pieces")
    busy = stored(sets.groupBy("seller_id").agg(F.count("*").alias("n")).filter(F.col("n") > FEW_TITLES).select("seller_id"), "busy-sellers")
    few = join_small(sets, busy, on="seller_id", how="left_anti")
    many = join_small(sets, busy, on="seller_id", how="left_semi").select("seller_id", "title", F.explode("pieces").alias("piece"))
    counts = many.groupBy("piece").agg(F.count("*").alias("n"))
    ranked = join_small(many, counts, on="piece").groupBy("seller_id", "title").agg(
        F.sort_array(F.collect_list(F.struct("n", "piece")))["piece"].alias("pieces"))
    # Of s pieces at least 70% must be shared, so the rarest s - ceil(0.7 s) + 1 hold a shared one.
    size = F.size("pieces")
    prefix = (size - F.ceil(size * ALIKE_PERCENT / 100) + 1).cast("int")
    rare = stored(ranked.select("seller_id", "title", "pieces", F.posexplode(F.slice("pieces", F.lit(1), prefix)).alias("place", "piece")), "rare-pieces")

    a, b, both = F.size("pieces"), F.size("other_pieces"), F.size("pieces") + F.size("other_pieces")
    shared = F.size(F.array_intersect("pieces", "other_pieces"))

    def alike(common: Column) -> Column:
        """Whether so many common pieces are 70% of the pieces in either title."""
        return (100 + ALIKE_PERCENT) * common >= ALIKE_PERCENT * both

    def compared(rows: DataFrame, on: list[str], most: Column) -> DataFrame:
        other = rows.select([F.col(c) if c in on else F.col(c).alias(f"other_{c}") for c in rows.columns])
        return (rows.join(other, on=on).filter((F.col("title") < F.col("other_title")) & alike(most) & alike(shared))
                .select("seller_id", "title", F.col("other_title").alias("other"), (shared / (both - shared)).alias("similarity")))

    # Counted from the rarest piece that two titles share, only what follows it can be shared too.
    after = F.least(a - F.col("place"), b - F.col("other_place"))
    pairs = compared(few, ["seller_id"], F.least(a, b)).unionByName(compared(rare, ["seller_id", "piece"], after).distinct())
    ways = F.array(F.struct("title", "other"), F.struct(F.col("other").alias("title"), F.col("title").alias("other")))
    return pairs.select("seller_id", "similarity", F.inline(ways)).select("seller_id", "title", "other", "similarity")


def duplicate_listing_candidates(listings: DataFrame) -> DataFrame:
    """Listings that their seller seems to have posted more than once, each with its best match.

    Listings of one seller with the same title and price are one row until the end, and titles are
    compared once per seller, so a shop with very many equal titles costs no more than their prices.
    """
    title = F.regexp_replace(F.lower("title"), r"^\s+|\s+$", "")
    rows = distinct_listings(listings.filter("seller_id is not null and price_cents is not null"), "seller_id", "title", "price_cents")
    rows = stored(rows.withColumn("title", F.regexp_replace(title, r"\s+", " ")).filter("title != ''"), "titles")
    key = ["seller_id", "title", "price_cents"]
    groups = stored(rows.groupBy(*key).agg(F.count("*").alias("n"), F.min("id").alias("id")), "equal-listings")
    # Prices within 1/20 of the higher one lie in the same or in neighbouring bands.
    width = -math.log(1 - 1 / PRICE_PART) * 1.001
    band = F.when(F.col("price_cents") > 0, F.floor(F.log(F.greatest("price_cents", F.lit(1))) / width)).otherwise(-9)
    groups = groups.withColumn("band", band)
    pairs = similar_titles(groups.select("seller_id", "title").distinct())
    same = groups.select("seller_id", "title", F.col("title").alias("other"), F.lit(1.0).alias("similarity")).distinct()
    asked = (groups.join(pairs.unionByName(same), on=["seller_id", "title"])
             .withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)]))))
    others = groups.select("seller_id", F.col("title").alias("other"), "band", F.col("price_cents").alias("other_price"),
                           F.col("n").alias("other_n"), F.col("id").alias("other_id"))
    high = F.greatest("price_cents", "other_price")
    near = F.abs(F.col("price_cents") - F.col("other_price")) * PRICE_PART <= high
    itself = (F.col("title") == F.col("other")) & (F.col("price_cents") == F.col("other_price"))
    found = asked.join(others, on=["seller_id", "other", "band"]).filter(near & ~itself).groupBy(*key).agg(
        F.sum("other_n").alias("others"), F.max(F.struct("similarity", (-F.col("other_id")).alias("id"))).alias("best"))
    # The second listing of each group is the match of its first one.
    second = (rows.join(groups.filter("n > 1 and price_cents >= 0").select(*key, "n", F.col("id").alias("first")), on=key)
              .groupBy(*key).agg(F.max("n").alias("n"), F.min("first").alias("first"),
                                 F.min(F.when(F.col("id") != F.col("first"), F.col("id"))).alias("second")))
    twin = F.when(F.col("n") > 1, F.struct(F.lit(1.0).alias("similarity"), (-F.when(
        F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))).alias("id")))
    best = F.greatest("best", "twin")
    matches = F.coalesce("others", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))
    return (rows.join(found, on=key, how="left").join(second, on=key, how="left").withColumn("twin", twin)
            .select("id", "seller_id", matches.alias("matches"), (-best["id"]).alias("best_match_id"), best["similarity"].alias("similarity"))
            .filter("matches > 0"))


def nearest_prices(asked: DataFrame, offers: DataFrame, kind: list[str], k: int) -> DataFrame:
    """The ``k`` offers of the same kind nearest in price to each row of ``asked``, ties by lowest id.

    Offers and questions are sorted together on one axis over all kinds, split into ranges. Each range
    counts its offers, and the counts of the ranges before carry on into it; so every question
    knows its place among all offers, and its neighbours follow by their places. No kind is gathered.
    """
    axis = [*kind, "price_cents"]
    # Of equal prices no more than k offers can be among the nearest.
    offers = top_k_per_group(offers.select(*axis, "id"), axis, [F.col("id")], k).drop("rank")
    both = offers.withColumn("offer", F.lit(1)).unionByName(
        asked.select(*axis).distinct().select(*axis, F.lit(None).cast("long").alias("id"), F.lit(0).alias("offer")))
    ordered = checkpointed(both.orderBy(*axis, F.col("id").asc_nulls_first()).withColumn("_row", F.monotonically_increasing_id())
                           .withColumn("_part", F.shiftright("_row", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").agg(F.sum("offer").alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(ordered.withColumn("n", F.sum("offer").over(so_far)).join(F.broadcast(starts), on="_part")
                    .select(*axis, "id", "offer", (F.col("n") + F.col("start")).alias("place")), "price-axis")
    # Going down, the lowest ids of a price come last, so up to 2k - 1 places are read there.
    places = F.sequence(F.col("place") - (2 * k - 2), F.col("place") + k)
    asked = placed.filter("offer = 0").select(*axis, F.explode(places).alias("place"))
    found = placed.filter("offer = 1").select(*kind, "place", "id", F.col("price_cents").alias("offer_cents"))
    near = asked.join(found, on=[*kind, "place"]).withColumn("gap", F.abs(F.col("offer_cents") - F.col("price_cents")))
    return top_k_per_group(near, axis, [F.col("gap"), F.col("id")], k).select(*axis, "rank", "id", "offer_cents")


def suggest_alternatives(messages: DataFrame, listings: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """For messages about a listing that is gone, the ``k`` most similarly priced active ones of its kind."""
    kind = ["category", "subcategory"]
    known = listings.filter("category is not null and subcategory is not null and price_cents is not null")
    gone = unanswered_messages(messages, listings, sellers).filter("reason in ('inactive', 'no_seller')").select("request_id", "listing_id")
    gone = stored(gone, "gone")
    asked = distinct_listings(known.join(gone.select(F.col("listing_id").alias("id")).distinct(), on="id", how="left_semi"),
                              *kind, "price_cents")
    offers = with_existing_seller(active_listings(known, "seller_id", *kind, "price_cents"), sellers)
    near = nearest_prices(asked, offers, kind, k).withColumnRenamed("id", "alternative_id")
    found = asked.join(near, on=[*kind, "price_cents"]).groupBy(F.col("id").alias("listing_id")).agg(
        F.collect_list(F.struct("rank", "alternative_id", F.col("offer_cents").alias("price_cents"))).alias("found"))
    return split_hot_key_join(gone, found, "listing_id").select("request_id", "listing_id", F.inline("found")).select(
        "request_id", "rank", "listing_id", "alternative_id", "price_cents")


# Term saturation and length normalisation of the ranking.
K1, B = 1.2, 0.75


def words_of(*columns: str) -> Column:
    """The runs of letters and digits in lower-case texts, nulls being empty."""
    text = F.lower(F.concat_ws(" ", *columns))
    return F.array_remove(F.split(text, r"[^\p{L}\p{Nd}]+"), "")


# Drafts that ask for more distinct words than this are searched word by word, not by sets of words.
SET_WORDS = 8


def word_sets(words: Column) -> Column:
    """All non-empty sets of the given words, each in the order given."""
    empty = F.array(F.array().cast("array<string>"))
    sets = F.aggregate(words, empty, lambda found, w: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(w)))))
    return F.filter(sets, lambda s: F.size(s) > 0)


def best_per_set(entries: DataFrame, sets: DataFrame, longest: int, k: int) -> DataFrame:
    """For each ``set`` of words, the ``k`` best-scored entries that hold them all: ``set``, ``lowest``, ``score``.

    ``entries`` have ``terms``, their words in order with what each adds to the score. Sets grow by one
    word at a time, and only those in ``sets`` go on, so no set is compared with all entries.
    """
    def grown(level: DataFrame, words: Column, score: Column) -> DataFrame:
        return level.select("lowest", "rest", words.alias("words"), score.alias("total"), F.posexplode("rest").alias("at", "term")).select(
            "lowest", F.concat("words", F.array("term.word")).alias("set"), (F.col("total") + F.col("term.part")).alias("total"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))

    level = stored(grown(entries.withColumnRenamed("terms", "rest"), F.array().cast("array<string>"), F.lit(0.0)), "word-sets")
    best = []
    for size in range(1, longest + 1):
        if size > 1:
            level = stored(join_small(grown(level, F.col("set"), F.col("total")), sets.filter(F.size("set") == size),
                                      on="set", how="left_semi"), "word-sets")
        scored = level.select("set", "lowest", F.round("total", 6).alias("score"))
        best.append(top_k_per_group(scored, "set", [F.col("score").desc(), F.col("lowest")], k).drop("rank"))
    return reduce(DataFrame.unionByName, best)


def ranked_text_search(drafts: DataFrame, listings: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """For each draft the ``k`` active listings whose words fit it best, by BM25.

    Listings that hold the words that drafts ask for equally often and are equally long score alike, so
    they are one entry that knows its ``k`` lowest ids; drafts that ask for the same words are searched once.
    Words only add to a score, so the best entries of a draft are among the best of some set of its words:
    the set that an entry holds. Drafts share these sets, which are ranked once.
    """
    wanted = stored(drafts.select("request_id", F.sort_array(F.array_distinct(words_of("brand", "title_hint", "subcategory")))
                                  .alias("asked")), "drafts")
    drafted = stored(wanted.select("asked").distinct(), "asked")
    asked = drafted.select("asked", F.explode("asked").alias("word"))
    rows = with_existing_seller(active_listings(listings, "seller_id", "title", "description"), sellers)
    texts = stored(rows.select("id", words_of("title", "description").alias("words")), "listing-words")
    n_listings, mean = texts.agg(F.count("*"), F.avg(F.size("words"))).collect()[0]
    held = join_small(texts.select("id", F.size("words").alias("len"), F.explode("words").alias("word")),
                      asked.select("word").distinct(), on="word")
    entries = (held.groupBy("id", "len", "word").agg(F.count("*").alias("f")).groupBy("id", "len")
               .agg(F.sort_array(F.collect_list(F.struct("word", "f"))).alias("terms")))
    first = top_k_per_group(entries, ["terms", "len"], [F.col("id")], k)
    sizes = entries.groupBy("terms", "len").agg(F.count("*").alias("n"))
    index = stored(first.groupBy("terms", "len").agg(F.sort_array(F.collect_list("id")).alias("ids")).join(sizes, on=["terms", "len"])
                   .select("len", "n", "ids", F.col("ids")[0].alias("lowest"), "terms"), "word-index")
    terms = index.select("lowest", "len", "n", F.inline("terms"))
    df = terms.groupBy("word").agg(F.sum("n").alias("df"))
    rarity = F.log(1 + (n_listings - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = F.col("f") * (K1 + 1) / (F.col("f") + K1 * (1 - B + B * F.col("len") / F.lit(mean or 1.0)))
    parts = stored(join_small(terms, df, on="word").select("lowest", "word", (rarity * weight).alias("part")), "word-parts")
    entries = parts.groupBy("lowest").agg(F.sort_array(F.collect_list(F.struct("word", "part"))).alias("terms"))

    short = drafted.filter(F.size("asked") <= SET_WORDS)
    longest = short.agg(F.max(F.size("asked"))).collect()[0][0] or 1
    asked_sets = stored(short.select("asked", F.explode(word_sets(F.col("asked"))).alias("set")), "asked-sets")
    by_set = best_per_set(entries, asked_sets.select("set").distinct(), max(longest, 1), k)
    scored = asked_sets.join(by_set, on="set").groupBy("asked", "lowest").agg(F.max("score").alias("score"))
    by_word = (asked.filter(F.size("asked") > SET_WORDS).join(parts, on="word").groupBy("asked", "lowest")
               .agg(F.round(F.sum("part"), 6).alias("score")))
    best = [F.col("score").desc(), F.col("id")]
    top = top_k_per_group(scored.unionByName(by_word).withColumnRenamed("lowest", "id"), ["asked"], best, k).drop("rank")
    top = top.join(index.select(F.col("lowest").alias("id"), "ids"), on="id").drop("id")
    top = top_k_per_group(top.select("asked", "score", F.explode("ids").alias("id")), ["asked"], best, k)
    return wanted.join(top, on="asked").select("request_id", "rank", F.col("id").alias("listing_id"), "score")


def suggest_usernames(lookups: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers whose username is one typing error away from a name that was searched in vain.

    Names one insertion, deletion or replacement apart become equal when at most one character is
    deleted from each, so they meet in a join on those shortened names.
    """
    def shortened(name: str) -> Column:
        cuts = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
            F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name))))
        return F.explode(F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, cuts).otherwise(F.array().cast("array<string>")))))

    by_name = lookups.filter("coalesce(seller_id, 0) = 0 and username != ''").select("request_id", F.col("username").alias("searched"))
    in_vain = find_sellers(lookups, sellers).filter("not found").select("request_id")
    asked = stored(by_name.join(in_vain, on="request_id", how="left_semi").withColumn("name", F.lower("searched")), "in-vain")
    names = sellers.select(F.col("id").alias("seller_id"), "username", F.lower("username").alias("other"))
    meet = (asked.select("name").distinct().withColumn("short", shortened("name"))
            .join(names.withColumn("short", shortened("other")), on="short").filter(F.levenshtein("name", "other") == 1)
            .select("name", "seller_id", "username").distinct())
    return asked.join(meet, on="name").select("request_id", "seller_id", "searched", "username")
