"""Many searches at once: saved searches, the demand for listings, and how often brands are found.

Searching once per request would compare every request with every listing. Here the requests' texts
are looked up in the distinct words of the listings, by the rarest piece of up to three letters that
each text contains. A text is then checked only against the listings that hold one of the words found.
Requests that differ in their price limit share one list of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.config import CONDITIONS
from kiezmarkt.functions.text import blank_to_null, like_pattern
from kiezmarkt.operators.common import active_listings, join_small, top_k_per_group, with_seller_flag
from kiezmarkt.session import stored

PIECE = 3
# Stands for a missing price limit, above every price.
NO_LIMIT = (1 << 63) - 1
KIND = ["query", "category", "condition"]


def pieces(text: Column, sizes: list[int]) -> Column:
    """The distinct runs of consecutive characters of ``text`` that have one of the given sizes.

    A pattern that looks ahead and consumes nothing matches at every character (but not in the middle
    of one that is stored as two units), so a text is read once per size.
    """
    runs = [F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?s)(?!\p{{Cs}})(?=(.{{{n}}}))"), F.lit(1))
            if n else F.array(F.lit("")) for n in sizes]
    return F.array_distinct(F.flatten(F.array(*runs)))


def text_matches(queries: DataFrame, listings: DataFrame) -> DataFrame:
    """The listings whose title or description contains each ``query``, ignoring case.

    ``%`` and ``_`` in a query stand for any run and any one character. ``listings`` has one row per
    id; each match returns the lower-case query and the listing's other columns. What a query has between
    wildcards and white space lies within one word of a listing, so each distinct word is searched once.
    """
    asked = queries.select(F.lower("query").alias("query")).filter("query is not null").distinct()
    parts = F.split("query", r"[%_\s]")
    size = F.least(F.lit(PIECE), F.array_max(F.transform(parts, F.length)))
    asked = stored(asked.withColumn("size", size), "queries")
    sizes = [r[0] for r in asked.select("size").distinct().collect()]
    if not sizes:
        return listings.drop("title", "description").withColumn("query", F.lit(None).cast("string")).limit(0)
    own = F.lit(None).cast("array<string>")
    for n in sizes:
        own = F.when(F.col("size") == n, pieces(F.col("part"), [n])).otherwise(own)
    needed = asked.select("query", "size", F.explode(F.array_distinct(parts)).alias("part")).select(
        "query", "part", F.explode(own).alias("piece"))
    # The empty word stands for a listing as such: a query of wildcards alone may match any.
    words = F.array_union(F.split(F.lower(F.concat_ws(" ", "title", "description")), r"\s"), F.array(F.lit("")))
    held = listings.select("id", F.explode(words if 0 in sizes else F.array_remove(words, "")).alias("word"))
    vocabulary = held.groupBy("word").agg(F.count("*").alias("n"))
    found = F.when(F.col("word") == "", F.array(F.lit(""))).otherwise(pieces(F.col("word"), [n for n in sizes if n]))
    index = stored(join_small(vocabulary.select("word", "n", F.explode(found).alias("piece")),
                              needed.select("piece").distinct(), on="piece", how="left_semi"), "pieces")
    counts = index.groupBy("piece").agg(F.sum("n").alias("n"))
    rarest = (needed.join(counts, on="piece", how="left").groupBy("query")
              .agg(F.min_by(F.struct("piece", "part"), F.coalesce("n", F.lit(0))).alias("rarest")).select("query", "rarest.*"))
    holders = (join_small(index, rarest, on="piece").filter(F.contains("word", "part"))
               .groupBy("word").agg(F.collect_set("query").alias("queries")))
    likely = join_small(held, holders, on="word").groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries"))

    def fits(query: Column) -> Column:
        texts = [F.lower(F.coalesce(c, F.lit(""))) for c in ("title", "description")]
        wild = F.contains(query, F.lit("%")) | F.contains(query, F.lit("_"))
        plain, pattern = (texts[0].contains(query) | texts[1].contains(query)), like_pattern(query)
        return F.when(wild, F.like(texts[0], pattern) | F.like(texts[1], pattern)).otherwise(plain)

    return (listings.join(likely, on="id").withColumn("query", F.explode(F.filter("queries", fits)))
            .drop("title", "description", "queries"))


def places_below(ascending: Column, value: Column, key: Callable[[Column], Column] = lambda x: x) -> Column:
    """How many elements of an ascending array have a ``key`` below ``value``, found by halving.

    A search beyond the end reads null, which is below nothing.
    """
    levels = F.sequence(F.length(F.bin(F.size(ascending))) - 1, F.lit(0), F.lit(-1))

    def further(place: Column, level: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), level)
        return place + F.when(key(F.get(ascending, place + step - 1)) < value, step).otherwise(0)

    return F.aggregate(levels, F.lit(0), further)


def search_requests(probes: DataFrame) -> DataFrame:
    """``request_id``, ``valid``, ``kind`` (text, category and condition asked for) and ``cents``, the price limit."""
    price = F.col("your_price_eur")
    valid = (F.coalesce(F.col("condition").isin(*CONDITIONS), F.lit(True))
             & F.coalesce((price >= 0) & (price < float("inf")), F.lit(True)))
    cents = F.when(price.isNull(), NO_LIMIT).otherwise(F.least(price * 100, F.lit(9e18)).cast("long"))
    kind = F.struct(F.lower(blank_to_null(F.col("subcategory"))).alias("query"),
                    blank_to_null(F.col("category")).alias("category"), F.col("condition"))
    return probes.withColumn("valid", valid).select(
        "request_id", "valid", F.when(F.col("valid"), kind).alias("kind"), F.when(F.col("valid"), cents).alias("cents"))


def kind_matches(kinds: DataFrame, listings: DataFrame) -> DataFrame:
    """The active listings of each ``kind``, whatever their price; a null in a kind stands for anything."""
    texts = kinds.select("kind.query")
    matched = text_matches(texts, listings)
    if not texts.filter("query is null").isEmpty():
        everything = listings.drop("title", "description").withColumn("query", F.lit(None).cast("string"))
        matched = matched.unionByName(everything)
    choices = F.array(*[F.struct(F.col("query"), c.alias("category"), d.alias("condition"))
                        for c in (F.col("category"), F.lit(None).cast("string"))
                        for d in (F.col("condition"), F.lit(None).cast("string"))])
    return join_small(matched.drop("kind").withColumn("kind", F.explode(F.array_distinct(choices))), kinds, on="kind")


def run_saved_searches(probes: DataFrame, listings: DataFrame, sellers: DataFrame, k: int = 20) -> DataFrame:
    """Each saved search with its number of matches and the ids of its ``k`` newest ones that have a seller.

    The price limits asked for of one kind cut its matches into bands. A band keeps its count and its
    ``k`` newest listings; a search adds up the bands below its limit. Bands are also joined to
    pairs, pairs of pairs and so on, so a search reads a few of them however many limits there are.
    """
    requests = stored(search_requests(probes), "searches")
    kinds = requests.filter("valid").groupBy("kind").agg(F.sort_array(F.collect_set("cents")).alias("limits"))
    rows = active_listings(listings, "seller_id", "title", "description", "category", "condition", "price_cents", "created_at")
    price = F.coalesce("price_cents", F.lit(NO_LIMIT))
    rows = stored(with_seller_flag(rows, sellers, "owned"), "offers")
    facts = kind_matches(kinds, rows).withColumn("band", places_below(F.col("limits"), price))
    matches = stored(facts.filter(F.col("band") < F.size("limits")).select("kind", "band", "id", "owned", "created_at"), "matches")

    bands = kinds.select("kind", F.posexplode("limits").alias("band", "cents"))
    upwards = Window.partitionBy("kind").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    counts = matches.groupBy("kind", "band").agg(F.count("*").alias("n"))
    totals = bands.join(counts, on=["kind", "band"], how="left").withColumn("total", F.coalesce(F.sum("n").over(upwards), F.lit(0)))

    newest = [F.col("created_at").desc(), F.col("id")]
    best = top_k_per_group(matches.filter("owned"), ["kind", "band"], newest, k)
    levels = F.sequence(F.lit(0), F.lit(30))
    bit = lambda number, level: F.call_function("shiftright", number, level)
    # A block of 2^level bands starts at an even place; the set bits of a limit's place name its blocks.
    blocks = best.withColumn("level", F.explode(F.filter(levels, lambda x: bit(F.col("band"), x) % 2 == 0)))
    blocks = top_k_per_group(blocks.withColumn("block", bit(F.col("band"), F.col("level"))), ["kind", "level", "block"], newest, k)
    place = F.col("band") + 1
    asked = bands.withColumn("level", F.explode(F.filter(levels, lambda x: bit(place, x) % 2 == 1)))
    asked = asked.select("kind", "cents", "level", (bit(place, F.col("level")) - 1).alias("block"))
    page = top_k_per_group(asked.join(blocks.drop("rank", "band"), on=["kind", "level", "block"]), ["kind", "cents"], newest, k)
    page = page.groupBy("kind", "cents").agg(F.sort_array(F.collect_list(F.struct("rank", "id"))).alias("page"))

    answers = totals.select("kind", "cents", "total").join(page, on=["kind", "cents"], how="left")
    return requests.join(answers, on=["kind", "cents"], how="left").select(
        "request_id", "valid", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.col("page.id"), F.array().cast("array<bigint>")).alias("listing_ids"))


def listing_search_demand(listings: DataFrame, probes: DataFrame, cut_pct: int = 10) -> DataFrame:
    """For each active listing, how many saved searches find it, now and if its price were cut.

    A kind of search knows, for each price limit asked for, how many requests go at least that far.
    """
    requests = search_requests(probes).filter("valid").groupBy("kind", "cents").agg(F.count("*").alias("n"))
    downwards = Window.partitionBy("kind").orderBy(F.col("cents").desc()).rowsBetween(Window.unboundedPreceding, 0)
    kinds = stored(requests.withColumn("requests", F.sum("n").over(downwards)).groupBy("kind").agg(
        F.sort_array(F.collect_list(F.struct("cents", "requests"))).alias("limits")), "kinds")
    rows = stored(active_listings(listings, "seller_id", "title", "description", "category", "condition", "price_cents"), "offers")
    cut = F.floor(F.col("price_cents") * (100 - cut_pct) / 100).cast("long")

    def reached(price: Column) -> Column:
        nearer = places_below(F.col("limits"), F.coalesce(price, F.lit(NO_LIMIT)), lambda x: x["cents"])
        return F.coalesce(F.get("limits", nearer)["requests"], F.lit(0))

    found = kind_matches(kinds, rows).groupBy("id").agg(
        F.sum(reached(F.col("price_cents"))).alias("searches"), F.sum(reached(cut)).alias("searches_after_cut"))
    return rows.select("id", "seller_id").join(found, on="id", how="left").select(
        "id", "seller_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("searches", "searches_after_cut")])


def listings_per_brand(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """For each ``brand``, how many active listings a search for its name finds (``found``)."""
    rows = stored(active_listings(listings, "title", "description"), "offers")
    hits = text_matches(brands.select(F.col("brand").alias("query")), rows).groupBy("query").agg(F.count("*").alias("n"))
    return brands.withColumn("query", F.lower("brand")).join(hits, on="query", how="left").select(
        "brand", F.coalesce("n", F.lit(0)).alias("found"))
