"""Price statistics: comparables, verdicts, suggestions, peer positions and percentiles.

Price features compare a request with overlapping sets of active listings (a probe for
``tisch`` matches both ``Tisch`` and ``Schreibtisch``). Requests are reduced to distinct keys,
listings to price histograms, and keys are matched to the distinct subcategories of their
category before any price row is touched, so no step compares every request with every listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import CONDITION_PRICE_FACTORS, CONDITIONS, RULES
from kiezmarkt.functions.stats import interpolated, values_at_ranks
from kiezmarkt.functions.text import blank_to_null, like_pattern
from kiezmarkt.operators.common import active_listings, distinct_listings, join_small
from kiezmarkt.session import checkpointed, stored


def _listing_histogram(listings: DataFrame) -> DataFrame:
    """Active distinct listings as (category, subcategory, condition, price_cents, cnt)."""
    return (active_listings(listings, "category", "subcategory", "condition", "price_cents")
            .groupBy("category", "subcategory", "condition", "price_cents")
            .agg(F.count("*").alias("cnt")))


def comparable_stats(keys: DataFrame, listings: DataFrame) -> DataFrame:
    """Statistics of the comparables of each distinct (category, fragment, condition) key.

    A null fragment matches every subcategory (null included); otherwise the subcategory must
    contain it, ignoring case, with ``%`` and ``_`` as wildcards. A null condition matches
    every condition. Returns the key columns plus comparables, priced, avg/min/max/median
    of price_cents.
    """
    hist = _listing_histogram(listings)
    subs = hist.select("category", "subcategory").dropDuplicates()
    keys = keys.dropDuplicates(["category", "fragment", "condition"])
    key_subs = (keys.join(subs, on="category")
                .filter(F.col("fragment").isNull()
                        | F.ilike(F.col("subcategory"), like_pattern(F.col("fragment")))))
    k = key_subs.alias("k")
    h = hist.alias("h")
    matched = k.join(h, (F.col("k.category") == F.col("h.category"))
                     & F.col("k.subcategory").eqNullSafe(F.col("h.subcategory"))
                     & (F.col("k.condition").isNull() | (F.col("k.condition") == F.col("h.condition"))))
    price = F.col("h.price_cents")
    priced_cnt = F.when(price.isNotNull(), F.col("h.cnt")).otherwise(F.lit(0))
    stats = (matched.groupBy(F.col("k.category").alias("category"), F.col("k.fragment").alias("fragment"),
                             F.col("k.condition").alias("condition"))
             .agg(F.sum("h.cnt").alias("comparables"),
                  F.sum(priced_cnt).alias("priced"),
                  F.try_divide(F.sum(price.cast("double") * F.col("h.cnt")),
                               F.sum(priced_cnt)).alias("avg_cents"),
                  F.min(price).alias("min_cents"), F.max(price).alias("max_cents"),
                  interpolated("h.price_cents", 0.5, "h.cnt").alias("median_cents")))
    return _attach(keys, stats, ["category", "fragment", "condition"])


def _attach(req: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join key statistics to requests on null-safe key equality."""
    renamed = stats.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = req.join(renamed, on=cond, how="left").drop(*[f"_k_{k}" for k in keys])
    if "comparables" in joined.columns:
        joined = joined.withColumn("comparables", F.coalesce("comparables", F.lit(0)).cast("long"))
    return joined


def _probe_keys(probes: DataFrame) -> DataFrame:
    valid = (F.col("condition").isNull() | F.col("condition").isin(*CONDITIONS)) & \
        (F.col("your_price_eur").isNull() | (F.col("your_price_eur") >= 0))
    return probes.select("request_id", "category", "your_price_eur",
                         blank_to_null(F.col("subcategory")).alias("fragment"),
                         blank_to_null(F.col("condition")).alias("condition"),
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def verdict(deviation: F.Column) -> F.Column:
    """Four price bands on the deviation from the mean, in percent."""
    return (F.when(deviation < RULES.bargain_below, "bargain")
            .when(deviation < RULES.fair_below, "fair")
            .when(deviation < RULES.slightly_above_below, "slightly_above")
            .when(deviation.isNotNull(), "well_above"))


def price_stats(probes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per valid probe: count, mean, min, max and interpolated median price (cents) of its
    comparables; invalid probes get count 0 and null statistics."""
    req = _probe_keys(probes)
    stats = comparable_stats(req.filter("valid").select("category", "fragment", "condition"), listings)
    joined = _attach(req, stats, ["category", "fragment", "condition"])
    ok = F.col("valid")
    return joined.select("request_id", "valid",
                         F.when(ok, F.col("comparables")).otherwise(F.lit(0)).cast("long").alias("comparables"),
                         *[F.when(ok, F.col(c)).alias(c) for c in ("avg_cents", "min_cents", "max_cents",
                                                                   "median_cents")])


def check_prices(probes: DataFrame, listings: DataFrame) -> DataFrame:
    """Price statistics in EUR with the asking price's deviation from the mean and a verdict."""
    return price_check_report(probes, listings)


def price_check_report(probes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per probe: comparables, mean/min/max/median in EUR, deviation from the mean and verdict."""
    req = _probe_keys(probes)
    stats = comparable_stats(req.filter("valid").select("category", "fragment", "condition"), listings)
    joined = _attach(req, stats, ["category", "fragment", "condition"])
    ok = F.col("valid")
    avg_eur = F.when(ok, F.col("avg_cents") / 100.0)
    dev = F.when(ok & (avg_eur != 0),
                 (F.col("your_price_eur") - avg_eur) / avg_eur * F.lit(100.0))
    return joined.select(
        "request_id", "valid",
        F.when(ok, F.coalesce("comparables", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("comparables"),
        avg_eur.alias("avg_eur"),
        F.when(ok, F.col("min_cents") / 100.0).alias("min_eur"),
        F.when(ok, F.col("max_cents") / 100.0).alias("max_eur"),
        F.when(ok, F.col("median_cents") / 100.0).alias("median_eur"),
        dev.alias("deviation_pct"), verdict(dev).alias("verdict"))


def price_probe_by_condition(probes: DataFrame, listings: DataFrame) -> DataFrame:
    """For every valid probe, the price statistics under each of the four condition codes."""
    req = _probe_keys(probes).filter("valid").drop("condition")
    conds = F.explode(F.array(*[F.lit(c) for c in CONDITIONS])).alias("condition")
    req = req.select("request_id", "category", "fragment", conds)
    stats = comparable_stats(req.select("category", "fragment", "condition"), listings)
    joined = _attach(req, stats, ["category", "fragment", "condition"])
    return joined.select("request_id", "condition",
                         F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
                         (F.col("avg_cents") / 100.0).alias("avg_eur"),
                         (F.col("median_cents") / 100.0).alias("median_eur"))


def condition_factor(condition: F.Column) -> F.Column:
    """Price factor of a condition code; unknown, null or empty codes take the default."""
    out = F.lit(RULES.default_price_factor)
    for code, factor in CONDITION_PRICE_FACTORS.items():
        out = F.when(condition == code, F.lit(factor)).otherwise(out)
    return out


def suggest_prices(drafts: DataFrame, listings: DataFrame) -> DataFrame:
    """Per draft: median price of comparables times a condition factor, else a fixed price."""
    req = drafts.select("request_id", "category", "condition",
                        blank_to_null(F.col("subcategory")).alias("fragment"))
    keys = req.select("category", "fragment", F.lit(None).cast("string").alias("condition"))
    stats = comparable_stats(keys, listings).drop("condition")
    joined = _attach(req, stats, ["category", "fragment"])
    median = F.col("median_cents")
    factor = F.when(median.isNotNull(), condition_factor(F.col("condition")))
    suggested = F.when(median.isNotNull(), (median * factor).cast("long")) \
        .otherwise(F.lit(RULES.fallback_price_cents).cast("long"))
    return joined.select("request_id", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
                         median.alias("median_cents"), factor.alias("factor"),
                         suggested.alias("suggested_price_cents"))


def _category_order_stats(rows: DataFrame) -> DataFrame:
    """Per category: active count n, priced count m, and the few middle prices needed.

    ``rows`` are distinct listings (id, category, price_cents, status). The median of a
    category without one listing of price x only needs the prices at the ranks around the
    middle, so each category keeps a map from those ranks to prices.
    """
    active = rows.filter((F.col("status") == "active") & F.col("category").isNotNull())
    every = checkpointed(active.groupBy("category", "price_cents").agg(F.count("*").alias("cnt")))
    priced = F.col("price_cents").isNotNull()
    counts = every.groupBy("category").agg(F.sum("cnt").alias("n"),
                                           F.sum(F.when(priced, F.col("cnt")).otherwise(0)).alias("m"))
    hist = every.filter(priced)
    m = F.col("m")
    wanted = F.array_distinct(F.array(F.floor((m - 2) / 2), F.floor((m - 2) / 2) + 1,
                                      F.floor((m - 1) / 2), F.floor((m - 1) / 2) + 1,
                                      F.floor(m / 2)))
    ranks = (counts.select("category", F.explode(wanted).alias("rank"))
             .filter((F.col("rank") >= 0)).withColumn("rank", F.col("rank").cast("long")))
    at = (values_at_ranks(hist, "category", "price_cents", ranks)
          .groupBy("category")
          .agg(F.map_from_entries(F.collect_list(F.struct("rank", "price_cents"))).alias("at")))
    return counts.join(at, on="category", how="left")


PEER_COLUMNS = ("category", "price_cents", "status")


def peer_positions(rows: DataFrame, market: DataFrame | None = None) -> DataFrame:
    """Distinct listing rows with peers, median_cents, deviation_pct and position added.

    ``rows`` hold id, category, price_cents, status and whatever else the caller needs. Their
    peers are the distinct listings of ``market``; by default the rows themselves.

    Leave-one-out medians come from rank arithmetic on a per-category table of middle prices;
    that table has one row per category and is broadcast after a size check, so the listings
    are never shuffled by category and nothing is joined back by id.
    """
    if market is None:
        rows = market = stored(rows, "peer-prices")
    info = _category_order_stats(market)
    j = join_small(rows, info, on="category", how="left")
    is_peer = F.coalesce(F.col("status") == "active", F.lit(False))
    x = F.col("price_cents")
    m = F.col("m")
    at = F.col("at")

    def v(r):
        return F.try_element_at(at, r.cast("long")).cast("double")

    # Without this listing's price among the priced peers.
    m1 = m - 1
    a = F.floor((m1 - 1) / 2)
    b = F.floor(m1 / 2)

    def rem(r):
        return F.when(v(r) < x, v(r)).otherwise(v(r + 1))

    loo = F.when(m1 > 0, (rem(a) + rem(b)) / 2)
    full = F.when(m > 0, (v(F.floor((m - 1) / 2)) + v(F.floor(m / 2))) / 2)
    median = F.when(F.col("category").isNull(), F.lit(None)) \
        .when(is_peer & x.isNotNull(), loo).otherwise(full)
    peers = F.when(F.col("category").isNull(), F.lit(0)) \
        .otherwise(F.coalesce(F.col("n"), F.lit(0)) - F.when(is_peer, 1).otherwise(0))
    out = j.select(*rows.columns, peers.cast("long").alias("peers"),
                   median.cast("double").alias("median_cents"))
    med = F.col("median_cents")
    dev = F.when((F.col("peers") >= RULES.min_peers) & med.isNotNull() & x.isNotNull(),
                 F.when(med <= 0, F.lit(0.0)).otherwise((x - med) / med * F.lit(100.0)))
    out = out.withColumn("deviation_pct", dev)
    d = F.col("deviation_pct")
    return out.withColumn("position", F.when(d > RULES.over_pct, "over")
                          .when(d < RULES.under_pct, "under")
                          .when(d.isNotNull(), "in_range"))


def peer_price_position(listings: DataFrame) -> DataFrame:
    """Each listing's price against the median of the other active listings of its category."""
    return peer_positions(distinct_listings(listings, *PEER_COLUMNS)).drop("status")


def category_price_percentiles(listings: DataFrame,
                               probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact interpolated price percentiles and mean per (category, condition)."""
    hist = (active_listings(listings, "category", "condition", "price_cents")
            .filter(F.col("price_cents").isNotNull())
            .groupBy("category", "condition", "price_cents").agg(F.count("*").alias("cnt")))
    agg = (hist.groupBy("category", "condition")
           .agg(F.sum("cnt").alias("listings"),
                interpolated("price_cents", list(probs)).alias("_p"),
                (F.sum(F.col("price_cents").cast("double") * F.col("cnt")) / F.sum("cnt")).alias("mean")))
    names = ["p10", "p25", "p50", "p75", "p90"] if len(probs) == 5 else [f"p{int(p * 100)}" for p in probs]
    return agg.select("category", "condition", F.col("listings").cast("long").alias("listings"),
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], "mean")


def seller_market_summary(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: active listings, median and total price, categories and overpriced share."""
    rows = peer_positions(distinct_listings(listings, "seller_id", *PEER_COLUMNS))
    active = rows.filter((F.col("status") == "active") & F.col("seller_id").isNotNull())
    per_price = (active.groupBy("seller_id", "price_cents")
                 .agg(F.count("*").alias("cnt"), F.count_if(F.col("position") == "over").alias("over")))
    per_cat = active.groupBy("seller_id").agg(F.count_distinct("category").alias("categories"))
    summary = (per_price.groupBy("seller_id")
               .agg(F.sum("cnt").alias("active_listings"),
                    interpolated("price_cents", 0.5).alias("median_price_cents"),
                    F.sum(F.col("price_cents") * F.col("cnt")).alias("total_price_cents"),
                    (F.sum("over") / F.sum("cnt")).alias("over_share")))
    names = sellers.select(F.col("id").alias("seller_id"), "username")
    return (summary.join(per_cat, on="seller_id").join(names, on="seller_id", how="left")
            .select("seller_id", "username", F.col("active_listings").cast("long").alias("active_listings"),
                    "median_price_cents", "total_price_cents", "categories", "over_share"))
