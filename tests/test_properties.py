"""Operators against brute-force versions on small rows with ties, nulls and repeats."""

from __future__ import annotations

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from kiezmarkt.operators import pricing, search, sellers
from kiezmarkt.sources.schemas import LISTINGS, LOOKUPS, SELLERS
from kiezmarkt.sources.tables import conform, read_table
from tests.conftest import data_dir


def listing_rows(spark, rows):
    """(id, category, price_cents, status) rows conformed to the listing schema."""
    df = spark.createDataFrame(rows, "id long, category string, price_cents long, status string")
    return conform(df, LISTINGS)


def brute_peer(rows):
    distinct = {r[0]: r for r in rows}
    out = {}
    for lid, cat, price, status in distinct.values():
        peers = [r for r in distinct.values() if cat is not None and r[1] == cat and r[3] == "active"
                 and r[0] != lid]
        prices = sorted(r[2] for r in peers if r[2] is not None)
        median = statistics.median(prices) if prices else None
        dev = None
        if len(peers) >= 3 and median is not None and price is not None:
            dev = 0.0 if median <= 0 else (price - median) / median * 100
        pos = None if dev is None else ("over" if dev > 30 else "under" if dev < -30 else "in_range")
        out[lid] = (len(peers), None if median is None else float(median), pos)
    return out


def test_peer_position_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1, 400):
        cat = rnd.choice(["A", "A", "A", "B", "C", None])
        price = rnd.choice([None, 0, 100, 100, 250, 500, rnd.randint(1, 2000)])
        status = rnd.choice(["active", "active", "active", "sold", None])
        rows.append((i, cat, price, status))
    rows += [(500, "D", 100, "active"), (501, "D", 300, "active"), (502, "D", 900, "sold")]
    rows += rows[:20]  # exact repeats
    got = {r.id: (r.peers, r.median_cents, r.position)
           for r in pricing.peer_price_position(listing_rows(spark, rows)).collect()}
    want = brute_peer(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0], k
        assert got[k][1] == pytest.approx(want[k][1]) if want[k][1] is not None else got[k][1] is None, k
        assert got[k][2] == want[k][2], k
    assert got[502][2] is None  # two peers only: no position


def test_pages_concatenate_to_the_whole_result(spark):
    folder = data_dir("sf0.01")
    listings, sellers_ = read_table(spark, folder, "listings"), read_table(spark, folder, "sellers")
    args = search.SearchArgs(category="Kleidung")
    for order in ("price_asc", "price_desc", "newest", "quality"):
        whole = [r.id for r in search.all_pages(listings, sellers_, args, order, 50)
                 .orderBy("position").collect()]
        paged = []
        for offset in range(0, 200, 50):
            paged += [r.id for r in search.search_listings(listings, sellers_, args, order, 50, offset)
                      .orderBy("position").collect()]
        assert paged == whole[:200]
        positions = [r.position for r in search.all_pages(listings.repartition(7), sellers_, args, order, 50)
                     .orderBy("position").collect()]
        assert positions == list(range(1, len(whole) + 1))


def test_search_bounds_truncate_in_doubles(spark):
    rows = listing_rows(spark, [(1, "X", 1999, "active"), (2, "X", 1998, "active")])
    kept = [r.id for r in search.filter_listings(rows, search.SearchArgs(max_price_eur=19.99)).collect()]
    assert kept == [2]
    with pytest.raises(ValueError):
        search.SearchArgs(condition="sehr gut")


def like_regex(pattern: str) -> re.Pattern:
    out = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.lower())
    return re.compile(out + r"\Z", re.S)


def test_username_patterns_match_brute_force(spark):
    # Made-up account names for the test, with wildcards, case and padding.
    names = ["expo_ella", "expoXella", "Expo_Ella", "anna.m", "anna_m", "ANNA-M", "bob", "bob ", "b", "zz%top",
             "lena_", "x"]
    seller_rows = [(i + 1, n) for i, n in enumerate(names)]
    s = conform(spark.createDataFrame(seller_rows, "id long, username string"), SELLERS)
    lookups = ["expo_ella", "EXPO%", "%", "_", "__", "%_m", "anna.m", "bob ", "bob", "%top", "nobody",
               "b%b", "%a%", "l_n_\\_", ""]
    lk_rows = [(i + 1, None, u) for i, u in enumerate(lookups)] + [(100, 3, None), (101, 0, "bob"), (102, 999, "bob")]
    lk = conform(spark.createDataFrame(lk_rows, "request_id long, seller_id long, username string"), LOOKUPS)
    got = {r.request_id: (r.found, r.seller_id, r.matched_by) for r in sellers.find_sellers(lk, s).collect()}
    for rid, sid, user in lk_rows:
        if sid:
            hit = sid if any(i == sid for i, _ in seller_rows) else None
            want = (hit is not None, hit, "id" if hit else None)
        elif user:
            hits = [i for i, n in seller_rows if like_regex(user.replace("\\", "\\")).match(n.lower())]
            want = (bool(hits), min(hits) if hits else None, "username" if hits else None)
        else:
            want = (False, None, None)
        assert got[rid] == want, (rid, user)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_split_join_equals_plain_join(spark, how):
    from kiezmarkt.operators.common import split_hot_key_join

    # Key 1 holds a third of the rows; key 99 has no partner; key 7 is mildly repeated.
    keys = [1] * 300 + [7] * 20 + list(range(100, 680)) + [99] * 5
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "rid long, k long").repartition(5)
    small = spark.createDataFrame([(k, f"v{k}") for k in [1, 7] + list(range(100, 700, 2))], "k long, v string")
    split = split_hot_key_join(big, small, "k", how)
    got = sorted(tuple(r) for r in split.select("rid", "k", "v").collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = split_hot_key_join(big, small, "k", how).select("k", F.spark_partition_id().alias("part"))
        places = hot.distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r.k == 1 for r in places) > 3  # the hot key's rows are joined by many tasks
    want = sorted(tuple(r) for r in big.join(small, "k", how).select("rid", "k", "v").collect())
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    from kiezmarkt.operators import catalog, pricing, replies
    from tests.conftest import assert_same_rows

    folder = data_dir("sf0.001")
    listings, sellers_, probes, messages = (read_table(spark, folder, n)
                                            for n in ("listings", "sellers", "probes", "messages"))
    shuffled = listings.repartition(11, "price_cents")
    for make in (lambda l: catalog.category_overview(l),
                 lambda l: pricing.peer_price_position(l),
                 lambda l: pricing.price_check_report(probes, l),
                 lambda l: replies.draft_replies(messages.repartition(3), l, sellers_),
                 lambda l: catalog.seller_recent_listings(l)):
        assert_same_rows([tuple(r) for r in make(shuffled).collect()],
                         [tuple(r) for r in make(listings).collect()])
