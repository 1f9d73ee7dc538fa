"""Recommendations from shared buyers and message bursts, on random rows against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kiezmarkt.operators import buyers
from kiezmarkt.sources import schemas

START = dt.datetime(2026, 1, 1)


def random_messages(spark, seed: int, n: int = 400):
    """Messages of few buyers about few listings, with repeats and unknown buyers."""
    rng = random.Random(seed)
    rows = [(i, rng.randint(1, 30), START + dt.timedelta(hours=rng.randint(0, 400))) for i in range(n)]
    senders = [(i, rng.choice([None, 1, 1, *range(2, 25)])) for i in range(n) if i % 50]
    messages = spark.createDataFrame(rows + rows[:20], "request_id long, listing_id long, sent_at timestamp_ntz")
    buyer = dict(senders)
    known = [(buyer[i], listing, at) for i, listing, at in rows if buyer.get(i) is not None]
    return messages, spark.createDataFrame(senders, schemas.MESSAGE_SENDERS), known


@pytest.mark.parametrize("paired_listings", [0, 8, 500])
def test_shared_buyers_equal_all_pairs(spark, paired_listings):
    messages, senders, known = random_messages(spark, seed=paired_listings)
    short = spark.createDataFrame([(i, 1 + i % 4, "active" if i % 5 else "sold") for i in range(1, 31)],
                                  "id long, seller_id long, status string")
    sellers = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    offered = {i for i in range(1, 31) if i % 5 and i % 4 != 3}
    by_listing = defaultdict(set)
    for buyer, listing, _ in known:
        by_listing[listing].add(buyer)
    want = set()
    for a, own in by_listing.items():
        shared = sorted((-len(own & by_listing[b]), b) for b in by_listing if b != a and b in offered)
        want |= {(a, rank, b, -n) for rank, (n, b) in enumerate([s for s in shared if s[0] <= -2][:5], 1)}
    got = buyers.also_asked_about(messages, senders, short, sellers, paired_listings=paired_listings)
    assert {tuple(r) for r in got.collect()} == want


def test_bursts_equal_a_count_per_window(spark):
    messages, senders, known = random_messages(spark, seed=1)
    day = dt.timedelta(hours=24)
    want = {}
    for buyer in {b for b, _, _ in known}:
        own = [(listing, at) for b, listing, at in known if b == buyer]
        spans = [(-len({x for x, at in own if start <= at < start + day}), start) for _, start in own]
        want[buyer] = (len(own), -min(spans)[0], min(spans)[1])
    got = buyers.buyer_message_bursts(messages, senders).collect()
    assert {r.buyer_id: tuple(r)[1:] for r in got} == want


def test_no_known_buyer_gives_no_rows(spark):
    messages, senders, _ = random_messages(spark, seed=2, n=10)
    unknown = senders.withColumn("buyer_id", F.lit(None).cast("long"))
    assert buyers.buyer_message_bursts(messages, unknown).count() == 0
