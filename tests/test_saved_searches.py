"""Saved searches: texts looked up by word, and price limits found by halving."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiezmarkt.operators import saved_searches


def test_places_below_counts_smaller_elements(spark):
    arrays = [[], [5], [1, 3, 3, 8], list(range(0, 37, 2))]
    rows = spark.createDataFrame([(a, v) for a in arrays for v in (-1, 0, 3, 4, 8, 36, 99)], "a array<long>, v long")
    for r in rows.withColumn("n", saved_searches.places_below(F.col("a"), F.col("v"))).collect():
        assert r.n == sum(x < r.v for x in r.a), r


def test_texts_across_words_and_wildcards_are_found(spark):
    texts = {1: ("Alter Schreibtisch", "mit Lampe"), 2: ("TISCH  rund", None), 3: (None, None), 4: ("Stuhl", "ein\tTisch mit Fuß")}
    listings = spark.createDataFrame([(i, *t) for i, t in texts.items()], "id long, title string, description string")
    expected = {"tisch": {1, 2, 4}, "Tisch mit": {4}, "tisch  r": {2}, "t%rund": {2}, "u_l": {4}, "%": {1, 2, 3, 4}, " ": {1, 2, 4},
                "h mit": {4}, "n\tt": {4}, "tischmit": set(), "fuß": {4}, "e": {1, 4}}
    found = {q: set() for q in expected}
    queries = spark.createDataFrame([(q,) for q in expected], "query string")
    names = {q.lower(): q for q in expected}
    for r in saved_searches.text_matches(queries, listings).collect():
        found[names[r.query]].add(r.id)
    assert found == expected


def test_demand_counts_searches_at_and_below_a_limit(spark):
    prices = {1: 1000, 2: 1001, 3: None, 4: 1112}
    listings = spark.createDataFrame([(i, 7, "Ball", None, "Sport", "gut", p, "active") for i, p in prices.items()],
                                     "id long, seller_id long, title string, description string, category string, condition string, "
                                     "price_cents long, status string")
    limits = [None, 10.0, 10.0, 10.01, 5.0, 20.0]
    probes = spark.createDataFrame([(i, "Sport", "ball", None, x) for i, x in enumerate(limits)],
                                   "request_id long, category string, subcategory string, condition string, your_price_eur double")
    found = {r.id: (r.searches, r.searches_after_cut) for r in saved_searches.listing_search_demand(listings, probes).collect()}
    assert found == {1: (5, 5), 2: (3, 5), 3: (1, 1), 4: (2, 5)}
