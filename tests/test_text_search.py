"""Ranked text search: drafts searched by sets of words and word by word give the same scores."""

from __future__ import annotations

import random

from kiezmarkt.operators import similar


def test_sets_of_words_and_single_words_rank_alike(spark, monkeypatch):
    rng = random.Random(5)
    names = [f"wort{i}" for i in range(9)]
    text = lambda n: " ".join(rng.choices(names, k=rng.randint(0, n)))
    listings = spark.createDataFrame([(i, 1, text(6), text(9), "active") for i in range(300)],
                                     "id long, seller_id long, title string, description string, status string")
    drafts = spark.createDataFrame([(i, text(1), text(9), text(1)) for i in range(60)],
                                   "request_id long, brand string, title_hint string, subcategory string")
    sellers = spark.createDataFrame([(1,)], "id long")
    by_sets = sorted(map(tuple, similar.ranked_text_search(drafts, listings, sellers, 4).collect()))
    monkeypatch.setattr(similar, "SET_WORDS", 0)
    by_words = sorted(map(tuple, similar.ranked_text_search(drafts, listings, sellers, 4).collect()))
    assert by_sets == by_words and len(by_sets) > 100


def test_word_sets_are_all_sets(spark):
    row = spark.createDataFrame([(["a", "b", "c"],)], "w array<string>").select(similar.word_sets("w").alias("s")).collect()[0]
    assert sorted(row.s) == [["a"], ["a", "b"], ["a", "b", "c"], ["a", "c"], ["b"], ["b", "c"], ["c"]]
