"""Listings posted twice, against a comparison of all pairs."""

from __future__ import annotations

import random

from kiezmarkt.operators import similar
from tests.conftest import assert_same_rows


def _runs(title: str) -> set[str]:
    return {title[i:i + 3] for i in range(len(title) - 2)} if len(title) > 2 else {title}


def test_similar_titles_of_sellers_with_few_and_many_titles(spark, monkeypatch):
    monkeypatch.setattr(similar, "FEW_TITLES", 20)
    rng, words = random.Random(5), ["rotes", "fahrrad", "stuhl", "größe", "neu", "neuwertig", "schrank", "xl", "😀", "lampe"]
    titles = {(seller, " ".join(rng.choices(words, k=rng.randint(1, 5)))) for seller, n in ((1, 300), (2, 15), (3, 1)) for _ in range(n)}
    titles |= {(2, "ab"), (2, "ba"), (2, "a"), (2, "rotes fahrrad"), (2, "rotes fahrrad xl"), (1, "ab"), (1, "abc")}
    expected = []
    for seller, a in titles:
        for other, b in titles:
            shared, either = len(_runs(a) & _runs(b)), len(_runs(a) | _runs(b))
            if seller == other and a != b and 10 * shared >= 7 * either:
                expected.append((seller, a, b, shared / either))
    found = similar.similar_titles(spark.createDataFrame(sorted(titles), "seller_id long, title string"))
    assert {s for s, *_ in expected} >= {1, 2}
    assert_same_rows(found.collect(), expected)


def test_titles_are_compared_as_numbers(spark):
    """Comparing pieces as texts, cut anew for each pair, takes most of the time with a large shop."""
    rows = spark.createDataFrame([("stuhl",), ("a",)], "title string").select(similar.title_pieces("title").alias("pieces"))
    assert rows.dtypes == [("pieces", "array<bigint>")]
    assert [len(r.pieces) for r in rows.collect()] == [3, 1]
