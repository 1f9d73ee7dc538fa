import math
import random
import re
from collections import Counter

from kiezmarkt.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n int", "item_id long, text string, terms int"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, top):
    """The same by scoring every document for every item."""
    counts = {d: Counter(terms(t)) for d, t in docs}
    n_docs, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, tf in counts.items():
            m = 100 - 75 + (75 * sum(tf.values()) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms(text) if tf[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_scores_against_every_document(spark):
    rng = random.Random(6)
    words = ["a", "ab", "abc", "b", "Ärger", "ärger", "x1", "漢字", "the", "The", "of", "of"]
    marks = [" ", ", ", "-", "\n", "  ", "_", "\x00"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, n)))
    docs = [(i, text(30)) for i in range(300)] + [(1000, None), (1001, "the " * 50_000), (1002, "..."), (1003, "ab")]
    docs += [(2000 + i, "abc of the same") for i in range(30)]
    items = [(i, text(8)) for i in range(25)] + [(50, None), (51, "abc of the same"), (52, "the the abc"), (53, "unknown")]
    table = spark.createDataFrame([(*d, 1) for d in docs], DOCS).repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items] + [(*items[3], 2), (None, "ab", 1)], ITEMS)
    for size in (1 << 20, 200):  # one automaton, and several
        found = search_documents(table, queries, top=7, block_bytes=size).collect()
        assert sorted(map(tuple, found)) == plain(docs, items, 7)


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one_doc, one_item = spark.createDataFrame([(1, "a", 1)], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert search_documents(no_docs, one_item).count() == search_documents(one_doc, no_items).count() == 0
