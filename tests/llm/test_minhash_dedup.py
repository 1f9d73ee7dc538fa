import random

import pytest

from kiezmarkt.llm.components import connected_components
from kiezmarkt.llm.minhash_dedup import _links, find_near_duplicates


def _groups(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(4)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(i, 7) for i in range(8, 60)] + [(3, 3), (None, 5), (200, 201), (201, 200)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    wanted = _groups({i for link in real for i in link}, real)
    assert found == wanted
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_groups_against_all_pairs(spark, words):
    rng = random.Random(words)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 150]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy).upper())
    texts += [None, "", " \n ", "one", "One", "one two", "É a b c d e", "é a b c d e"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        size = min(words, len(w))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
    linked = [(i, j) for i in sets for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    wanted = _groups(sets, linked)
    rows = find_near_duplicates(docs.repartition(3), words=words).collect()
    assert {r.doc_id: r.component_id for r in rows} == wanted
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (wanted[r.doc_id] == r.doc_id) for r in rows)


def test_longer_copies_link_behind_shortened_ones(spark):
    rng = random.Random(3)
    docs = []
    for family in range(6):
        full = ["f%dw%d" % (family, i) for i in range(400)]
        at = family * 100
        for i in range(30):  # shortened copies have the smaller ids
            start = rng.randrange(60)
            docs.append((at + i, " ".join(full[start:start + 340])))
        docs += [(at + 50, " ".join(full)), (at + 51, " ".join(full + ["f%dx%d" % (family, i) for i in range(85)]))]
    found = {r.doc_id: r.component_id for r in find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(found[at + 51] == found[at + 50] == at for at in range(0, 600, 100))


def test_links_behind_a_distant_smallest_document(spark):
    def window(start, name="w"):
        return " ".join(f"{name}{i}" for i in range(start, start + 100))

    # 2 and 3 are near copies in a bucket headed by 1, which is far from both. 11 to 14 are a chain
    # whose last link lies in a bucket headed by its far end.
    docs = [(1, window(0, "a"), [0, 1, 2]), (2, window(0, "b"), [0, 3, 4]), (3, window(5, "b"), [0, 5, 6]),
            (11, window(0), [10, 11, 12]), (12, window(10), [10, 13, 14]), (13, window(20), [15, 13, 12]),
            (14, window(30), [16, 17, 12])]
    texts = spark.createDataFrame([d[:2] for d in docs], "doc long, text string")
    sets = spark.createDataFrame([(i, 100, bands) for i, _, bands in docs], "doc long, n int, bands array<long>")
    found = {tuple(sorted(link)) for link in _links(texts, sets, 1, 80).collect()}
    assert found == {(2, 3), (11, 12), (12, 13), (13, 14)}


def test_null_keys_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    rows = find_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (1, True), (1, True)]
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
