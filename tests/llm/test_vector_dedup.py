import numpy as np

from kiezmarkt.llm import vector_dedup
from kiezmarkt.llm.vector_dedup import Quantiser, link_vectors


def _brute(vectors, cosine=0.95):
    unit = np.array(vectors, dtype=np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    group = np.arange(len(unit))
    while True:
        least = np.where(near, group[None, :], len(unit)).min(axis=1)
        if (least == group).all():
            return near.sum(axis=1) - 1, group
        group = least


def test_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_SIZE", 150)
    monkeypatch.setattr(vector_dedup, "BLOCK", 100)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(500, 24))
    close = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 24)) * rng.choice([0, 0.1, 0.2, 0.3], (500, 1))
    vectors = np.concatenate([base, close * rng.choice([1e-3, 1, 50], (500, 1))]).tolist()
    rows = link_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)],
                                              "vec_id long, embedding array<float>, code int")).collect()
    links, groups = _brute(vectors)
    found = sum(r.n_links for r in rows)
    assert 0.97 * links.sum() <= found <= links.sum()
    assert sum(r.component_id == groups[r.vec_id] for r in rows) >= 0.97 * len(rows)
    assert all(r.n_links <= links[r.vec_id] and r.kept == (r.component_id == r.vec_id) for r in rows)


def test_lists_of_partners_are_visited_where_few_directions_vary():
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(16, 256))

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    base = rng.normal(size=(6000, 16))
    near = base + rng.normal(size=base.shape) * 0.3
    a, b = unit(base @ directions), unit(near @ directions)
    close = (a * b).sum(axis=1) >= 0.95
    a, b = a[close], b[close]
    model = Quantiser.fit(np.concatenate([a, b]), 300 * vector_dedup.LIST_SIZE, 0.95)
    (home, *visits), (other, *visited) = model.lists(a), model.lists(b)
    found = (home == other)
    found[[i for i, at in zip(*visits) if at == other[i]]] = True
    found[[i for i, at in zip(*visited) if at == home[i]]] = True
    assert len(model.centres) == 300 and len(a) > 1000
    assert found.mean() >= 0.98


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(10, [1.0, 0.0]), (11, [2.0, 0.01]), (11, [2.0, 0.01]), (None, [1.0, 0.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == len(rows)
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id is None or r.vec_id < 10)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found if r.vec_id and r.vec_id >= 10} == {(10, 2, 10), (11, 2, 10)}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
