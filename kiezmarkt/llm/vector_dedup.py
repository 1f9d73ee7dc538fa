"""Near-duplicate vectors by product quantisation with inverted lists.

Vectors are assigned to the nearest of a set of coarse centres. What the centre leaves over is
cut into subspaces, each stored as the number of its nearest codeword (Jegou et al., "Product
Quantization for Nearest Neighbor Search"). A vector visits its own list and every list whose
border is near enough for a partner to lie beyond it. Table look-ups give its product with all
codes of a list; where that product plus the code's known error reaches the limit, the exact
cosine decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.llm.components import connected_components
from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import stored

LEAST_COSINE = 0.95
# The index is fitted on at most this many vectors, chosen by hashed content.
SAMPLE = 50_000
LIST_SIZE = 4096
SUBSPACES, CODEWORDS = 8, 256
# A list is visited if its border is nearer than this many spreads of a partner's position.
BORDER_SPREADS = 3.0
BLOCK = 4096


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    out = np.empty(len(points), dtype=np.int64)
    half = (centres ** 2).sum(axis=1) / 2
    for at in range(0, len(points), 4096):
        out[at:at + 4096] = (points[at:at + 4096] @ centres.T - half).argmax(axis=1)
    return out


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """``k`` centres of ``points``; a centre that loses all its points stays where it was."""
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        order = np.argsort(own, kind="stable")
        used, starts = np.unique(own[order], return_index=True)
        sizes = np.diff(np.append(starts, len(points)))
        centres[used] = np.add.reduceat(points[order], starts, axis=0) / sizes[:, None]
    return centres


def _scales(points: np.ndarray) -> np.ndarray:
    """Main directions of ``points``, each times the root of its share of their variance."""
    values, directions = np.linalg.eigh(np.cov(points, rowvar=False, bias=True).reshape(points.shape[1], -1))
    values = np.maximum(values, 0)
    return directions * np.sqrt(values / max(values.sum(), 1e-300))


def _squares(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of the points in ``rows`` to all points, never quite zero."""
    sizes = (points ** 2).sum(axis=1)
    return np.maximum(sizes[rows][:, None] + sizes - 2 * points[rows] @ points.T, 1e-12)


@dataclass(frozen=True)
class Quantiser:
    """Coarse ``centres``, the ``words`` of each subspace, and how many blocks each list is cut into.

    ``turned`` holds the centres once per measured spread of the data, scaled by it: their distance
    there, over that between the centres themselves, is the share of the spread in that direction.
    """

    centres: np.ndarray
    words: list[np.ndarray]
    parts: list[np.ndarray]
    blocks: np.ndarray
    cosine: float
    turned: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, cosine: float, seed: int = 5) -> "Quantiser":
        rng = np.random.default_rng(seed)
        centres = k_means(sample, min(len(sample), -(-total // LIST_SIZE)), rng)
        own = nearest(sample, centres)
        rest = sample - centres[own]
        parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        few = rest[rng.permutation(len(rest))[:20_000]]
        words = [k_means(few[:, p], min(CODEWORDS, len(few)), rng) for p in parts]
        share = np.bincount(own, minlength=len(centres)) / len(sample)
        return cls(centres, words, parts, np.maximum(1, np.ceil(share * total / BLOCK)).astype(np.int64), cosine,
                   [centres @ _scales(sample), centres @ _scales(rest)])

    def lists(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home list of each vector; then the rows and the earlier lists that they visit.

        A partner lies off the vector by ``sqrt(1 - cosine ** 2)``. The share of it that a border
        sees is that of the data's variance along the line between the two centres, among all
        vectors or inside the lists, and at least that of an even spread over all dimensions. Of
        two partners with different homes the one with the later home visits the other.
        """
        far = (self.centres ** 2).sum(axis=1) - 2 * (unit @ self.centres.T)
        home = far.argmin(axis=1)
        homes, row = np.unique(home, return_inverse=True)
        between = _squares(self.centres, homes)
        share = np.maximum(np.max([_squares(t, homes) for t in self.turned], axis=0) / between, 1 / unit.shape[1])
        reach = BORDER_SPREADS * np.sqrt((1 - self.cosine ** 2) * share)
        border = (far - far[np.arange(len(unit)), home][:, None]) / (2 * np.sqrt(between))[row]
        near = border <= reach[row]
        near &= np.arange(len(self.centres)) < home[:, None]
        return home, *np.nonzero(near)

    def codes(self, unit: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codewords of the list's vectors per subspace, and the length of what the codes miss."""
        rest = unit - self.centres[home]
        codes = np.stack([nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)])
        missed = sum(((rest[:, p] - w[c]) ** 2).sum(axis=1) for p, w, c in zip(self.parts, self.words, codes))
        return codes, np.sqrt(missed)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_numpy()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return data / np.sqrt((data ** 2).sum(axis=1, keepdims=True))


def matches(model: Quantiser, home: int, listed: np.ndarray, queries: np.ndarray):
    """Rows of ``queries`` and ``listed`` whose exact cosine reaches the limit, chunk by chunk."""
    codes, missed = model.codes(listed, home)
    for at in range(0, len(queries), 256):
        q = queries[at:at + 256]
        product = np.repeat((q @ model.centres[home]).astype(np.float32)[:, None], len(listed), axis=1)
        for part, words, code in zip(model.parts, model.words, codes):
            product += (q[:, part] @ words.T).astype(np.float32)[:, code]
        possible = product + missed.astype(np.float32) >= model.cosine - 1e-4
        rows, columns = possible.any(axis=1).nonzero()[0], possible.any(axis=0).nonzero()[0]
        if len(rows):
            exact = (q[rows] @ listed[columns].T >= model.cosine) & possible[np.ix_(rows, columns)]
            i, j = exact.nonzero()
            yield rows[i] + at, columns[j]


def _usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, with finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable) and ``kept`` (whether that is the own id). Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of different lengths
    or rows with a null key, which are kept. Components are taken in single precision and cosines
    computed in double. Equal vectors are indexed once and counted as often
    as they occur, repeated rows included. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("v"))
    rows = rows.withColumn("code", F.when(_usable(F.col("v")) & F.col("vec_id").isNotNull(), F.concat_ws(
        "-", F.hex(F.xxhash64("v")), F.hex(F.xxhash64(F.lit(1), "v")))))
    usable = rows.filter("code is not null")
    points = stored(usable.groupBy("code").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                               F.first("v").alias("v")), "distinct-vectors")
    points = points.withColumn("size", F.size("v"))
    found = [_linked_points(points.filter(F.col("size") == n), total, cosine)
             for n, total in points.groupBy("size").count().collect()]
    of_code = points.select("code", "copies", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    if found:
        near = found[0]
        for more in found[1:]:
            near = near.union(more)
        near = stored(near, "vector-links")
        links = near.groupBy("id").agg(F.sum("links").alias("links"))
        groups = connected_components(near.select("id", "least").filter("id <> least")).withColumnsRenamed({"node": "id"})
        of_code = (points.select("code", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
                   .select("code", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                           F.coalesce("component", "id").alias("component")))
    hot = hot_keys(points, "code", "copies")
    out = spread_join(rows.select("vec_id", "code"), of_code.select("code", "copies", "links", "component"), "code", hot,
                      "left", by=["vec_id"])
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _linked_points(points: DataFrame, total: int, cosine: float) -> DataFrame:
    """Per distinct vector and list: vectors linked there (``links``) and the smallest id reached (``least``).

    Lists longer than a block are cut, and every pair of blocks is compared by one task. Rows
    grow with vectors and blocks, not with links.
    """
    spark = points.sparkSession
    sample = points.select("id", "v").filter(
        F.pmod(F.xxhash64("code"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 0.9 * SAMPLE / total) + 1))
    sample = sample.limit(SAMPLE).toPandas()
    if not len(sample):
        sample = points.select("id", "v").limit(1).toPandas()
    model = spark.sparkContext.broadcast(
        Quantiser.fit(unit_vectors(sample.sort_values("id").v), total, cosine))

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000].reset_index(drop=True)
                home, guest, visited = model.value.lists(unit_vectors(part.v))
                blocks = model.value.blocks
                own = part.id.to_numpy() % 1_000_003
                every = np.arange(len(part))
                dealt = []
                for rows, lists, is_home in ((every, home, True), (guest, visited, False)):
                    n = blocks[lists]
                    again = np.repeat(np.arange(len(rows)), n)  # as a query, once per block of the list
                    block = np.arange(len(again)) - np.repeat(np.cumsum(n) - n, n)
                    dealt.append((rows[again], lists[again], block, (own[rows] % n)[again], False, is_home))
                    if is_home:  # as a member, once per block of queries
                        dealt.append((rows[again], lists[again], (own[rows] % n)[again], block, True, True))
                for rows, lists, block, queries, member, is_home in dealt:
                    out = part.loc[rows, ["id", "copies", "v"]]
                    yield out.assign(list=lists, block=block, queries=queries, member=member, home=is_home)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        members, queries = group[group.member], group[~group.member]
        ids = np.concatenate([members.id, queries.id])
        if not len(members) or not len(queries):
            return pd.DataFrame({"id": ids[:0], "links": ids[:0], "least": ids[:0]})
        copies = np.concatenate([members.copies, queries.copies])
        links, parent = np.zeros(len(ids), dtype=np.int64), ids.copy()
        own, pairs = queries.home.to_numpy(), []
        for q, m in matches(model.value, int(group.list.iloc[0]), unit_vectors(members.v), unit_vectors(queries.v)):
            once = ~own[q] | (queries.id.to_numpy()[q] < members.id.to_numpy()[m])
            q, m = q[once] + len(members), m[once]
            np.add.at(links, q, copies[m])
            np.add.at(links, m, copies[q])
            np.minimum.at(parent, q, ids[m])
            np.minimum.at(parent, m, ids[q])
            pairs.append((q, m))
        extra = _across(ids, parent, pairs)
        linked = links > 0
        return pd.DataFrame({"id": np.concatenate([ids[linked], extra[:, 0]]),
                             "links": np.concatenate([links[linked], 0 * extra[:, 0]]),
                             "least": np.concatenate([parent[linked], extra[:, 1]])})

    dealt = points.select("id", "copies", "v").mapInPandas(
        deal, "id long, copies long, v array<float>, list long, block long, queries long, member boolean, home boolean")
    return dealt.groupBy("list", "block", "queries").applyInPandas(compare, "id long, links long, least long")


def _across(ids: np.ndarray, parent: np.ndarray, pairs: list) -> np.ndarray:
    """Links between the smallest partners of linked vectors, which keep every group connected."""
    if not pairs:
        return np.zeros((0, 2), dtype=np.int64)
    ends = np.concatenate([np.column_stack([parent[q], parent[m]]) for q, m in pairs])
    ends = ends[ends[:, 0] != ends[:, 1]]
    return np.unique(np.sort(ends, axis=1)[:, ::-1], axis=0) if len(ends) else np.zeros((0, 2), dtype=np.int64)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
