"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its runs of consecutive words. Two permutations produce its whole
signature (Li and Li, "C-MinHash"): the first scatters the set over the positions of a circle;
coordinate ``i`` is the smallest value of the second permutation at those positions, shifted
by ``i``. Documents that agree in all coordinates of a band share a bucket. Every bucket's
documents are compared with its smallest one, then with one another where the distances to it
leave a link possible, always on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.llm.components import connected_components
from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# 40 bands of 7: a pair at the limit shares no bucket once in 12,000 times.
BANDS, BAND_ROWS = 40, 7
CIRCLE = 1 << 20


class Sketcher:
    """Shingle sets and signatures of texts. ``words`` is the length of a shingle."""

    def __init__(self, words: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.words = words
        self.size = BANDS * BAND_ROWS
        circle = rng.permutation(CIRCLE).astype(np.int32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([circle, circle[:self.size]]), self.size)
        self.mix = rng.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit codes of the text's shingles.

        Letters A-Z count as lower case and ASCII white space separates words. A text with
        fewer words than a shingle is one shingle; a text without words has none.
        """
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        codes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        size = min(self.words, len(words))
        n = len(codes) - size + 1
        runs = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
        return np.unique(runs)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit code per band of the signature."""
        spots = ((shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)
        least = np.full(self.size, CIRCLE, dtype=np.int32)
        for at in range(0, len(spots), 2048):
            np.minimum(least, self.shifted[spots[at:at + 2048]].min(axis=0), out=least)
        rows = (least.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)) * self.mix
        codes = rows[:, 0]
        for i in range(1, BAND_ROWS):
            codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + rows[:, i]
        return codes.view(np.int64)


def _per_text(docs: DataFrame, words: int, schema: str, row) -> DataFrame:
    """Apply ``row(sketcher, text)`` to (id, text) rows; ``schema`` names what it returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(at, 500).columns
                rows = [row(sketcher, t or "") for t in texts.to_pylist()]
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows))], names=["doc", *names])

    return docs.mapInArrow(run, f"doc long, {schema}")


def _sketch(sketcher: Sketcher, text: str) -> tuple:
    shingles = sketcher.shingles(text)
    if not len(shingles):
        return b"", 0, None
    return xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), sketcher.bands(shingles)


def _may_link(a: str | Column, b: str | Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``doc``, ``other``) with ``common`` and ``joint``, the sizes of intersection and union."""
    counts = stored(pairs.groupBy("other").agg(F.count("*").alias("n")), "pair-counts")
    left = pairs.join(sets.withColumnRenamed("shingles", "a"), on="doc")
    right = sets.select(F.col("doc").alias("other"), F.col("shingles").alias("b"))
    both = spread_join(left, right, "other", hot_keys(counts, "other"), by=["doc"])
    common = F.size(F.array_intersect("a", "b"))
    return both.select("doc", "other", common.alias("common"), (F.size("a") + F.size("b") - common).alias("joint"))


def _linked(percent: int) -> Column:
    return F.col("common") * 100 >= F.col("joint") * percent


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near-duplicates of every document.

    Documents link where the intersection of their shingle sets is at least ``percent`` per
    cent of the union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is the
    row's own id). Texts that are null, empty or without words link with nothing, and neither
    do rows with a null key, which are kept. Repeated rows share one result; other columns are
    ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    sketches = stored(_per_text(texts, words, "code binary, n long, bands array<long>", _sketch), "sketches")
    usable = sketches.filter("n > 0 and doc is not null")
    # Documents with equal sets are one from here on, represented by the smallest id.
    sets = stored(usable.groupBy("code").agg(F.min(F.struct("doc", "n", "bands")).alias("s"), F.count("*").alias("copies"))
                  .select("code", "s.*", "copies"), "distinct-sets")
    links = _links(texts, sets, words, percent)
    groups = connected_components(links).withColumnsRenamed({"node": "doc"})
    of_code = sets.join(groups, on="doc", how="left").select("code", F.coalesce("component", "doc").alias("component"))
    found = spread_join(sketches.drop("bands"), of_code, "code", hot_keys(sets, "code", "copies"), "left", by=["doc"])
    component = F.when(F.col("n") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def _links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links between documents with different sets, enough to connect every group."""
    rows = sets.select("doc", "n", F.posexplode("bands").alias("band", "value")).select(
        "doc", "n", F.xxhash64("band", "value").alias("bucket"))
    shared = stored(rows.groupBy("bucket").agg(F.min(F.struct("doc", "n")).alias("c"), F.count("*").alias("members"))
                    .filter("members > 1").select("bucket", F.col("c.doc").alias("centre"),
                                                  F.col("c.n").alias("centre_n"), "members"), "buckets")
    hot = hot_keys(shared, "bucket", "members")
    members = stored(spread_join(rows, shared, "bucket", hot, by=["doc"]), "bucket-members")
    wanted = members.select("doc").distinct()
    shingles = stored(_per_text(texts.join(wanted, on="doc", how="left_semi").dropDuplicates(["doc"]), words,
                                "shingles array<long>", lambda s, t: (s.shingles(t).view(np.int64),)), "shingles")
    # Two links away from the smallest one, a document may still link with one of its neighbours.
    first = members.filter(F.col("doc") != F.col("centre")).filter(_may_link("n", "centre_n", 2 * percent - 100))
    compared = stored(_overlaps(first.select("doc", F.col("centre").alias("other")).distinct(), shingles), "compared")
    links = compared.filter(_linked(percent)).select("doc", "other")
    return links.union(_late_links(_undecided(members, compared, links, hot, percent), shingles, percent))


def _undecided(members: DataFrame, compared: DataFrame, links: DataFrame, hot: list, percent: int) -> DataFrame:
    """Documents that the comparison with the smallest of their bucket left undecided.

    One row per ``family`` (the group of a bucket's smallest document) and ``doc``; ``apart``
    documents did not reach that group so far. Jaccard distance obeys the triangle inequality:
    a document further from the smallest one than two links reaches none of its neighbours, so
    only families with an apart document within that distance are returned. Such remote documents
    may still link with one another and with others that the smallest one does not link to.
    These form a family of their own per bucket; buckets that leave the same documents share it.
    """
    groups = stored(connected_components(links).withColumnsRenamed({"node": "doc", "component": "group"}), "groups")
    distance = compared.select("doc", F.col("other").alias("centre"),
                               (1 - F.col("common") / F.col("joint")).alias("far"))
    placed = (members.join(groups, on="doc", how="left").join(distance, on=["doc", "centre"], how="left")
              .withColumn("group", F.coalesce("group", "doc")))
    of_centre = groups.select(F.col("doc").alias("centre"), F.col("group").alias("family"))
    centres = members.groupBy("centre").agg(F.count("*").alias("n"))
    seats = stored(spread_join(placed, of_centre, "centre", hot_keys(centres, "centre"), "left", by=["doc", "bucket"])
                   .select("bucket", "doc", "centre", "group", "far", F.coalesce("family", "centre").alias("family")), "seats")
    placed = stored(seats.groupBy("family", "doc", "group").agg(F.min("far").alias("far")), "placed")
    link = 1 - percent / 100
    apart = (F.col("group") != F.col("family")) & (F.col("far") <= 2 * link + 1e-9)
    open_ones = placed.filter(apart).select("family").distinct()
    near = placed.join(open_ones, on="family", how="left_semi").withColumn("apart", F.coalesce(apart, F.lit(False)))
    left = seats.filter(F.col("doc") != F.col("centre")).filter(F.col("far").isNull() | (F.col("far") > link - 1e-9)).select(
        "bucket", "doc", "group", F.coalesce(F.col("far") > 2 * link + 1e-9, F.lit(True)).alias("apart"))
    unsettled = stored(left.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("doc", "apart")).alias("family"), F.count("*").alias("n"), F.max("apart").alias("any_apart"),
        F.min("group").alias("least"), F.max("group").alias("most")).filter("any_apart and least < most"), "unsettled")
    remote = spread_join(left, unsettled.select("bucket", "family"), "bucket", hot_keys(unsettled, "bucket"), by=["doc"])
    return near.select("family", "doc", "group", "apart").union(
        remote.select("family", "doc", "group", "apart").distinct())


BLOCK = 512


def _late_links(undecided: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links of each family's apart documents to its others.

    Both sides are cut into blocks and each pair of blocks is compared inside one task, which
    returns a single link per document and group reached. Rows therefore grow with the
    documents and blocks of a family, not with its pairs.
    """
    rows = stored(undecided.select("family", "doc", "group", "apart"), "undecided")
    sizes = rows.groupBy("family").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("long")).alias("n_apart"))
    sizes = stored(sizes, "families")
    rows = spread_join(rows, sizes, "family", hot_keys(sizes, "family"), by=["doc"]).join(shingles, on="doc")

    def dealt(side: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc"), F.ceil(F.col(own) / BLOCK))
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(other) / BLOCK) - 1))
        names = ("i", "j") if side == "x" else ("j", "i")
        chosen = rows.filter("apart") if side == "x" else rows
        return chosen.select("family", "doc", "group", "shingles", F.lit(side).alias("side"),
                           block.cast("long").alias(names[0]), others.alias(names[1]))

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        others = blocks[blocks.side == "y"]
        if len(others):
            codes, places = np.unique(np.concatenate(list(others.shingles)), return_inverse=True)
            sizes = others.shingles.map(len).to_numpy()
            starts = np.cumsum(sizes) - sizes
            for doc, group, own in blocks.loc[blocks.side == "x", ["doc", "group", "shingles"]].itertuples(index=False):
                common = np.add.reduceat(np.isin(codes, own)[places].astype(np.int64), starts)
                near = (common * 100 >= (sizes + len(own) - common) * percent) & (others.group.to_numpy() != group)
                found += [(doc, other) for other in others[near].drop_duplicates("group").doc]
        return pd.DataFrame(found, columns=["doc", "other"], dtype="int64")

    return dealt("x", "n_apart", "n").unionByName(dealt("y", "n", "n_apart")).groupBy("family", "i", "j").applyInPandas(
        compare, "doc long, other long")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of two words."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
