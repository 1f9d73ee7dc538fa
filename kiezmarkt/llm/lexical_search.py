"""Ranked search without an index: one automaton of all search terms reads every document.

The terms of all search items go into one Aho-Corasick automaton (Aho and Corasick, "Efficient
String Matching"). Each term is guarded by a blank on either side, and every run of separators
in a document is blanked, so only whole terms are found, however many there are. A first pass
counts the terms of each document; the statistics of the whole collection follow from these
counts, and a second pass over the counts scores documents and keeps the best of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiezmarkt.session import stored

TOP = 10
# Text of search items that one automaton may hold, in bytes; more items are searched in blocks.
BLOCK_BYTES = 16 << 20
# Scores that a task works on at once: documents times items.
SCORES = 1 << 16

# ASCII letters and digits and all bytes beyond ASCII belong to terms; the rest separates them.
FOLDED = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


def folded(text: bytes | None) -> bytes:
    """A text in UTF-8 with A-Z in lower case and a blank for each separator."""
    return (text or b"").translate(FOLDED)


def automaton_of(terms: list[bytes]):
    """An automaton that reports the number of each term wherever it stands between blanks."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", i)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, terms: list[bytes], key: str, text: str) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the document), and ``terms`` with their counts ``tf``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("tf", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(shared.value) if shared.value else None
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = folded(value.as_py())
                n = len(data.split())
                # Latin-1 gives one character per byte, which is what the automaton compares.
                guarded = f" {data.decode('latin-1')} "
                tf = Counter(term for _, term in automaton.iter(guarded)) if automaton and n else {}
                rows.append((doc_id, n, list(tf), list(tf.values())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, tf array<int>")


class Best:
    """The best documents of each item among those seen so far."""

    def __init__(self, items: int, top: int) -> None:
        self.top = top
        self.rows: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.zeros(items, dtype=np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take one row of scores per document; only those that reach an item's best are looked at."""
        for item in np.flatnonzero((scores.max(axis=0) >= self.least) & scores.any(axis=0)):
            column = scores[:, item]
            good = np.flatnonzero((column > 0) & (column >= self.least[item]))
            if len(good) > self.top:
                limit = np.partition(column[good], -self.top)[-self.top]
                good = good[column[good] >= limit]
            rows = self.rows[item] + list(zip((-column[good]).tolist(), docs[good].tolist()))
            self.rows[item] = sorted(rows)[:self.top]
            if len(self.rows[item]) == self.top:
                self.least[item] = -self.rows[item][-1][0]


def best_documents(counts: DataFrame, weights: np.ndarray, items: list[tuple[int, Counter]], n_docs: int,
                   n_terms: int, top: int) -> DataFrame:
    """The ``top`` documents of every item in each partition of ``counts``, with their scores."""
    postings: list[list[tuple[int, int]]] = [[] for _ in weights]
    for place, (_, terms) in enumerate(items):
        for term, times in terms.items():
            postings[term].append((place, times))
    sizes = np.array([len(p) for p in postings], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.array([p for each in postings for p in each], dtype=np.int64).reshape(-1, 2)
    gains = flat[:, 1] * np.repeat(weights, sizes)  # weight of a term times its occurrences in the item
    shared = counts.sparkSession.sparkContext.broadcast((sizes, starts, flat[:, 0].copy(), gains, [i for i, _ in items]))
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, starts, places, gains, ids = shared.value
        best, step = Best(len(ids), top), max(1, SCORES // len(ids))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                docs, n, terms, tf = (batch.column(i) for i in range(4))
                per_doc = np.diff(terms.offsets.to_numpy())
                term = terms.flatten().to_numpy()
                tf = tf.flatten().to_numpy().astype(np.int64)
                m = 25 + (75 * n.to_numpy() * n_docs) // n_terms
                row = np.repeat(np.arange(batch.num_rows), per_doc)
                quotient = (1_000_000_000 * tf) // (1000 * tf + 8 * m[row])
                reach = sizes[term]
                # Every posting of every term: its item, and what the term adds to the item's score.
                first = np.repeat(starts[term] - np.cumsum(reach) + reach, reach)
                posting = first + np.arange(reach.sum())
                scores = np.zeros(batch.num_rows * len(ids), dtype=np.int64)
                np.add.at(scores, np.repeat(row, reach) * len(ids) + places[posting], gains[posting] * np.repeat(quotient, reach))
                best.add(docs.to_numpy(), scores.reshape(batch.num_rows, len(ids)))
        rows = [(ids[i], doc, -score) for i, found in enumerate(best.rows) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return counts.select("doc_id", "n", "terms", "tf").mapInArrow(run, "item_id long, doc_id long, score long")


def _search_block(docs: DataFrame, rows: list, key: str, text: str, top: int) -> DataFrame:
    wanted: dict[int, Counter] = {}
    for item_id, words in rows:
        wanted.setdefault(item_id, Counter()).update(folded(words.encode()).split())
    terms = sorted({t for c in wanted.values() for t in c})
    number = {t: i for i, t in enumerate(terms)}
    items = [(i, Counter({number[t]: n for t, n in c.items()})) for i, c in sorted(wanted.items())]
    counts = stored(count_terms(docs.filter(F.col(key).isNotNull()), terms, key, text), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).collect()[0]
    held = np.zeros(len(terms), dtype=np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    return best_documents(counts, weights, items, n_docs, max(n_terms, 1), top)


def search_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                     item_text: str = "text", top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents that fit each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters and digits, where every character beyond ASCII counts as a letter;
    only A-Z are folded to lower case. A document scores, for each term of the item, repeats
    included, the term's rarity times a frequency that saturates and is lower in long documents.
    All scores are whole numbers, so results do not depend on the order of work. Only scores above
    0 are ranked, equal ones by ascending id. Null texts have no terms. Repeated item rows count
    once, and different texts of one item id are searched as one item; items and documents
    without an id are left out. Other columns are ignored; an empty table gives no rows.

    Items are read to the driver in blocks of about ``block_bytes`` of text, one automaton each.
    """
    queries = items.select(F.col(item_key).cast("long").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("words"))
    queries = stored(queries.filter("id is not null").distinct(), "search-items")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("words") + 8), F.lit(0))).collect()[0][0]
    blocks = math.ceil(size / block_bytes)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.unionByName(_search_block(docs, rows, key, text, top))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return search_documents(read("documents"), read("benchmark"))
