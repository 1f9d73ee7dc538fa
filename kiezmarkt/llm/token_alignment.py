"""How the tokens of two vocabularies cover the same texts, and which ids usually meet.

Both tokenizers cut a text into pieces of its bytes. Where both end a piece, a group of tokens
ends; two tokens whose bytes overlap are linked. How many documents hold a pair of ids linked is
counted outside memory: every run of documents stores its distinct pairs once, sorted by the
first vocabulary's id and compressed, in one part per group of ids. A part's runs are merged with
a heap. All pairs of one id come together there, so the id's highest count is known before the
counts go back to the runs, and from there to the documents.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.session import stored

# The first vocabulary as ranks (the same ids as byte_bpe_50k.json) and the second one.
RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the first vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text bytes of one run of documents; a longer document is a run of its own.
RUN_BYTES = 4 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


class Vocabularies:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        size = self.second.get_piece_size()
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.second.id_to_piece, range(size)))]
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.piece_lengths = np.array(list(map(len, self.pieces)), dtype=np.int64)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both id sequences of each text, or None where they do not rebuild a blank and the text."""
        out = []
        for text, ids in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1)):
            whole = text and b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode()
            out.append((self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64),
                        np.array(ids, dtype=np.int64)) if whole else None)
        return out


# The decimal digits of every id, followed by room for a separator, and their number.
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    words = [str(i).encode() for i in range(size)]
    width = len(words[-1]) + 1
    return np.frombuffer(b"".join(w.ljust(width) for w in words), np.uint8).reshape(size, width), np.array(list(map(len, words)))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Aligner:
    """Groups and links of the tokens of many texts at once."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self.vocabularies = vocabularies
        self.digits, self.widths = _digits(max(len(vocabularies.lengths), len(vocabularies.pieces)))

    def __call__(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text the ``COUNTS`` and a checksum of its groups; per link its text and its pair of ids.

        The texts are laid end to end. Both tokenizers end a token where a text ends, so no
        group and no link reaches into the next one.
        """
        v = self.vocabularies
        a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(v.lengths[a]), np.cumsum(v.piece_lengths[b])
        is_a, is_b = (np.zeros(int(ends_a[-1]) + 1, dtype=bool) for _ in range(2))
        is_a[ends_a], is_b[ends_b] = True, True
        text_ends = ends_a[np.cumsum(n_a) - 1]
        # Each stretch of bytes between two ends belongs to one token of either side: a link.
        links = np.flatnonzero(is_a | is_b)
        pairs = (a[np.cumsum(is_a[links]) - is_a[links]] * len(v.pieces) + b[np.cumsum(is_b[links]) - is_b[links]])
        n_links = np.diff(np.searchsorted(links, text_ends, side="right"), prepend=0)
        closes_a, closes_b = is_b[ends_a], is_a[ends_b]  # the token ends a group
        n_groups = n_a + n_b - n_links
        checksums = self._checksums(a, b, closes_a, closes_b, n_a + n_b)
        return (np.stack([n_a, n_b, n_groups, n_links]), checksums, np.repeat(np.arange(len(encoded)), n_links), pairs)

    def _checksums(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray,
                   sizes: np.ndarray) -> list[str]:
        """Checksums of the texts' groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.flatnonzero(closes_a) + 1, _starts(np.diff(np.flatnonzero(closes_b) + 1, prepend=0))
        place_a = np.arange(len(a)) + before_b[np.cumsum(closes_a) - closes_a]
        place_b = np.arange(len(b)) + before_a[np.cumsum(closes_b) - closes_b]
        ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.empty(len(a) + len(b), dtype=np.uint8)
        ids[place_a], ids[place_b] = a, b
        marks[place_a], marks[place_b] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        widths = self.widths[ids]
        written = self.digits[ids]
        written[np.arange(len(ids)), widths] = marks
        letters = written[np.arange(written.shape[1]) <= widths[:, None]].tobytes()
        cuts = _starts(widths + 1)[_starts(sizes)].tolist()
        return [sha256(letters[start:end - 1]).hexdigest() for start, end in zip(cuts, cuts[1:])]


RUN_SCHEMA = pa.schema([
    ("run", pa.int64()), ("doc_id", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in COUNTS),
    ("groups_sha256", pa.list_(pa.string())), ("doc_pairs", pa.binary()), ("pair", pa.binary()), ("links", pa.binary()),
    ("parts", pa.list_(pa.struct([("part", pa.int32()), ("pairs", pa.binary())])))])
RUN_DDL = ("run long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in COUNTS) + ", groups_sha256 array<string>, "
           "doc_pairs binary, pair binary, links binary, parts array<struct<part: int, pairs: binary>>")


def run_row(run: int, ids: list[int | None], texts: list[str | None], align: Aligner, parts: int) -> tuple:
    """One run of documents: their counts, their distinct pairs, and the run's own distinct pairs by part.

    ``doc_pairs`` has the number of distinct pairs per document, ``pair`` and ``links`` each pair's
    place among those of the run and how many links it has in the document.
    """
    encoded = align.vocabularies.encode(texts)
    full = [i for i, e in enumerate(encoded) if e]
    counts, checksums, sizes = np.zeros((4, len(ids)), dtype=np.int64), [""] * len(ids), np.zeros(len(ids), dtype=np.int64)
    pair, links, cut = np.zeros(0, np.uint32), np.zeros(0, np.uint32), []
    if full:
        counts[:, full], found, doc, pairs = align([encoded[i] for i in full])
        for i, checksum in zip(full, found):
            checksums[i] = checksum
        keys, links = np.unique(doc << 32 | pairs, return_counts=True)
        sizes[full] = np.bincount(keys >> 32, minlength=len(full))
        own, place, n_docs = np.unique(keys & 0xFFFFFFFF, return_inverse=True, return_counts=True)
        part = own // len(align.vocabularies.pieces) % parts
        order = np.argsort(part, kind="stable")
        rank = np.empty(len(order), dtype=np.uint32)
        rank[order] = np.arange(len(order))
        pair = rank[place]
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        rows = np.stack([own, n_docs])[:, order].astype(np.uint32)
        cut = [{"part": p, "pairs": packed(rows[:, start:end])}
               for p, (start, end) in enumerate(zip(bounds, bounds[1:])) if start < end]
    return (run, ids, *counts.tolist(), checksums, packed(sizes.astype(np.uint32)), packed(pair), packed(links.astype(np.uint32)), cut)


def aligned_runs(docs: DataFrame, folder: str, parts: int, run_bytes: int, key: str, text: str) -> DataFrame:
    """Documents tokenised by both vocabularies, one row per run of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(Vocabularies(folder))
        number = TaskContext.get().partitionId() << 32
        ids: list = []
        texts: list = []
        size = 0

        def row() -> pa.RecordBatch:
            nonlocal number, size
            values = run_row(number, ids, texts, align, parts)
            out = pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, RUN_SCHEMA)], schema=RUN_SCHEMA)
            number, size = number + 1, 0
            ids.clear()
            texts.clear()
            return out

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py()
                if ids and size + len(value or "") > run_bytes:
                    yield row()
                ids.append(doc_id)
                texts.append(value)
                size += len(value or "") + 64
        if ids:
            yield row()

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, RUN_DDL)


def merged_counts(runs: list[np.ndarray], second: int) -> list[np.ndarray]:
    """Each run's pairs with their counts over all runs, in the order of the run.

    A run is two rows: its sorted distinct pairs and how many documents hold each. The heap
    yields the runs that hold the next id of the first vocabulary. A count is returned doubled, plus
    one if it is the id's highest.
    """
    owners, bounds = [], []
    for pairs, _ in runs:
        first = pairs // second
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        owners.append(first[starts].tolist())
        bounds.append([*starts.tolist(), len(pairs)])
    out = [np.zeros(run.shape[1], dtype=np.int64) for run in runs]
    heap = [(ids[0], r, 0) for r, ids in enumerate(owners)]
    heapq.heapify(heap)
    while heap:
        owner, members = heap[0][0], []
        while heap and heap[0][0] == owner:
            _, r, k = heap[0]
            members.append((r, bounds[r][k], bounds[r][k + 1]))
            if k + 1 < len(owners[r]):
                heapq.heapreplace(heap, (owners[r][k + 1], r, k + 1))
            else:
                heapq.heappop(heap)
        same = np.concatenate([runs[r][:, start:end] for r, start, end in members], axis=1)
        _, place = np.unique(same[0], return_inverse=True)
        totals = np.bincount(place, weights=same[1]).astype(np.int64)
        result, at = (2 * totals + (totals == totals.max()))[place], 0
        for r, start, end in members:
            out[r][start:end] = result[at:at + end - start]
            at += end - start
    return out


def pair_counts(runs: DataFrame, second: int) -> DataFrame:
    """``run``, ``part`` and ``counts``: the counts over all documents of each run's pairs."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = merged_counts([unpacked(p, "u4").reshape(2, -1).astype(np.int64) for p in rows["pairs"]], second)
        return pd.DataFrame({"run": rows["run"], "part": rows["part"], "counts": list(map(packed, found))})

    parts = runs.select("run", F.inline("parts"))
    return parts.groupBy("part").applyInPandas(merge, "run long, part int, counts binary")


def document_links(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per document, with what the counts of its pairs add up to."""
    columns = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [unpacked(part["counts"], "i8") for part in row["counted"] or []]
                every = np.concatenate([np.zeros(0, np.int64), *found])[unpacked(row["pair"], "u4")]
                links, ends = unpacked(row["links"], "u4").astype(np.int64), _starts(unpacked(row["doc_pairs"], "u4"))
                sums = {"n_best": (every & 1) * links, "count_sum": (every >> 1) * links}
                row |= {name: np.diff(_starts(values)[ends]) for name, values in sums.items()}
                yield pa.RecordBatch.from_arrays([pa.array(row[c]) if c in sums else pa.array(
                    row[c], pa.string() if c == "groups_sha256" else pa.int64()) for c in columns], names=columns)

    back = counts.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("counted"))
    rows = runs.drop("parts").join(back, on="run", how="left")
    return rows.mapInArrow(add_up, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in columns))


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                 run_bytes: int = RUN_BYTES) -> DataFrame:
    """How the tokens of the two vocabularies in ``folder`` meet in every document.

    The first vocabulary reads a blank and the text, the second one the text, before which it
    puts the blank itself; names of special tokens are ordinary text. Returns ``doc_id``, ``n_a``
    and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is linked in
    as many documents as any pair of its first id), ``count_sum`` (over the links, the number of
    documents that hold their pair linked) and ``groups_sha256``, a checksum of the groups in
    order. A text that is null or empty, or that the tokens do not rebuild, has no tokens: zeros
    and an empty checksum. Every row counts as a document, with repeated and null ids too; other
    columns are ignored, and an empty table gives no rows.
    """
    import sentencepiece

    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES)).get_piece_size()
    # More parts than tasks, so that each task gets some with many pairs and some with few.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(aligned_runs(docs, folder, parts, run_bytes, key, text), "aligned-runs")
    return document_links(runs, pair_counts(runs, second))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both vocabularies meet in every document of the table."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
