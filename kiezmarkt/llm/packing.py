"""Packing of tokenised documents into fixed training windows.

Documents are cut where a window ends; what remains of a document goes to the partly filled
window chosen by the sum-of-squares rule (Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing"): among all fill levels that still have room, take the one that leaves the
smallest sum of squared counts of windows per level. The rule needs only one counter per
level, looks at each document once, and keeps few windows open.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Partly filled windows a task holds before it joins their contents into full ones.
MAX_OPEN = 1024
# Distinct words whose ids a task remembers.
MAX_WORDS = 400_000
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The tokenizer never joins text across white space, so a text's ids are those of its
    space-separated pieces in order; each distinct piece is tokenised once and remembered.
    Plain words, with or without a comma or full stop, go straight to the vocabulary's merge
    rules; every other piece takes the whole tokenizer.
    """

    PLAIN = re.compile(r"([^\W\d_]+)([.,]?)")

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def __call__(self, text: str) -> bytes:
        pieces = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            pass
        if len(self.known) > MAX_WORDS:
            self.known.clear()
            self.words = {"": b""}
        for piece in set(pieces):
            if piece not in self.known:
                self.known[piece] = self._piece(piece)
        return b"".join(map(self.known.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        plain = self.PLAIN.fullmatch(piece)
        word = unicodedata.normalize("NFC", plain[1]).lower() if plain else ""
        if not word.isalpha() or "\u03a3" in piece:  # capital sigma: its lower case depends on what follows
            return packed_ids(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return self._word(word) + self._word(plain[2])

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = self.words[word] = packed_ids([t.id for t in self.merge(spelt)])
        return ids


def packed_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


class Windows:
    """Windows being filled by one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, max_open: int = MAX_OPEN) -> None:
        self.window = window
        self.max_open = max_open
        self._clear()

    def _clear(self) -> None:
        self.counts = np.zeros(self.window + 1, dtype=np.int64)
        self.levels: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[tuple]]:
        """Take one document and yield the windows that became full."""
        total, step = len(ids) // 4, 4 * self.window
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[4 * start:4 * start + step], total)]
        if whole < total:
            full = self._place((doc_id, whole, ids[4 * whole:], total), total - whole)
            if full:
                yield full
            if self.n_open > self.max_open:
                *full_ones, rest = self._joined()
                yield from full_ones
                if rest:
                    self._keep(rest, sum(len(p[2]) for p in rest) // 4)

    def _place(self, piece: tuple, size: int) -> list[tuple] | None:
        room = self.window - size
        change = 2 * self.counts[size:] + 1          # one more window at the level reached
        change[room] = 0                             # a full window is no longer counted
        change[1:] -= 2 * self.counts[1:room + 1] - 1  # one window fewer at the level left
        change[1:][self.counts[1:room + 1] == 0] = np.iinfo(np.int64).max
        level = room - int(np.argmin(change[::-1]))  # of equals, the fullest
        pieces = []
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self._keep(pieces, level + size)
        return None

    def _keep(self, pieces: list[tuple], level: int) -> None:
        self.levels.setdefault(level, []).append(pieces)
        self.counts[level] += 1
        self.n_open += 1

    def _joined(self) -> list[list[tuple]]:
        """The contents of all open windows, cut into full ones and a last partial one."""
        pieces = [p for level in sorted(self.levels, reverse=True) for w in self.levels[level] for p in w]
        self._clear()
        return cut(pieces, lambda left: self.window)

    def close(self) -> Iterator[list[tuple]]:
        """Yield what is left: full windows, then windows of falling powers of two.

        Lengths that are powers of two are trained without padding, so nothing is padded.
        """
        *full_ones, rest = self._joined()
        yield from full_ones
        yield from cut(rest, lambda left: 1 << (left.bit_length() - 1))[:-1]


def cut(pieces: list[tuple], size_for) -> list[list[tuple]]:
    """Pieces in order, cut into windows of ``size_for(ids left)`` ids; the last is what is left over."""
    left = sum(len(p[2]) for p in pieces) // 4
    out: list[list[tuple]] = [[]]
    room = size_for(left) if left else 0
    for doc_id, start, ids, total in pieces:
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            n = len(part) // 4
            out[-1].append((doc_id, start, part, total))
            start, room, left = start + n, room - n, left - n
            if not room:
                out.append([])
                room = size_for(left) if left else 0
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into windows of at most ``window`` token ids.

    A document is the ids of its whole text followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every id lies in exactly one piece.
    Each input partition is packed by itself without a shuffle, in memory bounded by its open
    windows, and ends in sequences whose lengths are powers of two. Rows with a null id and
    repeated rows are packed like any other; columns other than the two named are ignored.
    An empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = WordEncoder(tokenizer_file), Windows(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def store(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in pieces:
                n = len(ids) // 4
                rows.append((doc_id, start, n, ids, total, sequence, offset))
                offset += n
            sequence += 1

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for full in windows.add(doc_id, encode(text.as_py() or "") + end):
                    store(full)
                if len(rows) >= 4096:
                    yield flushed()
        for rest in windows.close():
            store(rest)
        if rows:
            yield flushed()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, SCHEMA)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents for training; a checksum stands for each piece's ids."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table into training sequences."""
    return pack_corpus(spark.read.parquet(f"{folder}/documents.parquet"))
