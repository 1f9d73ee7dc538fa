"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice; a cut's weight is the product of its pieces'
weights. Forward filtering sums the weights of all cuts up to each position; backward sampling
then draws the last piece, the one before it, and so on, which yields a cut with exactly its
share of the total (Kudo, "Subword Regularization"). Vocabulary pieces hold word-start marks
only at their beginning, so a text's lattice falls apart into those of its words. Each distinct
word is filtered once, and all its occurrences are sampled together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
# The weight of the piece of rank r is (r + 1) ** -ALPHA.
ALPHA = 1.0
MARK = 0x2581
# Weight of spelling a character that is no piece by its bytes.
BYTE_WEIGHT = 1e-6
BATCH_CHARS = 3_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)
SCATTER = 0xD6E8FEB86659FD93
WORDS = re.compile(r" *[^ ]+| +")
# Longer words, as in scripts without blanks, are cut where no piece reaches across; parts are about this long.
PART_CHARS = 64


def padded_widths(lengths: np.ndarray) -> np.ndarray:
    """Widths that words of like lengths share: multiples of two, and powers of two from 32 on."""
    return np.where(lengths <= 32, lengths + lengths % 2, 1 << np.ceil(np.log2(lengths)).astype(np.int64))


class PieceSampler:
    """Encodes texts by sampling from the lattice of a vocabulary, and decodes them.

    A blank counts as the vocabulary's word-start mark, and a mark in the text itself is spelt in
    bytes, so decoding returns every text unchanged.
    """

    def __init__(self, model_file: str, alpha: float = ALPHA) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        ranks = np.array([-model.get_score(i) for i in range(size)])
        ranks = np.where(ranks > 1e8, size, np.maximum(ranks, 0))  # runs of marks carry no rank
        self.weights = np.append((ranks + 1) ** -alpha, 0.0)
        pieces = []
        for i in range(size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(text[3:5], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.bytes_of[i] = text.replace(chr(MARK), " ").encode()
                pieces.append((i, text))
        self.longest = max(len(text) for _, text in pieces)
        self.powers = np.cumprod(np.full(self.longest + 1, PRIME)) * np.uint64(pow(int(PRIME), -1, 1 << 64))
        self._index(pieces, size)

    def _index(self, pieces: list[tuple[int, str]], missing: int) -> None:
        """Two hash tables from piece codes to ids; what collides in the first goes to the second."""
        self.codes = np.zeros(missing + 1, dtype=np.uint64)
        self.tables = [(np.uint64(shift), np.full(1 << 20, missing, dtype=np.int32)) for shift in (44, 20)]
        for i, text in pieces:
            code = 0
            for char in text:
                code = (code * int(PRIME) + ord(char) + 1) % (1 << 64)
            self.codes[i] = code
            for shift, table in self.tables:
                spot = (code * SCATTER % (1 << 64) >> int(shift)) & 0xFFFFF
                if table[spot] == missing:
                    table[spot] = i
                    break
            else:
                raise ValueError("two pieces collide in both tables")

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of substring codes; one past the last id where there is none."""
        missing, scattered = len(self.codes) - 1, codes * np.uint64(SCATTER)
        found = np.full(codes.shape, missing, dtype=np.int32)
        for shift, table in self.tables:
            ids = table[(scattered >> shift) & np.uint64(0xFFFFF)]
            np.copyto(found, ids, where=(self.codes[ids] == codes) & (ids != missing))
        return found

    def _prefixes(self, chars: np.ndarray) -> np.ndarray:
        """Codes of the first 0, 1, 2, ... characters of every row."""
        spelt = np.where(chars == 0x20, MARK, np.where(chars == MARK, -2, chars)).astype(np.uint64) + np.uint64(1)
        prefix = np.zeros((len(chars), chars.shape[1] + 1), dtype=np.uint64)
        for i in range(chars.shape[1]):
            prefix[:, i + 1] = prefix[:, i] * PRIME + spelt[:, i]
        return prefix

    def parts(self, word: str) -> list[str]:
        """``word``, cut at places that no piece reaches across, where its lattice falls apart too."""
        if len(word) <= PART_CHARS:
            return [word]
        step, n = 256, len(word)
        chars = np.frombuffer((word + "\0" * (step + self.longest)).encode("utf-32-le", "surrogatepass"), "<u4")
        rows = np.lib.stride_tricks.sliding_window_view(chars, step + self.longest - 1)[:n:step]
        crossed = np.zeros(n + step + self.longest + 1, dtype=np.int32)
        for at in range(0, len(rows), 1024):
            prefix = self._prefixes(rows[at:at + 1024].astype(np.int64))
            for size in range(2, self.longest + 1):
                ids = self._find(prefix[:, size:size + step] - prefix[:, :step] * self.powers[size])
                starts = at * step + np.flatnonzero(ids != len(self.codes) - 1)
                crossed[starts + 1] += 1
                crossed[starts + size] -= 1
        free = np.flatnonzero(np.cumsum(crossed)[:n] == 0)[1:]
        chosen = np.searchsorted(free, np.arange(PART_CHARS, n, PART_CHARS))
        cuts = [0, *np.unique(free[chosen[chosen < len(free)]]).tolist(), n]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _filter(self, words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Forward filtering of words of at most ``width`` characters.

        Returns, per word, end position and piece length, the cumulative share of the cuts whose
        last piece is at most that long, and the piece's id (minus the character if spelt in bytes).
        """
        chars = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
        chars = chars.reshape(len(words), width).astype(np.int64)
        prefix = self._prefixes(chars)
        longest = min(self.longest, width)
        ids = np.full((len(words), width + 1, longest), len(self.codes) - 1, dtype=np.int32)
        for n in range(1, longest + 1):
            ids[:, n:, n - 1] = self._find(prefix[:, n:] - prefix[:, :-n] * self.powers[n])
        shares = self.weights[ids]
        unknown = ids[:, 1:, 0] == len(self.codes) - 1
        shares[:, 1:, 0][unknown] = BYTE_WEIGHT
        ids[:, 1:, 0][unknown] = -chars[unknown].astype(np.int32) - 1
        total = np.zeros((len(words), width + longest))  # shifted, so that every position has a past
        total[:, longest - 1] = 1.0
        for end in range(1, width + 1):
            past = total[:, end - 1:end + longest - 1][:, ::-1]
            shares[:, end] *= past
            sums = shares[:, end].sum(axis=1)
            shares[:, end] = np.cumsum(shares[:, end], axis=1) / sums[:, None]
            total[:, end + longest - 1] = sums
            if end % 8 == 0:  # only ratios matter
                total[:, end:end + longest] /= total[:, end:end + longest].max(axis=1, keepdims=True)
        return shares, ids

    def encode(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """One sampled segmentation per text, reproducible from the text and its seed."""
        words = [WORDS.findall(" " + text) for text in texts]
        words = [w if max(map(len, w)) <= PART_CHARS else [p for word in w for p in self.parts(word)] for w in words]
        sizes = np.array([len(w) for w in words])
        names: dict[str, int] = {}
        own = np.array([names.setdefault(w, len(names)) for text in words for w in text], dtype=np.int64)
        seeds = np.repeat(np.array(seeds, dtype=np.uint64), sizes)
        seeds += (np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64) * PRIME
        lengths = np.array([len(w) for w in names])
        distinct, widths = list(names), padded_widths(lengths)
        drawn = []
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            row_of = np.full(len(distinct), -1, dtype=np.int64)
            step = max(1, (1 << 20) // int(width * min(width, self.longest)))
            for at in range(0, len(chosen), step):
                part = chosen[at:at + step]
                row_of[:] = -1
                row_of[part] = np.arange(len(part))
                shares, ids = self._filter([distinct[i] for i in part], int(width))
                places = np.flatnonzero(row_of[own] >= 0)
                drawn += self._draw(places, row_of[own[places]], lengths[own[places]], seeds[places], shares, ids)
        word, turn, piece = (np.concatenate(c) for c in zip(*drawn))
        order = np.lexsort((-turn, word))
        pieces, word = self._spelt(piece[order], word[order])
        ends = np.searchsorted(word, np.cumsum(sizes))
        return np.split(pieces, ends[:-1])

    def _draw(self, places, rows, ends, seeds, shares, ids) -> list[tuple]:
        """Backward sampling of all words at once, one piece per turn."""
        out, turn = [], 0
        while len(places):
            mixed = seeds + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % (1 << 64))
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            chance = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
            size = np.minimum((shares[rows, ends] <= chance[:, None]).sum(axis=1), shares.shape[2] - 1)
            out.append((places, np.full(len(places), turn), ids[rows, ends, size]))
            ends = ends - size - 1
            left = ends > 0
            places, rows, ends, seeds, turn = places[left], rows[left], ends[left], seeds[left], turn + 1
        return out

    def _spelt(self, pieces: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pieces`` with every character that is no piece replaced by the ids of its bytes."""
        chars = -pieces - 1
        single = (pieces < 0) & (chars < 128)
        pieces = np.where(single, self.byte_ids[np.where(single, chars, 0)], pieces)
        wide = np.flatnonzero(pieces < 0)
        if not len(wide):
            return pieces, word
        spelt = [self.byte_ids[list(chr(chars[i]).encode("utf-8", "surrogatepass"))] for i in wide]
        repeats = np.ones(len(pieces), dtype=np.int64)
        repeats[wide] = [len(s) for s in spelt]
        out = np.repeat(pieces, repeats)
        out[np.repeat(pieces < 0, repeats)] = np.concatenate(spelt)
        return out, np.repeat(word, repeats)

    def decode(self, pieces) -> str:
        return b"".join([self.bytes_of[i] for i in pieces]).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, model_file: str, alpha: float = ALPHA, seed: int = 0, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """A sampled segmentation of every text.

    Returns ``doc_id``, ``pieces`` (ids of the vocabulary), ``n_pieces`` and ``lossless``, whether
    decoding the pieces gave back the text. The draw depends on ``seed``, the row's key and the text
    alone, so any rerun or partitioning gives the same pieces; another ``seed`` gives another draw.
    A null text is an empty one, and an empty text is the single word-start piece. Repeated rows
    are drawn alike; other columns are ignored; an empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("n_pieces", pa.int64()),
                        ("lossless", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file, alpha)
        for batch in batches:
            keys, texts = batch.columns[0].to_pylist(), [t or "" for t in batch.columns[1].to_pylist()]
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= BATCH_CHARS:
                    size += len(texts[stop])
                    stop += 1
                some = texts[start:stop]
                found = sampler.encode(some, [xxhash.xxh64_intdigest(str(k), seed) for k in keys[start:stop]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[start:stop], pa.int64()), pa.array(found, pa.list_(pa.int32())),
                    pa.array([len(f) for f in found], pa.int64()),
                    pa.array([sampler.decode(f.tolist()) == t for f, t in zip(found, some)])], schema=schema)
                start = stop

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces") -> DataFrame:
    """``encoded`` with the column ``text`` decoded from its pieces; null pieces give a null text."""
    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = PieceSampler(model_file)
        for column in columns:
            yield column.map(lambda ids: None if ids is None else sampler.decode(ids))

    return encoded.withColumn("text", decode(pieces))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
