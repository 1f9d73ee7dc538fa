"""Language identification with averaged embeddings of hashed letter groups.

A text is the mean of the embeddings of its letter groups of two to four bytes, each found by
hashing; a linear softmax turns that mean into a probability per language (the model of Joulin
et al., "Bag of Tricks for Efficient Text Classification"). Embeddings and softmax are trained
together by stochastic gradient descent. The probabilities are calibrated on labelled texts
kept out of training, and texts below a confidence learned there are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import join_small

UNKNOWN = "und"
GROUP_SIZES = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 5
RATE = 0.4
# Labelled texts per language the model is fitted on; a quarter of them calibrates it.
TEXTS_PER_LANGUAGE = 800
# Share of correctly recognised calibration texts that the confidence limit may reject.
REJECTED_SHARE = 0.002
# Texts are accepted from this probability on, however sure the calibration texts were.
HIGHEST_LIMIT = 0.4
# Bytes of text whose letter groups are looked up at once.
CHUNK = 1 << 20
GAP = b"    "


def _letter_table() -> np.ndarray:
    """Bytes with ASCII letters in lower case and everything else below 128 blank."""
    table = np.full(256, 0x20, dtype=np.uint32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


LETTERS = _letter_table()


def letter_groups(text: bytes) -> Iterator[np.ndarray]:
    """For each group size, the bucket of the letter group that starts at each byte but the last three."""
    code = LETTERS[np.frombuffer(text, dtype=np.uint8)]
    n = max(len(code) - 3, 0)
    group = code
    for size in GROUP_SIZES:
        group = (group[:-1] << np.uint32(8)) | code[size - 1:]
        mixed = (group[:n] + np.uint32(size)) * np.uint32(2654435761)
        yield (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``tables`` hold, per group size, what a bucket adds to each language's score."""

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    sharpness: float
    limit: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row of language probabilities per text, from the whole text."""
        out = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) <= CHUNK:
                size += len(texts[stop])
                stop += 1
            out[start:stop] = self._scores(texts[start:stop])
            start = stop
        out = (out + self.bias) * self.sharpness
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean score of the letter groups of each text, its leading blank included."""
        sizes = np.array([len(t) + 1 for t in texts])
        total = np.zeros((len(texts), len(self.languages)))
        if len(texts) == 1 and len(texts[0]) > CHUNK:  # a very long text, piece by piece
            text = GAP[:1] + texts[0] + GAP
            for at in range(0, len(text) - 3, CHUNK):
                for table, groups in zip(self.tables, letter_groups(text[at:at + CHUNK + 3])):
                    total += table[groups].sum(axis=0, dtype=np.float64)
            return total / (len(GROUP_SIZES) * sizes[:, None])
        starts = np.cumsum(sizes + len(GAP) - 1) - (sizes + len(GAP) - 1) + len(GAP) - 1
        bounds = np.column_stack([starts, starts + sizes]).ravel()
        for table, groups in zip(self.tables, letter_groups(GAP + GAP.join(texts) + GAP)):
            total += np.add.reduceat(table[groups], bounds, axis=0)[::2]
        return total / (len(GROUP_SIZES) * sizes[:, None])


def _bags(texts: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, distinct buckets and their shares of each text; a bag is bounded whatever the text's length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                bag = np.zeros(len(GROUP_SIZES) * BUCKETS, dtype=np.int64)
                data = GAP[:1] + text.encode() + GAP
                for at in range(0, len(data) - 3, CHUNK):
                    for i, groups in enumerate(letter_groups(data[at:at + CHUNK + 3])):
                        bag[i * BUCKETS:(i + 1) * BUCKETS] += np.bincount(groups, minlength=BUCKETS)
                found = np.flatnonzero(bag)
                share = (bag[found] / bag.sum()).astype("<f4")
                yield pa.RecordBatch.from_pydict({"label": [label], "bucket": [found.astype("<i4").tobytes()],
                                                  "share": [share.tobytes()]})

    rows = texts.mapInArrow(count, "label string, bucket binary, share binary").collect()
    return [(r.label, np.frombuffer(r.bucket, "<i4"), np.frombuffer(r.share, "<f4")) for r in rows]


def fit_language_model(labelled: DataFrame, key: str = "doc_id", label: str = "lang", text: str = "text",
                       per_language: int = TEXTS_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Train on at most ``per_language`` labelled texts of each language, chosen by hashed key.

    Rows without a label, a text or a letter teach nothing. Without any usable row the model
    knows no language and calls every text unknown.
    """
    usable = labelled.select(F.col(key).alias("k"), F.col(label).alias("label"), F.col(text).alias("text")).filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A share of each language's rows by hashed key, somewhat more than needed, then the first of those.
    sizes = usable.groupBy("label").agg(F.count("*").alias("n"))
    likely = F.pmod(F.xxhash64("k"), F.lit(1_000_000)) * F.col("n") <= 1_500_000 * per_language
    order = Window.partitionBy("label").orderBy(F.xxhash64("k"), "k")
    chosen = (join_small(usable.select("k", "label"), sizes, on="label").filter(likely)
              .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language)
              .select("k", "label").distinct())
    bags = _bags(usable.join(F.broadcast(chosen), on=["k", "label"], how="left_semi").select("label", "text"))
    bags.sort(key=lambda b: (b[0], b[1].tobytes(), b[2].tobytes()))
    languages = sorted({b[0] for b in bags})
    if not languages:
        return LanguageModel([], np.zeros((len(GROUP_SIZES), BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    rng.shuffle(bags)
    held = bags[::4] if len(bags) >= 40 else bags
    train = [b for i, b in enumerate(bags) if i % 4] if len(bags) >= 40 else bags
    place = {name: i for i, name in enumerate(languages)}
    embedding, weights, bias = _descend(train, place, rng)
    scores = np.array([share @ embedding[bucket] @ weights + bias for _, bucket, share in held])
    truth = np.array([place[b[0]] for b in held])
    sharpness, limit = _calibrate(scores, truth)
    tables = (embedding @ weights).reshape(len(GROUP_SIZES), BUCKETS, len(languages))
    return LanguageModel(languages, tables, bias, sharpness, limit)


def _descend(bags: list, place: dict[str, int], rng: np.random.Generator):
    """Stochastic gradient descent over single texts with a falling rate."""
    embedding = rng.uniform(-1, 1, (len(GROUP_SIZES) * BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(place)), dtype=np.float32)
    bias = np.zeros(len(place), dtype=np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            name, bucket, share = bags[i]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = share @ embedding[bucket]
            wrong = mean @ weights + bias
            wrong = np.exp(wrong - wrong.max())
            wrong /= wrong.sum()
            wrong[place[name]] -= 1
            back = weights @ wrong
            weights -= rate * np.outer(mean, wrong)
            bias -= 0.01 * rate * wrong
            # Shares are relative to the largest, so that long texts teach as much as short ones.
            embedding[bucket] -= rate * np.outer(share / share.max(), back)
    return embedding, weights, bias


def _calibrate(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """The sharpness with the best likelihood on texts kept out of training, and the confidence limit."""
    def chances(sharpness: float) -> np.ndarray:
        p = np.exp(sharpness * (scores - scores.max(axis=1, keepdims=True)))
        return p / p.sum(axis=1, keepdims=True)

    rows = np.arange(len(truth))
    sharpness = min(np.geomspace(0.05, 20, 60),
                    key=lambda s: -np.log(np.maximum(chances(s)[rows, truth], 1e-12)).mean())
    p = chances(sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    limit = min(float(np.quantile(right, REJECTED_SHARE)), HIGHEST_LIMIT) if len(right) else HIGHEST_LIMIT
    return float(sharpness), limit


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``docs``.

    The language is the most probable one for the whole text and ``score`` its probability; of
    equals, the first by name. A text that is null or has no letter is ``und`` with score 0 and
    not accepted; so is every text when the model knows no language. ``accepted`` is false
    where the score is below the model's confidence limit. Columns of ``docs`` with these
    three names are replaced; repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("best int, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        p = shared.value.probabilities([t.encode() for t in texts])
        return pd.DataFrame({"best": p.argmax(axis=1).astype("int32"), "score": p.max(axis=1)})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    names = F.array(*map(F.lit, model.languages))
    found = docs.withColumn("_best", best(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumns({
        "lang_pred": F.when(has_letter, names[F.col("_best.best")]).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col("_best.score")).otherwise(0.0),
    }).withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.limit)).drop("_best")


def recognised_documents(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with their own columns only."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return identify_languages(rows, model).filter("accepted").select("row.*")


def in_training_part(key: str = "doc_id"):
    """True for the three quarters of rows, by checksum of the key, that models may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 != 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.filter(in_training_part()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(~in_training_part(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
