"""Quality rules: repetition inside a document and boilerplate lines across documents.

Menus, notices and footers repeat from page to page of one host. Each line is normalised and
hashed, and the documents of a host that hold it are counted. A line is removed if more
documents than the limit hold it beside text of their own. Documents that consist almost wholly
of frequent lines do not count: copies of one another are for de-duplication to settle. A
document that loses most of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
# Share of a host's documents that may hold a line before it counts as boilerplate, and their least number.
LINE_SHARE, LINE_DOCUMENTS = 0.05, 5
# Documents with less text of their own than this do not show that a line is boilerplate.
OWN_TEXT_SHARE = 0.3
# A document must keep this share of its words.
KEPT_SHARE = 0.2

MEASURES = pa.schema([
    ("doc_id", pa.int64()), ("host", pa.string()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int64()))])
MEASURES_DDL = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, lines array<long>, line_words array<long>")


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words lying in a window of ``size`` words that occurs at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[found] += 1
    starts[found + size] -= 1
    return int((np.cumsum(starts) > 0).sum())


def line_code(words: list[bytes]) -> int:
    """Signed 64-bit hash of a line's words in lower case, whatever the space between them."""
    code = xxhash.xxh64_intdigest(b" ".join(words).decode("utf-8", "replace").lower())
    return code - (1 << 64) if code >> 63 else code


def measure(doc_id: int | None, host: str | None, text: str) -> tuple:
    """The ``MEASURES`` of one document; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    seen: set[bytes] = set()
    lines: dict[int, int] = {}
    repeated = 0
    for line in data.split(b"\n"):
        parts = line.split()
        if parts:
            repeated += line in seen
            seen.add(line)
            code = line_code(parts)
            lines[code] = lines.get(code, 0) + len(parts)
    chars = len(text) - sum(text.count(blank) for blank in " \t\n\v\f\r")
    return (doc_id, host, len(words), chars, sum(data.count(s.encode()) for s in SYMBOLS), repeated,
            repeated_words(words), list(lines), list(lines.values()))


def measure_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row of ``MEASURES`` per document; a null text measures as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [measure(i, h, t or "") for i, h, t in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), MEASURES)], schema=MEASURES)

    columns = [F.col(key).cast("long"), F.col(host).cast("string"), F.col(text).cast("string")]
    return docs.select(*columns).mapInArrow(run, MEASURES_DDL)


def words_lost(measures: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Words of each row of ``measures`` (``row``, ``n_lost``) that lie in boilerplate lines of its host.

    Rows that lose nothing are absent. Hosts are compared by value; rows without a host
    form one host. ``line_documents`` is the limit on small hosts.
    """
    usable = measures.filter(F.col("doc_id").isNotNull()).withColumn("site", F.xxhash64("host"))
    lines = usable.select(
        "row", "n_words", "site", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", "n_words", "site", F.xxhash64("host", "l.lines").alias("line"), F.col("l.line_words").alias("words"))
    shared = stored(lines.groupBy("line").agg(F.first("site").alias("site"), F.count("*").alias("n"))
                    .filter(F.col("n") > line_documents), "lines")
    limits = usable.groupBy("site").agg(F.greatest(F.lit(line_documents), F.count("*") * LINE_SHARE).alias("limit"))
    sites = shared.groupBy("site").agg(F.count("*").alias("n"))
    frequent = stored(spread_join(shared, limits, "site", hot_keys(sites, "site"), by=["line"])
                      .filter(F.col("n") > F.col("limit")).select("line", "n", "limit"), "frequent")
    hot = hot_keys(frequent, "line")
    found = stored(spread_join(lines.drop("site"), frequent.select("line", "limit"), "line", hot, by=["row"]),
                   "frequent-lines")
    shares = found.groupBy("row").agg((1 - F.sum("words") / F.max("n_words")).alias("own"))
    boilerplate = (found.join(shares.filter(F.col("own") >= OWN_TEXT_SHARE), "row").groupBy("line")
                   .agg(F.count("*").alias("n"), F.max("limit").alias("limit")).filter("n > limit").select("line"))
    return (spread_join(found, boilerplate, "line", hot, by=["row"])
            .groupBy("row").agg(F.sum("words").alias("n_lost")))


def base_failed() -> Column:
    """True for documents with too few words or too much repetition inside."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``n_lost``, the words in boilerplate
    lines. A null or empty text has no words and is rejected. Repeated rows are judged alike
    and each returned; rows with a null key are judged by their own text alone. Other columns
    are ignored, and an empty table gives no rows.
    """
    # Ids may repeat, with the same or another text; each row is counted and judged by itself.
    measures = stored(measure_documents(docs, key, host, text).withColumn("row", F.monotonically_increasing_id()), "measures")
    lost = words_lost(measures, line_documents)
    judged = measures.drop("host", "lines", "line_words").join(lost, on="row", how="left").withColumns({
        "n_lost": F.coalesce("n_lost", F.lit(0)), "base_failed": base_failed()})
    keeps_enough = F.col("n_words") - F.col("n_lost") >= KEPT_SHARE * F.col("n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & keeps_enough).alias("kept"), "n_lost")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
