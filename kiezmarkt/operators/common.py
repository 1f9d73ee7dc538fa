"""Building blocks shared by the operators: de-duplication, active listings, seller joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.session import checkpointed


def distinct_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """One row per listing id.

    Rows that share an id are exact copies, so a distinct over the projected columns keeps
    exactly one row per id. Grouping on every projected column plans as a hash aggregation
    that drops copies map-side (a ``dropDuplicates(["id"])`` would keep the other columns with
    ``first`` and fall back to a sort-based aggregation). Projecting first keeps the shuffle
    as narrow as the caller needs.
    """
    if columns:
        cols = list(dict.fromkeys(("id",) + columns))
        listings = listings.select(*cols)
    return listings.dropDuplicates()


def active_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Distinct listings whose status is exactly ``active`` (filter pushed to the scan)."""
    active = listings.filter(F.col("status") == "active")
    return distinct_listings(active, *columns)


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request; re-delivered requests are exact copies of the first delivery,
    so a distinct over all columns keeps one row per request id as a hash aggregation."""
    return df.dropDuplicates()


def with_existing_seller(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Listings whose seller_id names an existing seller (semi-join, no seller columns)."""
    return lookup_join(listings, sellers.select(F.col("id").alias("seller_id")), "seller_id", how="left_semi")


def with_seller_flag(listings: DataFrame, sellers: DataFrame, flag: str) -> DataFrame:
    """Listings with a column ``flag`` that tells whether their seller exists."""
    known = sellers.select(F.col("id").alias("seller_id"), F.lit(True).alias(flag))
    return lookup_join(listings, known, "seller_id", how="left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def with_known_seller_flag(listings: DataFrame, sellers: DataFrame, flag: str) -> DataFrame:
    """``with_seller_flag`` for whole listings, which stay where they are however many sellers there are.

    They are joined to the seller ids that no seller has, which are usually few.
    """
    unknown = (listings.select("seller_id").filter(F.col("seller_id").isNotNull()).distinct()
               .join(sellers.select(F.col("id").alias("seller_id")), on="seller_id", how="left_anti"))
    found = join_small(listings, unknown.withColumn("_unknown", F.lit(True)), on="seller_id", how="left")
    return found.withColumn(flag, F.col("seller_id").isNotNull() & F.col("_unknown").isNull()).drop("_unknown")


def rank_rows(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    The sort is a top-k (each partition keeps k rows before one merge), so only k rows per
    partition ever move; the numbering then runs over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """All rows with their positions 1, 2, ... in ``order``, sorted by many tasks at once.

    The rows are range-partitioned in that order and each partition numbers its own; a table of
    partition sizes, one row per partition, turns local numbers into positions.
    """
    # monotonically_increasing_id holds the partition in its upper 31 bits, the row in the rest.
    rows = checkpointed(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
                        .withColumn("_part", F.shiftright("_row", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_part").agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    local = F.col("_row") - F.shiftleft("_part", 33)
    return (rows.join(F.broadcast(starts), on="_part")
            .withColumn(position_col, (F.col("_start") + local + 1).cast("long"))
            .drop("_part", "_row", "_start"))


def chosen_listings(listings: DataFrame, chosen: DataFrame, *columns: str) -> DataFrame:
    """``chosen``, one row per id and a page of them at most, with further columns of the listings.

    Ranking moves ids and sort keys alone; titles and other wide columns are read here, for the
    few listings that were chosen.
    """
    rows = listings.select("id", *columns).join(F.broadcast(chosen), on="id")
    return rows.dropDuplicates()


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with ranks 1..k.

    Spark plans ``row_number() <= k`` as a group limit that runs before and after the shuffle,
    so a group holding a large share of all rows sends only k rows per partition.
    """
    w = Window.partitionBy(*([group] if isinstance(group, str) else group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


# Largest small side, in bytes of its rows as text, that a join may broadcast after measuring it.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a large table with a table that is usually small, such as one row per category.

    The small side is materialised once (a reliable checkpoint in the shared checkpoint
    folder) and measured; it is broadcast only when it is within ``max_bytes``.
    Beyond that bound the join stays a shuffle join, where adaptive execution splits skewed
    keys. This keeps a few hot join keys from funnelling the large side into a few tasks.
    """
    fixed = checkpointed(small)
    size = fixed.agg(F.sum(F.length(F.to_json(F.struct("*"))))).collect()[0][0] or 0
    if size <= max_bytes:
        fixed = F.broadcast(fixed)
    return big.join(fixed, on=on, how=how)


# A join key holding more than this share of one side's rows has its rows dealt to many tasks.
HOT_KEY_SHARE = 0.005
# Keys that a task's sketch keeps count of; its error is a small part of the share above.
MAX_TRACKED = 10_000


def hot_keys(counts: DataFrame, key: str, n: str = "n", share: float = HOT_KEY_SHARE) -> list:
    """Keys that hold more than ``share`` of all rows, from a table with one row per key.

    There are fewer than ``1 / share`` such keys whatever the size of the data, so they may
    be collected and used as literals. A null key is never listed: it matches nothing.
    """
    total = counts.agg(F.sum(n)).collect()[0][0] or 0
    rows = counts.filter(F.col(key).isNotNull() & (F.col(n) > share * total)).select(key).collect()
    return [r[0] for r in rows]


def spread_join(big: DataFrame, small: DataFrame, key: str, hot: list, how: str = "inner",
                by: list[str] | None = None) -> DataFrame:
    """Join ``big`` to ``small`` with the rows of hot (and null) keys dealt to many tasks.

    Rows of ``big`` whose key is in ``hot`` carry a part number, computed from the columns
    ``by`` (all others by default); the rows of ``small`` with those keys, few by the bound on
    ``hot``, are repeated once per part. Every row of ``big`` is shuffled once and the result
    equals that of the plain join. The part depends on values alone, so a task that runs again
    after an executor was lost deals its rows the same way.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("spread_join keeps or drops rows of its first table only")
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_of = F.pmod(F.xxhash64(*(by or [c for c in big.columns if c != key])), F.lit(parts)).cast("int")
    spread = F.col(key).isNull() | F.col(key).isin(hot) if hot else F.col(key).isNull()
    repeats = F.sequence(F.lit(0), F.lit(parts - 1))
    if hot:
        repeats = F.when(F.col(key).isin(hot), repeats).otherwise(F.array(F.lit(0)))
    else:
        repeats = F.array(F.lit(0))
    left = big.withColumn("_part", F.when(spread, part_of).otherwise(0))
    right = small.filter(F.col(key).isNotNull()).withColumn("_part", F.explode(repeats))
    return left.join(right, on=[key, "_part"], how=how).drop("_part")


def frequent_keys(rows: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys that hold more than ``share`` of all rows, found in one pass and without a shuffle.

    Each task keeps a frequent-items sketch of bounded size, and the sketches are merged. They may
    name a key slightly below the limit, but miss none above it.
    """
    top = F.call_function("approx_top_k", F.col(key), F.lit(int(1 / share)), F.lit(MAX_TRACKED))
    found = rows.agg(F.count("*").alias("n"), top.alias("top")).collect()[0]
    return [t["item"] for t in found["top"] or [] if t["item"] is not None and t["count"] > share * found["n"]]


def split_hot_key_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                       counted: DataFrame | None = None) -> DataFrame:
    """``spread_join`` with the frequent keys of ``big``.

    ``counted`` names a cheaper table to find them in, such as the scan that ``big`` was derived from.
    """
    return spread_join(big, small, key, frequent_keys(big if counted is None else counted, key), how)


def lookup_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a large table to a table with one row per key that is read straight from its files.

    The small table's texts and numbers are measured first. Within ``max_bytes`` it is broadcast and
    the large table stays where it is; beyond, its frequent keys are dealt to many tasks.
    """
    texts = [F.octet_length(c) for c, kind in small.dtypes if kind == "string"]
    row_bytes = sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(16 * len(small.columns)))
    size = small.agg(F.sum(row_bytes)).collect()[0][0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), on=key, how=how)
    return split_hot_key_join(big, small, key, how)
