"""Exact order statistics over weighted histograms.

Prices are first reduced to (group, value, count) histograms with partial aggregation, so a
group holding a large share of all rows moves as one row per distinct price, never row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: list[str], value: str, weight: str = "cnt") -> DataFrame:
    """(keys..., value, cnt) with one row per distinct value of each group."""
    return df.groupBy(*keys, value).agg(F.count("*").alias(weight))


def interpolated(value: str, p, weight: str = "cnt") -> Column:
    """Aggregate: interpolated percentile(s) of ``value`` weighted by ``weight``; nulls ignored.

    Position ``p * (n - 1)`` in ascending order, linear between neighbours, as the SQL
    ``percentile_cont`` defines it.
    """
    v = F.col(value)
    w = F.when(v.isNotNull(), F.col(weight)).otherwise(F.lit(0))
    if isinstance(p, (list, tuple)):
        return F.percentile(v, F.array(*[F.lit(float(x)) for x in p]), w)
    return F.percentile(v, F.lit(float(p)), w)


def values_at_ranks(hist: DataFrame, key: str, value: str, ranks: DataFrame,
                    weight: str = "cnt") -> DataFrame:
    """Value at each requested 0-based rank of each group.

    ``hist`` is (key, value, cnt) over non-null values; ``ranks`` is (key, rank). The running
    count per group turns every histogram row into a rank interval; each requested rank then
    finds its interval by an equi-join on the group key and a range test.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    spans = hist.withColumn("_end", F.sum(weight).over(w)).withColumn("_start", F.col("_end") - F.col(weight))
    return (ranks.join(spans, on=key)
            .filter((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_end")))
            .select(key, "rank", value))
