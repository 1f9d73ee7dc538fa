"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import stored


def _star(edges: DataFrame, centre: str) -> DataFrame:
    """``edges`` (``high``, ``low``) with the smallest neighbour of each edge's ``centre`` as ``least``.

    One node may hold a large share of all edges, so its edges are dealt to many tasks.
    """
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if centre == "low":
        ends = ends.union(edges.select("low", "high"))
    least = stored(ends.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n")), "least")
    least = least.withColumn("least", F.least("node", "least"))
    return spread_join(edges.withColumnRenamed(centre, "node"), least.select("node", "least"), "node",
                       hot_keys(least, "node"))


def _edges(high: str, low: str):
    return F.struct(F.greatest(high, low).alias("high"), F.least(high, low).alias("low"))


def _is_finished(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("r")).select("r.*")
    open_ends = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1")
    return open_ends.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of ids. Each round links every node's larger neighbours, then its
    smaller ones, to its smallest neighbour (Kiveris et al., "Connected Components in MapReduce
    and Beyond"); chains halve with each round, and the work ends when only stars are left.
    A link of a node with itself or with null is ignored.
    """
    a, b = links.columns
    edges = stored(links.filter(F.col(a) != F.col(b)).select(_edges(a, b).alias("e")).select("e.*").distinct(), "links")
    while not _is_finished(edges):
        larger = (_star(edges, "low").select(F.col("high"), F.col("least").alias("low"))
                  .filter("high <> low").distinct())
        smaller = _star(stored(larger, "links"), "high")  # here node > low >= least
        pairs = F.array(_edges("node", "least"), _edges("low", "least"))
        edges = stored(smaller.select(F.explode(pairs).alias("e")).select("e.*").filter("high <> low").distinct(),
                       "links")
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
