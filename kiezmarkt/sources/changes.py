"""What jobs store about the market, kept beside its tables and merged when these are read.

The tables that came in are never written to. New listings, fixes, status changes and replies go
to numbered folders of a change log, with the new or changed rows alone: fixing twenty listings
writes twenty rows. A reader joins the latest change of each listing to the table, so every later
search, audit or reply sees it. A full copy of the listings may be stored too; reading then starts
from there. One job writes to a market at a time; any number may read.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from kiezmarkt.session import WORK_FOLDER, work_folder
from kiezmarkt.sources import schemas, store
from kiezmarkt.sources.tables import read_table

# Stored rows, with the request that each answers.
NEW_LISTINGS = StructType([*schemas.LISTINGS.fields, StructField("source_kind", StringType()),
                           StructField("source_request_id", LongType())])
NEW_REPLIES = StructType([*schemas.REPLY_LOG.fields, StructField("request_id", LongType()),
                          StructField("negotiable", BooleanType()), StructField("offer_eur", DoubleType())])
FIXES = StructType([StructField("id", LongType()), StructField("findings", LongType()), StructField("current_score", IntegerType()),
                    StructField("potential_score", DoubleType()), StructField("changed", BooleanType()),
                    *(schemas.LISTINGS[c] for c in ("title", "tags", "listing_quality_score")), StructField("number", LongType())])
STATUSES = StructType([StructField("id", LongType()), StructField("old_status", StringType()), StructField("new_status", StringType()),
                       StructField("changed_at", schemas.LISTINGS["created_at"].dataType), StructField("number", LongType())])
# Small changes that are merged into one once there are so many.
MERGE_AFTER = 20


@dataclass(frozen=True)
class Change:
    """One finished change: its number, what it holds, the request it answers and its rows."""

    number: int
    kind: str
    key: str
    path: str


class ChangeLog:
    """Numbered changes of one table below ``root``, each written once.

    Every write has a folder of its own, so what a stopped write left behind is never read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def _folders(self) -> list[tuple[int, str, str, str]]:
        names = [path.rsplit("change=", 1)[1].split(".", 2) + [path] for path in store.subfolders(self.spark, self.root, "change=")]
        return sorted((int(number), kind, key, path) for number, kind, key, path in names)

    def changes(self, since: str | None = None) -> list[Change]:
        """Finished changes in order, from the last one of the kind ``since`` on if there is one."""
        found: list[Change] = []
        for number, kind, key, path in reversed(self._folders()):
            if store.committed(self.spark, path):
                found.append(Change(number, kind, key, path))
                if kind == since:
                    break
        return found[::-1]

    def find(self, kind: str, key: str) -> Change | None:
        """The finished change of this kind that answers the request ``key``."""
        named = [f for f in self._folders() if f[1:3] == (kind, key)]
        return next((Change(*f) for f in reversed(named) if store.committed(self.spark, f[3])), None)

    def write(self, rows: DataFrame, kind: str, key: str = "") -> Change:
        """Store rows as the next change; ``key`` finds it again and is random if not given."""
        key = key or uuid.uuid4().hex
        number = max((f[0] for f in self._folders()), default=0) + 1
        path = f"{self.root}/change={number:08d}.{kind}.{key}"
        if "number" in rows.columns:
            rows = rows.withColumn("number", F.lit(number).cast("long"))
        rows.write.mode("errorifexists").parquet(path)
        return Change(number, kind, key, path)


class Market:
    """The listings and the reply log of a data folder as the jobs so far left them."""

    def __init__(self, spark: SparkSession, folder: str, work: str) -> None:
        self.spark, self.folder = spark, folder
        # Markets of different data folders never mix, even in one work folder.
        root = f"{work.rstrip('/')}/market-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
        self.listing_log, self.reply_log = ChangeLog(spark, f"{root}/listings"), ChangeLog(spark, f"{root}/replies")

    def _read(self, changes: list[Change], schema: StructType) -> DataFrame | None:
        return self.spark.read.schema(schema).parquet(*[c.path for c in changes]) if changes else None

    def listings(self) -> DataFrame:
        """The listings with everything stored about them."""
        changes = self.listing_log.changes(since="full")
        full = [c for c in changes if c.kind == "full"]
        table = self._read(full, schemas.LISTINGS) if full else read_table(self.spark, self.folder, "listings")
        if not changes:
            return table
        table = table.select(*schemas.LISTINGS.names)
        new = self._read([c for c in changes if c.kind == "new"], schemas.LISTINGS)
        if new is not None:
            table = table.unionByName(new)
        return self._updated(table, self._read([c for c in changes if c.kind == "fixed"], FIXES),
                             self._read([c for c in changes if c.kind == "status"], STATUSES))

    @staticmethod
    def _updated(table: DataFrame, fixes: DataFrame | None, statuses: DataFrame | None) -> DataFrame:
        """The table with the latest fix and the latest status of each listing that has one."""
        fixed = ["title", "tags", "listing_quality_score"]
        for changed, columns in ((fixes and fixes.filter("changed").withColumn("new", F.struct(*fixed)), fixed),
                                 (statuses and statuses.withColumn("new", F.struct(F.col("new_status").alias("status"))), ["status"])):
            if changed is not None:
                latest = changed.groupBy("id").agg(F.max_by("new", "number").alias("_new"))
                value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
                table = table.join(latest, on="id", how="left").select(
                    *[value(c) if c in columns else F.col(c) for c in schemas.LISTINGS.names])
        return table

    def new_listings(self, kind: str) -> DataFrame | None:
        """Listings stored for requests of one kind, as they were stored."""
        rows = self._read([c for c in self.listing_log.changes() if c.kind == "new"], NEW_LISTINGS)
        return None if rows is None else rows.filter(F.col("source_kind") == kind)

    def store_full_copy(self, key: str) -> DataFrame:
        """Store every distinct listing once, as of now, unless that was done for ``key`` before."""
        done = self.listing_log.find("full", key) or self.listing_log.write(self.listings().dropDuplicates(), "full", key)
        return self._read([done], schemas.LISTINGS)

    def new_replies(self) -> DataFrame | None:
        """Replies that jobs logged, each with the message it answers."""
        return self._read(self.reply_log.changes(since="merged"), NEW_REPLIES)

    def replies(self) -> DataFrame:
        """The reply log with the replies that batch jobs and streams added."""
        table, new = read_table(self.spark, self.folder, "reply_log"), self.new_replies()
        if new is None:
            return table
        return table.select(*schemas.REPLY_LOG.names).unionByName(new.select(*schemas.REPLY_LOG.names))

    def log_replies(self, rows: DataFrame) -> None:
        """Add replies; many small additions are merged into one, which later reads start from."""
        self.reply_log.write(rows.select(*NEW_REPLIES.names), "new")
        if len(self.reply_log.changes(since="merged")) > MERGE_AFTER:
            self.reply_log.write(self.new_replies(), "merged")


def market_of(spark: SparkSession, folder: str, job: str) -> Market:
    """The market in the session's work folder, or one of its own for this run of ``job``."""
    return Market(spark, folder, work_folder(spark, job))


def current_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Tables of a data folder, with what jobs stored in the session's work folder, if it names one."""
    work = spark.conf.get(WORK_FOLDER, None)
    merged = {"listings": Market.listings, "reply_log": Market.replies} if work else {}
    return [merged[n](Market(spark, folder, work)) if n in merged else read_table(spark, folder, n) for n in names]
