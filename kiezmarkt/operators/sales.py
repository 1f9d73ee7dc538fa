"""Sales and conversations over time: days until a listing sells, sale chances, message threads."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiezmarkt.operators.common import distinct_listings, distinct_requests, numbered
from kiezmarkt.session import stored

BAND_EDGES_EUR = (10, 50, 200)
# A listing that sold within this many days counts as a success when sale chances are learned.
SALE_DAYS = 30


def price_band(edges_eur: tuple[int, ...] = BAND_EDGES_EUR) -> Column:
    """The largest edge not above the price, or 0 below the first edge."""
    band = F.lit(0)
    for edge in sorted(edges_eur):
        band = F.when(F.col("price_cents") >= edge * 100, edge).otherwise(band)
    return band.cast("int")


def with_sale_days(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct listings with ``days`` from their creation to their sale, null if not sold.

    A listing is sold when its latest status change says so; a sale that fell through is followed
    by another change. Repeated log rows do not alter the latest one, so the log is reduced to one
    row per listing before the join, without a de-duplication of its own.
    """
    last = (changes.filter(F.col("new_status").isNotNull()).groupBy(F.col("listing_id").alias("id"))
            .agg(F.max(F.struct("changed_at", "change_id", "new_status")).alias("last")))
    gap = F.col("last.changed_at") - F.col("created_at")
    days = sum((F.extract(F.lit(unit), gap).cast("double") / per_day
                for unit, per_day in (("HOUR", 24), ("MINUTE", 1440), ("SECOND", 86400))),
               F.extract(F.lit("DAY"), gap).cast("double"))
    sold = (F.col("last.new_status") == "sold") & (F.col("last.changed_at") >= F.col("created_at"))
    return listings.join(last, on="id", how="left").withColumn("days", F.when(sold, days)).drop("last")


def time_to_sale(listings: DataFrame, changes: DataFrame,
                 band_edges_eur: tuple[int, ...] = BAND_EDGES_EUR) -> DataFrame:
    """Per category and price band: listings, sold ones, mean and exact median days until sale.

    The sold listings are numbered in order of group and days by many tasks; a median is then read
    at one or two positions, so no group is gathered in one place.
    """
    priced = distinct_listings(listings, "category", "price_cents", "created_at").filter("price_cents IS NOT NULL")
    timed = stored(with_sale_days(priced, changes)
                   .select("category", price_band(band_edges_eur).alias("band_from_eur"), "days"), "sale-days")
    group = ["category", "band_from_eur"]
    placed = numbered(timed.filter("days IS NOT NULL"), [F.col(c).asc() for c in (*group, "days")])
    spans = placed.groupBy(*group).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    middle = F.array(*[F.col("first") + F.floor((F.col("n") - 1 + odd) / 2) for odd in (0, 1)])
    medians = (spans.select(*group, F.explode(middle).alias("position"))
               .join(placed.select("position", "days"), on="position")
               .groupBy(F.col("category").alias("_c"), F.col("band_from_eur").alias("_b"))
               .agg(F.avg("days").alias("median_days")))
    totals = timed.groupBy(*group).agg(F.count("*").alias("listings"), F.count("days").alias("sold"),
                                       F.avg("days").alias("mean_days"))
    same = F.col("category").eqNullSafe(F.col("_c")) & (F.col("band_from_eur") == F.col("_b"))
    return totals.join(medians, on=same, how="left").drop("_c", "_b")


def learn_sale_chance(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The chance that each priced listing sells within 30 days, learned from all decided ones.

    A listing is decided once the log reaches 30 days past its creation. The model sees only what
    a seller knows when posting. It is fitted without a penalty and with one indicator per price
    band, so in each band the mean chance agrees with the share that sold. Without any decided
    listing every chance is 0.5.
    """
    words = ["category", "subcategory", "condition", "detected_brand", "band"]
    numbers = ["log_price", "log_title", "log_description", "images"]
    price = F.greatest(F.col("price_cents"), F.lit(0))
    facts = {"band": price_band().cast("string"), "log_price": F.log1p(price),
             "log_title": F.log1p(F.length(F.coalesce("title", F.lit("")))),
             "log_description": F.log1p(F.length(F.coalesce("description", F.lit("")))),
             "images": F.coalesce("images_count", F.lit(0)).cast("double")}
    known = listings.filter("price_cents IS NOT NULL").withColumns(facts)
    rows = stored(with_sale_days(distinct_listings(known, *words, *numbers, "created_at"), changes), "sale-facts")
    end = changes.agg(F.max("changed_at").alias("end"))
    latest = end.select(F.date_format(F.col("end") - F.expr(f"INTERVAL {SALE_DAYS} DAYS"),
                                      "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()[0][0]
    decided = (rows.filter(F.col("created_at") <= F.lit(latest).cast("timestamp_ntz"))
               .withColumn("label", F.coalesce(F.col("days") <= SALE_DAYS, F.lit(False)).cast("double")))
    if decided.isEmpty():
        return rows.select("id", F.lit(0.5).alias("sale_chance"))
    hasher = FeatureHasher(inputCols=words + numbers, outputCol="features", numFeatures=1 << 14)
    model = Pipeline(stages=[hasher, LogisticRegression(maxIter=100, regParam=0.0)]).fit(decided)
    return model.transform(rows).select("id", vector_to_array("probability")[1].alias("sale_chance"))


def message_threads(messages: DataFrame, senders: DataFrame) -> DataFrame:
    """Each message with its place in its buyer's thread about a listing, and what kind it is.

    A buyer's very first message is found by a partial aggregation and matched by its own id, so
    a dealer who writes to many sellers is never gathered in one task; windows span one thread.
    Messages of unknown buyers stand alone.
    """
    rows = (distinct_requests(messages.select("request_id", "listing_id", "sent_at"))
            .join(senders.select("request_id", "buyer_id"), on="request_id", how="left"))
    first = (rows.filter("buyer_id IS NOT NULL").groupBy("buyer_id")
             .agg(F.min(F.struct("sent_at", "request_id")).alias("first"))
             .select("first.request_id", F.lit(True).alias("_first")))
    unknown = F.col("buyer_id").isNull()
    thread = (Window.partitionBy("buyer_id", "listing_id", F.when(unknown, F.col("request_id")))
              .orderBy("sent_at", "request_id"))
    placed = (rows.withColumn("position", F.row_number().over(thread))
              .withColumn("previous_request_id", F.lag("request_id").over(thread)))
    kind = (F.when(unknown, "unknown").when(F.col("position") > 1, "follow_up")
            .when(F.col("_first"), "new_buyer").otherwise("repeat_buyer"))
    return (placed.join(first, on="request_id", how="left")
            .select("request_id", "listing_id", "buyer_id", kind.alias("kind"),
                    F.when(~unknown, F.col("position")).alias("position"), "previous_request_id"))
