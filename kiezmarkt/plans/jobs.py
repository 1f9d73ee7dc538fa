"""Jobs that write: clean snapshots, appended listings and replies, fixes and exports.

Each job takes the folder it reads from and the folder it may write below; the ``(spark,
folder)`` wrappers at the end pick a fresh folder below the cluster's shared checkpoint folder.
Written results are read back, so what a job returns is exactly what it stored.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.config import STATUSES
from kiezmarkt.operators import audit, classify, generate, replies, saved_searches, search, totals
from kiezmarkt.operators.common import distinct_listings, distinct_requests, split_hot_key_join, with_known_seller_flag
from kiezmarkt.session import job_folder, new_job_folder, stored
from kiezmarkt.sources import schemas, store
from kiezmarkt.sources.changes import FIXES, NEW_LISTINGS, NEW_REPLIES, Market, current_tables, market_of
from kiezmarkt.sources.tables import conform, read_table, table_path

# Fixed processing time of the batch jobs' registered runs, so reruns give equal rows.
BATCH_NOW = datetime(2027, 1, 1, 12, 0, 0)
# The shop account that turns photo descriptions into listings in the registered run.
PHOTO_SELLER_ID = 1


def _wall_clock(now: datetime):
    """A zone-less timestamp literal: parsed from text, so no session time zone shifts it."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# --- loading with a declared schema -------------------------------------------------------

def load_snapshot(spark: SparkSession, source: str, out_folder: str, schema, key: str = "id",
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Read raw files with a declared schema, quarantine bad rows, collapse copies, write.

    Returns the written snapshot read back, in the declared column order and types.
    """
    raw = spark.read.parquet(source)
    good, bad = store.checked_read(raw, schema)
    keep, conflict = store.collapse_copies(good, key)
    path = store.write_snapshot(keep, out_folder, bad.unionByName(conflict), partition_by)
    return conform(spark.read.schema(schema).parquet(path), schema).select(*schema.names)


def load_reply_log(spark: SparkSession, source: str, out_folder: str) -> DataFrame:
    """Readable reply-log rows with ``dup_of``: the smallest id of an identical earlier reply.

    Identical means same listing, message, reply, type and confidence. The smallest id per
    such group comes from a partial aggregation, so a group with very many retries is reduced
    before its shuffle.
    """
    raw = spark.read.parquet(source)
    good, bad = store.checked_read(raw, schemas.REPLY_LOG)
    bad.write.mode("errorifexists").json(f"{out_folder.rstrip('/')}/quarantine")
    cols = ["listing_id", "buyer_message", "reply", "reply_type", "confidence"]
    first = good.groupBy(*cols).agg(F.min("id").alias("_first"))
    renamed = first.select(*[F.col(c).alias(f"_{c}") for c in cols], "_first")
    cond = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]
    joined = good.join(renamed, on=cond, how="left")
    return joined.select(*schemas.REPLY_LOG.names,
                         F.when(F.col("_first") < F.col("id"), F.col("_first")).alias("dup_of"))


def reply_log_daily_summary(log_with_dups: DataFrame) -> DataFrame:
    """Per calendar day and reply type: replies, distinct listings and mean confidence."""
    rows = log_with_dups.filter(F.col("dup_of").isNull())
    return (rows.groupBy(F.to_date("created_at").alias("day"), "reply_type")
            .agg(F.count("*").alias("replies"), F.count_distinct("listing_id").alias("listings"),
                 F.avg("confidence").alias("mean_confidence")))


# --- appending generated listings and replies ------------------------------------------------

LISTING_OUTPUT = ["request_id", "id", "seller_id", "title", "description", "category", "subcategory",
                  "condition", "price_cents", "suggested_price_cents", "tags", "is_european_product",
                  "is_sustainable", "created_at"]


def store_listings(market: Market, drafts: DataFrame, now: datetime, kind: str = "draft") -> DataFrame:
    """Generate listings for drafts, give them new ids, store them once, return them.

    Every draft of the batch is priced against the same listings. Ids continue after the current
    maximum in ascending request_id order. A draft is known by the ``kind`` of its request and its
    id; those stored by an earlier run are left out, so a rerun after a stop stores nothing twice.
    The result is the stored row of every draft, whichever run stored it.
    """
    done = market.new_listings(kind)
    todo = drafts
    if done is not None:
        todo = drafts.join(done.select(F.col("source_request_id").alias("request_id")), "request_id", "left_anti")
    if done is None or not todo.isEmpty():
        table = market.listings()
        top = table.agg(F.max("id")).collect()[0][0] or 0
        rows = store.sequential_ids(generate.generate_listings(todo, table), "request_id", int(top))
        rows = rows.withColumns({"created_at": _wall_clock(now), "source_kind": F.lit(kind), "source_request_id": F.col("request_id")})
        market.listing_log.write(rows.select(*NEW_LISTINGS.names), "new")
    mine = drafts.select(F.col("request_id").alias("source_request_id")).dropDuplicates()
    return (market.new_listings(kind).join(mine, "source_request_id", "left_semi")
            .withColumnRenamed("source_request_id", "request_id").select(*LISTING_OUTPUT))


REPLY_OUTPUT = ["request_id", "listing_id", "log_id", "reply_type", "confidence", "negotiable",
                "offer_eur", "reply"]


def answer_and_log(market: Market, messages: DataFrame, listings: DataFrame, sellers: DataFrame,
                   now: datetime) -> DataFrame:
    """Answer every distinct message about an active listing and log one reply for each.

    Log ids continue after the current maximum in ascending request_id order. Messages that any
    earlier run answered, as a batch or as a stream, are left out.
    """
    msgs, done = distinct_requests(messages), market.new_replies()
    if done is not None:
        msgs = msgs.join(done.select("request_id"), "request_id", "left_anti")
    top = market.replies().agg(F.max("id")).collect()[0][0] or 0
    drafted = store.sequential_ids(replies.draft_replies(msgs, listings, sellers), "request_id", int(top))
    if done is None or not drafted.isEmpty():
        market.log_replies(drafted.withColumn("created_at", _wall_clock(now)))
    mine = messages.select("request_id").dropDuplicates()
    return (market.new_replies().join(mine, "request_id", "left_semi")
            .withColumnRenamed("id", "log_id").select(*REPLY_OUTPUT))


# --- applying fixes --------------------------------------------------------------------------

def apply_fixes(listings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every distinct listing once, with title, tags and score replaced where a fix exists."""
    rows = distinct_listings(listings)
    f = fixes.select("id", F.col("title").alias("_t"), F.col("tags").alias("_g"),
                     F.col("listing_quality_score").alias("_s"), F.lit(True).alias("_fixed"))
    j = rows.join(f, on="id", how="left")
    fixed = F.coalesce(F.col("_fixed"), F.lit(False))
    replaced = {"title": "_t", "tags": "_g", "listing_quality_score": "_s"}
    return j.select(*[F.when(fixed, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced
                      else F.col(c) for c in schemas.LISTINGS.names])


def fix_listings(market: Market, sellers: DataFrame, ids: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """Audit the requested listings, or all, and store what changes; one row per audited listing.

    A request is known by its ``key``, by default derived from the requested ids or, without any,
    from the changes that other jobs stored before. A rerun returns the outcome of the first run
    and fixes nothing twice; other requests, and later changes, are audited anew. For requested
    listings the changes alone are stored; an audit of all stores a full copy with them, which
    shuffles the listings once and leaves nothing for later reads to join.
    """
    log = market.listing_log
    if ids is not None:
        key = key or store.batch_key(ids, "request_id", "listing_id")
        done = log.find("fixed", key)
        if done is None:
            outcome = audit.fixed_listings(market.listings(), sellers, ids)
            done = log.write(outcome.withColumn("number", F.lit(0)).select(*FIXES.names), "fixed", key)
        return market.spark.read.schema(FIXES).parquet(done.path)
    if key is None:
        others = [c.number for c in log.changes() if not c.key.startswith("all-")]
        key = f"all-{max(others, default=0)}"
    done = log.find("full", key)
    if done is None:
        rows = distinct_listings(with_known_seller_flag(market.listings().select(*schemas.LISTINGS.names), sellers, "audited"))
        done = log.write(audit.fixed_in_place(rows, "audited").withColumn("number", F.lit(0)), "full", key)
    return market.spark.read.parquet(done.path).filter("audited").select(*FIXES.names)


def requested_outcomes(ids: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per request: scores, whether a fix applied and the listing's values afterwards.

    ``found`` is false where the listing or its seller does not exist.
    """
    found = outcomes.drop("number").withColumnRenamed("id", "listing_id").withColumn("found", F.lit(True))
    out = split_hot_key_join(ids.select("request_id", "listing_id"), found, "listing_id", how="left")
    return out.select("request_id", "listing_id", F.coalesce("found", F.lit(False)).alias("found"), "findings",
                      "current_score", "potential_score", "changed", "title", "tags", "listing_quality_score")


def market_day(market: Market, messages: DataFrame, drafts: DataFrame, sellers: DataFrame, now: datetime) -> DataFrame:
    """Answer the messages, store the drafts, fix the listings; return the listings read afresh.

    A rerun of the same day finds what is finished and stores nothing twice.
    """
    answer_and_log(market, messages, market.listings(), sellers, now)
    store_listings(market, drafts, now)
    fix_listings(market, sellers, key=f"day-{now:%Y-%m-%d}")
    asked = drafts.select(F.col("request_id").alias("source_request_id")).dropDuplicates()
    new = market.new_listings("draft").join(asked, "source_request_id", "left_semi").select("id", F.lit(True).alias("_new"))
    answers = market.replies().groupBy(F.col("listing_id").alias("id")).agg(F.count("*").alias("_replies"))
    # Copies are dropped after the joins, which have brought the rows of an id together by then.
    rows = market.listings().select("id", "title", "tags", "price_cents", "status", "listing_quality_score")
    return distinct_listings(rows.join(new, on="id", how="left").join(answers, on="id", how="left")
                             .select("id", F.coalesce("_new", F.lit(False)).alias("is_new"), "title", "tags", "price_cents", "status",
                                     "listing_quality_score", F.coalesce("_replies", F.lit(0)).alias("replies")))


def sync_statuses(market: Market, changes: DataFrame) -> DataFrame:
    """Bring listing statuses up to date with the status log; return the listings that changed.

    A listing's latest change since its creation decides; an unknown status there changes nothing.
    Only the changed listings are stored, and a second run finds none.
    """
    last = (changes.join(distinct_listings(market.listings(), "created_at").withColumnRenamed("id", "listing_id"), "listing_id")
            .filter(F.col("changed_at") >= F.col("created_at")).groupBy(F.col("listing_id").alias("id"))
            .agg(F.max(F.struct("changed_at", "change_id", F.lower("new_status").alias("status"))).alias("last")))
    stale = (distinct_listings(market.listings(), "status").join(last.filter(F.col("last.status").isin(*STATUSES)), "id")
             .filter(~F.col("status").eqNullSafe(F.col("last.status")))
             .select("id", F.col("status").alias("old_status"), F.col("last.status").alias("new_status"), "last.changed_at",
                     F.lit(0).alias("number")))
    done = market.listing_log.write(stale, "status")
    return market.spark.read.parquet(done.path).drop("number")


def brands_after_fixes(market: Market, ids: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each stored brand, the listings a search for it finds before and after fixing those requested."""
    before = market.listings()
    brands = before.select(F.col("detected_brand").alias("brand")).filter("brand != ''").distinct()
    found_before = stored(saved_searches.listings_per_brand(before, brands), "brand-counts")
    fix_listings(market, sellers, ids)
    found_after = saved_searches.listings_per_brand(market.listings(), found_before.select("brand"))
    return found_before.withColumnRenamed("found", "found_before").join(
        found_after.withColumnRenamed("found", "found_after"), on="brand")


def fixes_until_stable(spark: SparkSession, listings: DataFrame, sellers: DataFrame, out_folder: str,
                       max_rounds: int = 20) -> DataFrame:
    """Repeat audit-and-fix rounds until a round changes nothing; report changed listings.

    A listing's fix depends only on its own values, so a listing that a round leaves
    unchanged stays unchanged in every later round. Round 1 audits every listing; each later
    round audits only the listings the round before changed. Whole listings are shuffled once, to
    drop their copies; from then on each round writes those it audited and reads no others. The full
    snapshot takes each listing from the last round that audited it.
    """
    folder = out_folder.rstrip("/")
    names = schemas.LISTINGS.names
    # Sellers are looked up before copies are dropped, so that this reads the listings' files and no shuffled rows.
    current = distinct_listings(with_known_seller_flag(listings.select(*names), sellers, "open").select(*names, "open"))
    current = current.withColumn("rounds", F.lit(0))
    for r in range(1, max_rounds + 1):
        fixed = audit.fix_round(current).withColumn("rounds", F.col("rounds") + F.col("open").cast("int"))
        fixed.write.mode("errorifexists").parquet(f"{folder}/round={r}")
        current = spark.read.schema(fixed.schema).parquet(f"{folder}/round={r}").filter("open")
        if current.isEmpty():
            break
    every = spark.read.schema(fixed.schema).parquet(*[f"{folder}/round={n}" for n in range(1, r + 1)])
    last = every.filter(~F.col("open") | (F.col("rounds") == r))
    store.write_snapshot(last.select(*names), f"{folder}/final")
    return last.filter("rounds > 0").select("id", *audit.FIXED_COLUMNS, "rounds")


# --- validation and profiling ----------------------------------------------------------------

def validate_requests(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the request tables that their request model would reject, with the reason.

    Each comes with the whole ``row`` as JSON, so that it can be mended and sent again.
    """
    from kiezmarkt.config import CONDITIONS

    def given(column: str):
        return F.col(column).isNotNull()

    rules = [("probes", ~given("category"), "missing_field"),
             ("probes", F.col("your_price_eur") < 0, "negative_price"),
             ("probes", given("condition") & ~F.col("condition").isin(*CONDITIONS), "bad_condition"),
             ("descriptions", ~given("photo_description"), "missing_field"),
             ("drafts", ~(given("category") & given("seller_id")), "missing_field"),
             ("messages", ~(given("listing_id") & given("buyer_message")), "missing_field"),
             ("lookups", ~(given("seller_id") | given("username")), "no_key")]
    parts = [tables[name].filter(broken).select(
        F.lit(name).alias("table"), "request_id", F.lit(reason).alias("reason"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")) for name, broken, reason in rules]
    return reduce(DataFrame.unionByName, parts).dropDuplicates()


def listing_data_profile(listings: DataFrame) -> DataFrame:
    """Per listing column: rows, distinct rows, nulls, empty values and off-domain values.

    All counts, the distinct ids included, come from one aggregation over the table; the
    per-column rows are then unpivoted from that single summary row.
    """
    from kiezmarkt.config import CATEGORIES, CONDITIONS, PHOTO_QUALITIES, STATUSES

    domains = {"category": CATEGORIES, "condition": CONDITIONS, "status": STATUSES,
               "original_photo_quality": PHOTO_QUALITIES}
    aggs = [F.count("*").alias("_rows"), F.count_distinct("id").alias("_distinct")]
    for fld in schemas.LISTINGS.fields:
        c = F.col(fld.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{fld.name}__nulls"))
        type_name = fld.dataType.simpleString()
        if type_name == "string":
            empty = c == ""
        elif type_name.startswith("array"):
            empty = F.size(c) == 0
        else:
            empty = F.lit(False)
        aggs.append(F.count_if(empty).alias(f"{fld.name}__empty"))
        if fld.name in domains:
            off = c.isNotNull() & ~c.isin(*domains[fld.name])
        elif fld.name == "listing_quality_score":
            off = (c < 0) | (c > 10)
        elif fld.name == "price_cents":
            off = c < 0
        else:
            off = F.lit(False)
        aggs.append(F.count_if(off).alias(f"{fld.name}__off"))
    row = listings.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}__nulls`, `{f.name}__empty`, `{f.name}__off`"
                      for f in schemas.LISTINGS.fields)
    long = row.selectExpr("_rows", "_distinct",
                          f"stack({len(schemas.LISTINGS.fields)}, {stack}) AS (column_name, nulls, empty, off_domain)")
    return long.select("column_name", F.col("_rows").alias("rows"), F.col("_distinct").alias("distinct_rows"),
                       "nulls", "empty", "off_domain")


# --- (spark, folder) wrappers ------------------------------------------------------------------

def load_listings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings snapshot (partitioned by status) with a quarantine of unreadable rows."""
    source = table_path(folder, "listings")
    out = f"{job_folder(spark, 'listings-snapshot')}/{store.input_version(spark, source)}"
    return load_snapshot(spark, source, out, schemas.LISTINGS, partition_by=("status",))


def load_sellers_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sellers snapshot with a quarantine of unreadable or conflicting rows."""
    source = table_path(folder, "sellers")
    out = f"{job_folder(spark, 'sellers-snapshot')}/{store.input_version(spark, source)}"
    return load_snapshot(spark, source, out, schemas.SELLERS)


def load_reply_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable reply-log rows with the id of the reply each retried one repeats."""
    return load_reply_log(spark, table_path(folder, "reply_log"), new_job_folder(spark, "reply-log"))


def reply_log_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replies per day and reply type, retried duplicates counted once."""
    return reply_log_daily_summary(load_reply_log_job(spark, folder))


def generate_and_store_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Generate listings for the drafts and store them once, with new ids."""
    return store_listings(market_of(spark, folder, "stored-listings"), read_table(spark, folder, "drafts"), BATCH_NOW)


def photo_to_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse photo descriptions into drafts for one shop seller, then store them as listings."""
    analysis = classify.analyze_descriptions(read_table(spark, folder, "descriptions"))
    drafts = generate.drafts_from_analysis(analysis, PHOTO_SELLER_ID)
    return store_listings(market_of(spark, folder, "stored-listings"), drafts, BATCH_NOW, kind="photo")


def auto_reply_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every message about an active listing and log each reply once."""
    market = market_of(spark, folder, "logged-replies")
    return answer_and_log(market, read_table(spark, folder, "messages"), market.listings(),
                          read_table(spark, folder, "sellers"), BATCH_NOW)


def audit_listings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality findings of every listing that has a seller."""
    out = new_job_folder(spark, "audit-findings")
    audit.audit_listings(*current_tables(spark, folder, "listings", "sellers")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def optimize_and_apply_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the proposed fixes and a full copy of the listings with them; return the fixes."""
    market = market_of(spark, folder, "fixed-listings")
    fixes = fix_listings(market, read_table(spark, folder, "sellers"))
    return fixes.filter("changed").select("id", "title", "tags", "listing_quality_score")


def optimize_requested_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Audit and fix only the listings that requests name; return each request's outcome."""
    market, ids = market_of(spark, folder, "fixed-listings"), read_table(spark, folder, "ids")
    outcomes = fix_listings(market, read_table(spark, folder, "sellers"), ids)
    market.store_full_copy(store.batch_key(ids, "request_id", "listing_id"))
    return requested_outcomes(ids, outcomes)


def brand_search_after_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """How many more listings a search for each brand finds once the requested listings are fixed."""
    ids, sellers = read_table(spark, folder, "ids"), read_table(spark, folder, "sellers")
    return brands_after_fixes(market_of(spark, folder, "fixed-listings"), ids, sellers)


def sync_listing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Store the listings whose status the log has changed since, and return them."""
    return sync_statuses(market_of(spark, folder, "statuses"), read_table(spark, folder, "status_changes"))


def run_market_day(spark: SparkSession, folder: str) -> DataFrame:
    """A day's replies, new listings and fixes, then the listings as later reads see them."""
    messages, drafts, sellers = (read_table(spark, folder, n) for n in ("messages", "drafts", "sellers"))
    return market_day(market_of(spark, folder, "market-day"), messages, drafts, sellers, BATCH_NOW)


def apply_fixes_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat fix rounds until nothing changes; return each changed listing's final state."""
    listings, sellers = current_tables(spark, folder, "listings", "sellers")
    return fixes_until_stable(spark, listings, sellers, new_job_folder(spark, "fix-rounds"))


def export_search_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write a search page as JSON lines and read it back."""
    from kiezmarkt.plans.market import TEXT_SEARCH, TEXT_SORT, TEXT_LIMIT

    listings, sellers = current_tables(spark, folder, "listings", "sellers")
    page = search.search_listings(listings, sellers, TEXT_SEARCH, TEXT_SORT, TEXT_LIMIT)
    out = store.export_json(page, new_job_folder(spark, "search-json"))
    from pyspark.sql.types import StringType, StructField, StructType

    read_schema = StructType([StructField(f.name, StringType() if f.name == "created_at" else f.dataType)
                              for f in page.schema.fields])
    return spark.read.schema(read_schema).json(out)


def validate_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the request rows their models would reject, per table, with the reason."""
    names = ("probes", "descriptions", "drafts", "messages", "lookups", "ids")
    rejected = validate_requests({n: read_table(spark, folder, n) for n in names})
    out = new_job_folder(spark, "rejected-requests")
    rejected.write.mode("errorifexists").partitionBy("table").parquet(out)
    return (spark.read.schema(rejected.schema).parquet(out)
            .select("table", "request_id", "reason").dropDuplicates())


def listing_data_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty values and off-domain values per listing column."""
    return listing_data_profile(*current_tables(spark, folder, "listings"))


# --- reports with a side result from the same snapshot ------------------------------------------

def search_page_with_info(spark: SparkSession, folder: str) -> DataFrame:
    """One search page, with its page envelope written beside it from the same table reads.

    Both results come from the same two DataFrames, so they see one listing of files;
    the envelope is stored as one JSON record in a new job folder.
    """
    from kiezmarkt.plans.market import FLAGSHIP_LIMIT, FLAGSHIP_SEARCH, FLAGSHIP_SORT

    listings, sellers = current_tables(spark, folder, "listings", "sellers")
    page = search.search_listings(listings, sellers, FLAGSHIP_SEARCH, FLAGSHIP_SORT, FLAGSHIP_LIMIT)
    info = search.search_page_info(listings, sellers, FLAGSHIP_SEARCH, FLAGSHIP_LIMIT)
    info.coalesce(1).write.mode("errorifexists").json(new_job_folder(spark, "page-info"))
    return page


def trending_report_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The trend report, with the market totals written beside it from the same table reads."""
    from kiezmarkt.operators import catalog

    listings, sellers = current_tables(spark, folder, "listings", "sellers")
    report = catalog.trending_report(listings, sellers)
    catalog.marketplace_totals(listings).coalesce(1).write.mode("errorifexists").json(
        new_job_folder(spark, "market-totals"))
    return report


def update_market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per month and category; in a work folder, only months not summarised before are read."""
    source = sha256(table_path(folder, "listings").encode()).hexdigest()[:16]
    return totals.update_market_totals(*current_tables(spark, folder, "listings"), job_folder(spark, f"monthly-totals-{source}"))
