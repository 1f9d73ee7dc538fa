"""Writing jobs: snapshots with quarantine, idempotent appends, fixes and JSON round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from kiezmarkt.operators import audit, replies, search
from kiezmarkt.plans import jobs
from kiezmarkt.session import WORK_FOLDER
from kiezmarkt.sources import changes, schemas, store
from kiezmarkt.sources.changes import MERGE_AFTER, NEW_REPLIES, ChangeLog, Market, current_tables
from kiezmarkt.sources.tables import read_table, table_path
from kiezmarkt.streaming import jobs as streams
from tests.conftest import assert_same_rows, data_dir

NOW = dt.datetime(2027, 1, 1, 12, 0, 0)


def test_listing_snapshot_quarantines_and_collapses(spark, scratch):
    listings = read_table(spark, data_dir("sf0.001"), "listings")
    first = listings.orderBy("id").limit(3)
    raw = (listings.unionByName(first)                         # exact copies
           .unionByName(first.limit(1).withColumn("id", F.lit(None).cast("long")))  # no id
           .withColumn("price_cents", F.col("price_cents").cast("string")))
    bad_price = first.limit(1).withColumn("id", F.lit(10 ** 12)).withColumn("price_cents", F.lit("zwölf"))
    raw = raw.unionByName(bad_price)
    raw.write.parquet(f"{scratch}/raw")
    out = jobs.load_snapshot(spark, f"{scratch}/raw", f"{scratch}/out", schemas.LISTINGS)
    expected_ids = listings.select("id").distinct().count()
    assert out.count() == expected_ids == out.select("id").distinct().count()
    assert out.schema == schemas.LISTINGS or [f.dataType for f in out.schema] == \
        [f.dataType for f in schemas.LISTINGS]
    reasons = sorted(r.reason for r in spark.read.json(f"{scratch}/out/attempt=*/quarantine").collect())
    assert reasons == ["null_id", "unreadable:price_cents"]
    back = spark.read.parquet(f"{scratch}/out/attempt=*/snapshot").select(*schemas.LISTINGS.names)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in out.collect()])
    by_status = jobs.load_snapshot(spark, f"{scratch}/raw", f"{scratch}/parts", schemas.LISTINGS,
                                   partition_by=("status",))
    assert_same_rows([tuple(r) for r in by_status.collect()], [tuple(r) for r in out.collect()])
    plan = by_status.filter("status = 'active'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan


def test_seller_snapshot_quarantines_conflicting_copies(spark, scratch):
    sellers = read_table(spark, data_dir("sf0.001"), "sellers")
    one = sellers.orderBy("id").limit(1)
    raw = sellers.unionByName(one).unionByName(one.withColumn("username", F.lit("someone_else")))
    raw.write.parquet(f"{scratch}/raw")
    out = jobs.load_snapshot(spark, f"{scratch}/raw", f"{scratch}/out", schemas.SELLERS)
    assert out.count() == sellers.count() - 1
    reasons = [r.reason for r in spark.read.json(f"{scratch}/out/attempt=*/quarantine").collect()]
    assert reasons == ["conflicting_id"] * 3


def test_stored_listings_are_appended_once(spark, scratch):
    folder = data_dir("sf0.001")
    drafts, market = read_table(spark, folder, "drafts"), Market(spark, folder, scratch)
    rows = jobs.store_listings(market, drafts, NOW).collect()
    assert len(rows) == drafts.count()
    top = read_table(spark, folder, "listings").agg(F.max("id")).collect()[0][0]
    by_request = sorted(rows, key=lambda r: r.request_id)
    assert [r.id for r in by_request] == list(range(top + 1, top + 1 + len(rows)))
    assert all(r.created_at == NOW for r in rows)
    again = jobs.store_listings(market, drafts, NOW).collect()
    assert sorted(again) == sorted(rows)
    n = market.listings().count()
    assert n == read_table(spark, folder, "listings").count() + len(rows)
    # A later batch that repeats some drafts stores only the new ones.
    more = jobs.store_listings(market, drafts.orderBy("request_id").limit(5), NOW).collect()
    assert sorted(more) == sorted(by_request[:5])
    assert market.listings().count() == n


def test_replies_are_logged_once(spark, scratch):
    folder = data_dir("sf0.001")
    messages, listings, sellers = (read_table(spark, folder, n) for n in ("messages", "listings", "sellers"))
    market = Market(spark, folder, scratch)
    out = jobs.answer_and_log(market, messages, listings, sellers, NOW).collect()
    ids = [r.request_id for r in out]
    assert len(ids) == len(set(ids))
    top = read_table(spark, folder, "reply_log").agg(F.max("id")).collect()[0][0]
    ordered = sorted(out, key=lambda r: r.request_id)
    assert [r.log_id for r in ordered] == list(range(top + 1, top + 1 + len(out)))
    assert all(r.reply for r in out)
    again = jobs.answer_and_log(market, messages, listings, sellers, NOW).collect()
    assert sorted(again) == sorted(out)
    logged = market.new_replies()
    assert logged.count() == len(out)
    assert logged.filter(F.col("created_at") != F.lit(NOW)).count() == 0


def test_search_json_round_trip(spark, scratch):
    folder = data_dir("sf0.01")
    listings, sellers = read_table(spark, folder, "listings"), read_table(spark, folder, "sellers")
    page = search.search_listings(listings, sellers, search.SearchArgs(query="ä"), "price_asc", 50)
    path = store.export_json(page, f"{scratch}/json")
    back = spark.read.schema(page.schema).option("timestampNTZFormat", store.JSON_TIMESTAMP).json(path)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in page.collect()])
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert "\\u00" not in text and "null" in text


def test_fixes_are_idempotent_on_titles_and_tags(spark, scratch):
    folder = data_dir("sf0.001")
    listings, sellers = read_table(spark, folder, "listings"), read_table(spark, folder, "sellers")
    market = Market(spark, folder, scratch)
    fixes = jobs.fix_listings(market, sellers).filter("changed")
    snap = market.store_full_copy("one")
    assert snap.count() == listings.select("id").distinct().count()
    again = audit.fixes_for_score(snap, sellers)
    joined = again.alias("a").join(snap.alias("s"), "id")
    assert joined.filter(~F.col("a.title").eqNullSafe(F.col("s.title"))).count() == 0
    assert joined.filter(~F.col("a.tags").eqNullSafe(F.col("s.tags"))).count() == 0
    unfixed = listings.dropDuplicates(["id"]).join(fixes.select("id"), "id", "left_anti")
    kept = snap.join(fixes.select("id"), "id", "left_anti")
    assert_same_rows([tuple(r) for r in kept.select(*schemas.LISTINGS.names).collect()],
                     [tuple(r) for r in unfixed.select(*schemas.LISTINGS.names).collect()])


def test_fix_rounds_end_when_nothing_changes(spark, scratch):
    folder = data_dir("sf0.001")
    listings, sellers = read_table(spark, folder, "listings"), read_table(spark, folder, "sellers")
    out = jobs.fixes_until_stable(spark, listings, sellers, f"{scratch}/rounds", max_rounds=20)
    rows = out.collect()
    assert rows and all(1 <= r.rounds <= 20 for r in rows)
    assert all(r.listing_quality_score <= 10 for r in rows)
    many = [r for r in rows if r.rounds > 1]
    assert all(len(r.tags or []) < 3 for r in many)


def test_sequential_ids_survive_repartitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("request_id")).repartition(13)
    out = store.sequential_ids(df, "request_id", 100).collect()
    pairs = sorted((r.request_id, r.id) for r in out)
    assert [p[1] for p in pairs] == list(range(101, 5101))


def test_fix_rounds_equal_full_table_rounds(spark, scratch):
    folder = data_dir("sf0.001")
    listings, sellers = read_table(spark, folder, "listings"), read_table(spark, folder, "sellers")
    got = {r.id: (r.title, tuple(r.tags or []), r.listing_quality_score, r.rounds)
           for r in jobs.fixes_until_stable(spark, listings, sellers, f"{scratch}/fast").collect()}
    # Plain method: every round re-audits the whole table and applies all fixes.
    current = listings.dropDuplicates(["id"])
    state: dict = {}
    for r in range(1, 21):
        fixes = {f.id: (f.title, tuple(f.tags or []), f.listing_quality_score)
                 for f in audit.fixes_for_score(current, sellers).collect()}
        old = {row.id: (row.title, tuple(row.tags or []), row.listing_quality_score)
               for row in current.select("id", "title", "tags", "listing_quality_score").collect()}
        moved = {k: v for k, v in fixes.items() if v != old[k]}
        if not moved:
            break
        for k, v in moved.items():
            state[k] = (*v, state.get(k, (None, None, None, 0))[3] + 1)
        # Small test input: materialise each round's table from its rows.
        current = spark.createDataFrame(
            jobs.apply_fixes(current, audit.fixes_for_score(current, sellers)).collect(), current.schema)
    assert got == state


def _counted_listings(spark):
    """Made-up listings, each row twice, two sellers and a counter of the texts read; every third listing's seller is missing."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    made = {"id": F.col("id"), "seller_id": F.col("id") % 3, "detected_brand": F.lit("Bosch"), "title": F.lit("Bohrer"),
            "images_count": F.lit(1), "listing_quality_score": F.lit(5), "description": counted(F.concat(F.lit("Text "), "id"))}
    listings = spark.range(60).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).select(
        *[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LISTINGS.fields])
    return listings, spark.range(2).select("id"), read


def test_fixes_and_the_full_copy_read_each_listing_once(spark, work_folder, monkeypatch):
    listings, sellers, read = _counted_listings(spark)
    monkeypatch.setattr(changes, "read_table", lambda *_: listings)
    monkeypatch.setattr(jobs, "read_table", lambda *_: sellers)
    fixes = sorted(jobs.optimize_and_apply_fixes(spark, "made-up").collect())
    assert [r.id for r in fixes] == [i for i in range(60) if i % 3 < 2] and {r.title for r in fixes} == {"Bosch Bohrer"}
    assert sorted(jobs.optimize_and_apply_fixes(spark, "made-up").collect()) == fixes
    now = Market(spark, "made-up", work_folder).listings().select("id", "title").collect()
    assert sorted(map(tuple, now)) == [(i, "Bohrer" if i % 3 == 2 else "Bosch Bohrer") for i in range(60)]
    assert read.value == 120


def test_fix_rounds_read_each_listing_once(spark, scratch):
    listings, sellers, read = _counted_listings(spark)
    out = jobs.fixes_until_stable(spark, listings, sellers, scratch).collect()
    assert {r.id for r in out} == {i for i in range(60) if i % 3 < 2} and {r.title for r in out} == {"Bosch Bohrer"}
    final = spark.read.parquet(store.finished_snapshot(spark, f"{scratch}/final")).collect()
    assert sorted((r.id, r.title) for r in final) == [(i, "Bohrer" if i % 3 == 2 else "Bosch Bohrer") for i in range(60)]
    assert read.value == 120


def test_unfinished_changes_are_ignored(spark, scratch):
    log = ChangeLog(spark, f"{scratch}/log")
    # What a stopped write leaves behind: a folder with only temporary files.
    os.makedirs(f"{scratch}/log/change=00000001.new.k1/_temporary/0/task_0")
    open(f"{scratch}/log/change=00000001.new.k1/_temporary/0/task_0/part-0.parquet", "w").close()
    assert log.changes() == [] and log.find("new", "k1") is None
    first = log.write(spark.range(3), "new", "k1")
    assert log.changes() == [first] and log.find("new", "k1") == first and first.number == 2
    full = log.write(spark.range(5), "full")
    last = log.write(spark.range(1), "new")
    assert log.changes(since="full") == [full, last] and len(log.changes()) == 3


def test_many_small_additions_are_merged(spark, scratch):
    market = Market(spark, data_dir("sf0.001"), scratch)
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in NEW_REPLIES.fields])
    for i in range(MERGE_AFTER + 3):
        market.log_replies(row.withColumn("request_id", F.lit(i).cast("long")))
    assert sorted(r.request_id for r in market.new_replies().collect()) == list(range(MERGE_AFTER + 3))
    assert len(market.reply_log.changes(since="merged")) < 5


@pytest.fixture()
def work_folder(spark, scratch):
    spark.conf.set(WORK_FOLDER, scratch)
    yield scratch
    spark.conf.unset(WORK_FOLDER)


def test_jobs_store_nothing_twice_in_one_work_folder(spark, work_folder):
    folder = data_dir("sf0.001")
    for job, base in ((jobs.generate_and_store_listings, "listings"), (jobs.auto_reply_and_log, "reply_log")):
        before = spark.read.parquet(f"{folder}/{base}.parquet").count()
        first = sorted(map(str, job(spark, folder).collect()))
        assert sorted(map(str, job(spark, folder).collect())) == first
        assert current_tables(spark, folder, base)[0].count() == before + len(first)


def test_each_kind_of_request_is_stored_in_one_work_folder(spark, work_folder):
    """Drafts and photo descriptions share their request ids; neither may pass for the other."""
    folder = data_dir("sf0.001")
    drafts = jobs.generate_and_store_listings(spark, folder).collect()
    photos = jobs.photo_to_listing(spark, folder).collect()
    assert len(photos) == read_table(spark, folder, "descriptions").count()
    assert not {r.id for r in drafts} & {r.id for r in photos}
    day = jobs.run_market_day(spark, folder).collect()
    assert {r.id for r in day if r.is_new} == {r.id for r in drafts}


def test_snapshots_follow_their_input(spark, work_folder):
    small, large = (data_dir(s) for s in ("sf0.001", "sf0.01"))
    for folder in (small, large, small):
        assert jobs.load_sellers_snapshot(spark, folder).count() == read_table(spark, folder, "sellers").count()


def test_later_requests_are_fixed_too_and_searches_find_the_new_titles(spark, work_folder):
    folder = data_dir("sf0.001")
    ids, sellers = read_table(spark, folder, "ids"), read_table(spark, folder, "sellers")
    market = Market(spark, folder, work_folder)
    half = [ids.filter(F.col("request_id") % 2 == i) for i in (0, 1)]
    outcomes = [jobs.fix_listings(market, sellers, part).filter("changed").collect() for part in half]
    assert all(outcomes) and [r for r in jobs.fix_listings(market, sellers, half[0]).filter("changed").collect()] == outcomes[0]
    titles = {r.id: r.title for found in outcomes for r in found}
    listings, = current_tables(spark, folder, "listings")
    now = {r.id: r.title for r in listings.select("id", "title").collect()}
    before = {r.id: r.title for r in read_table(spark, folder, "listings").select("id", "title").collect()}
    assert now == before | titles and now != before
    stored_rows = sum(spark.read.parquet(c.path).count() for c in market.listing_log.changes())
    assert stored_rows <= ids.count()


def test_status_changes_are_seen_by_later_reads(spark, work_folder):
    folder = data_dir("sf0.01")
    before = {r.id: r.status for r in read_table(spark, folder, "listings").select("id", "status").collect()}
    changed = jobs.sync_listing_status(spark, folder).collect()
    now = {r.id: r.status for r in current_tables(spark, folder, "listings")[0].select("id", "status").collect()}
    assert changed and now == before | {r.id: r.new_status for r in changed}
    assert jobs.sync_listing_status(spark, folder).count() == 0


def test_brand_searches_find_more_after_fixes(spark, work_folder):
    folder = data_dir("sf0.001")
    first, again = jobs.brand_search_after_fixes(spark, folder).collect(), jobs.brand_search_after_fixes(spark, folder).collect()
    assert all(r.found_after >= r.found_before for r in first) and any(r.found_after > r.found_before for r in first)
    assert {(r.brand, r.found_after) for r in first} == {(r.brand, r.found_before) for r in again}


def test_stream_and_batch_answer_each_message_once(spark, work_folder):
    folder = data_dir("sf0.001")
    both = streams.answer_by_stream_and_batch(spark, folder).collect()
    assert {r.answered_by for r in both} == {"stream", "batch"}
    assert len({r.request_id for r in both}) == len({r.log_id for r in both}) == len(both)
    alone = jobs.answer_and_log(Market(spark, folder, f"{work_folder}/alone"), *(read_table(spark, folder, n) for n in (
        "messages", "listings", "sellers")), NOW)
    assert {(r.request_id, r.reply_type) for r in both} == {(r.request_id, r.reply_type) for r in alone.collect()}
    assert jobs.auto_reply_and_log(spark, folder).count() == streams.auto_reply_job(spark, folder).count() == len(both)
    assert current_tables(spark, folder, "reply_log")[0].count() == read_table(spark, folder, "reply_log").count() + len(both)


def test_streamed_replies_resume_in_one_work_folder(spark, work_folder):
    first = streams.auto_reply_job(spark, data_dir("sf0.001")).count()
    assert first > 0 and streams.auto_reply_job(spark, data_dir("sf0.001")).count() == first


def test_snapshot_replaces_a_partial_one_and_keeps_a_finished_one(spark, work_folder):
    version = store.input_version(spark, table_path(data_dir("sf0.001"), "listings"))
    partial = f"{work_folder}/listings-snapshot/{version}/attempt=0/snapshot"
    os.makedirs(partial)
    with open(f"{partial}/part-0.parquet", "w") as left_over:
        left_over.write("cut off")  # made up: what a stopped write may leave
    first = jobs.load_listings_snapshot(spark, data_dir("sf0.001"))
    n = first.count()
    assert n == first.select("id").distinct().count() > 0
    assert jobs.load_listings_snapshot(spark, data_dir("sf0.001")).count() == n
    finished = [a for a in os.listdir(f"{work_folder}/listings-snapshot/{version}") if a != "attempt=0"]
    assert len(finished) == 1


def test_snapshot_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], schemas.LISTINGS).write.parquet(f"{scratch}/empty")
    out = jobs.load_snapshot(spark, f"{scratch}/empty", f"{scratch}/out", schemas.LISTINGS, partition_by=("status",))
    assert out.count() == 0 and out.columns == schemas.LISTINGS.names


def test_requested_listings_alone_are_fixed(spark, scratch):
    folder = data_dir("sf0.001")
    ids, listings, sellers = (read_table(spark, folder, n) for n in ("ids", "listings", "sellers"))
    market = Market(spark, folder, scratch)
    out = jobs.requested_outcomes(ids, jobs.fix_listings(market, sellers, ids)).collect()
    every = {r.id: r for r in audit.propose_fixes(listings, sellers).collect()}
    assert len(out) == ids.count() and any(r.changed for r in out) and not all(r.found for r in out)
    for r in out:
        assert r.found == (r.listing_id in every)
        if r.found:
            want = every[r.listing_id]
            assert (r.findings, r.current_score, r.potential_score) == (
                want.findings, want.current_score, want.potential_score)
    before = {r.id: r for r in listings.distinct().collect()}
    after = market.store_full_copy("after").collect()
    fixed = {r.listing_id: (r.title, r.tags, r.listing_quality_score) for r in out if r.changed}
    assert len(after) == len(before)
    for r in after:
        old = before[r.id]
        assert (r.title, r.tags, r.listing_quality_score) == fixed.get(
            r.id, (old.title, old.tags, old.listing_quality_score))


def test_later_reads_see_a_market_day_and_a_rerun_changes_nothing(spark, work_folder):
    folder = data_dir("sf0.001")
    first, again = (jobs.run_market_day(spark, folder).collect() for _ in range(2))
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in first])
    old = {r.id for r in read_table(spark, folder, "listings").select("id").collect()}
    assert {r.id for r in first if not r.is_new} == old
    assert sum(r.is_new for r in first) == read_table(spark, folder, "drafts").count()
    found, = current_tables(spark, folder, "listings")
    assert {r.id: r.title for r in found.select("id", "title").collect()} == {r.id: r.title for r in first}


def test_rejected_requests_keep_their_row(spark):
    names = ("probes", "descriptions", "drafts", "messages", "lookups", "ids")
    tables = {n: read_table(spark, data_dir("sf0.001"), n) for n in names}
    rows = jobs.validate_requests(tables).filter("table = 'probes'").collect()
    assert rows and all(f'"request_id":{r.request_id}' in r.row for r in rows)
