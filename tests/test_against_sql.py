"""Each market query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from kiezmarkt.plans import jobs, market, sql
from kiezmarkt.streaming import jobs as streams
from kiezmarkt.streaming import reminders
from tests.conftest import assert_same_rows, data_dir


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


QUERIES = {
    "sync_listing_status": jobs.sync_listing_status,
    "load_reply_log": jobs.load_reply_log_job,
    "reply_log_daily_summary": jobs.reply_log_daily_summary_job,
    "validate_requests": jobs.validate_requests_job,
    "load_listings_snapshot": jobs.load_listings_snapshot,
    "load_sellers_snapshot": jobs.load_sellers_snapshot,
    "listing_data_profile": jobs.listing_data_profile_job,
    "optimize_and_apply_fixes": jobs.optimize_and_apply_fixes,
    "generate_and_store_listings": jobs.generate_and_store_listings,
    "photo_to_listing": jobs.photo_to_listing,
    "stream_listing_enrichment": streams.listing_enrichment_job,
    "search_listings_page": jobs.search_page_with_info,
    "trending_report": jobs.trending_report_with_totals,
    "stream_new_listings_daily": streams.new_listings_daily_job,
    "stream_message_intents_hourly": streams.message_intents_hourly_job,
    "stream_marketplace_totals": streams.marketplace_totals_job,
    "stream_reply_reminders": reminders.reply_reminders_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = QUERIES.get(name, getattr(market, name, None))(spark, folder)
    expected_cur = duck(folder).execute(sql.load(name))
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert df.columns == expected_cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)
