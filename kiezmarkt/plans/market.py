"""Read-only market jobs over a data folder holding the marketplace tables.

Every function takes ``(spark, folder)``, reads the tables it needs from that folder and
returns the result DataFrame; nothing is collected to the driver. Where the session names a work
folder, the tables are read with what writing jobs stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiezmarkt.operators import (audit, buyers, catalog, classify, generate, history, pricing, replies, sales,
                                 saved_searches, search, sellers, similar)
from kiezmarkt.operators.search import SearchArgs
from kiezmarkt.sources.changes import current_tables as _t

# The search the market page shows first: cheap electronics, newest first, five per page.
FLAGSHIP_SEARCH = SearchArgs(category="Elektronik", max_price_eur=10.0)
FLAGSHIP_SORT = "newest"
FLAGSHIP_LIMIT = 5
# A text search that pages through every match in price order.
TEXT_SEARCH = SearchArgs(query="rucksack", min_price_eur=5.0)
TEXT_SORT = "price_asc"
TEXT_LIMIT = 20


def filter_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings matching the flagship search (Elektronik up to 10 EUR)."""
    listings, = _t(spark, folder, "listings")
    return search.filter_listings(listings, FLAGSHIP_SEARCH)


def search_listings_page(spark: SparkSession, folder: str) -> DataFrame:
    """First page of the flagship search, newest first, with seller name and trust."""
    listings, sellers_ = _t(spark, folder, "listings", "sellers")
    return search.search_listings(listings, sellers_, FLAGSHIP_SEARCH, FLAGSHIP_SORT, FLAGSHIP_LIMIT)


def newest_search_page(spark: SparkSession, folder: str) -> DataFrame:
    """The default search page: the twenty newest active listings that have a seller."""
    listings, sellers_ = _t(spark, folder, "listings", "sellers")
    return search.search_listings(listings, sellers_)


def search_page_info(spark: SparkSession, folder: str) -> DataFrame:
    """Page envelope of the flagship search: total, page size, offset, has_more, next_offset."""
    listings, sellers_ = _t(spark, folder, "listings", "sellers")
    return search.search_page_info(listings, sellers_, FLAGSHIP_SEARCH, FLAGSHIP_LIMIT)


def page_through_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of a text search for 'rucksack' from 5 EUR, cheapest first, with positions."""
    listings, sellers_ = _t(spark, folder, "listings", "sellers")
    return search.all_pages(listings, sellers_, TEXT_SEARCH, TEXT_SORT, TEXT_LIMIT)


def listing_detail_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested listing id with its listing and its seller's profile, or not found."""
    ids, listings, sellers_ = _t(spark, folder, "ids", "listings", "sellers")
    return sellers.listing_details(ids, listings, sellers_)


def find_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller lookup resolved by id or case-insensitive username pattern."""
    lookups, sellers_ = _t(spark, folder, "lookups", "sellers")
    return sellers.find_sellers(lookups, sellers_)


def seller_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller lookup's profile with the seller's ten newest active listings."""
    lookups, sellers_, listings = _t(spark, folder, "lookups", "sellers", "listings")
    return sellers.seller_profile_lookup(lookups, sellers_, listings)


def subcategory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per category and subcategory as stored."""
    return catalog.subcategory_counts(*_t(spark, folder, "listings"))


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: active count, mean price, distinct subcategories and digest."""
    return catalog.category_overview(*_t(spark, folder, "listings"))


def marketplace_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals over active listings."""
    return catalog.marketplace_totals(*_t(spark, folder, "listings"))


def newest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest active listings that have a seller."""
    return catalog.newest_listings(*_t(spark, folder, "listings", "sellers"))


def top_quality_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scored active listings, unscored first."""
    return catalog.top_quality_listings(*_t(spark, folder, "listings"))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five most trusted sellers with an active listing, with their active count."""
    return catalog.top_sellers(*_t(spark, folder, "listings", "sellers"))


def seller_recent_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's ten newest active listings."""
    return catalog.seller_recent_listings(*_t(spark, folder, "listings"))


def trending_report(spark: SparkSession, folder: str) -> DataFrame:
    """Newest, best-scored and most-trusted-seller sections in one table."""
    return catalog.trending_report(*_t(spark, folder, "listings", "sellers"))


def orphan_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose seller is missing or unknown."""
    return catalog.orphan_listings(*_t(spark, folder, "listings", "sellers"))


def eco_share_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per city with European and sustainable counts."""
    return catalog.eco_share_by_district(*_t(spark, folder, "listings"))


def brand_presence_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per category and brand found in title and description."""
    return catalog.brand_presence_by_category(*_t(spark, folder, "listings"))


def price_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per price probe: comparable-listing statistics, deviation and verdict."""
    return pricing.price_check_report(*_t(spark, folder, "probes", "listings"))


def price_probe_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid probe: comparable statistics under each of the four conditions."""
    return pricing.price_probe_by_condition(*_t(spark, folder, "probes", "listings"))


def suggest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per draft: comparables' median price times the condition factor, or the fallback."""
    return pricing.suggest_prices(*_t(spark, folder, "drafts", "listings"))


def peer_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's price against the leave-one-out median of its category."""
    return pricing.peer_price_position(*_t(spark, folder, "listings"))


def category_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price percentiles and mean per category and condition."""
    return pricing.category_price_percentiles(*_t(spark, folder, "listings"))


def seller_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: active listings, median and total price, categories, overpriced share."""
    return pricing.seller_market_summary(*_t(spark, folder, "listings", "sellers"))


def classify_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category, subcategory and confidence of each photo description."""
    d, = _t(spark, folder, "descriptions")
    return classify.classify_category(d.select("request_id", "photo_description")).drop("photo_description")


def detect_brand(spark: SparkSession, folder: str) -> DataFrame:
    """First known brand in each photo description."""
    d, = _t(spark, folder, "descriptions")
    return classify.detect_brand(d.select("request_id", "photo_description")).drop("photo_description")


def detect_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Defect labels found in each photo description."""
    d, = _t(spark, folder, "descriptions")
    return classify.detect_defects(d.select("request_id", "photo_description")).drop("photo_description")


def grade_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Condition grade and confidence of each photo description."""
    d, = _t(spark, folder, "descriptions")
    return classify.grade_condition(d.select("request_id", "photo_description")).drop("photo_description")


def analyze_descriptions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full rule analysis of each photo description, with quality and tips."""
    return classify.analyze_descriptions(*_t(spark, folder, "descriptions"))


def stored_analysis_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored brand and defects of generated listings against a fresh rule run."""
    return classify.stored_analysis_drift(*_t(spark, folder, "listings"))


def compose_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title and description of each listing draft."""
    return generate.compose_listing_text(*_t(spark, folder, "drafts"))


def derive_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags and European and sustainable flags of each listing draft."""
    return generate.derive_tags(*_t(spark, folder, "drafts"))


def generate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete new listing rows for the drafts, priced against the current market."""
    return generate.generate_listings(*_t(spark, folder, "drafts", "listings"))


def generated_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Text-rule findings of the listings the drafts would produce."""
    return audit.generated_listing_audit(generate.generate_listings(*_t(spark, folder, "drafts", "listings")))


def message_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer message with its active listing and seller name, or not found."""
    return replies.message_context(*_t(spark, folder, "messages", "listings", "sellers"))


def classify_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Reply type of each buyer message."""
    return replies.classify_intent(*_t(spark, folder, "messages"))


def counter_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Counter-offer decision for each message about an active listing."""
    return replies.counter_offers(
        replies.message_context(*_t(spark, folder, "messages", "listings", "sellers"), columns=["price_cents"]))


def draft_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Styled reply, type and confidence for each message about an active listing."""
    return replies.draft_replies(*_t(spark, folder, "messages", "listings", "sellers")).drop("buyer_message")


def unanswered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that get no reply, with the reason."""
    return replies.unanswered_messages(*_t(spark, folder, "messages", "listings", "sellers"))


def reply_intent_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per listing category and reply type, with negotiable count and confidence."""
    return replies.reply_intent_mix(*_t(spark, folder, "messages", "listings", "sellers"))


def listing_message_load(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty listings drawing the most buyer messages."""
    return replies.listing_message_load(*_t(spark, folder, "messages", "listings"))


def audit_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Quality findings of the requested listings."""
    listings, sellers_, ids = _t(spark, folder, "listings", "sellers", "ids")
    return audit.audit_listings(listings, sellers_, ids)


def propose_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Per audited listing: findings, current and potential score, new title and tags."""
    return audit.propose_fixes(*_t(spark, folder, "listings", "sellers"))


def listing_quality_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per category and rule with the mean potential score gain."""
    return audit.listing_quality_overview(*_t(spark, folder, "listings", "sellers"))


def approx_category_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median price per category with exact counts."""
    from kiezmarkt.operators import approx
    return approx.approx_category_median_price(*_t(spark, folder, "listings"))


def approx_distinct_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sellers and cities per category."""
    from kiezmarkt.operators import approx
    return approx.approx_distinct_sellers(*_t(spark, folder, "listings"))


def approx_peer_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Peer price positions against estimated category medians."""
    from kiezmarkt.operators import approx
    return approx.approx_peer_price_position(*_t(spark, folder, "listings"))


def monthly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and category: listings offered, mean and median price."""
    return catalog.monthly_price_trend(*_t(spark, folder, "listings"))


def seller_reply_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: replies about their listings, mean confidence and price-question share."""
    return replies.seller_reply_profile(*_t(spark, folder, "reply_log", "listings", "sellers"))


def stale_active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: old active listings that no buyer has asked about."""
    return replies.stale_active_listings(*_t(spark, folder, "listings", "messages", "sellers"))


def time_to_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and price band: how many listings sold, and how many days that took."""
    return sales.time_to_sale(*_t(spark, folder, "listings", "status_changes"))


def learn_sale_chance(spark: SparkSession, folder: str) -> DataFrame:
    """The learned chance of each priced listing to sell within 30 days."""
    return sales.learn_sale_chance(*_t(spark, folder, "listings", "status_changes"))


def message_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer message as follow-up, first contact or further contact of a known buyer."""
    return sales.message_threads(*_t(spark, folder, "messages", "message_senders"))


def run_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved search with its number of matches and its twenty newest ones."""
    return saved_searches.run_saved_searches(*_t(spark, folder, "probes", "listings", "sellers"))


def listing_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """For each active listing, the saved searches that find it, now and after a price cut."""
    return saved_searches.listing_search_demand(*_t(spark, folder, "listings", "probes"))


def duplicate_listing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that their seller seems to have posted more than once."""
    return similar.duplicate_listing_candidates(*_t(spark, folder, "listings"))


def suggest_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Similarly priced listings of the same kind for messages about a listing that is gone."""
    return similar.suggest_alternatives(*_t(spark, folder, "messages", "listings", "sellers"))


def ranked_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """The active listings whose words fit each listing draft best."""
    return similar.ranked_text_search(*_t(spark, folder, "drafts", "listings", "sellers"))


def suggest_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers one typing error away from a username that was searched in vain."""
    return similar.suggest_usernames(*_t(spark, folder, "lookups", "sellers"))


def market_size_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Listings on offer and the sum of their prices, per day and category."""
    return history.market_size_by_day(*_t(spark, folder, "listings", "status_changes"))


def also_asked_about(spark: SparkSession, folder: str) -> DataFrame:
    """The available listings that a listing's buyers asked about most."""
    return buyers.also_asked_about(*_t(spark, folder, "messages", "message_senders", "listings", "sellers"))


def buyer_message_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer, the most listings written to within a day."""
    return buyers.buyer_message_bursts(*_t(spark, folder, "messages", "message_senders"))
