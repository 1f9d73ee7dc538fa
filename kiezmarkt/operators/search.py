"""Search over active listings: filters, seller join, four sort orders and pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import CONDITIONS, RULES, SORT_ORDERS
from kiezmarkt.functions.text import like_pattern
from kiezmarkt.operators.common import (active_listings, chosen_listings, numbered, rank_rows,
                                        with_existing_seller)


@dataclass(frozen=True)
class SearchArgs:
    """Search arguments; empty strings count as not given."""

    query: str | None = None
    category: str | None = None
    condition: str | None = None
    min_price_eur: float | None = None
    max_price_eur: float | None = None
    city: str | None = None
    european_only: bool = False
    sustainable_only: bool = False

    def __post_init__(self):
        if self.condition not in (None, "") and self.condition not in CONDITIONS:
            raise ValueError(f"condition must be one of {CONDITIONS}, not {self.condition!r}")
        for name in ("min_price_eur", "max_price_eur"):
            value = getattr(self, name)
            if value is not None and value < 0:
                raise ValueError(f"{name} must not be negative")


def _cents(eur: float) -> int:
    # Truncation in doubles: 19.99 EUR is 1998 cents.
    return int(eur * 100)


def search_predicate(args: SearchArgs) -> Column:
    """The AND of every given search argument over listing columns (status not included)."""
    preds: list[Column] = []
    if args.query:
        pattern = like_pattern(F.lit(args.query))
        preds.append(F.ilike(F.col("title"), pattern) | F.ilike(F.col("description"), pattern))
    if args.category:
        preds.append(F.col("category") == F.lit(args.category))
    if args.condition:
        preds.append(F.col("condition") == F.lit(args.condition))
    if args.min_price_eur is not None:
        preds.append(F.col("price_cents") >= F.lit(_cents(args.min_price_eur)))
    if args.max_price_eur is not None:
        preds.append(F.col("price_cents") <= F.lit(_cents(args.max_price_eur)))
    if args.city:
        preds.append(F.ilike(F.col("city"), like_pattern(F.lit(args.city))))
    if args.european_only:
        preds.append(F.col("is_european_product") == F.lit(True))
    if args.sustainable_only:
        preds.append(F.col("is_sustainable") == F.lit(True))
    # Plain conjuncts (a filter drops null results anyway) so equality and range tests reach
    # the Parquet scan as pushed filters.
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


FILTER_COLUMNS = ["id", "seller_id", "title", "category", "condition", "price_cents", "city",
                  "created_at"]

PAGE_COLUMNS = ["id", "title", "category", "subcategory", "condition", "city",
                "listing_quality_score", "is_european_product", "is_sustainable",
                "images_count", "created_at"]


def filter_listings(listings: DataFrame, args: SearchArgs = SearchArgs(),
                    columns: list[str] | None = None) -> DataFrame:
    """Distinct active listings that satisfy every given search argument.

    The status and equality tests reach the Parquet scan as pushed filters; the predicate is
    applied before de-duplication so the shuffle carries only matching rows.
    """
    cols = columns or FILTER_COLUMNS
    matching = listings.filter((F.col("status") == "active") & search_predicate(args))
    return active_listings(matching, *cols).select(*cols)


def sort_order(sort_by: str) -> list[Column]:
    """One of the four search orders, ties broken by ascending id."""
    if sort_by == "price_asc":
        keys = [F.col("price_cents").asc_nulls_last()]
    elif sort_by == "price_desc":
        keys = [F.col("price_cents").desc_nulls_first()]
    elif sort_by == "newest":
        keys = [F.col("created_at").desc_nulls_first()]
    elif sort_by == "quality":
        keys = [F.col("listing_quality_score").desc_nulls_first()]
    else:
        raise ValueError(f"sort_by must be one of {SORT_ORDERS}, not {sort_by!r}")
    return keys + [F.col("id").asc()]


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= RULES.page_limit_max:
        raise ValueError(f"limit must lie in 1..{RULES.page_limit_max}")
    if offset < 0:
        raise ValueError("offset must not be negative")


# What ranking a search result needs of each match.
RANK_COLUMNS = ["id", "seller_id", "price_cents", "created_at", "listing_quality_score"]


def search_candidates(listings: DataFrame, sellers: DataFrame,
                      args: SearchArgs = SearchArgs()) -> DataFrame:
    """Matching listings whose seller exists, with their sort keys alone."""
    return with_existing_seller(filter_listings(listings, args, RANK_COLUMNS), sellers)


def search_listings(listings: DataFrame, sellers: DataFrame, args: SearchArgs = SearchArgs(),
                    sort_by: str = "newest", limit: int = RULES.default_page_limit,
                    offset: int = 0) -> DataFrame:
    """One page of the sorted search result, with 1-based positions over all candidates.

    The first page is a top-k; a later one is cut out of the numbered candidates, so a deep
    offset gathers nothing in one task. Titles and seller profiles are fetched for the page only.
    """
    _check_page(limit, offset)
    order = sort_order(sort_by)
    cand = search_candidates(listings, sellers, args)
    if offset:
        page = numbered(cand, order).filter(F.col("position").between(offset + 1, offset + limit))
    else:
        page = rank_rows(cand, order, limit, "position")
    page = page.select("id", F.col("position").cast("long").alias("position"))
    rows = chosen_listings(listings, page, *PAGE_COLUMNS[1:], "seller_id", "price_cents")
    seller = sellers.select(F.col("id").alias("seller_id"), F.col("username").alias("seller_name"),
                            F.col("trust_score").alias("seller_trust"))
    return (seller.join(F.broadcast(rows), on="seller_id")
            .select("position", *PAGE_COLUMNS, "seller_name", "seller_trust",
                    (F.col("price_cents") / F.lit(100.0)).alias("price_eur"))
            .orderBy("position"))


def search_page_info(listings: DataFrame, sellers: DataFrame, args: SearchArgs = SearchArgs(),
                     limit: int = RULES.default_page_limit, offset: int = 0) -> DataFrame:
    """One row: total (before the seller join), page size, offset, has_more, next_offset.

    The page size follows from the candidate count alone: ``min(limit, max(0, n - offset))``,
    so no page is materialised. Matches are counted per seller before the sellers are joined,
    so a seller with very many listings is one row there.
    """
    _check_page(limit, offset)
    found = (filter_listings(listings, args, ["id", "seller_id"])
             .groupBy("seller_id").agg(F.count("*").alias("n")))
    known = sellers.select(F.col("id").alias("seller_id"), F.lit(True).alias("_seller"))
    owned = F.when(F.col("_seller"), F.col("n"))
    counts = (found.join(known, on="seller_id", how="left")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                   F.coalesce(F.sum(owned), F.lit(0)).alias("candidates")))
    count = F.least(F.lit(limit).cast("long"),
                    F.greatest(F.lit(0).cast("long"), F.col("candidates") - F.lit(offset)))
    out = counts.select("total", count.alias("count"), F.lit(offset).cast("long").alias("offset"))
    has_more = F.col("total") > F.col("offset") + F.col("count")
    return out.select("total", "count", "offset", has_more.alias("has_more"),
                      F.when(has_more, F.col("offset") + F.col("count")).alias("next_offset"))


def all_pages(listings: DataFrame, sellers: DataFrame, args: SearchArgs = SearchArgs(),
              sort_by: str = "newest", limit: int = RULES.default_page_limit) -> DataFrame:
    """Every page of a search at once: each candidate with its page number and position.

    Paging one page after another would run one job per page; numbering the whole sorted
    result gives them all.
    """
    _check_page(limit, 0)
    rows = numbered(search_candidates(listings, sellers, args), sort_order(sort_by))
    return rows.select((F.floor((F.col("position") - 1) / limit) + 1).cast("int").alias("page"), "position", "id",
                       (F.col("price_cents") / F.lit(100.0)).alias("price_eur"), "created_at",
                       "listing_quality_score")
