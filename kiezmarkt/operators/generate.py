"""Listing generation from drafts: text, tags, flags, price and fixed defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import CONDITION_LABELS, EUROPEAN_BRANDS, RULES, SUSTAINABLE_BRANDS, RuleConfig
from kiezmarkt.functions.text import blank_to_null
from kiezmarkt.operators.pricing import suggest_prices


def condition_label(condition: Column, labels: dict[str, str] = CONDITION_LABELS,
                    default: str = RULES.default_condition) -> Column:
    """Display label of a condition code; missing means the default, unknown codes stay."""
    code = F.coalesce(blank_to_null(condition), F.lit(default))
    out = code
    for key, label in labels.items():
        out = F.when(code == key, F.lit(label)).otherwise(out)
    return out


def _parts(drafts: DataFrame, rules: RuleConfig) -> DataFrame:
    city = F.coalesce(blank_to_null(F.col("city")), F.lit(rules.default_city))
    return drafts.select(
        "*",
        blank_to_null(F.col("brand")).alias("_brand"),
        blank_to_null(F.col("subcategory")).alias("_sub"),
        blank_to_null(F.col("category")).alias("_cat"),
        F.coalesce(blank_to_null(F.col("condition")), F.lit(rules.default_condition)).alias("_cond"),
        city.alias("_city"),
        F.replace(city, F.lit(rules.district_prefix), F.lit("")).alias("_district"),
        F.coalesce(blank_to_null(F.col("subcategory")), blank_to_null(F.col("title_hint")),
                   blank_to_null(F.col("category"))).alias("_noun"),
        condition_label(F.col("condition")).alias("_label"),
    )


def _text_columns() -> list[Column]:
    title = F.concat(F.concat_ws(" ", F.col("_brand"), F.col("_noun")), F.lit(" – "),
                     F.col("_label"), F.lit(" | "), F.col("_district"))
    defects = F.coalesce(F.col("defects"), F.array().cast("array<string>"))
    description = F.concat_ws(
        "\n",
        F.when(F.col("_brand").isNotNull(), F.concat(F.lit("Marke: "), F.col("_brand"))),
        F.concat(F.lit("Zustand: "), F.col("_label")),
        F.when(F.size(defects) > 0, F.concat(F.lit("Hinweis: "), F.array_join(defects, ", "))),
        blank_to_null(F.col("description_extra")),
        F.concat(F.lit("Standort: "), F.col("_city")),
        F.lit("Versand oder Abholung möglich."))
    return [title.alias("title"), description.alias("description")]


def _tag_columns(rules: RuleConfig) -> list[Column]:
    brand = F.lower(F.col("_brand"))
    sustainable = brand.isin(*SUSTAINABLE_BRANDS)
    base = F.array(brand, F.lower(F.col("_sub")), F.lower(F.col("_cat")),
                   blank_to_null(F.lower(F.col("_district"))), F.col("_cond"),
                   *[F.lit(t) for t in rules.fixed_tags])
    extra = F.when(F.coalesce(sustainable, F.lit(False)),
                   F.array(*[F.lit(t) for t in rules.sustainable_tags])) \
        .otherwise(F.array().cast("array<string>"))
    tags = F.array_sort(F.array_distinct(F.array_compact(F.concat(base, extra))))
    european = F.when(brand.isNull(), F.lit(None).cast("boolean")).otherwise(brand.isin(*EUROPEAN_BRANDS))
    sus = F.exists(tags, lambda t: t.isin(*rules.sustainable_tags))
    return [tags.alias("tags"), european.alias("is_european_product"), sus.alias("is_sustainable")]


def compose_listing_text(drafts: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Title ``[brand ]noun – label | district`` and a multi-line description per draft."""
    return _parts(drafts, rules).select("request_id", *_text_columns())


def derive_tags(drafts: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Sorted distinct tag set and the European and sustainable flags per draft."""
    return _parts(drafts, rules).select("request_id", *_tag_columns(rules))


GENERATED_COLUMNS = ["request_id", "seller_id", "title", "description", "category", "subcategory",
                     "price_cents", "condition", "city", "region", "status", "images_count",
                     "listing_quality_score", "is_european_product", "is_sustainable",
                     "auto_generated", "auto_confidence", "original_photo_quality",
                     "detected_brand", "detected_defects", "suggested_price_cents", "tags"]


def generate_listings(drafts: DataFrame, listings: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Complete new listing rows for drafts, priced against one snapshot of active listings.

    Text, tags and flags are projections of the draft; only the price needs the listings, via
    the histogram-based suggestion, joined back on request_id.
    """
    built = _parts(drafts, rules).select(
        "request_id", "seller_id", *_text_columns(), "category", F.col("_sub").alias("subcategory"),
        F.col("_cond").alias("condition"), F.col("_city").alias("city"),
        F.col("_brand").alias("detected_brand"),
        F.coalesce(F.col("defects"), F.array().cast("array<string>")).alias("detected_defects"),
        *_tag_columns(rules))
    prices = suggest_prices(drafts, listings).select("request_id", "suggested_price_cents")
    out = built.join(prices, on="request_id", how="left")
    return out.select(
        "request_id", "seller_id", "title", "description", "category", "subcategory",
        F.col("suggested_price_cents").alias("price_cents"), "condition", "city",
        F.lit(rules.region).alias("region"), F.lit("active").alias("status"),
        F.lit(rules.generated_images).cast("int").alias("images_count"),
        F.lit(rules.generated_score).cast("int").alias("listing_quality_score"),
        "is_european_product", "is_sustainable", F.lit(True).alias("auto_generated"),
        F.lit(rules.generated_confidence).cast("double").alias("auto_confidence"),
        F.lit(rules.default_photo_quality).alias("original_photo_quality"),
        "detected_brand", "detected_defects", "suggested_price_cents", "tags")


def drafts_from_analysis(analysis: DataFrame, seller_id: int, rules: RuleConfig = RULES) -> DataFrame:
    """Drafts made from analysed descriptions for one seller: no title hint or extra text."""
    return analysis.select(
        "request_id", F.lit(None).cast("string").alias("title_hint"), "category", "subcategory",
        "brand", "condition", "defects", F.lit(rules.default_city).alias("city"),
        F.lit(seller_id).cast("long").alias("seller_id"),
        F.lit(None).cast("string").alias("description_extra"))
