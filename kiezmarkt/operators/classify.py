"""Rule-based classification of free-text item descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import RULES, RuleConfig
from kiezmarkt.functions.text import (add_category, brand_of, condition_of, defects_of, joined_text,
                                      lower_text)
from kiezmarkt.operators.common import distinct_listings


def _with_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_text", lower_text(F.col(text_col)))


def classify_category(df: DataFrame, text_col: str = "photo_description") -> DataFrame:
    """Adds category, subcategory and category_confidence from ordered keyword rules."""
    return add_category(_with_text(df, text_col), "_text").drop("_text")


def detect_brand(df: DataFrame, text_col: str = "photo_description") -> DataFrame:
    """Adds the first known brand found in the text, title-cased, else null."""
    return _with_text(df, text_col).withColumn("brand", brand_of("_text")).drop("_text")


def detect_defects(df: DataFrame, text_col: str = "photo_description") -> DataFrame:
    """Adds the labels of every defect stem found in the text, in fixed order."""
    return _with_text(df, text_col).withColumn("defects", defects_of("_text")).drop("_text")


def grade_condition(df: DataFrame, text_col: str = "photo_description") -> DataFrame:
    """Adds condition and condition_confidence by the six-step priority rule."""
    staged = _with_text(df, text_col).withColumn("_defects", defects_of("_text"))
    return (staged.withColumn("_grade", condition_of("_text", "_defects"))
            .select("*", "_grade.*").drop("_grade", "_text", "_defects"))


def analyze_descriptions(descriptions: DataFrame, rules: RuleConfig = RULES,
                         text_col: str = "photo_description") -> DataFrame:
    """Category, brand, defects and condition of each description, with quality and tips.

    One projection evaluates every rule on the same lower-cased text; rows are independent,
    so the job is a single map stage with no shuffle.
    """
    text = lower_text(F.col(text_col))
    quality = F.col("photo_quality")
    shown_quality = F.when(quality.isNotNull() & (quality != ""), quality) \
        .otherwise(F.lit(rules.default_photo_quality))
    staged = descriptions.select("request_id", text.alias("_text"), shown_quality.alias("photo_quality"))
    staged = staged.select("*", brand_of("_text").alias("brand"), defects_of("_text").alias("defects"))
    staged = add_category(staged, "_text", rules)
    return staged.select(
        "request_id", "category", "subcategory", "category_confidence", "brand",
        "defects", condition_of("_text", "defects").alias("_grade"), "photo_quality",
    ).select("request_id", "category", "subcategory", "category_confidence", "brand", "defects",
             "_grade.condition", "_grade.condition_confidence", "photo_quality",
             F.lit(rules.analysis_version).alias("analysis_version"),
             F.when(F.col("photo_quality") == "low",
                    F.array(*[F.lit(t) for t in rules.low_quality_tips]))
             .otherwise(F.array().cast("array<string>")).alias("photo_tips"))


def stored_analysis_drift(listings: DataFrame) -> DataFrame:
    """Stored brand and defects of auto-generated listings against a fresh rule run.

    The text is title and description joined by a space. Brands match ignoring case (two
    nulls match); defects match as sets, null stored defects reading as empty.
    """
    rows = distinct_listings(listings.filter(F.col("auto_generated") == F.lit(True)),
                             "title", "description", "detected_brand", "detected_defects")
    rows = rows.withColumn("_text", joined_text(F.col("title"), F.col("description")))
    out = rows.select("id", "detected_brand", brand_of("_text").alias("redetected_brand"),
                      defects_of("_text").alias("redetected_defects"),
                      F.coalesce("detected_defects", F.array().cast("array<string>")).alias("_stored"))
    stored = F.array_sort(F.array_distinct(F.col("_stored")))
    fresh = F.array_sort(F.array_distinct(F.col("redetected_defects")))
    return out.select("id", "detected_brand", "redetected_brand",
                      F.lower(F.col("detected_brand")).eqNullSafe(F.lower(F.col("redetected_brand")))
                      .alias("brand_match"),
                      "redetected_defects", (stored == fresh).alias("defects_match"))
