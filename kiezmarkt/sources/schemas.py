"""Declared schemas of the marketplace tables and request tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_TEXT_LIST = ArrayType(StringType(), True)

LISTINGS = _schema(
    ("id", LongType()), ("seller_id", LongType()), ("title", StringType()),
    ("description", StringType()), ("category", StringType()), ("subcategory", StringType()),
    ("price_cents", LongType()), ("condition", StringType()), ("city", StringType()),
    ("region", StringType()), ("status", StringType()), ("images_count", IntegerType()),
    ("listing_quality_score", IntegerType()), ("is_european_product", BooleanType()),
    ("is_sustainable", BooleanType()), ("auto_generated", BooleanType()),
    ("auto_confidence", DoubleType()), ("original_photo_quality", StringType()),
    ("detected_brand", StringType()), ("detected_defects", _TEXT_LIST),
    ("suggested_price_cents", LongType()), ("tags", _TEXT_LIST),
    ("created_at", TimestampNTZType()),
)

SELLERS = _schema(
    ("id", LongType()), ("username", StringType()), ("trust_score", DoubleType()),
    ("friendly_score", DoubleType()), ("total_sales", IntegerType()),
    ("total_purchases", IntegerType()), ("avg_response_time_min", IntegerType()),
    ("city", StringType()), ("created_at", TimestampNTZType()),
)

REPLY_LOG = _schema(
    ("id", LongType()), ("listing_id", LongType()), ("buyer_message", StringType()),
    ("reply", StringType()), ("reply_type", StringType()), ("confidence", DoubleType()),
    ("created_at", TimestampNTZType()),
)

MESSAGES = _schema(
    ("request_id", LongType()), ("listing_id", LongType()), ("buyer_message", StringType()),
    ("seller_style", StringType()), ("min_price_eur", DoubleType()),
    ("sent_at", TimestampNTZType()),
)

DESCRIPTIONS = _schema(
    ("request_id", LongType()), ("photo_description", StringType()),
    ("photo_quality", StringType()),
)

DRAFTS = _schema(
    ("request_id", LongType()), ("title_hint", StringType()), ("category", StringType()),
    ("subcategory", StringType()), ("brand", StringType()), ("condition", StringType()),
    ("defects", _TEXT_LIST), ("city", StringType()), ("seller_id", LongType()),
    ("description_extra", StringType()),
)

PROBES = _schema(
    ("request_id", LongType()), ("category", StringType()), ("subcategory", StringType()),
    ("condition", StringType()), ("your_price_eur", DoubleType()),
)

LOOKUPS = _schema(
    ("request_id", LongType()), ("seller_id", LongType()), ("username", StringType()),
)

IDS = _schema(("request_id", LongType()), ("listing_id", LongType()))

STATUS_CHANGES = _schema(
    ("change_id", LongType()), ("listing_id", LongType()), ("new_status", StringType()),
    ("changed_at", TimestampNTZType()),
)

MESSAGE_SENDERS = _schema(("request_id", LongType()), ("buyer_id", LongType()))

SCHEMAS: dict[str, StructType] = {
    "listings": LISTINGS, "sellers": SELLERS, "reply_log": REPLY_LOG, "messages": MESSAGES,
    "descriptions": DESCRIPTIONS, "drafts": DRAFTS, "probes": PROBES, "lookups": LOOKUPS,
    "ids": IDS, "status_changes": STATUS_CHANGES, "message_senders": MESSAGE_SENDERS,
}
