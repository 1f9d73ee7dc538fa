"""Buyer messages: listing context, intent, counter-offers and styled replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import INTENT_CONFIDENCE, RULES, RuleConfig
from kiezmarkt.functions.text import intent_of, lower_text
from kiezmarkt.operators.common import (active_listings, chosen_listings, distinct_listings,
                                        distinct_requests, lookup_join, rank_rows, split_hot_key_join)

CONTEXT_COLUMNS = ["title", "price_cents", "condition", "city", "description", "category",
                   "detected_brand", "tags"]


# What a reply's wording depends on.
REPLY_COLUMNS = ["title", "price_cents", "condition", "city", "detected_brand"]


def message_context(messages: DataFrame, listings: DataFrame, sellers: DataFrame,
                    columns: list[str] = CONTEXT_COLUMNS) -> DataFrame:
    """Each distinct message with its active listing and seller name, or found = false.

    Only listings that a message names are joined to sellers, with the ``columns`` asked for.
    One listing may draw a large share of all messages; such messages are dealt to many tasks.
    """
    msgs = distinct_requests(messages).select("request_id", "listing_id", "buyer_message",
                                              "seller_style", "min_price_eur")
    wanted = messages.select(F.col("listing_id").alias("id")).dropDuplicates()
    asked = active_listings(listings.filter(F.col("status") == "active").select("id", "seller_id", "status", *columns)
                            .join(wanted, on="id", how="left_semi"), "seller_id", *columns)
    names = sellers.select(F.col("id").alias("seller_id"), F.col("username").alias("seller_name"))
    ctx = (lookup_join(asked, names, "seller_id").drop("seller_id")
           .withColumnRenamed("id", "listing_id").withColumn("found", F.lit(True)))
    out = split_hot_key_join(msgs, ctx, "listing_id", how="left", counted=messages)
    return out.select("request_id", "listing_id", "buyer_message", "seller_style", "min_price_eur",
                      F.coalesce("found", F.lit(False)).alias("found"), *columns, "seller_name")


def classify_intent(messages: DataFrame) -> DataFrame:
    """Reply type of each distinct message by keyword priority."""
    return (distinct_requests(messages).withColumn("_text", lower_text(F.col("buyer_message")))
            .select("request_id", intent_of("_text").alias("reply_type")))


def offer_columns(rules: RuleConfig = RULES) -> list[Column]:
    """price_eur, negotiable and offer_eur over price_cents and min_price_eur."""
    price = F.col("price_cents") / F.lit(100.0)
    floor = F.col("min_price_eur")
    negotiable = F.coalesce(floor.isNotNull() & (floor != 0) & price.isNotNull() & (price > floor),
                            F.lit(False))
    offer = F.when(negotiable, F.greatest(price * F.lit(rules.discount), floor))
    return [price.alias("price_eur"), negotiable.alias("negotiable"), offer.alias("offer_eur")]


def counter_offers(context: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """For each found message: whether a discount is offered, and at what price."""
    price_eur, negotiable, offer = offer_columns(rules)
    return context.filter("found").select("request_id", price_eur, "min_price_eur", negotiable, offer)


def _eur(c: Column) -> Column:
    """Amount with exactly two decimals and no grouping, e.g. ``90.00``."""
    return F.call_function("format_number", c, F.lit("0.00"))


def reply_text(rules: RuleConfig = RULES) -> Column:
    """Styled reply text; greeting and closing depend only on the seller style."""
    style = F.coalesce(F.col("seller_style"), F.lit(rules.default_style))
    greeting = F.lit(rules.neutral_greeting)
    closing = F.lit(rules.neutral_closing)
    for name in rules.greetings:
        greeting = F.when(style == name, F.lit(rules.greetings[name])).otherwise(greeting)
        closing = F.when(style == name, F.lit(rules.closings[name])).otherwise(closing)
    title = F.concat(F.lit("„"), F.coalesce(F.col("title"), F.lit("Angebot ohne Titel")), F.lit("“"))
    city = F.coalesce(F.col("city"), F.lit("Hannover"))
    price = F.coalesce(_eur(F.col("price_eur")), F.lit("?"))
    phrase = F.col("condition")
    for code, text in rules.condition_phrases.items():
        phrase = F.when(F.col("condition") == code, F.lit(text)).otherwise(phrase)
    phrase = F.coalesce(phrase, F.lit("so, wie ihn die Fotos zeigen"))
    t = F.col("reply_type")
    brand = F.when(F.coalesce(F.col("detected_brand"), F.lit("")) != "",
                   F.concat(F.lit(" Hergestellt hat es "), F.col("detected_brand"), F.lit("."))).otherwise("")
    body = (
        F.when((t == "price_negotiation") & F.col("negotiable"),
               F.concat(F.lit("Angesetzt habe ich für "), title, F.lit(" "), price, F.lit(" €. Treffen wir uns bei "),
                        _eur(F.col("offer_eur")), F.lit(" €, gehört es dir.")))
        .when(t == "price_negotiation",
              F.concat(F.lit("Beim Betrag bleibe ich: "), title, F.lit(" kostet "), price, F.lit(" €, ohne Nachlass.")))
        .when(t == "availability",
              F.concat(F.lit("Bisher hat niemand zugeschlagen, "), title, F.lit(" steht in "), city,
                       F.lit(" bereit. Nenn mir einen Termin, oder ich bringe es zur Post.")))
        .when(t == "shipping",
              F.concat(F.lit("Ein Paket mit "), title, F.lit(" packe ich gern, das Porto kommt zum Preis dazu. "
                                                             "Wer den Weg nicht scheut, holt es in "), city, F.lit(" ab.")))
        .when(t == "condition_inquiry", F.concat(F.lit("So steht es um "), title, F.lit(": "), phrase, F.lit("."), brand))
        .when(t == "details",
              F.concat(F.lit("Maße, Alter oder Material von "), title,
                       F.lit(": Schreib mir, was dir fehlt, und ich sehe nach.")))
        .otherwise(F.concat(F.lit("Es geht also um "), title, F.lit(" für "), price, F.lit(" €, zu finden in "), city,
                            F.lit(". Was möchtest du wissen?"))))
    return F.concat_ws(" ", greeting, body, closing)


def confidence_of(rules: RuleConfig = RULES) -> Column:
    """Reply confidence per type; a price reply with an offer is more confident."""
    t = F.col("reply_type")
    out = F.when(t == "price_negotiation", F.when(F.col("negotiable"), 0.85).otherwise(0.80))
    for name, value in INTENT_CONFIDENCE.items():
        out = out.when(t == name, F.lit(value))
    return out.cast("double")


def draft_replies(messages: DataFrame, listings: DataFrame, sellers: DataFrame,
                  rules: RuleConfig = RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """A styled reply with type and confidence for every message about an active listing.

    ``keep`` names further listing columns to return.
    """
    ctx = message_context(messages, listings, sellers, [*REPLY_COLUMNS, *keep]).filter("found")
    typed = (ctx.withColumn("_text", lower_text(F.col("buyer_message")))
             .withColumn("reply_type", intent_of("_text")).drop("_text"))
    price_eur, negotiable, offer = offer_columns(rules)
    is_price = F.col("reply_type") == "price_negotiation"
    staged = typed.select("*", price_eur,
                          F.when(is_price, negotiable).otherwise(F.lit(False)).alias("negotiable"),
                          F.when(is_price, offer).alias("offer_eur"))
    return staged.select("request_id", "listing_id", "reply_type",
                         confidence_of(rules).alias("confidence"), "negotiable", "offer_eur",
                         reply_text(rules).alias("reply"), "buyer_message", *keep)


def unanswered_messages(messages: DataFrame, listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Messages that get no reply, with the reason: no_listing, inactive or no_seller."""
    msgs = distinct_requests(messages).select("request_id", "listing_id")
    wanted = msgs.select(F.col("listing_id").alias("id")).dropDuplicates(["id"])
    rows = (distinct_listings(listings.join(wanted, on="id", how="left_semi"), "status", "seller_id")
            .select(F.col("id").alias("listing_id"), "status", "seller_id",
                    F.lit(True).alias("_listed")))
    known = sellers.select(F.col("id").alias("seller_id"), F.lit(True).alias("_seller"))
    out = split_hot_key_join(msgs, lookup_join(rows, known, "seller_id", how="left"), "listing_id", how="left", counted=messages)
    reason = (F.when(F.col("_listed").isNull(), "no_listing")
              .when(F.coalesce(F.col("status"), F.lit("")) != "active", "inactive")
              .when(F.col("_seller").isNull(), "no_seller"))
    return (out.select("request_id", "listing_id", reason.alias("reason"),
                       F.col("status").alias("listing_status"))
            .filter(F.col("reason").isNotNull()))


def reply_intent_mix(messages: DataFrame, listings: DataFrame, sellers: DataFrame,
                     rules: RuleConfig = RULES) -> DataFrame:
    """Per (listing category, reply type): messages, negotiable ones and mean confidence."""
    return (draft_replies(messages, listings, sellers, rules, keep=("category",))
            .groupBy("category", "reply_type")
            .agg(F.count("*").alias("messages"), F.count_if("negotiable").alias("negotiable"),
                 F.avg("confidence").alias("mean_confidence")))


def listing_message_load(messages: DataFrame, listings: DataFrame, k: int = 20) -> DataFrame:
    """The k listings with the most distinct messages, with active days and status.

    Counting is a partial aggregation per listing, so a listing drawing a tenth of all
    messages is reduced map-side before its shuffle.
    """
    msgs = distinct_requests(messages).select("request_id", "listing_id", "sent_at")
    load = (msgs.groupBy("listing_id")
            .agg(F.count("*").alias("messages"),
                 F.count_distinct(F.to_date("sent_at")).alias("active_days")))
    top = rank_rows(load, [F.col("messages").desc(), F.col("listing_id").asc()], k)
    status = (chosen_listings(listings, top.select(F.col("listing_id").alias("id")), "status")
              .withColumnRenamed("id", "listing_id"))
    return (top.join(status, on="listing_id", how="left")
            .select(F.col("rank").cast("int").alias("rank"), "listing_id", "messages", "active_days",
                    "status"))


def seller_reply_profile(reply_log: DataFrame, listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: replies sent about their listings, listings with replies, mean confidence and
    the share of price negotiations.

    A reply logged again by a retried batch (same listing, message, reply, type and
    confidence under a later id) counts once. Replies are counted per listing first, so a
    listing drawing a large share of the log is one row before the join to its seller.
    """
    first = (reply_log.groupBy("listing_id", "buyer_message", "reply", "reply_type", "confidence")
             .agg(F.min("id").alias("id")))
    per_listing = (first.groupBy("listing_id")
                   .agg(F.count("*").alias("replies"),
                        F.sum("confidence").alias("_conf"),
                        F.count_if(F.col("reply_type") == "price_negotiation").alias("_price")))
    owners = distinct_listings(listings, "seller_id").select(F.col("id").alias("listing_id"), "seller_id")
    names = sellers.select(F.col("id").alias("seller_id"), "username")
    per_seller = (per_listing.join(owners, on="listing_id")
                  .filter(F.col("seller_id").isNotNull())
                  .groupBy("seller_id")
                  .agg(F.sum("replies").cast("long").alias("replies"),
                       F.count("*").alias("listings_with_replies"),
                       (F.sum("_conf") / F.sum("replies")).alias("mean_confidence"),
                       (F.sum("_price") / F.sum("replies")).alias("price_negotiation_share")))
    return per_seller.join(names, on="seller_id", how="left").select(
        "seller_id", "username", "replies", "listings_with_replies", "mean_confidence",
        "price_negotiation_share")


def stale_active_listings(listings: DataFrame, messages: DataFrame, sellers: DataFrame,
                          age_days: int = 90) -> DataFrame:
    """Per seller: active listings that no buyer message names and that were created more than
    ``age_days`` days before the newest listing's day, for relisting reminders.

    The cut-off is one value taken from the data (a single aggregate row), so reruns on the
    same tables agree and the age test is a plain filter that reaches the scan. Messages are
    reduced to their distinct listing ids before the anti-join.
    """
    import datetime as dt

    newest = listings.agg(F.max("created_at")).collect()[0][0]
    names = sellers.select(F.col("id").alias("seller_id"), "username")
    if newest is None:
        empty = listings.limit(0).select(F.col("seller_id"))
        return empty.join(names, "seller_id", "left").select(
            "seller_id", "username", F.lit(0).cast("long").alias("stale_listings"),
            F.lit(None).cast("timestamp_ntz").alias("oldest_created_at"))
    cutoff = dt.datetime.combine(newest.date() - dt.timedelta(days=age_days), dt.time())
    old = listings.filter(F.col("created_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    active = active_listings(old, "seller_id", "created_at").filter(F.col("seller_id").isNotNull())
    asked = messages.select(F.col("listing_id").alias("id")).dropDuplicates()
    stale = active.join(asked, on="id", how="left_anti")
    return (stale.groupBy("seller_id")
            .agg(F.count("*").alias("stale_listings"), F.min("created_at").alias("oldest_created_at"))
            .join(names, on="seller_id", how="left")
            .select("seller_id", "username", "stale_listings", "oldest_created_at"))
