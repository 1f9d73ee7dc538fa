"""Listing audit: nine quality rules, score potential and proposed fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiezmarkt.config import AUDIT_CONDITION_LABELS, RULES, RuleConfig
from kiezmarkt.functions.text import blank_to_null
from kiezmarkt.operators.common import distinct_listings, with_existing_seller
from kiezmarkt.operators.pricing import PEER_COLUMNS, peer_positions
from kiezmarkt.session import stored

FINDING = "struct<ord:int,rule:string,boost:double,detail:string>"

# Rule order, code and score boost.
RULE_BOOSTS: tuple[tuple[int, str, float], ...] = (
    (1, "title_short", 1.0),
    (2, "brand_missing", 1.0),
    (3, "condition_missing", 0.5),
    (4, "description_short", 1.0),
    (5, "delivery_missing", 0.5),
    (6, "price_over", 0.0),
    (7, "price_under", 0.0),
    (8, "few_tags", 0.5),
    (9, "few_images", 1.0),
)
# Listings without findings are dropped after their findings are unfolded: a plain ``inline`` or ``explode``
# has Spark test the findings before that too, which works all of them out a second time, row by row.
A_FINDING = "rule is not null"
# What a fix changes.
FIXED_COLUMNS = ["title", "tags", "listing_quality_score"]
TEXT_RULES = (1, 2, 3, 4, 5, 8, 9)


def _finding(ord_: int, when: Column, detail: Column) -> Column:
    _, rule, boost = RULE_BOOSTS[ord_ - 1]
    return F.when(F.coalesce(when, F.lit(False)),
                  F.struct(F.lit(ord_).alias("ord"), F.lit(rule).alias("rule"),
                           F.lit(boost).alias("boost"), detail.alias("detail")))


def text_facts() -> dict[str, Column]:
    """The two facts that the rules need of a description."""
    text = F.coalesce(F.col("description"), F.lit(""))
    names_delivery = F.lower(text).contains("versand") | F.lower(text).contains("abholung")
    return {"description_chars": F.length(text), "names_delivery": names_delivery}


def with_text_facts(listings: DataFrame) -> DataFrame:
    """The listings with the facts of their descriptions in place of the text."""
    return listings.withColumns(text_facts()).drop("description")


def finding_columns(rules: RuleConfig = RULES, with_price: bool = True) -> list[Column]:
    """One optional finding struct per rule, over listing columns.

    Expects title, the facts of ``with_text_facts``, detected_brand, condition, tags,
    images_count and, for the price rules, position and deviation_pct.
    """
    title = F.coalesce(F.col("title"), F.lit(""))
    ltitle = F.lower(title)
    chars = F.col("description_chars")
    brand = blank_to_null(F.col("detected_brand"))
    cond = F.col("condition")
    label = F.lit(None).cast("string")
    for code, text in AUDIT_CONDITION_LABELS.items():
        label = F.when(cond == code, F.lit(text.lower())).otherwise(label)
    n_tags = F.size(F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    out = [
        _finding(1, F.length(title) < rules.min_title_chars,
                 F.format_string("Titel hat %d Zeichen; mindestens %d empfohlen.",
                                 F.length(title), F.lit(rules.min_title_chars))),
        _finding(2, brand.isNotNull() & ~ltitle.contains(F.lower(brand)),
                 F.concat(F.lit("Marke '"), brand, F.lit("' fehlt im Titel."))),
        _finding(3, label.isNotNull() & ~ltitle.contains(cond) & ~ltitle.contains(label),
                 F.concat(F.lit("Zustand '"), cond, F.lit("' wird im Titel nicht genannt."))),
        _finding(4, chars < rules.min_description_chars,
                 F.format_string("Beschreibung hat %d Zeichen; mindestens %d empfohlen.",
                                 chars, F.lit(rules.min_description_chars))),
        _finding(5, ~F.col("names_delivery"),
                 F.lit("Beschreibung nennt weder Versand noch Abholung.")),
    ]
    if with_price:
        dev = F.format_number(F.col("deviation_pct"), 1)
        out += [
            _finding(6, F.col("position") == "over",
                     F.concat(F.lit("Preis liegt "), dev, F.lit("% über dem Marktmedian."))),
            _finding(7, F.col("position") == "under",
                     F.concat(F.lit("Preis liegt "), dev, F.lit("% unter dem Marktmedian."))),
        ]
    out += [
        _finding(8, n_tags < rules.min_tags,
                 F.format_string("Nur %d Tags; mindestens %d empfohlen.", n_tags, F.lit(rules.min_tags))),
        _finding(9, F.col("images_count") < rules.min_images,
                 F.format_string("Nur %d Bilder; mindestens %d empfohlen.", F.col("images_count"),
                                 F.lit(rules.min_images))),
    ]
    return out


def findings_array(rules: RuleConfig = RULES, with_price: bool = True) -> Column:
    """All findings of a listing, in rule order, as one array column."""
    return F.array_compact(F.array(*finding_columns(rules, with_price)).cast(f"array<{FINDING}>"))


AUDIT_COLUMNS = ["seller_id", "title", "description_chars", "names_delivery", "category", "subcategory", "condition",
                 "detected_brand", "tags", "images_count", "listing_quality_score", "price_cents", "status"]


def audited_listings(listings: DataFrame, sellers: DataFrame, ids: DataFrame | None = None,
                     rules: RuleConfig = RULES, with_price: bool = True) -> DataFrame:
    """Distinct listings that have a seller, each with its findings array.

    Descriptions are reduced to facts before anything is shuffled. With ``with_price`` each row is
    compared with all active listings of its category, also when only some ``ids`` are audited;
    the score-only path skips that, since price findings carry no boost.
    """
    facts = with_text_facts(listings)
    if ids is not None:
        wanted = ids.select(F.col("listing_id").alias("id")).dropDuplicates(["id"])
        facts = facts.join(wanted, on="id", how="left_semi")
    everything = stored(distinct_listings(facts, *AUDIT_COLUMNS), "audited")
    rows = with_existing_seller(everything, sellers)
    if with_price:
        market = everything if ids is None else distinct_listings(listings, *PEER_COLUMNS)
        rows = peer_positions(rows, market)
    return rows.withColumn("findings", findings_array(rules, with_price))


def audit_listings(listings: DataFrame, sellers: DataFrame, ids: DataFrame | None = None,
                   rules: RuleConfig = RULES) -> DataFrame:
    """One row per (listing, rule) that fires: id, ord, rule, boost, detail."""
    return (audited_listings(listings, sellers, ids, rules)
            .select("id", F.inline_outer("findings")).filter(A_FINDING))


def _fix_columns(rules: RuleConfig) -> list[Column]:
    f = F.col("findings")
    current = F.coalesce(F.nullif(F.col("listing_quality_score"), F.lit(0)), F.lit(rules.default_score))
    boosts = F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x["boost"])

    def fires(rule: str) -> Column:
        return F.exists(f, lambda x: x["rule"] == rule)

    new_title = F.when(fires("brand_missing"),
                       F.concat(F.col("detected_brand"), F.lit(" "), F.coalesce("title", F.lit(""))))
    extra = F.array_compact(F.array(*[F.lit(t) for t in rules.fixed_tags],
                                    F.lower(blank_to_null(F.col("category"))),
                                    F.lower(blank_to_null(F.col("detected_brand"))),
                                    F.lower(blank_to_null(F.col("subcategory")))))
    new_tags = F.when(fires("few_tags"), F.array_sort(F.array_distinct(
        F.concat(F.coalesce("tags", F.array().cast("array<string>")), extra))))
    return [F.size(f).cast("long").alias("findings_count"), current.cast("int").alias("current_score"),
            F.least(F.lit(float(rules.max_score)), current + boosts).alias("potential_score"),
            new_title.alias("new_title"), new_tags.alias("new_tags")]


def propose_fixes(listings: DataFrame, sellers: DataFrame, ids: DataFrame | None = None,
                  rules: RuleConfig = RULES) -> DataFrame:
    """Per audited listing: finding count, current and potential score, new title and tags.

    Everything is computed from the listing's own findings array, so no shuffle is needed
    beyond the audit itself.
    """
    rows = audited_listings(listings, sellers, ids, rules)
    return rows.select("id", *_fix_columns(rules)).withColumnRenamed("findings_count", "findings")


def listing_quality_overview(listings: DataFrame, sellers: DataFrame,
                             rules: RuleConfig = RULES) -> DataFrame:
    """Findings per (category, rule) with the mean potential score gain of those listings."""
    rows = audited_listings(listings, sellers, None, rules)
    fixed = rows.select("category", "findings", *_fix_columns(rules))
    gain = F.col("potential_score") - F.col("current_score")
    return (fixed.select("category", gain.alias("gain"), F.inline_outer("findings")).filter(A_FINDING)
            .groupBy("category", "rule")
            .agg(F.count("*").alias("findings"), F.avg("gain").alias("mean_gain")))


def fixed_listings(listings: DataFrame, sellers: DataFrame, ids: DataFrame | None = None,
                   rules: RuleConfig = RULES, with_price: bool = True) -> DataFrame:
    """Per audited listing: findings, scores, whether a fix applies, and its values afterwards.

    Title, tags and listing_quality_score are the fixed ones where ``changed`` is true (the
    potential score, truncated) and the stored ones elsewhere.
    """
    return _outcomes(audited_listings(listings, sellers, ids, rules, with_price), ["id"], rules)


def _outcomes(rows: DataFrame, keep: list[str], rules: RuleConfig) -> DataFrame:
    changed = F.col("new_title").isNotNull() | F.col("new_tags").isNotNull()
    score = F.when(changed, F.col("potential_score").cast("int")).otherwise(F.col("listing_quality_score"))
    return (rows.select(*keep, *FIXED_COLUMNS, *_fix_columns(rules))
            .select(*keep, F.col("findings_count").alias("findings"), "current_score", "potential_score",
                    changed.alias("changed"), F.coalesce("new_title", "title").alias("title"),
                    F.coalesce("new_tags", "tags").alias("tags"), score.alias("listing_quality_score")))


def fixed_in_place(rows: DataFrame, audited: str, rules: RuleConfig = RULES) -> DataFrame:
    """Whole distinct listings after their fixes, with their findings and scores, worked out without a shuffle.

    Listings whose column ``audited`` is false are left as they are.
    """
    findings = F.when(F.col(audited), findings_array(rules, with_price=False)).otherwise(F.array().cast(f"array<{FINDING}>"))
    return _outcomes(rows.withColumns({**text_facts(), "findings": findings}),
                     [c for c in rows.columns if c not in FIXED_COLUMNS], rules)


def fix_round(rows: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Whole distinct listings after one round of fixes.

    Only listings whose column ``open`` is true are fixed; afterwards it tells whether a value changed.
    """
    fixed = fixed_in_place(rows.withColumn("before", F.struct(*FIXED_COLUMNS)), "open", rules)
    return fixed.withColumn("open", ~F.struct(*FIXED_COLUMNS).eqNullSafe(F.col("before"))).select(*rows.columns)


def fixes_for_score(listings: DataFrame, sellers: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Listings that get a fix, with their new title, tags and score."""
    return (fixed_listings(listings, sellers, None, rules, with_price=False).filter("changed")
            .select("id", "title", "tags", "listing_quality_score"))


def generated_listing_audit(generated: DataFrame, rules: RuleConfig = RULES) -> DataFrame:
    """Text-rule findings of generated listing rows, before they are stored."""
    rows = with_text_facts(generated).withColumn("findings", findings_array(rules, with_price=False))
    return rows.select("request_id", F.inline_outer("findings")).filter(A_FINDING).drop("detail")
