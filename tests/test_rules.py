"""Keyword rules, text generation, offers and thresholds on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiezmarkt.operators import classify, generate, replies
from kiezmarkt.operators.pricing import condition_factor, verdict


def describe(spark, *texts, quality=None):
    rows = [(i + 1, t, quality) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "request_id long, photo_description string, photo_quality string")


def analysed(spark, text, quality=None):
    return classify.analyze_descriptions(describe(spark, text, quality=quality)).collect()[0]


def test_backpack_description(spark):
    r = analysed(spark, "Roter Fjällräven Kånken Rucksack, leichte Gebrauchsspuren an den Trägern, "
                        "Reißverschluss funktioniert, keine Löcher.", "high")
    assert (r.category, r.subcategory, r.category_confidence) == ("Kleidung", "Rucksack", pytest.approx(0.9))
    assert r.brand == "Fjällräven"
    assert r.defects == ["Gebrauchsspuren", "Löcher vorhanden"]
    assert (r.condition, r.condition_confidence) == ("gut", 0.70)
    assert r.photo_tips == [] and r.photo_quality == "high" and r.analysis_version == "v1-text"


def test_shelf_description(spark):
    r = analysed(spark, "Weißer IKEA KALLAX Regal 4x2, eine kleine Delle an der Seite, alle Fächer intakt.",
                 "medium")
    assert (r.category, r.subcategory, r.category_confidence) == ("Möbel", "Regal", pytest.approx(0.9))
    assert r.brand == "Ikea" and r.defects == ["Dellen vorhanden"]
    assert (r.condition, r.condition_confidence) == ("gut", 0.70)


def test_vague_low_quality_description(spark):
    r = analysed(spark, "Irgendein Ding, dunkel, unscharf", "low")
    assert (r.category, r.subcategory, r.category_confidence) == ("Sonstiges", None, 0.5)
    assert r.brand is None and r.defects == []
    assert (r.condition, r.condition_confidence) == ("gut", 0.60)
    assert len(r.photo_tips) == 3 and all(r.photo_tips)


@pytest.mark.parametrize("quality, shown", [(None, "medium"), ("", "medium"), ("LOW", "LOW"),
                                            ("blurry", "blurry"), ("low", "low")])
def test_photo_quality_defaults(spark, quality, shown):
    r = analysed(spark, "Lampe", quality)
    assert r.photo_quality == shown
    assert (len(r.photo_tips) == 3) == (shown == "low")


def test_substring_quirks(spark):
    like_new = analysed(spark, "wie neu")
    assert (like_new.condition, like_new.condition_confidence) == ("neu", 0.85)
    toaster = analysed(spark, "praktischer brauner Toaster, rostfrei")
    assert (toaster.category, toaster.subcategory) == ("Möbel", "Tisch")
    assert toaster.category_confidence == pytest.approx(0.7)
    assert toaster.brand == "Braun" and toaster.defects == ["Rostspuren"]
    shoes = analysed(spark, "Laufschuhe")
    assert (shoes.category, shoes.subcategory) == ("Kleidung", "Schuhe")


def test_case_and_decomposed_umlauts(spark):
    upper = analysed(spark, "ROTER FJÄLLRÄVEN RUCKSACK MIT KRATZER")
    lower = analysed(spark, "roter fjällräven rucksack mit kratzer")
    assert upper.asDict() | {"request_id": 0} == lower.asDict() | {"request_id": 0}
    # Made-up text with a decomposed umlaut (a followed by a combining diaeresis).
    decomposed = analysed(spark, "Fjällräven Kopfhörer")
    assert decomposed.brand is None and decomposed.category == "Sonstiges"


def test_null_description_reads_as_empty(spark):
    r = analysed(spark, None)
    assert (r.category, r.brand, r.defects, r.condition) == ("Sonstiges", None, [], "gut")


def test_confidence_cap_and_grades(spark):
    many = analysed(spark, "smartphone handy laptop tablet kabel")
    assert many.category_confidence == 0.95
    three = analysed(spark, "kratzer, riss und fleck")
    assert (three.condition, three.condition_confidence) == ("akzeptabel", 0.70)


def intents(spark, *texts):
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "request_id long, buyer_message string")
    return [r.reply_type for r in replies.classify_intent(df).orderBy("request_id").collect()]


def test_intents(spark):
    assert intents(spark, "Ist der Preis verhandelbar? Was letzte Preis?", "Ist das Teil noch verfügbar?",
                   "Können Sie das per DHL verschicken?", "Hat das Teil Kratzer oder Defekte?",
                   "Welche Maße hat es?", "Guten Abend!", None, "Postleitzahl?", "Mängel?",
                   "NOCH DA?") == ["price_negotiation", "availability", "shipping", "condition_inquiry",
                                   "details", "custom", "custom", "shipping", "custom", "availability"]


def test_generated_listing_text_and_tags(spark):
    drafts = spark.createDataFrame(
        [(1, None, "Kleidung", "Rucksack", "Fjällräven", "gut", ["Gebrauchsspuren"], "Hannover-Linden-Nord", 1,
          "Mit Laptopfach."),
         (2, "Stehlampe", "Möbel", "", "", None, None, None, 2, None),
         (3, None, "Sport", "Helm", "Cube", "akzeptabel", [], "Hannover-List", 3, "")],
        "request_id long, title_hint string, category string, subcategory string, brand string, "
        "condition string, defects array<string>, city string, seller_id long, description_extra string")
    text = {r.request_id: r for r in generate.compose_listing_text(drafts).collect()}
    assert text[1].title == "Fjällräven Rucksack – Gut erhalten | Linden-Nord"
    assert text[1].description.split("\n") == [
        "Marke: Fjällräven", "Zustand: Gut erhalten", "Hinweis: Gebrauchsspuren", "Mit Laptopfach.",
        "Standort: Hannover-Linden-Nord", "Versand oder Abholung möglich."]
    assert text[2].title == "Stehlampe – Gut erhalten | Mitte"
    assert text[3].title == "Cube Helm – Mit Gebrauchsspuren | List"
    tags = {r.request_id: r for r in generate.derive_tags(drafts).collect()}
    assert tags[1].tags == ["europäisch", "fjällräven", "gut", "hannover", "kleidung", "linden-nord",
                            "nachhaltig", "rucksack", "secondhand"]
    assert tags[1].is_european_product is True and tags[1].is_sustainable is True
    assert tags[2].is_european_product is None and tags[2].is_sustainable is False
    assert tags[3].is_european_product is False


@pytest.mark.parametrize("floor, offer", [(50.0, 90.0), (95.0, 95.0), (100.0, None), (0.0, None),
                                          (None, None), (-5.0, 90.0)])
def test_counter_offers(spark, floor, offer):
    ctx = spark.createDataFrame([(1, 10000, floor, True)],
                                "request_id long, price_cents long, min_price_eur double, found boolean")
    r = replies.counter_offers(ctx).collect()[0]
    assert r.negotiable == (offer is not None)
    assert r.offer_eur == (pytest.approx(offer) if offer is not None else None)
    if offer is not None:
        assert min(floor, 100.0) <= r.offer_eur <= 100.0


def test_price_factor_and_verdict_bands(spark):
    df = spark.createDataFrame([("neu",), ("wie_neu",), ("gut",), ("akzeptabel",), ("",), (None,), ("NEU",)],
                               "condition string")
    factors = [r[0] for r in df.select(condition_factor(F.col("condition"))).collect()]
    assert factors == [1.15, 1.0, 0.85, 0.65, 0.85, 0.85, 0.85]
    assert int(100 * 1.15) == 114
    d = spark.createDataFrame([(-15.0,), (-15.1,), (4.9,), (5.0,), (19.9,), (20.0,), (None,)], "d double")
    assert [r[0] for r in d.select(verdict(F.col("d"))).collect()] == [
        "fair", "bargain", "fair", "slightly_above", "slightly_above", "well_above", None]


def test_price_stats_median_interpolates(spark):
    from kiezmarkt.operators.pricing import price_stats
    from kiezmarkt.sources.schemas import LISTINGS
    from kiezmarkt.sources.tables import conform

    rows = [(i, "Sport", "Helm", p, "gut", "active") for i, p in enumerate([100, 200, 300, 1000], start=1)]
    rows.append((9, "Sport", "Ski", None, "gut", "active"))
    listings = conform(spark.createDataFrame(
        rows, "id long, category string, subcategory string, price_cents long, condition string, status string"),
        LISTINGS)
    probes = spark.createDataFrame([(1, "Sport", "hel", None, None), (2, "Sport", None, "gut", 3.0),
                                    (3, "Sport", None, "", None), (4, "Sport", None, None, -1.0)],
                                   "request_id long, category string, subcategory string, condition string, "
                                   "your_price_eur double")
    got = {r.request_id: r for r in price_stats(probes, listings).collect()}
    assert (got[1].comparables, got[1].median_cents, got[1].avg_cents) == (4, 250.0, 400.0)
    assert (got[2].comparables, got[2].min_cents, got[2].max_cents) == (5, 100, 1000)
    assert (got[3].valid, got[3].comparables, got[3].median_cents) == (False, 0, None)
    assert got[4].valid is False
