import random

from kiezmarkt.llm.language_id import fit_language_model, identify_languages, recognised_documents

# Invented syllables, so that each made-up language has words of its own.
SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["der", "sch", "ung", "keit"], "cc": ["que", "ción", "ado", "ñe"]}


def _text(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(words))


def _docs(spark, seed, n):
    rng = random.Random(seed)
    rows = [(i, _text(rng, name, rng.randint(15, 120)), name) for i in range(n) for name in SYLLABLES]
    return spark.createDataFrame([(k, t, n) for k, (_, t, n) in enumerate(rows)], "doc_id long, text string, lang string")


def test_languages_of_new_texts(spark):
    model = fit_language_model(_docs(spark, 1, 60))
    rows = identify_languages(_docs(spark, 2, 40), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(spark):
    model = fit_language_model(_docs(spark, 1, 30))
    docs = spark.createDataFrame([(None, 9), ("", 9), ("12 34 !", 9), ("the andwh " * 200_000, 9), ("theing andwh theand", 9),
                                  ("theing andwh theand", 9)], "text string, score int")
    rows = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in rows] == ["und"] * 3 + ["aa"] * 3
    assert [r.score for r in rows[:3]] == [0.0] * 3 and rows[4] == rows[5]
    kept = recognised_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
    assert {r.score for r in kept.collect()} == {9}


def test_length_does_not_change_how_a_text_is_read(spark):
    model = fit_language_model(_docs(spark, 1, 30))
    unit = b"theing derung quead "
    one, many = model.probabilities([unit * 5000]), model.probabilities([unit * 80_000, unit * 5000])
    assert abs(one[0] - many[0]).max() < 1e-3 and abs(one[0] - many[1]).max() < 1e-6


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "the and", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert model.languages == []
    assert {r.lang_pred for r in identify_languages(docs, model).collect()} == {"und"}
