import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, scratch):
    rng = random.Random(6)
    kinds = {"aa": ["the", "ing", "and", "wh", "er"], "bb": ["der", "sch", "ung", "keit", "ein"]}
    clean = [_prose(rng, kinds[name], 60) for name in ["aa", "bb"] * 40]
    docs = [(i, t, ["aa", "bb"][i % 2], "s", len(t), "x") for i, t in enumerate(clean)]
    junk = {100: None, 101: "", 102: "12 34 " * 30, 103: "the and", 104: "theing andwh " * 40}
    copies = {110: clean[0], 111: clean[1] + " theend"}
    docs += [(i, t, "aa", "s", 0, "x") for i, t in (junk | copies).items()] + [docs[5]]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    now = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch)
        assert now.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert sorted(r.doc_id for r in now.collect()) == list(range(80))
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(80))


def test_quality_judges_rows_without_or_with_repeated_ids(spark, scratch):
    rng = random.Random(9)
    good = [_prose(rng, ["the", "ing", "and", "wh", "er"], 60) for _ in range(12)]
    menu = _prose(rng, ["der", "sch", "ung"], 30)
    docs = [(None, "too short"), (None, good[0]), (1, "too short"), (1, good[1]), (None, menu)]
    docs += [(i, f"{menu}\n{good[i]}") for i in range(2, 12)] + [(2, f"{menu}\n{good[2]}")] * 5
    frame = spark.createDataFrame([(i, t, "aa", "s", 0, "x") for i, t in docs], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.good_quality(spark, frame, scratch).collect()]
    assert sorted(kept, key=str) == sorted([docs[1], docs[3], *docs[5:]], key=str)


def test_one_of_each_group_stays_whatever_its_id(spark, scratch):
    rng = random.Random(3)
    a, b = (_prose(rng, ["the", "ing", "and", "wh", "er"], 60) for _ in range(2))
    docs = [(1, a), (2, a), (2, b), (None, b + " the"), (None, a)]
    frame = spark.createDataFrame([(i, t, "aa", "s", 0, "x") for i, t in docs], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.one_per_group(spark, frame, scratch).collect()) == [(1, a), (2, b)]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
