import random
import re

from kiezmarkt.llm.license_scan import NOTICES, PHRASES, scan_licenses


def _places(words):
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return found


def test_phrases_against_every_position(spark):
    rng = random.Random(9)
    pieces = ["under", "the", "MIT", "License", "apache", "version", "2.0", "cc-by-nc", "CC BY NC", "x", "é", "mité",
              "Under the MIT License.", "Apache License, Version 2"]
    texts = [rng.choice([" ", "\n", "--"]).join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "...", "mit", "cc by nc cc by nc", "word " * 50_000 + "under the mit license"]
    rows = scan_licenses(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int"))
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = _places(words)
        starts = [p for p, _ in places]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places)), text
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, found[i].base_labels.split(","))) <= set(found[i].labels.split(","))


def test_notices_with_one_word_changed(spark):
    texts, wanted = [], []
    for notice, label in NOTICES.items():
        words = notice.split()
        for i in range(len(words) if len(words) > 3 else 0):
            texts.append(" ".join(["so", *words[:i], "changed", *words[i + 1:], "it", "is"]))
            wanted.append(label)
    texts += ["subject to the terms of the agreement", "licensed under the gnu general public", "all rights are reserved"]
    wanted += ["", "", ""]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(rows, key=lambda r: r.doc_id)] == wanted


def test_edited_notices(spark):
    notice = next(n for n, label in NOTICES.items() if label == "mit").split()
    edited = notice[:6] + ["really"] + notice[6:]
    half = notice[:5] + ["something", "else", "entirely"]
    rows = scan_licenses(spark.createDataFrame(
        [(1, "before " + " ".join(edited) + " after"), (2, " ".join(half)), (1, "again, repeated id"), (None, "a")],
        "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels, r.n_base) for r in rows) == [(0, "", 0), (1, "", 0), (1, "mit", 0), (2, "", 0)]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_notices_in_a_row(spark):
    texts = [" ".join(["All rights reserved."] * n) for n in (1, 2, 3, 8)]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in rows] == ["all-rights-reserved"] * 4
