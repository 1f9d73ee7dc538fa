import random
from collections import Counter

from kiezmarkt.llm.line_quality import judge_documents, repeated_words

SCHEMA = "doc_id long, text string, source string, kept string"


def test_repeated_words_against_all_windows():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 30))]
        windows = [tuple(words[i:i + 4]) for i in range(len(words) - 3)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(4)}
        assert repeated_words(words, 4) == len(covered)


def _own(rng, words=30):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


def test_boilerplate_lines_and_copies(spark):
    rng = random.Random(2)
    menu = "home shop about contact imprint login help news blog jobs press terms privacy map search faq team fun top end more"
    docs = [(i, f"{menu}\n{_own(rng)}", "a", "x") for i in range(12)]
    docs += [(20, menu, "a", "x"), (21, menu.upper().replace(" ", "  "), "a", "x"), (22, menu, "b", "x")]
    copied = "\n".join(_own(rng, 10) for _ in range(4))
    docs += [(30 + i, copied, "c", "x") for i in range(20)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(docs, SCHEMA), line_documents=8).collect()}
    assert all(found[i].kept and found[i].n_lost == 21 for i in range(12))
    assert not found[20].kept and not found[21].kept  # nothing but the menu of their host
    assert found[22].kept  # the line is rare on this host
    assert all(found[30 + i].kept and found[30 + i].n_lost == 0 for i in range(20))


def test_empty_pages_do_not_outvote_articles(spark):
    rng = random.Random(7)
    menu = _own(rng, 21)
    docs = [(i, f"{menu}\n{_own(rng, 90)}", "a", "x") for i in range(20)] + [(100 + i, menu, "a", "x") for i in range(100)]
    rows = judge_documents(spark.createDataFrame(docs, SCHEMA), line_documents=8).collect()
    assert all(r.n_lost == 21 and r.kept == (r.doc_id < 100) for r in rows)


def test_limit_follows_the_size_of_the_host(spark):
    rng = random.Random(8)
    menu, quote = _own(rng, 25), _own(rng, 25)
    docs = [(i, f"{menu}\n{_own(rng, 40)}", "small", "x") for i in range(12)] + [(12, menu, "small", "x")]
    docs += [(100 + i, _own(rng, 40) + ("\n" + quote if i < 12 else ""), "large", "x") for i in range(400)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert all(found[i].n_lost == 25 for i in range(13)) and not found[12].kept
    assert all(found[100 + i].n_lost == 0 for i in range(400))  # 12 of 400 pages share the quote


def test_measures_of_odd_texts(spark):
    docs = [(1, None, "a", None), (2, "", None, None), (3, "a b\n\na b\n \n a b\n# 50%  x", "a", None),
            (None, "w " * 50, None, None), (3, "a b\n\na b\n \n a b\n# 50%  x", "a", None)]
    rows = judge_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 5
    assert found[1].n_words == found[2].n_words == 0 and found[1].base_failed and not found[2].kept
    assert (found[3].n_words, found[3].word_chars, found[3].n_symbols, found[3].n_dup_lines) == (9, 12, 2, 1)
    assert found[None].n_repeat_words == 50 and found[None].base_failed
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
