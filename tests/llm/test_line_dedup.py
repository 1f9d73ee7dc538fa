import random

from kiezmarkt.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\v\f\r"


def plain(docs, min_chars, min_documents):
    """The same by one pass over all lines in memory."""
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = {}
    number = lambda doc: -1 if doc is None else doc
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(fold(line), set()).add(number(doc))
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < min_chars or len(holders[fold(x)]) < min_documents
                or max(holders[fold(x)]) == number(doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_against_a_plain_count(spark):
    rng = random.Random(4)
    lines = ["shared line", "SHARED line ", "\tShared Line\r", "Ärger mit Ümlaut", "ärger mit ümlaut", "short", "", " ", "漢字漢字漢字漢字",
             "other one, shared", "x" * 5000, " shared line", "İstanbul line"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    docs += [(100, None), (None, "shared line\nshort"), (None, "shared line"), (7, docs[7][1]), (8, "shared line\nshared line")]
    docs += [(101, "\n".join(["own line of text", "shared line"] * 3000))]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, line string, code int")
    for limit in (2, 5, 30):
        found = drop_shared_lines(table, min_chars=8, min_documents=limit).collect()
        key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
        assert sorted(map(tuple, found), key=key) == sorted(plain(docs, 8, limit), key=key)


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
