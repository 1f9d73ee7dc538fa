import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from kiezmarkt.llm.piece_sampling import MODEL, PieceSampler, decode_pieces, encode_documents

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
ODD = ["", "a", " ", "  x  y ", "▁a ▁", "\n\n\t漢字🙂é", "hello world " * 30, "x" * 3000, "\0\0a", "\x00"]


@pytest.fixture(scope="module")
def sampler():
    return PieceSampler(MODEL_FILE)


def test_round_trip_and_independence_of_the_batch(sampler):
    found = sampler.encode(ODD, list(range(len(ODD))))
    assert [sampler.decode(p.tolist()) for p in found] == ODD
    for i, text in enumerate(ODD):
        assert sampler.encode([text], [i])[0].tolist() == found[i].tolist()


def test_draws_follow_the_lattice(sampler):
    """Every cut of a word is drawn with its share of the summed weights of all cuts."""
    word, ids = " then", {b: i for i, b in enumerate(sampler.bytes_of) if b and i not in sampler.byte_ids}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            piece = ids.get(rest[:n].encode())
            if piece is not None:
                for tail, weight in cuts(rest[n:]):
                    yield (piece, *tail), weight * sampler.weights[piece]

    wanted, n = dict(cuts(word)), 40_000
    total = sum(wanted.values())
    found = Counter(tuple(p.tolist()) for p in sampler.encode([word[1:]] * n, list(range(n))))
    assert set(found) <= set(wanted)
    for cut, weight in wanted.items():
        share = weight / total
        assert abs(found[cut] / n - share) <= 5 * np.sqrt(share / n) + 1e-4


def test_long_words_are_cut_where_no_piece_reaches_across(sampler):
    pieces = {b.decode() for i, b in enumerate(sampler.bytes_of) if b and i not in sampler.byte_ids}
    rng = np.random.default_rng(3)
    word = "".join(rng.choice(list("日本語学校東京大学中国人abthe-"), 3000))
    parts = sampler.parts(word)
    assert "".join(parts) == word and len(parts) > 10
    for at in np.cumsum([len(p) for p in parts])[:-1]:
        assert not any(word[a:b] in pieces for a in range(at - sampler.longest, at) for b in range(at + 1, a + sampler.longest + 1))


def test_a_text_of_a_million_characters_without_blanks(sampler):
    text = "".join(np.random.default_rng(4).choice(list("日本語学校東京大学中国人。"), 1_000_000))
    tracemalloc.start()
    found = sampler.encode([text], [1])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sampler.decode(found.tolist()) == text
    assert peak < 400 << 20


def test_documents(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD, None, "hello world"])], "doc_id long, text string, pieces int")
    one = encode_documents(docs.repartition(1), MODEL_FILE)
    rows = {r.doc_id: r.pieces for r in one.collect()}
    assert rows == {r.doc_id: r.pieces for r in encode_documents(docs.repartition(5), MODEL_FILE).collect()}
    assert rows != {r.doc_id: r.pieces for r in encode_documents(docs, MODEL_FILE, seed=1).collect()}
    assert one.filter("not lossless").count() == 0
    assert {r.doc_id: r.text for r in decode_pieces(one, MODEL_FILE).collect()} == dict(
        enumerate([*ODD, "", "hello world"]))
    assert encode_documents(docs.limit(0), MODEL_FILE).count() == 0
