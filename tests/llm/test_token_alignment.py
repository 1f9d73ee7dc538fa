import os
import random
from collections import Counter
from hashlib import sha256

from tokenizers import Tokenizer

from kiezmarkt.llm.token_alignment import Vocabularies, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def token_bytes(tokenizer):
    """The bytes behind each entry of a byte-level vocabulary, as its own decoder writes them."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))


def plain(texts):
    """The same token by token, with every pair of tokens compared."""
    first, both = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), Vocabularies(FOLDER)
    first.encode_special_tokens = True
    read = token_bytes(first)
    spans, rows = [], []
    for text in texts:
        sides = []
        if text:
            for ids, of in ((first.encode(" " + text, add_special_tokens=False).ids, read), (both.second.encode(text), both.pieces.__getitem__)):
                at, side = 0, []
                for i in ids:
                    side.append((i, at, at := at + len(of(i))))
                sides.append(side)
                if b"".join(map(of, ids)) != (" " + text).encode():
                    sides = []
                    break
        spans.append(sides)
    links = [[(a, b) for a, s, e in side[0] for b, t, f in side[1] if s < f and t < e] if side else [] for side in spans]
    counts = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    for side, found in zip(spans, links):
        if not side:
            rows.append((0,) * 6 + ("",))
            continue
        ends = sorted({e for _, _, e in side[0]} & {e for _, _, e in side[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in tokens if start <= s and e <= end) for tokens in side))
            start = end
        rows.append((len(side[0]), len(side[1]), len(ends), len(found), sum(counts[p] == highest[p[0]] for p in found),
                     sum(counts[p] for p in found), sha256(";".join(groups).encode()).hexdigest()))
    return rows


def test_links_against_every_pair_of_tokens(spark):
    rng = random.Random(8)
    words = ["the", "Straße", "漢字", "ไทย", "🙂", "don't", "123", "<|endoftext|>", "<s>", "\n\n", "  ", "\t", "é", "é", "extraordinary", "\x00"]
    texts = [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "holds ▁ itself", "the", "the", "a" * 3000, "the house. " * 200, "<0x41>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    want = [(i, *row) for i, row in enumerate(plain(texts))]
    for size in (1 << 20, 500):  # one run a task, and many
        found = align_tokens(docs, FOLDER, run_bytes=size)
        assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert sorted(map(tuple, found.collect())) == want
    assert want[-1][1] and not want[153][1]


def test_no_documents_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert align_tokens(spark.createDataFrame([], schema), FOLDER).count() == 0
    rows = align_tokens(spark.createDataFrame([(None, "one"), (None, None), (3, "one"), (3, "one")], schema), FOLDER).collect()
    assert sorted(r.n_a for r in rows) == [0, 1, 1, 1]
