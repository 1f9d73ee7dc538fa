import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiezmarkt.llm.packing import TOKENIZER, Windows, WordEncoder, pack_documents

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_word_encoder_equals_the_tokenizer():
    encode, plain, rng = WordEncoder(TOKENIZER_FILE), Tokenizer.from_file(TOKENIZER_FILE), random.Random(1)
    letters = "aàÀbß ΣσςİıIé́ñ.,'s'LL_12٣½ \n\t\x1c\x85   <|endoftext|>漢字ไทย🙂ǅͅŉ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for text in [*texts, "a <|startoftext|> b", "a<|endoftext|>b <|startoftext|>", "<|endoftext|>, ok"]:
        wanted = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == wanted, repr(text)


@pytest.mark.parametrize("sizes", [(1, 100), (60, 64), (1, 5)])
def test_windows_hold_every_id_once_and_stay_few(sizes):
    rng, windows = random.Random(3), Windows(64, max_open=20)
    docs = [np.arange(rng.randint(*sizes), dtype="<u4") + 1000 * i for i in range(500)]
    full = []
    for i, ids in enumerate(docs):
        full += windows.add(i, ids.tobytes())
        assert windows.n_open <= 21
    full += windows.close()
    lengths = [sum(len(p[2]) // 4 for p in w) for w in full]
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths)
    assert sum(n < 64 for n in lengths) <= 6
    found = sorted(np.frombuffer(b"".join(p[2] for w in full for p in w), "<u4").tolist())
    assert found == sorted(np.concatenate(docs).tolist())


def test_pieces_rebuild_documents(spark):
    texts = ["alpha beta gamma " * 40, None, "", "alpha beta gamma " * 40, "one", "über, straße. 漢字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.repartition(2), TOKENIZER_FILE, window=32).collect()
    encode = WordEncoder(TOKENIZER_FILE)
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = encode(text or "") + (1).to_bytes(4, "little")
        assert b"".join(r.ids for r in mine) == ids
        assert [r.start for r in mine] == [sum(m.length for m in mine[:k]) for k in range(len(mine))]
        assert {r.doc_tokens for r in mine} == {len(ids) // 4}
    for sequence in {r.sequence_id for r in rows}:
        ends = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= 32


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER_FILE).count() == 0
