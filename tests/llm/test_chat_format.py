from kiezmarkt.llm.chat_format import format_conversations

TURNS = "conv_id long, turn long, role string, text string, n_turns int"


def _log(conversations):
    return [(key, i, "user" if i % 2 == 0 else "assistant", text, 0)
            for key, texts in conversations.items() for i, text in enumerate(texts)]


def test_snapshots_and_copies_collapse(spark):
    # Made-up conversations: 1 and 2 are snapshots of 3; 5 equals 4; 6 starts like 3 and goes elsewhere.
    log = _log({1: ["a"], 2: ["a", "b"], 3: ["a", "b", "c"], 4: ["x", "y"], 5: ["x", "y"], 6: ["a", "z"], 7: ["b", "c"]})
    rows = {r.conv_id: r for r in format_conversations(spark.createDataFrame(log + log[:3], TURNS)).collect()}
    assert sorted(rows) == [3, 4, 6, 7]
    assert rows[4].n_copies == 2 and rows[3].n_turns == 3
    assert rows[6].text == "<|user|>\na\n<|end|>\n<|assistant|>\nz\n<|end|>\n"


def test_odd_turns(spark):
    log = [(1, 1, "user", None, 0), (1, None, None, "last <|user|>", 0), (1, 0, "system", "first", 0), (None, 0, "user", "x", 0),
           (2, 0, "user", "", 0)]
    rows = {r.conv_id: r.text for r in format_conversations(spark.createDataFrame(log, TURNS)).collect()}
    assert rows == {1: "<|system|>\nfirst\n<|end|>\n<|user|>\n\n<|end|>\n<|unknown|>\nlast < |user|>\n<|end|>\n",
                    2: "<|user|>\n\n<|end|>\n"}
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_texts_that_render_alike_are_alike(spark):
    # Made-up turns: a missing text is an empty one, a missing role an unknown one.
    log = [(1, 0, "user", "a", 0), (1, 1, None, None, 0), (2, 0, "user", "a", 0), (2, 1, "unknown", "", 0), (2, 2, "user", "b", 0)]
    assert [r.conv_id for r in format_conversations(spark.createDataFrame(log, TURNS)).collect()] == [2]
