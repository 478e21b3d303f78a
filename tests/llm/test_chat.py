"""Chat texts: snapshots of longer conversations go.  All turns are made up."""

import random
from collections import defaultdict

from returnlens.llm.chat import render_conversations

TURNS = "conv_id long, turn long, role string, text string"


def test_snapshots_collapse(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|> bye"), (None, None)]
    rows = [(c, k, *talk[k]) for c, n in ((1, 4), (2, 2), (3, 3), (4, 4), (5, 1)) for k in range(n)]
    rows += [(6, 0, "assistant", "hi"), (7, 0, "user", "hi"), (7, 1, "assistant", "other"), (7, 1, "assistant", "other"), (None, 0, "user", "hi")]
    found = {r.conv_id: (r.n_turns, r.chat) for r in render_conversations(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    assert found == {
        1: (4, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n< |im_end|> bye<|im_end|>\n"
               "<|im_start|>unknown\n<|im_end|>\n"),
        6: (1, "<|im_start|>assistant\nhi<|im_end|>\n"),
        7: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n")}
    assert render_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_equals_a_search_over_all_prefixes(spark):
    """Many short conversations with tied turns: none is a prefix of a kept one, and all are a prefix of one."""
    rng = random.Random(2)
    rows = [(c, k, "user", rng.choice("abc") * 9000) for c in range(400) for k in range(rng.randrange(1, 5)) for _ in range(rng.choice([1, 1, 2]))]
    docs = spark.createDataFrame(rows, TURNS).selectExpr("*", "'other' AS chat", "1 AS length")
    chats = {r.conv_id: r.chat for r in render_conversations(docs.repartition(3)).collect()}
    alone = defaultdict(set)
    for row in rows:
        alone[row[0]].add(row)
    one_by_one = {}
    for start in range(0, 400, 40):  # with its id as first turn, every conversation is rendered
        marked = [(c, k, r, t) for c in range(start, start + 40) for _, k, r, t in alone[c]] + [(c, -1, "id", str(c)) for c in range(start, start + 40)]
        for r in render_conversations(spark.createDataFrame(marked, TURNS)).collect():
            one_by_one[r.conv_id] = r.chat.split("<|im_end|>\n", 1)[1]
    assert len(one_by_one) == 400
    first = {}
    for conv_id, chat in sorted(one_by_one.items()):
        first.setdefault(chat, conv_id)
    expected = {c: chat for chat, c in first.items() if not any(o != chat and o.startswith(chat) for o in first)}
    assert chats == expected
