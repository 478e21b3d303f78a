"""Token counts against splitting each word piece by piece."""

import base64
import os
import random

import numpy as np

from returnlens.llm.token_counts import VOCABULARY, PieceCounter, count_tokens


def greedy(word, pieces, longest):
    n, at = 0, 0
    while at < len(word):
        at += next(k for k in range(min(longest, len(word) - at), 0, -1) if word[at:at + k] in pieces)
        n += 1
    return n


def test_random_vocabularies():
    rng = random.Random(6)
    for _ in range(30):
        pieces = {bytes([b]) for b in range(256)} | {bytes(rng.choices(b" ab", k=rng.randrange(2, 9))) for _ in range(25)}
        words = [bytes(rng.choices(b"ab", k=rng.randrange(1, 40))) for _ in range(200)]
        ends = np.cumsum([len(w) for w in words])
        counts = PieceCounter(pieces).count(np.frombuffer(b"".join(words), dtype=np.uint8), ends - [len(w) for w in words], ends)
        assert counts.tolist() == [greedy(b" " + w, pieces, 9) for w in words]


def test_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = {base64.b64decode(line.split()[0]) for line in open(file, "rb")}
    texts = ["Plain words, tokenization!", None, "", " \n", "é ça\tübergrößenträger \U0001f600", "unbelievably " * 3000, "x" * 3000, "a b"]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, file).collect()}
    split = [[w.encode() for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for t in texts]
    assert found == {k: (len(ws), sum(greedy(b" " + w, pieces, 130) for w in ws)) for k, ws in enumerate(split)}
    assert count_tokens(docs.limit(0), file).count() == 0
