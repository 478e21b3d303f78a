"""Toxicity scores: accuracy on documents that training never saw."""

import random

from returnlens.llm.toxicity import drop_toxic, held_out, score_toxicity, train_classifier


def made_up_corpus(spark, n=3000):
    """Invented words; "grol" and its like stand for insults."""
    rng, rows, labels = random.Random(2), [], []
    for k in range(n):
        toxic = k % 8 == 0
        words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.choice([5, 50, 400]))]
        for _ in range(toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(["Grol", "snarb", "plith", "vug!"]))
        rows.append((k, " ".join(words), k * 1.5))
        if rng.random() < 0.5:
            labels.append((k, int(toxic)))
    rows += [(n, None, None), (n + 1, "", 0.0), (None, "w1 grol snarb vug plith", 0.0), (1, "w1", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, Score double"), spark.createDataFrame(
        [*labels, (8, 1), (None, 1), (3, None)], "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = made_up_corpus(spark)
    scored = score_toxicity(docs, train_classifier(docs, labels)).withColumn("out", held_out()).collect()
    assert len(scored) == 3004
    right = [(r.score >= 0.3) == (r.doc_id % 8 == 0) for r in scored if r.out and r.doc_id < 3000]
    assert sum(right) / len(right) > 0.95
    special = {r.doc_id: r.score for r in scored if r.doc_id is None or r.doc_id >= 3000}
    assert special[3000] == special[3001] < 0.3 < special[None]


def test_no_examples(spark):
    docs, labels = made_up_corpus(spark, 20)
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0
