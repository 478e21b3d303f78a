"""Near duplicates: signatures, groups and components against exact computations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from returnlens.llm.components import connected_components
from returnlens.llm.near_duplicates import bag_signatures, drop_near_duplicates, near_duplicate_groups, shingles
from returnlens.llm.words import chunks, find_words


def bag(text):
    w = text.lower().split()
    return Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))


def similarity(a, b):
    return sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values())


def test_signatures_estimate_weighted_jaccard():
    rng = random.Random(3)
    phrase = "one two three four five six "
    texts = [phrase * 20 + " ".join(f"w{rng.randrange(90)}" for _ in range(40)), phrase * 12 + "x y z", phrase * 30,
             "short text", "short text"]
    chunk = next(chunks(pa.array(texts)))
    signatures = bag_signatures(*shingles(find_words(chunk), len(texts)), len(texts), 4096)
    for a in range(5):
        for b in range(a):
            agree = float(np.mean(signatures[a] == signatures[b]))
            assert abs(agree - similarity(texts[a], texts[b])) < 0.04, (a, b)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 5, 40, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(8)):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, len(words) // 2])):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if similarity(texts[a], texts[b]) >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "."), (3, texts[3]), (None, texts[3]), (None, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    expected = dict(enumerate(group)) | {1000: 1000, 1001: 1001, 1002: 1002}
    assert {r.doc_id: r.group_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.group_id) for r in found if r.doc_id is not None)
    left = [r.doc_id for r in drop_near_duplicates(docs).collect() if r.doc_id is not None]
    assert sorted(left) == sorted(set(expected.values()))


def test_rows_with_repeated_or_missing_ids(spark):
    def text(name):
        return " ".join(f"{name}{k}" for k in range(60))

    rows = [(1, text("a")), (5, text("a")), (5, text("b")), (7, text("c")), (7, text("d")), (7, text("d")), (None, text("a")),
            (None, text("e")), (None, text("e")), (None, text("e") + " edited"), (8, text("f")), (8, text("f").upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = [(r.doc_id, r.text.lower().split()[0]) for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=lambda r: r[1]) == [(1, "a0"), (5, "b0"), (7, "c0"), (7, "d0"), (None, "e0"), (8, "f0")]


def test_edited_copies_of_one_text_in_crowded_buckets(spark, monkeypatch):
    """Copies link to their origin but not to each other; small blocks stand for buckets of many texts."""
    monkeypatch.setattr("returnlens.llm.near_duplicates.BUCKET_ROWS", 8)
    rng = random.Random(11)
    origin = [f"w{k}" for k in range(400)]
    texts = [" ".join(origin)]
    for _ in range(40):
        copy = list(origin)
        for place in rng.sample(range(5, 395, 10), 7):
            copy[place] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    assert all(similarity(texts[0], t) >= 0.8 for t in texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.group_id for r in near_duplicate_groups(docs).collect()} == {0}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 200), (200, 100), (7, 7), (300, 300), (None, 4)]
    edges += [(500, k) for k in range(501, 560)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == ({k: 0 for k in range(61)} | {100: 100, 200: 100, 300: 300} | {k: 500 for k in range(500, 560)})
