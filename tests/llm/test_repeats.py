"""Runs of repeated words against a search over all stretches.  All texts are made up."""

import random
import re

import numpy as np

from returnlens.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_hand(words):
    """Every maximal stretch by trying all periods, then those whose smallest period it is."""
    found = {}
    for p in range(1, len(words)):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > start and end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.choice([0, 3, 8, 30, 120]):
            block = [rng.choice("abcdé") for _ in range(rng.choice([1, 1, 2, 3, 7, 20]))]
            words += (block * rng.choice([1, 1, 4, 9]))[:rng.randrange(1, 90)]
        yield rng.choice(["", " "]) + "".join(w + rng.choice([" ", "  ", "\n", "\t\x0b"]) for w in words)


def test_runs_equal_a_full_search(spark):
    texts = [*made_up_texts(5, 500), None, "", "   ", "a a a a a", "a a a a a a", "A a " * 6, "x y " * 6, " ".join("ab" * 30_000)]
    texts += texts[:2]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'old' AS runs", "id AS Collapsed")
    found = {r.id: r for r in repeats.collapse_repeats(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        expected = runs_by_hand(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in found[k].runs] == expected, text
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[k].n_words == len(words)


def test_common_prefixes():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 200):
        words = rng.integers(0, 2, size)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        a, b = a[a != b], b[a != b]
        expected = [next((k for k in range(size) if max(i, j) + k >= size or words[i + k] != words[j + k]), 0) for i, j in zip(a, b)]
        assert repeats.CommonPrefixes(words).common(a, b).tolist() == expected


def test_summary(spark):
    docs = spark.createDataFrame([(1, "b a a a a a a c c c c c c"), (2, None), (3, "a b a b a b a b a")], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:6] for r in repeats.summarize_repeats(docs).collect()}
    assert found == {1: (2, 1, 6, 1, 6000), 2: (0, None, None, None, None), 3: (1, 0, 9, 2, 4500)}
    assert repeats.summarize_repeats(docs.limit(0)).count() == 0
