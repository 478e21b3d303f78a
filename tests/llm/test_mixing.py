"""The mix: targets by repeated resharing, and copies near them."""

import random
from collections import defaultdict

from returnlens.llm.mixing import mix_sources, plan_mix


def reshared(sizes):
    """Targets by handing the excess of capped sources on, until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), list(names)
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else share[s]
            left -= target[s]
            free = [t for t in free if t != s]
    return target


def test_mix(spark):
    rng, rows = random.Random(8), []
    for name, n in {"src0": 2500, "b": 40, "a": 7, "é": 300, None: 60, "empty": 3, "": 25}.items():
        rows += [(len(rows) + k, name, "x,  y\n" * (0 if name == "empty" else rng.choice([1, 5, 40])), "old") for k in range(n)]
    rows += [(9999, "a", None, "old"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string").repartition(5)
    found = plan_mix(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len((r.text or "").replace("\n", " ").split(" ")) - 1 if r.text else r.size == 0
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    targets = reshared(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] for s in sizes)
    again = plan_mix(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs).count() == sum(r.copies for r in found)


def test_mixed_rows_keep_all_columns(spark):
    names = ["copy", "target", "Size", "copies", "_tie", "row", "plan", "class", "rank", "strata", "source_size"]
    rows = [(k, "ab"[k % 2], "word " * (k % 9), *(f"{n} {k}" for n in names)) for k in range(200)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "text", *names])
    mixed = mix_sources(docs)
    assert mixed.schema == docs.schema
    found = {tuple(r) for r in mixed.collect()}
    assert len(found) > 100 and found <= set(rows)


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
