"""Benchmark passages: found as a brute-force search finds them, and cut out."""

import random
import re

from returnlens.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, N_Words string"
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items, size=10):
    have, hit, names = words(text), set(), set()
    for item, other in items:
        w = words(other)
        for k in range(min(len(w), max(1, len(w) - size + 1))):
            window = w[k:k + size]
            for at in range(len(have) - len(window) + 1):
                if have[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(None if item is None else str(item))
    return len(have), hit, names


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "b", "é", "ça", "10", "zz", "x", "Ünï"]

    def text(n, kinds=9):
        return "".join(rng.choice(vocabulary[:kinds]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(k, text(rng.choice([1, 4, 9, 10, 11, 25]) + 3)) for k in range(12)]
    items += [(3, items[3][1]), (50, None), (51, ""), (52, " .. "), (None, text(14)), (53, text(12, 1))]
    docs = [text(rng.choice([0, 1, 8, 60, 300]), rng.choice([1, 3, 9])) for _ in range(60)]
    docs += [rng.choice(docs) + items[rng.randrange(12)][1].upper() + text(5) for _ in range(40)]
    docs += [None, "", "?!", docs[3], items[4][1], items[-2][1], "a" * 70_000 + " " + items[5][1]]
    return list(enumerate(docs)), items


def test_same_hits_as_brute_force(spark):
    docs, items = made_up_rows(1)
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS).repartition(3)
    for block in (1 << 20, 40):  # all items at once, and one pass for each few
        rows = find_contamination(table, spark.createDataFrame(items, ITEMS), block_bytes=block).collect()
        assert len(rows) == len(docs)
        for row in rows:
            n, hit, names = brute_force(row.text, items)
            found = {k for a, b in zip(row.hit_words[::2], row.hit_words[1::2]) for k in range(a, b)}
            assert (row.n_words, found, set(row.hit_items)) == (n, hit, names), row.doc_id
            assert len(row.hit_items) == len(names)


def test_cut_text(spark):
    passage = "One two THREE four five, six seven eight nine ten eleven"
    docs = [(1, f"Before it. {passage}! after", "k"), (2, "clean text stays é", None), (3, None, "k"), (4, passage, "k")]
    items = spark.createDataFrame([(9, passage.lower())], ITEMS)
    rows = remove_contamination(spark.createDataFrame(docs, "doc_id long, text string, source string"), items).collect()
    assert [tuple(r) for r in sorted(rows)] == [
        (1, "Before it. ! after", "k"), (2, "clean text stays é", None), (3, None, "k"), (4, "", "k")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "")], DOCS)
    assert find_contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], ITEMS)).count() == 0
    assert find_contamination(docs, spark.createDataFrame([], ITEMS)).first().hit_items == []
