"""Hard negatives against a search over all pairs.  All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from returnlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positive_id string"


def mined_by_hand(rows):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for row in sorted(usable, key=lambda r: (r[0], r[2], r[1])):
        if row[0] % 10 == 0:
            anchors.setdefault(row[0], row)
    for anchor, own, label in anchors.values():
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in usable if len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            for rank, (other, negative, _) in enumerate(hard, 1):
                yield anchor, positive, rank, negative, -score, -other


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_equals_a_full_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = random.Random(7)
    rows = [(k, [rng.choice([-0.5, 0.0, 0.25, 0.5, rng.randrange(1024) / 1024]) for _ in range(4)], rng.randrange(3), "old") for k in range(300)]
    rows += [(k, [1.0, 0.0, 0.0, 0.0], k % 2, "old") for k in range(300, 340)]                       # ties
    rows += [(400 + k, [0.0] * 4, k % 2, "old") for k in range(20)] + [(450, [1.0, 1.0], 1, "old"), (451, [1.0, 0.5], 1, "old"), (452, [0.5, 0.5], 2, "old")]
    rows += [(500, None, 1, "old"), (510, [math.nan, 1.0, 1.0, 1.0], 1, "old"), (520, [math.inf, 1.0, 1.0, 1.0], 1, "old"), (530, [None, 1.0, 1.0, 1.0], 1, "old"),
             (540, [1.0] * 4, None, "old"), (550, [], 1, "old"), rows[3], rows[3], rows[10]]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.expr("vec_id % 10 = 0"))
    found, expected = sorted(map(tuple, found.collect())), sorted(mined_by_hand(rows))
    assert len(expected) > 1000 and found == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.expr("vec_id % 10 = 0")).count() == 0
