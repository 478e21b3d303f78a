"""Embedding links against all pairs."""

import numpy as np

from returnlens.llm.embedding_duplicates import COSINE, link_embeddings


def test_links_match_all_pairs(spark):
    rng, rows = np.random.default_rng(4), []
    for group in range(40):
        center = rng.standard_normal(24)
        for _ in range(700 if group == 0 else 1 + group % 6):  # the first fills more than one block
            vector = center + rng.standard_normal(24) * rng.choice([0, 0.02, 0.12, 0.2]) * np.linalg.norm(center) / 24**0.5
            rows.append((len(rows), (vector * rng.choice([1, 3])).astype(np.float32).tolist(), int(group % 3)))
    rows += [(5000, rows[0][1], 1), (5001, rows[0][1], None), (5002, None, 0), (5003, [0.0] * 24, 0), (5004, [0.0] * 24, 0),
             (5005, [float("nan")] * 24, 0), (5006, [None] * 24, 0), (5007, [], 0), (5008, [1.0, 2.0], 0), (5009, [2.0, 4.0], 0)]
    usable = [r for r in rows if r[0] < 5001]
    units = np.array([v for _, v, _ in usable], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels, cosine = np.array([g for _, _, g in usable]), units @ units.T
    linked = (cosine >= COSINE) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _, _ in usable])
    component = ids.copy()
    for _ in range(len(ids)):
        nearer = np.minimum(component, np.where(linked, component[None, :], 10_000).min(axis=1))
        if (nearer == component).all():
            break
        component = nearer
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    expected |= {i: (0, i) for i in range(5001, 5008)} | {5008: (1, 5008), 5009: (1, 5008)}
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
