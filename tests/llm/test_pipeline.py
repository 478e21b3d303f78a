"""From documents to token files: one planted case for each stage.  All texts are made up."""

import random

import corpus_pipeline

def test_planted_cases(spark, tmp_path):
    rng = random.Random(12)

    def prose(words=60):
        return " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(words))

    question = " ".join(f"quiz{k}" for k in rng.sample(range(999), 14))
    texts = {k: prose(rng.choice([50, 400])) for k in range(2000)}
    toxic = set(range(0, 2000, 8))
    for k in toxic:  # invented words that stand for insults
        texts[k] = " ".join([texts[k], *rng.choices(["Grol", "snarb", "plith", "vug!"], k=2 + len(texts[k]) // 300)])
    texts |= {3000: texts[5] + " tail", 3001: texts[6], 3002: f"{prose()} {question} {prose()}", 3003: None, 3004: ""}
    rows = [(k, t, "en", f"src{k % 3}", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, int(k in toxic)) for k in range(2000) if rng.random() < 0.5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, str(tmp_path))
        made.write.parquet(str(tmp_path / name))
        docs, before = spark.read.parquet(str(tmp_path / name)), docs
        assert name == "token files" or docs.dtypes == before.dtypes
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert len(ids["toxicity"] & toxic) < 0.1 * len(toxic) and len(ids["toxicity"] - toxic) > 0.98 * (len(texts) - len(toxic))
    assert {5, 6, 3000, 3001, 3002, 3003, 3004} <= ids["toxicity"]
    assert ids["toxicity"] - ids["near duplicates"] == {3000, 3001}
    cleaned = {r.doc_id: r for r in kept["benchmark passages"]}
    assert question not in cleaned[3002].text and cleaned[3002].n_chars == len(cleaned[3002].text) > 200
    assert all(cleaned[k].text == texts[k] for k in ids["near duplicates"] - {3002})
    assert set(map(tuple, kept["source mix"])) <= set(map(tuple, kept["benchmark passages"]))
    assert len(kept["token files"]) == len(kept["source mix"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["token files"])
