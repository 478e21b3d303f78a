"""Byte-level BPE against the tiktoken library.  All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from returnlens.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(FILE), special_tokens={})


def test_ids_equal_the_library(spark, library):
    rng = random.Random(3)
    letters = "aeinrst AEI  \n\t'sßéшжक्र中文0129.,!?<|>  ‍😀\x00\x1f"
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 5, 40, 400]))) for _ in range(600)]
    texts += ["", None, " ", "\n\n", "<|endoftext|>", "x" * 3000, "ab" * 2000, "it's we'll  we're", *texts[:3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'old' AS token_ids", "1 AS decoded")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs.repartition(3), FILE), FILE).collect()
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_long_text_in_parts(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 50)
    rng = random.Random(4)
    text = "".join(rng.choices(["word", " ", "  ", "\n", "'s", "12", "é", ".", "\t"], k=5000))
    encoder = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(FILE))
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 5000])
def test_perfect_hash(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64))
    assert sorted(byte_pairs.PerfectHash(keys).places(keys).tolist()) == list(range(len(keys)))


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(5, "two words"), (6, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in byte_pairs.byte_pair_round_trip(spark, str(tmp_path)).collect()}
    assert found[5].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert found[6].n_tokens == 0 and found[6].ids_sha256 == found[6].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    empty = spark.createDataFrame([], "text string")
    assert byte_pairs.encode_texts(empty, FILE).count() == 0
