"""Token files: planes, whole texts, and the round trip through files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from returnlens.llm.token_files import TOKENIZER, describe_token_files, restore, transpose, write_token_files


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [1, 7, 64, 1001])
def test_planes_round_trip(bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    planes = transpose(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (restore(planes, count) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, bits):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = ["Plain words, and MORE words!", None, "", "  \n\t ", "ends with space ", "é ́x No break em İ ΣΑΣ",
             "it's <|endoftext|> they'll 12345 :-) \U0001f600", "line\x85next\x1cfile\x0bx", "w" * 40_000, "many words " * 40_000,
             "İ, Aİ. İ", "\u09df, ব\u09df. \u0958! \u0958"]  # these letters end in a combining mark for the tokenizer
    rows = [(3 * k - 5, t) for k, t in enumerate(texts)] + [(4, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = f"file://{tmp_path}/ids"
    write_token_files(docs, folder, file, bits=bits)
    found = sorted(describe_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    tokenizer, at, expected = Tokenizer.from_file(file), 0, {}
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.setdefault(i, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for r in found:
        assert r.start == at
        assert (r.n_tokens, r.ids_crc32) in expected[r.doc_id]
        at += r.n_tokens


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    assert describe_token_files(spark, folder).count() == 0
