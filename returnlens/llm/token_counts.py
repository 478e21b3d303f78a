"""Count word pieces without building them.

Greedy longest-match splitting takes the longest vocabulary piece at the start
of a word, then goes on behind it.  An automaton over the vocabulary's trie
reads every byte once: where no piece goes on, a failure link leads to the node
of what is left after the pieces that are sure by then, and says how many.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from returnlens.llm.words import chunks, with_columns

VOCABULARY = "byte_bpe_50k.tiktoken"


class PieceCounter:
    """The automaton of a vocabulary that holds every single byte."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
        if len(children[0]) < 256 or not all(is_piece[node] for node in children[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        link, popped, queue = [0] * len(children), [0] * len(children), deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if is_piece[node]:
                    popped[node] = 1
                    continue
                rest, count = link[parent], popped[parent]
                while byte not in children[rest]:
                    rest, count = link[rest], count + popped[rest]
                link[node], popped[node] = children[rest][byte], count
        edges = sorted((parent * 256 + byte, node) for parent, own in enumerate(children) for byte, node in own.items())
        self.edges, self.targets = np.array(edges, dtype=np.int64).T.copy()
        self.link, self.popped = np.array(link), np.array(popped)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end], read with a space in front; all words advance together."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        node = np.full(len(start), self.targets[ord(" ")])
        count = np.zeros(len(start), dtype=np.int64)
        for k in range(int(size[0]) if len(size) else 0):
            longer = int(np.searchsorted(-size, -k, side="left"))
            byte, open_ = data[start[:longer] + k].astype(np.int64), np.arange(longer)
            while len(open_):
                wanted = node[open_] * 256 + byte[open_]
                place = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
                there = self.edges[place] == wanted
                node[open_[there]] = self.targets[place[there]]
                open_ = open_[~there]
                count[open_] += self.popped[node[open_]]
                node[open_] = self.link[node[open_]]
        while node.any():
            count += self.popped[node]
            node = self.link[node]
        result = np.empty_like(count)
        result[order] = count
        return result


@lru_cache(maxsize=2)
def load_counter(file: str) -> PieceCounter:
    """The automaton of a rank file: one piece per line, as base64 text, before its rank."""
    with open(file, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def _count(file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            texts = pc.fill_null(batch.column("text"), "")
            for chunk in chunks(texts):
                split = pc.ascii_split_whitespace(texts.slice(chunk.first, chunk.last - chunk.first))
                coded = split.flatten().dictionary_encode()
                distinct = coded.dictionary.cast(pa.large_binary())
                _, where, data = distinct.buffers()
                offsets = np.frombuffer(where, dtype=np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
                data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
                pieces = np.where(np.diff(offsets) > 0, load_counter(file).count(data, offsets[:-1], offsets[1:]), 0)
                cuts = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))])
                word = coded.indices.to_numpy(zero_copy_only=False)
                for all_, each in ((n_words, np.diff(offsets) > 0), (n_tokens, pieces)):
                    all_.append(np.diff(np.concatenate([[0], np.cumsum(each[word])])[cuts]))
            names = [n for n in batch.schema.names if n not in ("n_words", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_tokens))],
                names=[*names, "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """docs plus n_words (between white space) and n_tokens, the pieces of all words.

    A missing or empty text has none.  Input columns with these names are replaced.
    """
    docs, schema = with_columns(docs, [T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.mapInArrow(_count(vocabulary_file), schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")
