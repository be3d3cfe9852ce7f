"""Byte-level BPE: texts to token ids and back, from a file of token ranks.

Every word of the split pattern is merged by itself.  A segment tree over its
bytes keeps the lowest rank of any two neighbouring tokens, leftmost first, so
that each merge costs a few steps down and up the tree, however long the word.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.words import text_slices
from bazaarflow.sources.tables import read_table

# What the vocabulary merges by itself: contractions, words, numbers, marks, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_WORDS = 1_000_000  # kept with their ids by each Python worker
KNOWN_BYTES = 64  # longer words are encoded anew each time
NO_PAIR = 1 << 40


class LowestPair:
    """A segment tree over places; its root is the lowest rank of all."""

    def __init__(self, ranks: list[int]):
        self.leaves = 1 << max(0, len(ranks) - 1).bit_length()
        self.lowest = [NO_PAIR] * self.leaves + ranks + [NO_PAIR] * (self.leaves - len(ranks))
        for k in range(self.leaves - 1, 0, -1):
            self.lowest[k] = min(self.lowest[2 * k], self.lowest[2 * k + 1])

    def put(self, place: int, rank: int) -> None:
        lowest, k = self.lowest, place + self.leaves
        lowest[k] = rank
        while k > 1:
            k >>= 1
            least = min(lowest[2 * k], lowest[2 * k + 1])
            if lowest[k] == least:
                break
            lowest[k] = least

    def leftmost(self) -> int:
        """The first place that holds the lowest rank."""
        lowest, k = self.lowest, 1
        while k < self.leaves:
            k *= 2
            if lowest[k] > lowest[k + 1]:
                k += 1
        return k - self.leaves


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the pair of lowest rank joins first, leftmost among equals."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    size = len(word)
    ends = list(range(1, size + 1))  # of the token that starts at a place
    before = list(range(-1, size - 1))  # where the token before it starts
    tree = LowestPair([ranks.get(word[k:k + 2], NO_PAIR) for k in range(size - 1)] + [NO_PAIR])
    while tree.lowest[1] < NO_PAIR:
        left = tree.leftmost()
        right = ends[left]
        end = ends[left] = ends[right]
        tree.put(right, NO_PAIR)
        if end < size:
            before[end] = left
            tree.put(left, ranks.get(word[left:ends[end]], NO_PAIR))
        else:
            tree.put(left, NO_PAIR)
        if left:
            tree.put(before[left], ranks.get(word[before[left]:end], NO_PAIR))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


class Vocabulary(dict):
    """Words met so far with their token ids, and the bytes of every token."""

    def __init__(self, lines: Iterable[bytes]):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def __missing__(self, word: str) -> array:
        data = word.encode()
        ids = array("i", merge(data, self.ranks))
        if len(data) <= KNOWN_BYTES:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> array:
        ids = array("i")
        for found in WORD.finditer(text):
            ids.extend(self[found[0]])
        return ids


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per Python worker."""
    with open(path, "rb") as file:
        return Vocabulary(file)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text.

    `docs` needs doc_id and text; `ranks` is the path of a rank file on every
    machine.  Returns doc_id and ids, one row per row; null and empty texts
    have no ids.  Control strings in a text are ordinary text.
    """
    def encode(batches):
        for part in text_slices(batches):
            texts = [vocabulary(ranks).encode(x.as_py() or "") for x in part.column("text")]
            ends = np.cumsum([0, *map(len, texts)])
            ids = pa.array(np.frombuffer(b"".join(texts), "i4"))
            yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)],
                                  ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """The bytes that token ids stand for: adds `decoded` to rows with doc_id and ids.

    Null or no ids give no bytes; an id outside the vocabulary is an error.
    """
    def decode(batches):
        for part in batches:
            token = vocabulary(ranks).tokens.__getitem__
            decoded = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                       for ids in part.column("ids")]
            yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their text."""
    ids = encode_documents(read_table(spark, sf_dir, "documents"), rank_file())
    told = F.array_join(F.transform("ids", lambda x: x.cast("string")), " ")
    return decode_documents(ids, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(told.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
