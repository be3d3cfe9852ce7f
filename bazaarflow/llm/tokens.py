"""Byte-level BPE over Arrow text columns, each distinct word encoded once."""

from __future__ import annotations

import json
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from bazaarflow.llm.words import EXACT_BYTES, SPACE, span_hashes, text_bytes

# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space beyond the six ASCII characters; it may join a run with them.
RARE_SPACE = ("[\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
CACHED_WORDS = 2_000_000


class WordBpe:
    """Encodes texts with the vocabulary of a tokenizer JSON file.

    A text is cut where white space follows other characters.  No token
    crosses such a place, so equal pieces have equal ids everywhere.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The file writes each byte as one printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in added}
        lengths = {i: len(token) for token, i in ranks.items()}
        lengths |= {i: len(token.encode()) for token, i in added.items()}
        self.byte_length = np.zeros(max(lengths) + 1, np.int64)
        self.byte_length[list(lengths)] = list(lengths.values())
        # An added token is one id wherever a text holds it.
        self._encode = partial(tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                                 special_tokens=added).encode_to_numpy, allowed_special="all")
        self._forget()

    def _forget(self):
        """Known words: sorted hashes, and where in the pool each one's ids lie."""
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros((0, 2), np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray) -> None:
        """Encode new words, all that start with white space in one call.

        Their ids fall apart at the bytes where each word ends.
        """
        joins = SPACE[data[starts]] & ~SPACE[data[ends - 1]]
        sizes = (ends - starts)[joins]
        bytes_at = np.repeat(starts[joins] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = [self._encode(data[bytes_at].tobytes().decode())]
        upto = np.searchsorted(np.cumsum(self.byte_length[ids[0]]), np.cumsum(sizes)) + 1
        counts = np.zeros(len(starts), np.int64)
        counts[joins] = np.diff(upto, prepend=0)
        for k in np.flatnonzero(~joins).tolist():
            ids.append(self._encode(data[starts[k]:ends[k]].tobytes().decode()))
            counts[k] = len(ids[-1])
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        places = np.empty((len(starts), 2), np.int64)
        places[order, 0] = len(self._pool) + np.cumsum(counts[order]) - counts[order]
        places[:, 1] = counts
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._places = np.insert(self._places, at, places, axis=0)
        self._pool = np.concatenate([self._pool, *ids]).astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and each text's bounds among them."""
        data, offsets = text_bytes(texts)
        space = SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        rare = pc.fill_null(pc.match_substring_regex(texts, RARE_SPACE), False)
        for k in np.flatnonzero(rare.to_numpy(zero_copy_only=False)):
            cut[offsets[k]:offsets[k + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes, first, which = np.unique(span_hashes(data, starts, ends, EXACT_BYTES),
                                         return_index=True, return_inverse=True)
        if len(self._hashes) > CACHED_WORDS:
            self._forget()
        new = np.ones(len(hashes), bool)
        if len(self._hashes):
            at = np.searchsorted(self._hashes, hashes)
            new = self._hashes[np.minimum(at, len(self._hashes) - 1)] != hashes
        if new.any():
            self._learn(data, starts[first[new]], ends[first[new]], hashes[new])
        place, size = self._places[np.searchsorted(self._hashes, hashes)].T
        counts = size[which]
        upto = np.concatenate([[0], np.cumsum(counts)])
        shift = place[which] - upto[:-1]
        ids = self._pool[np.repeat(shift, counts) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a file, loaded once per Python worker."""
    return WordBpe(path)
