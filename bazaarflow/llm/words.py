"""Vectorised word hashing over Arrow text columns, shared by the text operators.

A word is a longest run of bytes other than space and the controls 09-0D;
the letters A-Z count as a-z.  Equal words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; bounds the memory of the arrays below.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED_BYTES = EXACT_BYTES.copy()  # A-Z as a-z
FOLDED_BYTES[65:91] = FOLDED_BYTES[97:123]
_powers = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text"
                ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most SLICE_BYTES of text, or one longer row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(size, dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = FOLDED_BYTES) -> np.ndarray:
    """Hash of each byte span, alike wherever the same bytes stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of all texts starts and ends."""
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)  # where a text starts
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~ends[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the run of `width` words that starts at each word."""
    n = max(0, len(words) - width + 1)
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = runs * _BASE + words[k:k + n]
        runs ^= runs >> np.uint64(29)
    return mix(runs)
