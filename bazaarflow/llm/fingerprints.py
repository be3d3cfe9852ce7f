"""Text fingerprints from prefix polynomial hashes.

Modular prefix arrays hash any span of a text in constant time, so that
binary search finds how far two texts agree from any pair of places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaarflow.llm.words import text_slices

# Two primes below 2**31 keep products within 64 bits; a fingerprint has both.
PRIMES = np.array([[2147483629], [2147483587]], np.uint64)
BASES = np.array([[1_103_515_245], [1_220_703_125]], np.uint64)
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of both bases, by doubling."""
    global _powers
    while _powers.shape[1] < n:
        step = _powers[:, -1:] * BASES % PRIMES
        _powers = np.concatenate([_powers, _powers * step % PRIMES], 1)
    return _powers[:, :n]


class PrefixHashes:
    """Hashes of every prefix of a text, by code points."""

    def __init__(self, text: str | None):
        points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.prefix = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum(points * powers(self.size) % PRIMES, axis=1, out=self.prefix[:, 1:])
        self.prefix %= PRIMES

    @property
    def fingerprint(self) -> str:
        """Length and both hashes of the whole text, in hexadecimal."""
        return f"{self.size:x}-" + "".join(f"{int(x):08x}" for x in self.prefix[:, -1])

    def same(self, at: int, other: PrefixHashes, there: int, size: int) -> bool:
        """Whether the spans of `size` characters from both places are equal."""
        own = self.prefix[:, at + size] + PRIMES[:, 0] - self.prefix[:, at]
        its = other.prefix[:, there + size] + PRIMES[:, 0] - other.prefix[:, there]
        power = powers(max(at, there) + 1)
        own = own % PRIMES[:, 0] * power[:, there] % PRIMES[:, 0]
        its = its % PRIMES[:, 0] * power[:, at] % PRIMES[:, 0]
        return bool((own == its).all())

    def common_start(self, other: PrefixHashes) -> int:
        """Length of the longest common prefix."""
        low, high = 0, min(self.size, other.size)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(0, other, 0, middle) else (low, middle - 1)
        return low

    def common_end(self, other: PrefixHashes) -> int:
        """Length of the longest common suffix."""
        low, high = 0, min(self.size, other.size)
        while low < high:
            middle = (low + high + 1) // 2
            equal = self.same(self.size - middle, other, other.size - middle, middle)
            low, high = (middle, high) if equal else (low, middle - 1)
        return low

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text that a common start and end cover, 1 for equal texts."""
        longer, shorter = max(self.size, other.size), min(self.size, other.size)
        if not longer:
            return 1.0
        start = self.common_start(other)
        return (start + min(self.common_end(other), shorter - start)) / longer


def compare_fingerprints(rows: DataFrame, keep: list[str], text: str, others: list[str]) -> DataFrame:
    """Fingerprint the column `text` and hold it against other text columns of its row.

    Returns one row per input row: the columns `keep`, n_chars, fingerprint,
    and per other column x its x_fingerprint and near_x, the likeness from 0
    to 1.  Null counts as the empty text.  Equal texts have equal fingerprints.
    """
    columns = ["n_chars long", "fingerprint string",
               *(f"{x}_fingerprint string, near_{x} double" for x in others)]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(keep).schema]

    def compare(batches):
        for column in (text, *others):
            batches = text_slices(batches, column)
        for batch in batches:
            found = []
            for own, *rest in zip(*(batch.column(x).to_pylist() for x in (text, *others))):
                own = PrefixHashes(own)
                row = [own.size, own.fingerprint]
                for other in map(PrefixHashes, rest):
                    row += [other.fingerprint, own.likeness(other)]
                found.append(row)
            yield pa.record_batch([*(batch.column(x) for x in keep), *map(pa.array, zip(*found))],
                                  [*keep, "n_chars", "fingerprint",
                                   *(c for x in others for c in (f"{x}_fingerprint", f"near_{x}"))])

    return rows.select(*keep, text, *others).mapInArrow(compare, ", ".join(kept + columns))
