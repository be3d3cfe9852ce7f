"""Find license notices by how well known wordings compress them."""

from __future__ import annotations

import re
import string
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm.notices import NOTICES, TELLING
from bazaarflow.llm.words import SPACE, find_words, hash_runs, span_hashes, text_bytes, text_slices
from bazaarflow.sources.tables import read_table

SHARED_WORDS = 3  # a block is compared if it has this many words in a row from a notice
LEAST_SAVED = 0.25  # of a block's compressed size, if it has the notice as dictionary
MOST_DIFFERENT = 0.2  # wrong words allowed, as a share of the notice; none that tell licenses apart
NEGATIONS = frozenset(("not", "never", "isn't", "aren't", "wasn't"))  # shortly before a notice
TAG = "spdx-license-identifier"
VERSION = re.compile(r"v?\d+(\.\d+)+|v\d+|[al]?gplv[\d.]+")

_MARKS = SPACE.copy()
_MARKS[list(string.punctuation.encode())] = True


def _bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words without the punctuation around them: start, end and number among all words.

    Words of punctuation alone, such as comment signs, are left out.
    """
    starts, ends = find_words(data, offsets)
    inner = np.flatnonzero(~_MARKS[data])
    first, last = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    number = np.flatnonzero(last > first)
    return inner[first[number]], inner[last[number] - 1] + 1, number


def _spellings(word: str) -> list[str]:
    """The ways to write a word of a notice; a version may have a v before it and .0 after it."""
    if re.fullmatch(r"v?\d+(\.\d+)*", word):
        plain = word.removeprefix("v").removesuffix(".0")
        return [v + plain + end for v in ("", "v") for end in ("", ".0")]
    return [word, word.replace("license", "licence")]


def _tells(word: str, before: str) -> bool:
    """Whether a word names a license, its variant or its version."""
    return word in TELLING or before in ("version", "v") or VERSION.fullmatch(word) is not None


class _Notices:
    """Known wordings as numbered words, where their runs stand, and a compressor for each."""

    def __init__(self, notices: tuple):
        self.names = [name for name, _ in notices]
        self.words, self.ids, self.telling, self.compressors = [], [], [], []
        self.plain = zstandard.ZstdCompressor()
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.widths = set()
        numbers = {}
        for word in TELLING:
            numbers.setdefault(word, len(numbers))
        for k, (_, wording) in enumerate(notices):
            data, offsets = text_bytes(pa.array([wording]))
            starts, ends, _ = _bare_words(data, offsets)
            words = [data[a:b].tobytes().decode().lower() for a, b in zip(starts, ends)]
            width = min(SHARED_WORDS, len(words))
            self.widths.add(width)
            for at, run in enumerate(hash_runs(span_hashes(data, starts, ends), width).tolist()):
                self.places.setdefault(run, []).append((k, at))
            self.words.append(words)
            self.ids.append([numbers.setdefault(_spellings(w)[0], len(numbers)) for w in words])
            self.telling.append({i for i, (w, before) in enumerate(zip(words, ["", *words])) if _tells(w, before)})
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known))
        spelled = [(s, n) for w, n in numbers.items() for s in _spellings(w)]
        data, offsets = text_bytes(pa.array([s for s, _ in spelled]))
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.array([n for _, n in spelled])[order]
        self.runs = np.array(sorted(self.places), np.uint64)
        self.tagged = {words[1]: k for k, words in enumerate(self.words) if words[0] == TAG and len(words) == 2}
        self.compare = lru_cache(maxsize=100_000)(self._compare)
        self.saved = lru_cache(maxsize=100_000)(self._saved)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 if no notice has it."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)

    def _saved(self, k: int, text: bytes) -> tuple[int, int] | None:
        """Bytes that a block shrinks by with a notice as dictionary, and how many more than without.

        None if the notice hardly helps.
        """
        plain, known = (len(c.compress(text)) for c in (self.plain, self.compressors[k]))
        return (len(text) - known, plain - known) if plain - known > LEAST_SAVED * plain else None

    def _compare(self, k: int, block: bytes) -> tuple | None:
        """The part of a block that a notice covers, and the places of missing and extra words.

        `block` holds the numbers of its words.  None if too many words
        differ, or one that tells licenses apart.
        """
        own, known = np.frombuffer(block, np.int64).tolist(), self.ids[k]
        same = [m for m in SequenceMatcher(None, known, own, autojunk=False).get_matching_blocks() if m.size]
        missing = set(range(len(known))).difference(*(range(m.a, m.a + m.size) for m in same))
        if not same or missing & self.telling[k] or len(missing) > MOST_DIFFERENT * len(known):
            return None
        first, last = same[0].b, same[-1].b + same[-1].size
        extra = set(range(first, last)).difference(*(range(m.b, m.b + m.size) for m in same))
        if len(extra) > MOST_DIFFERENT * len(known):
            return None
        return first, last, sorted(missing), sorted(extra)


@lru_cache(maxsize=4)
def _prepared(notices: tuple) -> _Notices:
    return _Notices(notices)


def find_licenses(docs: DataFrame, notices: tuple = NOTICES) -> DataFrame:
    """License notices in whole texts.

    `docs` needs doc_id and text; `notices` pairs names with wordings.  Where a
    text shares three words in a row with a notice, or all of a shorter one,
    the words that would lie under that notice are a candidate block.  Each is
    compressed with the notice as dictionary, and those that shrink most come
    first.  A block counts if its words confirm it: at most a fifth of the
    notice's words are missing or added, and none that tells licenses apart (a
    name, a variant or a version); else the next one is tried.  Case and
    the punctuation around words do not matter.  A notice after a word such as
    "not" does not count.  Of an SPDX expression every license is named.

    Returns one row per license found: doc_id, license, start and stop (words of
    the document), saved (bytes), missing and extra (words).  Found blocks do not
    overlap.  Null and empty texts have none.
    """
    def scan(batches):
        known = _prepared(notices)
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, place = _bare_words(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            all_starts = np.searchsorted(find_words(data, offsets)[0], offsets)
            hashes = span_hashes(data, starts, ends)
            ids = known.number(hashes)
            word = lambda i: data[starts[i]:ends[i]].tobytes().decode().lower()
            blocks = set()
            for width in known.widths:
                runs = hash_runs(hashes, width)
                for at in np.flatnonzero(np.isin(runs, known.runs)).tolist():
                    doc = int(np.searchsorted(bounds, at, "right")) - 1
                    for k, there in known.places[int(runs[at])]:
                        first = max(at - there, int(bounds[doc]))
                        last = min(at - there + len(known.ids[k]), int(bounds[doc + 1]))
                        blocks.add((doc, k, first, last))
            ranked = []
            for doc, k, first, last in blocks:
                text = b" ".join(data[a:b].tobytes() for a, b in zip(starts[first:last], ends[first:last])).lower()
                if saved := known.saved(k, text):
                    ranked.append((doc, -saved[0], -len(known.telling[k]), first, last, k, saved[1]))
            rows, taken = [], set()

            def add(doc, k, first, last, saved, missing=(), extra=()):
                taken.update(range(first, last))
                rows.append((doc, known.names[k], int(place[first] - all_starts[doc]),
                             int(place[last - 1] + 1 - all_starts[doc]), saved, missing, extra))

            for doc, _, _, first, last, k, saved in sorted(ranked):
                covered = known.compare(k, ids[first:last].tobytes())
                if covered is None:
                    continue
                begin, end, missing, extra = covered
                begin, end = first + begin, first + end
                if (not taken.isdisjoint(range(begin, end)) or any(_tells(word(first + i), word(first + i - 1)) for i in extra)
                        or any(word(i) in NEGATIONS for i in range(max(begin - 3, bounds[doc]), begin))):
                    continue
                add(doc, k, begin, end, saved, tuple(known.words[k][i] for i in missing), tuple(word(first + i) for i in extra))
                while (known.words[k][0] == TAG and end + 1 < bounds[doc + 1] and word(end) in ("or", "and")
                       and word(end + 1) in known.tagged):
                    other = known.tagged[word(end + 1)]
                    add(doc, other, end + 1, end + 2, known.saved(other, f"{TAG} {word(end + 1)}".encode())[1])
                    end += 2
            doc, name, start, stop, saved, missing, extra = zip(*rows) if rows else [()] * 7
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string()),
                pa.array(start, pa.int64()), pa.array(stop, pa.int64()), pa.array(saved, pa.int64()),
                pa.array(missing, pa.list_(pa.string())), pa.array(extra, pa.list_(pa.string())),
            ], ["doc_id", "license", "start", "stop", "saved", "missing", "extra"])

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, start long, stop long, saved long, "
              "missing array<string>, extra array<string>")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
