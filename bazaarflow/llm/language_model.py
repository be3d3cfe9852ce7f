"""Score texts with a bigram model smoothed by deleted interpolation.

Maximum-likelihood estimates of bigrams, words and an even share are mixed
with weights that depend on how often the context occurs.  The weights come
from expectation-maximisation on held-out counts: each training document is
predicted from the counts of all other documents.

Texts are handled in blocks of a few megabytes.  A block sends each distinct
n-gram once, as a sorted array of hashes cut by hash range; the task of a
range adds the counts of all blocks and answers each block in its own order.
Large corpora do so in levels, so that the exchange grows with the text alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.words import hash_runs, hash_words, text_slices
from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

END = np.uint64(1)  # the token after the last word, and the context of the first
ADDED = 0.1  # what the baseline adds to each count
RANGE_TOKENS = 2_000_000  # corpus tokens per hash range
FANOUT = 256  # hash ranges that n-grams are cut into at once
EM_TURNS = 60


def packed(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their ids and sizes, and tokens as places in a word list."""
    def block(batches):
        for k, part in enumerate(text_slices(batches)):
            words, bounds = hash_words(part.column("text"))
            tokens = np.insert(words, bounds[1:], END)
            vocabulary, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            sizes = np.diff(bounds) + 1
            train = part.column("train")
            yield pa.record_batch({
                "block": pa.array([(TaskContext.get().partitionId() << 32) + k], pa.int64()),
                "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "train": pa.array([train.to_pylist()], pa.list_(pa.bool_())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "trained": pa.array([int(sizes[train.to_numpy(zero_copy_only=False)].sum())]),
                "tokens": pa.array([packed(rank[codes])], pa.binary()),
                "vocabulary": pa.array([packed(vocabulary[order])], pa.binary()),
            })

    return docs.mapInArrow(block, "block long, doc_ids array<long>, train array<boolean>, "
                                  "sizes array<long>, trained long, tokens binary, vocabulary binary")


class Block:
    """The n-grams of one block: keys[n] sorted, which[n] the place of each token's n-gram."""

    def __init__(self, row: dict):
        tokens = unpacked(row["vocabulary"], np.uint64)[unpacked(row["tokens"], np.uint32)]
        self.sizes = np.array(row["sizes"])
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.train = np.array(row["train"])[self.doc]
        pairs = hash_runs(np.concatenate([[END], tokens]), 2)
        self.keys, self.which = {}, {}
        for n, grams in ((1, tokens), (2, pairs)):
            self.keys[n], self.which[n] = np.unique(grams, return_inverse=True)
        before = np.searchsorted(self.keys[1], END)
        self.context = np.concatenate([[before], self.which[1][:-1]])

    def trained(self, n: int) -> np.ndarray:
        """How often training documents of the block have each n-gram."""
        return np.bincount(self.which[n][self.train], minlength=len(self.keys[n]))

    def in_document(self, grams: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """For each token, how often its document has the asked n-gram."""
        width = int(max(grams.max(), asked.max())) + 1
        cells, counts = np.unique(self.doc * width + grams, return_counts=True)
        wanted = self.doc * width + asked
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return np.where(cells[at] == wanted, counts[at], 0)


def _cut(n: int, block: int, part: int, fan: int, parts: int, keys: np.ndarray, counts: np.ndarray
         ) -> pa.RecordBatch:
    """Cut the sorted n-grams of one hash range into `fan` ranges, of `parts` that cover all hashes."""
    first = part * fan
    edges = np.array([k * 2**64 // parts for k in range(first + 1, first + fan)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return pa.record_batch({
        "n": pa.array([n] * fan, pa.int32()),
        "part": pa.array(range(first, first + fan), pa.int64()),
        "block": pa.array([block] * fan, pa.int64()),
        "keys": pa.array([packed(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "counts": pa.array([packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of several blocks, their summed counts, each block's places among them, and its end."""
    keys = [unpacked(x, np.uint64) for x in table.column("keys").to_pylist()]
    own = np.concatenate([unpacked(x, np.int64) for x in table.column("counts").to_pylist()])
    values, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, weights=own, minlength=len(values)).astype(np.int64)
    return values, total, which, np.cumsum([len(k) for k in keys])


def _answers(table: pa.Table, total: np.ndarray, which: np.ndarray, ends: np.ndarray, distinct: int) -> pa.Table:
    """Each block's counts in its own order; how many n-grams occur at all stands in the first row."""
    counts = [packed(x) for x in np.split(total[which], ends[:-1])]
    return table.select(["n", "part", "block"]).append_column("counts", pa.array(counts, pa.binary())).append_column(
        "distinct", pa.array([distinct] + [0] * (len(ends) - 1), pa.int64()))


def _corpus_counts(blocks: DataFrame, n_blocks: int, ranges: int) -> DataFrame:
    """The corpus counts of each block's n-grams, in the block's order, per hash range.

    A block cuts its n-grams into at most FANOUT ranges.  Where the corpus
    needs more, teams of blocks first add up their counts range by range and cut
    the sums further, in as many levels as it takes, and the answers come back
    the same way.  The rows exchanged thus grow with the number of blocks.
    """
    levels = 1
    while FANOUT ** levels < ranges:
        levels += 1
    fan = math.ceil(ranges ** (1 / levels))
    asked_schema = "n int, part long, block long, keys binary, counts binary"
    answer_schema = "n int, part long, block long, counts binary, distinct long"

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for n in (1, 2):
                    yield _cut(n, row["block"], 0, fan, fan, block.keys[n], block.trained(n))

    def settle(table: pa.Table) -> pa.Table:
        _, total, which, ends = _merge(table)
        return _answers(table, total, which, ends, int(np.count_nonzero(total)))

    def hand_down(table: pa.Table, above: pa.Table) -> pa.Table:
        _, _, which, ends = _merge(table)
        above = above.sort_by("part")
        total = np.concatenate([unpacked(x, np.int64) for x in above.column("counts").to_pylist()])
        return _answers(table, total, which, ends, sum(above.column("distinct").to_pylist()))

    def count(asked: DataFrame, level: int) -> DataFrame:
        if level == levels:
            return asked.groupBy("n", "part").applyInArrow(settle, answer_schema)
        teams = -(-n_blocks // fan ** level)
        asked = stored(asked.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(teams)).cast("long")), "ngrams")

        def merge(table: pa.Table) -> pa.Table:
            n, part, team = (table.column(c)[0].as_py() for c in ("n", "part", "team"))
            keys, total, _, _ = _merge(table)
            return pa.Table.from_batches([_cut(n, team, part, fan, fan ** (level + 1), keys, total)])

        teamed = asked.groupBy("n", "part", "team")
        above = count(teamed.applyInArrow(merge, asked_schema), level + 1)
        cut_from = F.floor(F.col("part") / fan).alias("cut_from")
        return teamed.cogroup(above.groupBy("n", cut_from, "block")).applyInArrow(hand_down, answer_schema)

    return count(blocks.select("block", "train", "sizes", "tokens", "vocabulary").mapInArrow(ask, asked_schema), 1)


def _counted(rows: pa.Table, answers: pa.Table) -> tuple[dict, Block, dict]:
    """A block with the corpus counts of its n-grams."""
    row = rows.to_pylist()[0]
    answers = sorted(answers.select(["n", "part", "counts"]).to_pylist(), key=lambda r: r["part"])
    counts = {n: np.concatenate([unpacked(r["counts"], np.int64) for r in answers if r["n"] == n])
              for n in (1, 2)}
    return row, Block(row), counts


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=whole > 0)


def _bucket(context_count: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency share weights: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(context_count.astype(float))[1]


def _learn_weights(blocks: DataFrame, answers: DataFrame, total: int, distinct: int) -> np.ndarray:
    """Mixture weights (bigram, word, even share) per context bucket.

    Tokens whose estimates agree within half an octave are counted together,
    so that what reaches the driver has a fixed size for any corpus.
    """
    schema = "bucket int, level2 int, level1 int, n long, sum2 double, sum1 double"

    def held_out(rows, counts):
        _, block, corpus = _counted(rows, counts)
        word, pair, context, train = block.which[1], block.which[2], block.context, block.train
        before = corpus[1][context] - block.in_document(word, context)
        estimates = [_share(corpus[2][pair] - block.in_document(pair, pair), before),
                     (corpus[1][word] - block.in_document(word, word))
                     / np.maximum(total - block.sizes[block.doc], 1)]
        level = lambda p: np.where(p > 0, np.round(2 * np.log2(np.maximum(p, 1e-18))), -200)
        cells = np.stack([_bucket(before), *map(level, estimates)])[:, train].astype(np.int64)
        code = (cells[0] * 1000 - cells[1]) * 1000 - cells[2]
        code, which = np.unique(code, return_inverse=True)
        n = np.bincount(which, minlength=len(code))
        sums = [np.bincount(which, weights=p[train], minlength=len(code)).astype(float)
                for p in estimates]
        return pa.table({"bucket": pa.array(code // 1_000_000, pa.int32()),
                         "level2": pa.array(code // 1000 % 1000, pa.int32()),
                         "level1": pa.array(code % 1000, pa.int32()),
                         "n": n, "sum2": sums[0], "sum1": sums[1]})

    cells = (blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(held_out, schema)
             .groupBy("bucket", "level2", "level1")
             .agg(F.sum("n").alias("n"), F.sum("sum2").alias("sum2"), F.sum("sum1").alias("sum1"))
             .orderBy("bucket", "level2", "level1").toPandas())
    weights = np.full((80, 3), 1 / 3)
    for bucket, own in cells.groupby("bucket"):
        n = own["n"].to_numpy(float)
        p = np.stack([own["sum2"] / n, own["sum1"] / n, np.full(len(n), 1 / (distinct + 1))], 1)
        w = weights[bucket]
        for _ in range(EM_TURNS):
            mixed = p * w
            w = (n[:, None] * mixed / mixed.sum(1, keepdims=True)).sum(0) + 1e-3
            w /= w.sum()
        weights[bucket] = w
    return weights


def interpolated_scores(docs: DataFrame, train: str) -> DataFrame:
    """Score every document with a model learned from the rows where `train` holds.

    `docs` needs doc_id and text and the boolean expression `train` (null: not
    learned from).  Returns one row per input row: doc_id, n_tokens (words and
    one end), n_known (tokens seen in training), train_tokens, base_score
    (words alone, with a little added to each count) and score, both the
    log10 probability of the text.  A null or empty text is its end alone.
    Repeated rows count as often as they occur.  Without training rows every
    token has an even share.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    blocks = stored(_token_blocks(docs), "token-blocks")
    tokens, total, n_blocks = blocks.select(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum("trained"), F.count("*")).first()
    total = total or 0
    answers = stored(_corpus_counts(blocks, n_blocks, -(-(tokens or 1) // RANGE_TOKENS)), "ngram-counts")
    distinct = answers.where("n = 1").agg(F.sum("distinct")).first()[0] or 0
    blocks = blocks.select("block", "doc_ids", "train", "sizes", "tokens", "vocabulary")
    weights = _learn_weights(blocks, answers, total, distinct)

    def score(rows, counts):
        row, block, corpus = _counted(rows, counts)
        seen, before = corpus[1][block.which[1]], corpus[1][block.context]
        w = weights[_bucket(before)]
        p = (w[:, 0] * _share(corpus[2][block.which[2]], before) + w[:, 1] * seen / max(total, 1)
             + w[:, 2] / (distinct + 1))
        base = (seen + ADDED) / (total + ADDED * (distinct + 1))
        per_doc = lambda x: np.bincount(block.doc, weights=x, minlength=len(block.sizes))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": block.sizes,
            "n_known": per_doc(seen > 0).astype(np.int64), "train_tokens": np.full(len(block.sizes), total),
            "base_score": per_doc(np.log10(base)), "score": per_doc(np.log10(p))})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by their id's checksum, teaches nothing."""
    remainder = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 10"
    scores = interpolated_scores(read_table(spark, sf_dir, "documents"), f"{remainder} <> 0")
    return scores.select("doc_id", F.expr(f"{remainder} = 0").alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
