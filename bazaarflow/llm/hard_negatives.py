"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are exact integer inner products.  Vectors are reduced modulo a few small
primes, so that float32 matrix products stay exact, and each score is put
together from its remainders.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.session import stored

EXACT_FLOAT = 1 << 24  # float32 holds all whole numbers up to here
LONGEST = 2.0 ** 61  # squared length up to which every score fits a long
SENT = 3_000_000  # numbers in the anchors' vectors that are sent to all tasks for one pass
SCORES = 1 << 20  # computed at once
TASK_SCORES = 2_000_000_000  # computed by one task


class Remainders:
    """Exact inner products of whole-numbered vectors through small primes.

    There are enough primes to tell apart all scores from -bound to bound.
    """

    def __init__(self, width: int, bound: float):
        half = isqrt((EXACT_FLOAT - 1) // max(width, 1))
        self.primes, self.product = [], 1
        for p in range(min(2 * half + 1, 1023), 2, -1):
            if self.product > 2 * bound + 1:
                break
            if all(p % k for k in range(2, isqrt(p) + 1)):
                self.primes.append(p)
                self.product *= p
        if self.product <= 2 * bound + 1:
            raise ValueError(f"vectors of {width} numbers are too long for exact scores")

    def reduce(self, vectors: np.ndarray) -> list[np.ndarray]:
        """One matrix per prime, its remainders as close to 0 as can be."""
        rests = [np.fmod(vectors, p) for p in self.primes]
        return [(r - p * np.rint(r / p)).astype(np.float32) for r, p in zip(rests, self.primes)]

    def scores(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """All scores of rows of `a` with rows of `b`, by Chinese remainders."""
        total, step = np.zeros((len(a[0]), len(b[0])), np.int64), 1
        for p, x, y in zip(self.primes, a, b):
            # The part of the score below step * p: total + step * digit.
            digit = ((x @ y.T).astype(np.int64) - total) % p * pow(step, -1, p) % p
            digit[digit > p // 2] -= p
            total += step * digit
            step *= p
        return total


class Best:
    """The `k` highest scores of each group so far; rows come by rising id."""

    def __init__(self, lowest: np.ndarray, k: int):
        self.k, self.above = k, lowest - 1  # a score must exceed this to enter
        self.group, self.score, self.id = np.zeros((3, 0), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[place < self.k]
        self.group, self.score, self.id = group[place < self.k], score[kept], ids[kept]
        full = group[place == self.k - 1]
        self.above[full] = score[order[place == self.k - 1]]


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Whole-numbered vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.floor(filled * scale)


def _search(rows: DataFrame, anchors: pa.Table, exact: Remainders, width: int, scale: float, k: int,
            windows: pa.Table | None = None) -> DataFrame:
    """The best `k` rows of each anchor, as far as each task sees.

    Without `windows` other rows of the anchor's label are asked for.  With them,
    for each positive of an anchor, rows of other labels that score from low to high.
    """
    ids, labels = (anchors[x].to_numpy() for x in ("vec_id", "label"))
    vectors = exact.reduce(_matrix(anchors["vector"], width, scale))
    if windows is None:
        owner, positives = np.arange(len(ids)), ids
        low, high = np.full((2, len(ids)), int(LONGEST)) * [[-1], [1]]
    else:
        windows = windows.sort_by("anchor_id")
        owner = np.searchsorted(ids, windows["anchor_id"].to_numpy())
        positives, low, high = (windows[x].to_numpy() for x in ("positive_id", "low", "high"))
    # Every anchor's first window, then every second one, and so on.
    turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
    turns = [np.flatnonzero(turn == t) for t in range(turn.max(initial=-1) + 1)]

    def search(batches):
        best, step = Best(low, k), max(1, SCORES // max(1, len(ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                row_ids, row_labels = (part.column(x).to_numpy() for x in ("vec_id", "label"))
                scores = exact.scores(vectors, exact.reduce(_matrix(part.column("vector"), width, scale)))
                allowed = labels[:, None] == row_labels
                allowed = allowed & (ids[:, None] != row_ids) if windows is None else ~allowed
                for groups in turns:
                    own = scores[owner[groups]]
                    fits = allowed[owner[groups]] & (own > best.above[groups, None]) & (own <= high[groups, None])
                    g, r = np.nonzero(fits)
                    best.add(groups[g], own[g, r], row_ids[r])
        yield pa.record_batch([pa.array(x) for x in (ids[owner[best.group]], positives[best.group], best.id,
                                                     best.score)], ["anchor_id", "positive_id", "found_id", "score"])

    found = rows.sortWithinPartitions("vec_id").mapInArrow(
        search, "anchor_id long, positive_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels.

    `vectors` needs vec_id, label and embedding; numbers become floor(scale * x).
    Positives are the anchor's best other rows of its label.  A negative scores
    at most as high as the positive, and at least `least_percent` of that.
    Equal scores are ordered by id.

    Rows with a null id, label, vector or number, or a number that isn't finite,
    take no part, nor do vectors whose scores would exceed a long.  Of rows
    with equal ids one counts.  Shorter vectors end in zeros.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    All anchors are compared with all rows.  Each pass over the rows serves as many
    anchors as SENT allows, and its result is stored.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x * scale, F.lit(2.0)) + F.abs(x * scale) * 2 + 1)
    rows = stored(vectors.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("vector"), "anchor")
                  .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .where(squared < LONGEST)
                  .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    width, bound, count, anchors = rows.agg(F.max(F.size("vector")), F.max(squared), F.count("*"),
                                            F.count_if("anchor")).first()
    if not anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    exact = Remainders(width, bound)
    passes = -(-anchors * width // SENT) or 1
    tasks = max(spark.sparkContext.defaultParallelism, count * anchors // passes // TASK_SCORES)
    spread = rows.drop("anchor").repartition(tasks, "vec_id")
    results = []
    for k in range(passes):
        asking = (rows.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k)
                  .drop("anchor").toArrow().sort_by("vec_id"))
        best = _search(spread, asking, exact, width, scale, positives)
        low = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
        windows = (best.select("anchor_id", F.col("found_id").alias("positive_id"), low.alias("low"),
                               F.col("score").alias("high")).where("low <= high").toArrow())
        found = _search(spread, asking, exact, width, scale, negatives, windows)
        scores = spark.createDataFrame(windows).select("anchor_id", "positive_id", F.col("high").alias("positive_score"))
        results.append(stored(found.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionAll, results)
