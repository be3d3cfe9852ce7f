"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
text statistics.  A document's score compares its log densities under both.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.words import hash_words, mix, span_hashes, text_bytes, text_slices
from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

FEATURES = ["length", "word_length", "capitals", "digits", "marks", "symbols", "new_words", "new_lines"]
SHRINKAGE = 0.2  # share of the pooled variances in each class covariance
ACCEPTED = 0.7  # least score of a good document


def _flags(first: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(first.encode())] = True
    return table


SENTENCE_MARKS = _flags(".,;:!?'\"-()")
SYMBOLS = _flags("!#$%&*+/<=>@[\\]^_`{|}~")
CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _flags("0123456789")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, each near normal for ordinary prose.

    Shares are log odds, with a few expected cases added so that a short text
    is not extreme for one capital letter.
    """
    data, offsets = text_bytes(texts)
    words, bounds = hash_words(texts)
    size, n_words = np.diff(offsets), np.diff(bounds)

    def per_text(flags):
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def distinct(hashes, counts):
        owner = np.repeat(np.arange(len(counts)), counts)
        _, first = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
        return np.bincount(owner[first], minlength=len(counts))

    def odds(part, whole, usual, weight):
        p = (part + usual * weight) / (whole + weight)
        return np.log(p / (1 - p))

    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][size > 0])
    starts = np.append(0, ends[:-1])[:len(ends)]
    n_lines = np.diff(np.searchsorted(starts, offsets))
    lines = span_hashes(data, starts, ends - (data[ends - 1] == 10))
    return np.stack([
        np.log1p(n_words),
        np.log((size + 60) / (n_words + 10)),
        odds(per_text(CAPITALS[data]), size, 0.02, 200),
        odds(per_text(DIGITS[data]), size, 0.002, 200),
        odds(per_text(SENTENCE_MARKS[data]), size, 0.02, 200),
        odds(per_text(SYMBOLS[data]), size, 0.002, 200),
        odds(n_words - distinct(words, n_words), n_words, 0.2, 20),
        odds(n_lines - distinct(lines, n_lines), n_lines, 0.02, 20),
    ], 1)


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE
                     ) -> Callable[[np.ndarray], np.ndarray] | None:
    """Fit both classes on all rows of FEATURES and `good`; return the scoring function.

    Spark reduces each class to its count, means and covariances.  None if a
    class has no rows.
    """
    pairs = list(combinations_with_replacement(FEATURES, 2))
    moments = {r["good"]: r for r in labelled.where("good IN (0, 1)").groupBy("good").agg(
        F.count("*").alias("n"), *(F.avg(x).alias(x) for x in FEATURES),
        *(F.covar_pop(x, y).alias(f"{x}:{y}") for x, y in pairs)).collect()}
    if len(moments) < 2:
        return None
    place = {x: k for k, x in enumerate(FEATURES)}
    means, covariances = {}, {}
    for good, row in moments.items():
        means[good] = np.array([row[x] for x in FEATURES])
        covariances[good] = np.empty((len(FEATURES), len(FEATURES)))
        for x, y in pairs:
            covariances[good][[place[x], place[y]], [place[y], place[x]]] = row[f"{x}:{y}"]
    total = sum(r["n"] for r in moments.values())
    pooled = sum(r["n"] / total * np.diag(covariances[g]) for g, r in moments.items()) + 1e-4
    factors = {}
    for good, covariance in covariances.items():
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * np.diag(pooled))
        factors[good] = (np.linalg.inv(lower).T,
                         np.log(moments[good]["n"] / total) - np.log(np.diag(lower)).sum())

    def score(rows: np.ndarray) -> np.ndarray:
        density = {g: level - 0.5 * (((rows - means[g]) @ whiten) ** 2).sum(1)
                   for g, (whiten, level) in factors.items()}
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, learn: str = "true",
                  accepted: float = ACCEPTED) -> DataFrame:
    """Score every document for quality, from 0 to 1.

    `docs` needs doc_id and text, `labels` doc_id and quality (1 good, 0 bad,
    null ignored).  Only labelled documents for which the expression `learn`
    over doc_id holds are learned from.  Returns one row per input row:
    doc_id, score and predicted (1 from `accepted` on).  If a class has no
    labelled documents, every score is 0.5 and predicted is null.  Null and empty texts
    are scored as texts without words; repeated rows count as they occur.
    """
    def measure(batches):
        for part in text_slices(batches):
            values = text_statistics(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, values.T)],
                                  ["doc_id", *FEATURES])

    statistics = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{x} double" for x in FEATURES)), "statistics")
    known = labels.select("doc_id", F.col("quality").alias("good")).where(learn)
    score = fit_discriminant(statistics.join(known, "doc_id"))
    if score is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"), F.lit(None).cast("int").alias("predicted"))

    def judge(batches):
        for batch in batches:
            scores = score(np.stack([batch.column(x).to_numpy() for x in FEATURES], 1))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores),
                                   pa.array((scores >= accepted).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(judge, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; a quarter of them, by their id's checksum, teaches nothing."""
    remainder = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4"
    scores = score_quality(read_table(spark, sf_dir, "documents"),
                           read_table(spark, sf_dir, "labels"), f"{remainder} <> 2")
    return scores.select("doc_id", F.expr(f"{remainder} = 2").alias("held_out"), "score", "predicted")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier does not reject; all if the labels cover only one class."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("predicted = 0").select("doc_id").distinct(), "doc_id", "left_anti")
