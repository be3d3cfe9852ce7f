"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles of a document; the smallest k are its
sketch.  Inverted lists of runs of retained values bring similar documents
together around the most typical member of each list, the sketch of a pair's
union estimates its similarity, and the full shingle sets confirm each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.components import components
from bazaarflow.llm.words import hash_runs, hash_words, mix, text_slices
from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

# Retained values per document.  A pair at similarity 0.8 has no run of three
# shared values among them, and is missed, about once in 2,000,000 pairs.
SKETCH_SIZE = 40
RUN = 3
# Least share of common values in a union sketch: five deviations below 0.8.
SURELY_DIFFERENT = 0.4
# Shingles that one task compares at once; larger groups are split.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, as non-negative integers.

    A text of fewer than `width` words has them all as its one shingle, one
    without words has none.
    """
    words, bounds = hash_words(texts)
    runs = hash_runs(words, width) >> np.uint64(1)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1]).astype(np.int64)
        elif b > a:
            yield (mix(hash_runs(words[a:b], b - a)) >> np.uint64(1)).astype(np.int64)
        else:
            yield np.zeros(0, np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set size, a 128-bit identity of the set, and its sketch."""
    schema = "doc_id long, n_shingles long, set_id binary, sketch array<long>"

    def sketch(batches):
        for part in text_slices(batches):
            sets = list(shingle_sets(part.column("text"), width))
            yield pa.record_batch([
                part.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                         pa.binary()),
                pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _run_keys(classes: DataFrame) -> DataFrame:
    """The inverted lists: each run of consecutive retained values, with its class.

    Sets of up to five shingles also enter with runs one shorter, as one
    shingle more or less can leave such a pair no longer run.
    """
    def runs(rows, width):
        values = [F.col("sketch")[F.col("at") + k] for k in range(width)]
        return (rows.where(F.size("sketch") >= width)
                .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("sketch") - width)))
                .select(F.xxhash64(*values).alias("key"), "rep"))

    return runs(classes, RUN).union(runs(classes.where("n_shingles <= 5"), RUN - 1)).distinct()


def link_sets(sets: list[np.ndarray], queries: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Group sets: hold each query against the sets not yet in its group.

    Returns the group of each set, as the position of one member.
    """
    part, whole = threshold
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(values) + 1, bool)  # which values the query has; the last is padding
    sketch = np.full((len(sets), SKETCH_SIZE), len(values))
    for row, start, size in zip(sketch, starts, np.minimum(sizes, SKETCH_SIZE)):
        row[:size] = ids[start:start + size]
    # Up to its last retained value a sketch is complete; that of a small set everywhere.
    reach = np.where(sizes > SKETCH_SIZE, sketch[:, -1], len(values) - 1)
    group = np.arange(len(sets))
    for q in queries:
        others = np.flatnonzero((group != group[q])
                                & (whole * np.minimum(sizes, sizes[q]) >= part * np.maximum(sizes, sizes[q])))
        if not len(others):
            continue
        own = ids[starts[q]:starts[q] + sizes[q]]
        present[own] = True
        upto = np.minimum(reach[others], reach[q])
        within = sketch[others] <= upto[:, None]
        common = (present[sketch[others]] & within).sum(1)
        union = within.sum(1) + np.searchsorted(own[:SKETCH_SIZE], upto, "right") - common
        others = others[common >= SURELY_DIFFERENT * union]
        if len(others):
            counts = np.array([np.count_nonzero(present[ids[a:b]]) for a, b in
                               zip(starts[others], starts[others] + sizes[others])])
            linked = others[whole * counts >= part * (sizes[others] + sizes[q] - counts)]
            group[np.isin(group, group[linked])] = group[q]
        present[own] = False
    return group


def _link_stars(rows: DataFrame, width: int, threshold: tuple[int, int]) -> DataFrame:
    """Links (a, b) that join the members of each group (star, block, other)."""
    def link(table: pa.Table) -> pa.Table:
        sets = [s for part in text_slices(table.combine_chunks().to_batches())
                for s in shingle_sets(part.column("text"), width)]
        queries = np.flatnonzero(table.column("asks").to_numpy())
        ids = table.column("rep").to_numpy()
        star = table.column("star").to_numpy()
        first = np.flatnonzero(ids[queries] == star[0])  # the pivot settles most
        queries = np.concatenate([queries[first], np.delete(queries, first)])
        group = link_sets(sets, queries, threshold)
        joined = group != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[group[joined]]})

    return rows.groupBy("star", "block", "other").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5,
                    threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """Link documents whose shingle sets overlap by the threshold, and group them.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (whether that is this document).  Null and empty
    texts have no shingles and stay alone.  Rows that repeat an id are copies
    of one document; rows without an id link nothing and are kept.

    Equal sets form one class, which only its smallest id stands for.  Each
    list is held by its most typical member; all lists with one holder form a
    star, whose members one task compares on their full sets, giving at most
    one link a member.  Larger stars are split into blocks that each hold the
    pivot; then only members that it has not settled meet the other blocks.
    """
    rows = stored(sketches(docs, width), "sketches")
    classes = stored(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
                     .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                          F.first("sketch").alias("sketch")), "classes")
    keys = _run_keys(classes)
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keys.join(shared, "key").select("key", "rep", "size"), "members")
    typical = members.groupBy("rep").agg(F.sum("size").alias("weight"))
    pivots = (members.join(typical, "rep").groupBy("key")
              .agg(F.max(F.struct("weight", "rep")).alias("pivot")))
    stars = stored(members.join(pivots, "key").select(F.col("pivot.rep").alias("star"), "rep")
                   .distinct().join(classes.select("rep", "n_shingles"), "rep"), "stars")
    involved = stored(stars.select("rep").distinct(), "involved")
    texts = stored(docs.select(F.col("doc_id").alias("rep"), "text").join(involved, "rep")
                   .groupBy("rep").agg(F.max("text").alias("text")), "texts")

    blocks = stars.groupBy("star").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = stored(stars.join(blocks, "star").select("star", "rep", "n_shingles", "blocks",
                                                      block.alias("block")), "placed")
    near = placed.withColumn("block", F.explode(
        F.when(F.col("rep") == F.col("star"), every).otherwise(F.array("block"))))
    near = near.select("star", "block", F.lit(0).alias("other"), "rep", F.lit(True).alias("asks"))
    links = stored(_link_stars(near.join(texts, "rep"), width, threshold), "links")
    component = stored(components(involved, links), "components")

    large = placed.where("blocks > 1")
    if not large.isEmpty():
        names = component.select(F.col("rep").alias("star"), F.col("component").alias("settled"))
        unsettled = (large.join(component, "rep").join(names, "star")
                     .where("component <> settled"))
        parts = unsettled.groupBy("star").agg(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
        other = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("parts")).cast("int")
        asking = (unsettled.join(parts, "star").withColumn("to", F.explode(every))
                  .select("star", F.col("to").alias("block"), other.alias("other"), "rep",
                          F.lit(True).alias("asks")))
        answering = (large.join(parts, "star")
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                     .select("star", "block", "other", "rep", F.lit(False).alias("asks")))
        more = _link_stars(asking.union(answering).join(texts, "rep"), width, threshold)
        component = components(involved, links.union(stored(more, "links")))

    named = (classes.select("set_id", "rep").join(component, "rep", "left")
             .select("set_id", F.coalesce("component", "rep").alias("component_id")))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (rows.drop("sketch").join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays."""
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=4)
