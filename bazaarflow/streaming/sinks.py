"""Replay-safe tables for ``foreachBatch``.

A streaming aggregate in update mode emits, per micro-batch, the new
running value of every key that changed.  Each batch is written to its own
``batch_id=<n>`` partition with dynamic overwrite: if a batch is replayed
after a restart, the checkpointed state makes it emit the same rows, and
they replace the partition instead of adding to it.

The current table is the latest value of each key.  So that reading it
does not grow with the number of batches, every run of batches is folded
into a base table, and a manifest names the base to start from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COL = "batch_id"


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class KeyedTable:
    """The latest values of each key, from the changed rows of every batch.

    ``fold_after`` batches form a run.  The last batch of a run also writes the
    whole table as a new base and then adds one row to the manifest, which is
    the single step that readers notice.  A stop before that step leaves the
    old base and the changes in place, and the batch is replayed.  Files from
    before the newest base are no longer read.
    """
    path: str
    keys: list[str]
    schema: StructType
    fold_after: int = 100

    def write(self, batch: DataFrame, batch_id: int) -> None:
        run = batch_id // self.fold_after
        write_batch_partition(batch, batch_id, f"{self.path}/changes/{run}")
        if (batch_id + 1) % self.fold_after == 0:
            spark, base = batch.sparkSession, f"base/{uuid.uuid4().hex}"
            self.read(spark, before=batch_id + 1).write.parquet(f"{self.path}/{base}")
            (spark.createDataFrame([(run, base)], "run long, base string").coalesce(1)
             .write.mode("append").parquet(f"{self.path}/manifest"))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current table, or as it was before a batch."""
        bases = _read_or_empty(spark, f"{self.path}/manifest", "run long, base string")
        if before is not None:
            bases = bases.where((F.col("run") + 1) * self.fold_after <= before)
        newest = bases.orderBy(F.desc("run"), "base").first()
        changes = _read_or_empty(spark, f"{self.path}/changes/{newest.run + 1 if newest else 0}",
                                 StructType([*self.schema]).add(BATCH_COL, LongType()))
        if before is not None:
            changes = changes.where(F.col(BATCH_COL) < before)
        if newest:
            base = spark.read.schema(self.schema).parquet(f"{self.path}/{newest.base}")
            changes = changes.unionByName(base.withColumn(BATCH_COL, F.lit(-1).cast("long")))
        values = [c for c in self.schema.names if c not in self.keys]
        latest = F.max_by(F.struct(*values), BATCH_COL).alias("latest")
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*").select(*self.schema.names)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an ``availableNow`` query has drained its input."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
