"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps,
# adaptive execution for partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON record that repeats a key keeps the last value instead of failing its page.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_tables_dir: str | None = None  # where stored tables go while they are temporary


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bazaarflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, for checkpoints and intermediate tables.

    The live checkpoint folder when the session has one, else the folder
    named in ``spark.checkpoint.dir``.  Only a local session that names
    none gets a private temporary folder; on a cluster that is an error,
    as executors could not see each other's files.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="bazaarflow-")
    context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named sub-folder of the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[str]:
    """Gather the tables that jobs store on their way in one folder, and delete it at the end.

    A job's result may still read them, so write or collect it inside.
    """
    global _tables_dir
    before, folder = _tables_dir, run_dir(spark, "temporary")
    _tables_dir = folder
    try:
        yield folder
    finally:
        _tables_dir = before
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage on storage that outlives executors, and gives Spark
    the table's real size, so that it broadcasts only what is small.  The
    table stays, unless the caller runs inside ``temporary_tables``.
    """
    spark = df.sparkSession
    path = f"{_tables_dir}/{purpose}-{uuid.uuid4().hex[:12]}" if _tables_dir else run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "shared_dir", "run_dir", "stored", "temporary_tables", "ensure_checkpoint_dir",
           "local_path", "DEFAULT_CONF"]
