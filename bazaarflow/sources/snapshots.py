"""Stamped report snapshots: each run adds a ``run_ts=YYYYMMDD_HHMMSS`` partition."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_last_stamp = _dt.datetime.min
_stamping = Lock()


def run_stamp(now: _dt.datetime | None = None) -> str:
    """The stamp of a run; runs that start within one second get later ones."""
    global _last_stamp
    with _stamping:
        if now is None:
            now = max(_dt.datetime.now(), _last_stamp + _dt.timedelta(seconds=1))
            _last_stamp = now.replace(microsecond=0)
    return now.strftime("%Y%m%d_%H%M%S")


def write_snapshot(tables: dict[str, DataFrame], root: str, stamp: str,
                   partition_col: str = "run_ts", parallel: int = 4) -> dict[str, str]:
    """Write each named table under ``root/<name>/<partition_col>=<stamp>``.

    Dynamic partition overwrite replaces only this stamp, so earlier runs
    are kept and re-running the same stamp is idempotent.
    """
    def write(item):
        name, df = item
        path = f"{root.rstrip('/')}/{name}"
        (df.withColumn(partition_col, F.lit(stamp))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
        return name, path

    # Report tables are small and independent: submit their jobs together.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        return dict(pool.map(write, tables.items()))
