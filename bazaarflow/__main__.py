"""Command-line runner: ``python -m bazaarflow JOB TABLES_DIR [--out OUT] [--show N]``.

Runs one job over a folder of ``<table>.parquet`` inputs with a session
built from the submitting environment (``spark-submit`` settings apply),
then either writes the result as Parquet to ``--out`` or shows rows.
Jobs that write their own outputs (loads, reports, model, streams) put
them under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bazaarflow.plans import (
    categories, churn, churn_models, customers, events, fetch, forecast, health, journeys, logs, products, sales,
    shifts, survival, traffic, users, watchlist,
)
from bazaarflow.session import DEFAULT_CONF, temporary_tables
from bazaarflow.streaming import jobs as streaming

MODULES = [events, customers, logs, sales, health, forecast, fetch, products, users, churn, churn_models,
           survival, watchlist, traffic, journeys, categories, shifts, streaming]


def job_functions() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = job_functions()
    parser = argparse.ArgumentParser(prog="bazaarflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"bazaarflow-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    with temporary_tables(spark):
        result = available[args.job](spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
