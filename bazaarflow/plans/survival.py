"""How long subscribers stay, although most have not left yet."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions.distributions import chi2_sf_col
from bazaarflow.sources import read_table


def months_stayed(subs: DataFrame) -> DataFrame:
    """Subscribers and departures per contract and month of tenure; few rows, however many subscribers."""
    return subs.groupBy("contract", "tenure_months").agg(
        F.count("*").alias("subscribers"), F.count_if(F.col("churn") == 1).alias("departures"))


def survival_curves(months: DataFrame) -> DataFrame:
    """The product-limit estimate of the share that stays beyond each month, with its standard error."""
    from_here = Window.partitionBy("contract").orderBy(F.desc("tenure_months"))
    so_far = Window.partitionBy("contract").orderBy("tenure_months")
    lost, left = F.col("departures"), F.col("at_risk") - F.col("departures")
    spread = F.sum(F.try_divide(lost, F.col("at_risk") * left)).over(so_far)
    return (months.withColumn("at_risk", F.sum("subscribers").over(from_here))
            .withColumn("survival", F.product(left / F.col("at_risk")).over(so_far))
            .select("contract", "tenure_months", "at_risk", "departures", "survival",
                    F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(spread)).alias("std_error")))


def compare_survival(months: DataFrame) -> DataFrame:
    """Log-rank test: departures of each contract against those expected if all stayed equally long."""
    def test(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="tenure_months", columns="contract", values=["subscribers", "departures"])
        table = table.fillna(0).sort_index()
        gone = table["departures"]
        at_risk = table["subscribers"][::-1].cumsum()[::-1]
        n, d = (x.sum(axis=1).to_numpy(float) for x in (at_risk, gone))
        share = at_risk.to_numpy(float) / n[:, None]
        observed, expected = gone.sum().to_numpy(), d @ share
        weight = d * (n - d) / np.maximum(n - 1, 1)
        variance = np.diag(weight @ share) - (share * weight[:, None]).T @ share
        u, v = (observed - expected)[1:], variance[1:, 1:]
        known = len(u) > 0 and np.linalg.matrix_rank(v) == len(u)
        return pd.DataFrame({"contract": gone.columns, "subscribers": table["subscribers"].sum().to_numpy(),
                             "observed": observed, "expected": expected,
                             "statistic": u @ np.linalg.solve(v, u) if known else None, "degrees_of_freedom": len(u)})

    schema = ("contract string, subscribers long, observed long, expected double, statistic double, "
              "degrees_of_freedom int")
    return (months.groupBy(F.lit("all contracts")).applyInPandas(test, schema)
            .withColumn("p_value", chi2_sf_col("statistic", "degrees_of_freedom")))


def subscriber_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated share of subscribers still there after each month, per contract."""
    return survival_curves(months_stayed(read_table(spark, tables_dir, "subscribers")))


def contract_survival_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether subscribers of all contracts stay equally long."""
    return compare_survival(months_stayed(read_table(spark, tables_dir, "subscribers")))


# Reference SQL (DuckDB) over a view named subscribers.

SUBSCRIBER_SURVIVAL_SQL = """
WITH months AS (
    SELECT contract, tenure_months, COUNT(*) FILTER (WHERE churn = 1) AS departures FROM subscribers GROUP BY ALL
), risks AS (
    SELECT m.*, (SELECT COUNT(*) FROM subscribers s WHERE s.contract = m.contract AND s.tenure_months >= m.tenure_months) AS at_risk
    FROM months m
), curves AS (
    SELECT *, product(1 - departures / at_risk) OVER past AS survival,
           SUM(departures / nullif(at_risk * (at_risk - departures), 0)) OVER past AS spread
    FROM risks WINDOW past AS (PARTITION BY contract ORDER BY tenure_months)
)
SELECT contract, tenure_months, at_risk, departures, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM curves
"""
