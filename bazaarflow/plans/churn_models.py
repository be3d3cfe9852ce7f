"""Which churn model to use, and which subscriber attributes it relies on."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.plans.churn import (
    CATEGORICAL_FEATURES, FOREST, FOREST_EXECUTION, ID, LABEL, NUMERIC_FEATURES, SEED,
    fit_preprocessing, fit_split, roc_auc, score, spread, split_rows,
)
from bazaarflow.session import run_dir, stored

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
CLASSIFIERS = {
    "gradient_boosting": lambda: GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=SEED,
                                               cacheNodeIds=True, maxMemoryInMB=1024),
    "logistic_regression": lambda: LogisticRegression(regParam=0.001),
    "random_forest": lambda: RandomForestClassifier(**FOREST, **FOREST_EXECUTION),
}
SHUFFLE_ROWS = 100_000  # test rows among which values change places


def compare_models(split: DataFrame, model_dir: str) -> DataFrame:
    """Fit every classifier on the training rows, judge it on the test rows, save the best.

    A subscriber is predicted to leave from the share of leavers in training on.
    """
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    stages = fit_preprocessing(train)
    prepared = spread(PipelineModel(stages).transform(train).select(ID, "features", LABEL)).persist()
    share = train.agg(F.avg(LABEL)).first()[0]
    models, reports = {}, []
    for name, classifier in CLASSIFIERS.items():
        fitted = classifier().setLabelCol(LABEL).setFeaturesCol("features").fit(prepared)
        models[name] = PipelineModel([*stages, fitted])
        scored = stored(score(models[name], test), f"scores-{name}")
        left, predicted = F.col(LABEL) == 1, F.col("probability") >= share
        counts = scored.agg(
            F.count(F.lit(1)).alias("n_test"), F.count_if(left).alias("n_churned"),
            F.count_if(left & predicted).alias("true_positives"),
            F.count_if(~left & predicted).alias("false_positives"),
            F.count_if(~left & ~predicted).alias("true_negatives"),
            F.count_if(left & ~predicted).alias("false_negatives"))
        hits = F.col("true_positives")
        reports.append(counts.select(
            F.lit(name).alias("model"), "*",
            F.try_divide(hits, hits + F.col("false_positives")).alias("precision"),
            F.try_divide(hits, hits + F.col("false_negatives")).alias("recall"),
            roc_auc(scored).select("roc_auc").scalar().alias("roc_auc")))
    prepared.unpersist()
    standing = F.row_number().over(Window.orderBy(F.desc("roc_auc"), "model"))  # one row a model
    report = stored(reduce(DataFrame.union, reports).withColumn("is_best", standing == 1), "models")
    models[report.where("is_best").first()["model"]].write().save(model_dir)
    return report


def with_shuffled(rows: DataFrame, features: list[str], seed: int = SEED) -> DataFrame:
    """The rows once as they are (`shuffled` null), and once per feature with its values shuffled.

    Rows stand in random order in random groups; each takes the value of the next one.
    """
    groups = -(-rows.count() // SHUFFLE_ROWS) or 1
    place = F.xxhash64(F.lit(seed + 1), F.col(ID))
    group = Window.partitionBy(F.pmod(F.xxhash64(F.lit(seed + 2), F.col(ID)), F.lit(groups))).orderBy(place, ID)
    values = F.struct(*features)
    other = F.coalesce(F.lead(values).over(group), F.first(values).over(group))
    copies = F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, features)))
    return (rows.withColumn("other", other).withColumn("shuffled", copies)
            .withColumns({x: F.when(F.col("shuffled") == x, F.col("other")[x]).otherwise(F.col(x))
                          for x in features}).drop("other"))


def drivers(model: PipelineModel, test: DataFrame) -> DataFrame:
    """How much the area under the ROC curve drops when one feature's values are shuffled."""
    rows = with_shuffled(test, FEATURES).withColumn(ID, F.struct(ID, "shuffled"))
    scored = stored(score(model, rows).withColumn("shuffled", F.col(ID)["shuffled"]), "shuffled-scores")
    whole = roc_auc(scored.where("shuffled IS NULL")).first()["roc_auc"]
    drops = reduce(DataFrame.union, [
        roc_auc(scored.where(F.col("shuffled") == x)).select(
            F.lit(x).alias("feature"), (F.lit(whole) - F.col("roc_auc")).alias("auc_drop"))
        for x in FEATURES])
    order = Window.orderBy(F.desc("auc_drop"), "feature")  # one row a feature
    return drops.withColumn("rank", F.row_number().over(order))


def churn_model_comparison(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Three kinds of churn model on the same split; the best is saved with its preprocessing."""
    return compare_models(split_rows(spark, tables_dir), model_dir or run_dir(spark, "best-churn-model"))


def churn_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which subscriber attributes the churn forest relies on most."""
    split = split_rows(spark, tables_dir)
    return drivers(fit_split(split), split.where(F.col("split") == "test"))
