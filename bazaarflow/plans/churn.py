"""Subscriber churn study: summaries, hypothesis tests and a random forest.

Statistics are reduced to sufficient statistics in one Spark aggregate;
only the final one-row tail probabilities run through a vectorised UDF.
The train/test split is exact per label and seeded: rows are ordered by a
salted hash and cut at each label's quota, with per-bucket counts so no
window ever spans a whole label.  Preprocessing is fitted on training
rows only and stored, with the forest, as one MLlib ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.functions import chi2_sf_col, t_two_sided_pvalue_col
from bazaarflow.operators.quantiles import quantiles_by
from bazaarflow.operators.relational import measured, pivot_complete
from bazaarflow.session import ensure_checkpoint_dir, run_dir
from bazaarflow.sources import read_csv_typed, read_table, write_parquet

SUBSCRIBER_SCHEMA = ("customer_id string, gender string, senior int, tenure_months int, monthly_charges double, "
                     "total_charges double, contract string, payment_method string, num_services int, churn int")
LABEL = "churn"
ID = "customer_id"
NUMERIC_FEATURES = ["senior", "tenure_months", "monthly_charges", "total_charges", "num_services"]
CATEGORICAL_FEATURES = ["gender", "contract", "payment_method"]
SEED = 42
TEST_FRACTION = 0.2
SPLIT_BUCKETS = 1024
FOREST = {"numTrees": 300, "maxDepth": 8, "minInstancesPerNode": 5, "seed": SEED}
# Partitions of the training rows: this many, and one more for each further rows.
FOREST_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000
SCORED_ROWS_PER_TASK = 20_000
# Execution settings only (the fitted forest does not depend on them): keep
# each row's node ids between levels and split more nodes per pass.
FOREST_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024}


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


def load_subscribers(spark: SparkSession, csv_path: str) -> DataFrame:
    """Subscribers from a headed CSV file, with their numeric types."""
    return read_csv_typed(spark, csv_path, SUBSCRIBER_SCHEMA)


# ---------------------------------------------------------------- summaries

def overall(subs: DataFrame) -> DataFrame:
    return subs.agg(F.count(F.lit(1)).alias("customers"), F.avg(LABEL).alias("churn_rate"))


def by_contract(subs: DataFrame) -> DataFrame:
    return subs.groupBy("contract").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(LABEL).alias("churn_rate"),
        F.avg("monthly_charges").alias("avg_monthly_charges"))


def by_gender(subs: DataFrame) -> DataFrame:
    return subs.groupBy("gender").agg(F.count(F.lit(1)).alias("customers"),
                                      F.avg(LABEL).alias("churn_rate"))


def crosstab(subs: DataFrame, row: str = "contract", col: str = LABEL) -> DataFrame:
    """Counts for every present (row, col) pair, zeros included; null rows left out."""
    cells = subs.filter(F.col(row).isNotNull()).groupBy(row, col).agg(
        F.count(F.lit(1)).alias("customers"))
    return pivot_complete(cells, row, col, "customers", "customers", fill=0)


def box_stats(subs: DataFrame, value: str = "monthly_charges", by: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group."""
    vals = subs.select(by, value).filter(F.col(value).isNotNull())
    quartiles = quantiles_by(vals, [by], {"q1": (value, 0.25), "median": (value, 0.5),
                                          "q3": (value, 0.75)})
    with_q = vals.join(measured(quartiles), by)
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    return with_q.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))


# ---------------------------------------------------------------- hypothesis tests

def welch(subs: DataFrame, value: str = "monthly_charges") -> DataFrame:
    """Two-sided Welch t-test, churned (a) against retained (b)."""
    v = F.col(value)
    a, b = F.col(LABEL) == 1, F.col(LABEL) == 0
    s = subs.filter(v.isNotNull()).agg(
        F.count_if(a).alias("n_churned"), F.count_if(b).alias("n_stayed"),
        F.avg(F.when(a, v)).alias("mean_churned"), F.avg(F.when(b, v)).alias("mean_stayed"),
        F.var_samp(F.when(a, v)).alias("var_a"), F.var_samp(F.when(b, v)).alias("var_b"))
    ea = F.try_divide(F.col("var_a"), F.col("n_churned"))
    eb = F.try_divide(F.col("var_b"), F.col("n_stayed"))
    t = F.try_divide(F.col("mean_churned") - F.col("mean_stayed"), F.sqrt(ea + eb))
    dof = F.try_divide((ea + eb) * (ea + eb),
                       F.try_divide(ea * ea, F.col("n_churned") - 1)
                       + F.try_divide(eb * eb, F.col("n_stayed") - 1))
    out = s.select("n_churned", "n_stayed", "mean_churned", "mean_stayed",
                   t.alias("t_statistic"), dof.alias("degrees_of_freedom"))
    return out.withColumn("p_value", t_two_sided_pvalue_col("t_statistic", "degrees_of_freedom"))


def chi_square(table: DataFrame, row: str = "contract", col: str = LABEL,
               count: str = "customers") -> DataFrame:
    """Pearson chi-square test of independence on a complete contingency table.

    With one degree of freedom each |O - E| is first reduced by 0.5 (Yates).
    The table has one row per cell, so the margin windows run on cells only.
    """
    o = F.col(count).cast("double")
    cells = table.select(
        row, col, o.alias("o"),
        F.sum(o).over(Window.partitionBy(row)).alias("row_total"),
        F.sum(o).over(Window.partitionBy(col)).alias("col_total"))
    shape = table.agg(F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c"),
                      F.sum(o).alias("grand"))
    r, c, grand = (shape.select(x).scalar() for x in ("r", "c", "grand"))
    dof = (r - 1) * (c - 1)
    e = F.col("row_total") * F.col("col_total") / grand
    diff = F.abs(F.col("o") - e)
    adj = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stat = cells.agg(F.sum(F.try_divide(adj * adj, e)).alias("chi2_statistic"))
    out = stat.select("chi2_statistic", dof.cast("int").alias("degrees_of_freedom"))
    return out.withColumn("p_value", chi2_sf_col("chi2_statistic", "degrees_of_freedom"))


# ---------------------------------------------------------------- split

def test_quotas(subs: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Test rows per label: ceil(fraction * n) overall, shared by largest remainder."""
    per_label = subs.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") * F.lit(fraction)
    base = per_label.withColumns({"floor_share": F.floor(share), "remainder": share - F.floor(share)})
    total = subs.agg(F.ceil(F.count(F.lit(1)) * F.lit(fraction))).scalar()
    floors = base.agg(F.sum("floor_share")).scalar()
    order = Window.orderBy(F.desc("remainder"), F.asc(LABEL))
    return base.withColumn(
        "quota", (F.col("floor_share") + F.when(F.row_number().over(order) <= total - floors, 1)
                  .otherwise(0)).cast("long")).select(LABEL, "n", "quota")


def stratified_split(subs: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION,
                     buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Adds ``split`` ('train'/'test'); exact test count per label, seeded order.

    Rows are ordered by (bucket, hash, id) with hash = xxhash64(seed, id).
    Per (label, bucket) counts locate the bucket where each label's quota
    runs out; only that bucket's rows are ranked with a window.
    """
    h = F.xxhash64(F.lit(seed), F.col(ID))
    keyed = subs.withColumns({"__h": h, "__b": F.pmod(h, F.lit(buckets))})
    counts = keyed.groupBy(LABEL, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    running = Window.partitionBy(LABEL).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    plan = (counts.withColumn("__before", F.coalesce(F.sum("__cnt").over(running), F.lit(0)))
            .join(test_quotas(subs, fraction).select(LABEL, "quota"), LABEL)
            .select(LABEL, "__b", "__before", "__cnt", "quota"))
    tagged = keyed.join(measured(plan), [LABEL, "__b"])
    whole_test = F.col("__before") + F.col("__cnt") <= F.col("quota")
    whole_train = F.col("__before") >= F.col("quota")
    decided = tagged.filter(whole_test | whole_train).withColumn(
        "split", F.when(whole_test, "test").otherwise("train"))
    edge = tagged.filter(~(whole_test | whole_train))
    rank = F.row_number().over(Window.partitionBy(LABEL, "__b").orderBy("__h", ID))
    ranked = edge.withColumn("split", F.when(F.col("__before") + rank <= F.col("quota"), "test")
                             .otherwise("train"))
    cols = subs.columns + ["split"]
    return decided.select(cols).unionByName(ranked.select(cols))


# ---------------------------------------------------------------- preprocessing and model

def fit_preprocessing(train: DataFrame) -> list:
    """Fitted stages: median-impute and standardise numbers, mode-impute and
    one-hot categories (unseen values encode as all zeros), assemble."""
    num = train.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
    medians = quantiles_by(num, [], {c: (c, 0.5) for c in NUMERIC_FEATURES}).first()
    imputed = num.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in NUMERIC_FEATURES])
    moments = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES]).first()
    modes = train.agg(*[F.mode(c, deterministic=True).alias(c) for c in CATEGORICAL_FEATURES]).first()

    def lit(v):
        return "NULL" if v is None else repr(float(v))

    def qstr(v):
        return "NULL" if v is None else "'" + str(v).replace("'", "''") + "'"

    exprs = []
    for c in NUMERIC_FEATURES:
        m, s = moments[f"m_{c}"], moments[f"s_{c}"]
        filled = f"COALESCE(CAST({c} AS DOUBLE), {lit(medians[c])})"
        if s is None or s == 0:
            exprs.append(f"({filled} - {lit(m)}) AS z_{c}")
        else:
            exprs.append(f"({filled} - {lit(m)}) / {lit(s)} AS z_{c}")
    for c in CATEGORICAL_FEATURES:
        exprs.append(f"COALESCE({c}, {qstr(modes[c])}) AS f_{c}")
    fill_scale = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    indexer = StringIndexer(inputCols=[f"f_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"i_{c}" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"o_{c}" for c in CATEGORICAL_FEATURES], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"z_{c}" for c in NUMERIC_FEATURES] + [f"o_{c}" for c in CATEGORICAL_FEATURES],
        outputCol="features")
    return Pipeline(stages=[fill_scale, indexer, encoder, assembler]).fit(train).stages


def spread(df: DataFrame) -> DataFrame:
    """Deal training rows out by a hash of their id, in id order.

    The forest samples per partition, so partitions depend on the rows alone:
    the same rows and seed give the same trees on any cluster.
    """
    parts = FOREST_PARTITIONS + df.count() // ROWS_PER_PARTITION
    return df.repartition(parts, ID).sortWithinPartitions(ID).drop(ID)


def train_model(train: DataFrame) -> PipelineModel:
    stages = fit_preprocessing(train)
    prepared = spread(PipelineModel(stages).transform(train).select(ID, "features", LABEL))
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", **FOREST,
                                    **FOREST_EXECUTION)
    return PipelineModel([*stages, forest.fit(prepared)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each row's probability to leave.

    Hundreds of trees judge a row of a few bytes, so rows are dealt out by their
    number, not their size; trees read dense features faster than sparse ones.
    """
    *preparation, classifier = model.stages
    dealt = rows.repartition(FOREST_PARTITIONS + rows.count() // SCORED_ROWS_PER_TASK, ID)
    prepared = PipelineModel(preparation).transform(dealt)
    scored = classifier.transform(prepared.withColumn("features", array_to_vector(vector_to_array("features"))))
    return scored.select(ID, LABEL, vector_to_array("probability")[1].alias("probability"))


def roc_auc(scored: DataFrame, score_col: str = "probability", label: str = LABEL,
            buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC (ties count one half) without a global sort.

    Scores in [0, 1] are grouped per distinct value, bucketed by range;
    negatives below a score are the negatives of all lower buckets (a
    running sum over at most ``buckets`` rows) plus those below it in its
    own bucket (a window partitioned by bucket).
    """
    per_score = scored.groupBy(score_col).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    b = F.least(F.greatest(F.floor(F.col(score_col) * buckets), F.lit(0)), F.lit(buckets - 1))
    per_score = per_score.withColumn("__b", b)
    per_bucket = per_score.groupBy("__b").agg(F.sum("neg").alias("bneg"))
    lower = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("neg_before", F.coalesce(F.sum("bneg").over(lower), F.lit(0)))
    inside = Window.partitionBy("__b").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.join(measured(offsets.select("__b", "neg_before")), "__b")
              .withColumn("neg_below", F.col("neg_before")
                          + F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    agg = ranked.agg(F.sum(F.col("pos") + F.col("neg")).alias("n_test"),
                     F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
                     F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    return agg.select(F.col("n_test").cast("long"), F.col("n_positive").cast("long"),
                      F.try_divide(F.col("wins"), F.col("n_positive") * F.col("n_negative"))
                      .alias("roc_auc"))


# ---------------------------------------------------------------- jobs over a table folder

def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All subscribers with their part of the split, kept in the shared folder."""
    ensure_checkpoint_dir(spark)
    return stratified_split(_subs(spark, tables_dir)).checkpoint(eager=True)


def churn_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers and overall churn rate."""
    return overall(_subs(spark, tables_dir))


def churn_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers, churn rate and mean monthly charge per contract (null its own group)."""
    return by_contract(_subs(spark, tables_dir))


def churn_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers and churn rate per gender (null its own group)."""
    return by_gender(_subs(spark, tables_dir))


def contract_churn_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers per contract and churn label, zero cells included."""
    return crosstab(_subs(spark, tables_dir))


def charge_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of monthly charges per churn label."""
    return box_stats(_subs(spark, tables_dir))


def welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of monthly charges, churned against retained."""
    return welch(_subs(spark, tables_dir))


def chi_square_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence of contract and churn."""
    return chi_square(crosstab(_subs(spark, tables_dir)))


def split_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split with exact per-label test counts."""
    return stratified_split(_subs(spark, tables_dir)).select(ID, LABEL, "split")


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors from preprocessing fitted on the training rows only."""
    split = split_rows(spark, tables_dir)
    stages = fit_preprocessing(split.filter(F.col("split") == "train"))
    return PipelineModel(stages).transform(split).select(
        ID, LABEL, "split", vector_to_array("features").alias("features"))


def churn_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train preprocessing and forest on training rows; save both as one pipeline."""
    split = split_rows(spark, tables_dir)
    train = split.filter(F.col("split") == "train")
    model = train_model(train)
    path = model_dir or run_dir(spark, "churn_model")
    model.write().overwrite().save(path)
    forest = model.stages[-1]
    return train.agg(F.count(F.lit(1)).alias("n_train")).select(
        F.lit(path).alias("model_path"), "n_train",
        F.lit(forest.getNumTrees).alias("num_trees"),
        F.lit(forest.numFeatures).alias("num_features"),
        F.lit(forest.totalNumNodes).alias("total_nodes"))


def fit_split(split: DataFrame) -> PipelineModel:
    """The forest and its preprocessing, learned from the training rows of a split."""
    return train_model(split.filter(F.col("split") == "train"))


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability for every test subscriber from the trained forest."""
    split = split_rows(spark, tables_dir)
    model = fit_split(split)
    return score(model, split.filter(F.col("split") == "test"))


def churn_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the forest on the test subscribers."""
    split = split_rows(spark, tables_dir)
    model = fit_split(split)
    return roc_auc(score(model, split.filter(F.col("split") == "test")))


def churn_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole study: summaries, tests, split, model, AUC; metrics JSON and model saved."""
    subs = _subs(spark, tables_dir)
    base = (out_dir or run_dir(spark, "churn_study")).rstrip("/")
    write_parquet(by_contract(subs), f"{base}/by_contract")
    write_parquet(by_gender(subs), f"{base}/by_gender")
    write_parquet(box_stats(subs), f"{base}/charge_box_stats")
    t = welch(subs).first()
    chi = chi_square(crosstab(subs)).first()
    split = split_rows(spark, tables_dir)
    model = fit_split(split)
    model.write().overwrite().save(f"{base}/model")
    auc = roc_auc(score(model, split.filter(F.col("split") == "test"))).first()
    metrics = {"t_statistic": t["t_statistic"], "t_pvalue": t["p_value"],
               "chi2_statistic": chi["chi2_statistic"], "chi2_pvalue": chi["p_value"],
               "roc_auc": auc["roc_auc"]}
    row = spark.createDataFrame([metrics], "t_statistic double, t_pvalue double, "
                                "chi2_statistic double, chi2_pvalue double, roc_auc double")
    row.coalesce(1).write.mode("overwrite").json(f"{base}/metrics")
    return spark.read.schema(row.schema).json(f"{base}/metrics")



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over a view named subscribers.

CHURN_OVERALL_SQL = "SELECT COUNT(*) AS customers, AVG(churn) AS churn_rate FROM subscribers"

CHURN_BY_CONTRACT_SQL = """
SELECT contract, COUNT(*) AS customers, AVG(churn) AS churn_rate,
       AVG(monthly_charges) AS avg_monthly_charges
FROM subscribers GROUP BY contract
"""

CHURN_BY_GENDER_SQL = ("SELECT gender, COUNT(*) AS customers, AVG(churn) AS churn_rate "
                       "FROM subscribers GROUP BY gender")

CONTRACT_CHURN_CROSSTAB_SQL = """
WITH c AS (SELECT DISTINCT contract FROM subscribers WHERE contract IS NOT NULL),
     l AS (SELECT DISTINCT churn FROM subscribers WHERE contract IS NOT NULL)
SELECT c.contract, l.churn, COUNT(s.churn) AS customers
FROM c CROSS JOIN l
LEFT JOIN subscribers s ON s.contract = c.contract AND s.churn = l.churn
GROUP BY c.contract, l.churn
"""

CHARGE_BOX_STATS_SQL = """
WITH q AS (
    SELECT churn, COUNT(*) AS n,
           quantile_cont(monthly_charges, 0.25) AS q1,
           quantile_cont(monthly_charges, 0.5) AS median,
           quantile_cont(monthly_charges, 0.75) AS q3
    FROM subscribers WHERE monthly_charges IS NOT NULL GROUP BY churn
)
SELECT q.churn, q.n, q.q1, q.median, q.q3,
       MIN(s.monthly_charges) FILTER (WHERE s.monthly_charges >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(s.monthly_charges) FILTER (WHERE s.monthly_charges <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE s.monthly_charges < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR s.monthly_charges > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM subscribers s JOIN q USING (churn)
WHERE s.monthly_charges IS NOT NULL
GROUP BY q.churn, q.n, q.q1, q.median, q.q3
"""
