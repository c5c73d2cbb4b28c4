"""Model jobs: training table, scalers, resampling, the two forests and their evaluation.

The prepared table P has one row per flow id, finite flow rates, zero-filled
features (an ARRAY<DOUBLE> in table order) and the binary target.  Splits and
samples are hash-based, so every job that needs the compact model's hold-out
rows recomputes exactly the rows the model was evaluated on.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import feature_array, normalized_label
from flowscope.operators import correlation, evaluation, forests, sampling, scaling
from flowscope.operators.cleaning import prepared_flows
from flowscope.operators.neighbours import nearest_neighbours
from flowscope.operators.smote import class_counts, smote
from flowscope.plans.common import PREPARED_SQL, sql_array
from flowscope.schema import FEATURES
from flowscope.sources.tables import data_key, exists, fresh_path, read_table, work_path

TRAIN_FRACTION = 0.1
SEED = 42
MODEL_TYPE = "PySpark_MLlib_RandomForest"
#: Folds trained at a time.  A single one leaves cores idle between its passes over the rows; each keeps its rows in memory.
FOLDS_AT_ONCE = 3


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """P: flow_id, features (76 doubles), target."""
    p = prepared_flows(read_table(spark, root, "flow_records"))
    return p.select("flow_id", feature_array().alias("features"), "target")


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to storage and read it back, cutting the lineage before training."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged_flows(spark: SparkSession, root: str) -> DataFrame:
    """P from storage, for jobs that read it several times: repeated flows are removed, and so all rows shuffled, only once.

    One column for each feature takes far less room than arrays do.
    """
    flows = stage_table(prepared_flows(read_table(spark, root, "flow_records")), fresh_path(spark, "flows"))
    return flows.select("flow_id", feature_array().alias("features"), "target")


def prepare_training_table(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION,
                           seed: int = SEED, out: str | None = None) -> DataFrame:
    """The compact model's training table: a seeded 10% sample of P, staged to storage."""
    sample = sampling.sample_flows(prepared(spark, root), fraction, seed)
    return stage_table(sample, out or fresh_path(spark, "prepared")).select("flow_id", "features", "target")


def _compact_split(table: DataFrame) -> DataFrame:
    return sampling.random_split(table, (0.8, 0.2), ("train", "test"), SEED)


def compact_model_path(spark: SparkSession, root: str) -> str:
    return work_path(spark, "models", data_key(spark, root, "flow_records"), "compact")


def train_compact_forest(spark: SparkSession, root: str) -> DataFrame:
    """Train the served classifier on the prepared table, save it and its evaluation report.

    Rows go to train or test by seed and flow id (about 80/20); the pipeline is
    fitted on train only and saved with overwrite; the report is written as JSON.
    """
    table = _compact_split(prepare_training_table(spark, root))
    train = table.filter(F.col("split") == "train").drop("split")
    test = table.filter(F.col("split") == "test").drop("split")
    model = forests.fit_compact(train)
    path = compact_model_path(spark, root)
    model.write().overwrite().save(path)
    scored = forests.score(model, test)
    m = evaluation.accuracy_f1(scored).first()
    report = {"model_type": MODEL_TYPE, "num_trees": forests.COMPACT_FOREST["numTrees"],
              "max_depth": forests.COMPACT_FOREST["maxDepth"], "test_accuracy": float(m["accuracy"]),
              "test_f1_score": float(m["weighted_f1"])}
    spark.createDataFrame([report]).coalesce(1).write.mode("overwrite").json(path + "_report")
    return spark.read.json(path + "_report").select(
        "model_type", F.col("num_trees").cast("int"), F.col("max_depth").cast("int"),
        F.col("test_accuracy").cast("double"), F.col("test_f1_score").cast("double"))


def load_compact_model(spark: SparkSession, root: str, train_if_missing: bool = True) -> PipelineModel:
    """The saved compact model; trained first if none has been saved for this data yet.

    A saved model that cannot be read raises and stays as it is.  With
    ``train_if_missing=False`` a missing one raises too, which is what a scoring
    service wants at start-up.
    """
    path = compact_model_path(spark, root)
    if train_if_missing and not exists(spark, path):
        train_compact_forest(spark, root)
    return PipelineModel.load(path)


def compact_test_scores(spark: SparkSession, root: str) -> DataFrame:
    """The compact model's hold-out rows scored by the saved model: target, prediction, probability."""
    model = load_compact_model(spark, root)
    sample = sampling.sample_flows(prepared(spark, root), TRAIN_FRACTION, SEED)
    test = _compact_split(sample).filter(F.col("split") == "test").drop("split")
    return forests.score(model, test)


def score_flows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of P scored by the saved compact model."""
    return forests.score(load_compact_model(spark, root), prepared(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(compact_test_scores(spark, root))


def accuracy_f1(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.accuracy_f1(compact_test_scores(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_report(compact_test_scores(spark, root))


def error_rates(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.error_rates(compact_test_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc(compact_test_scores(spark, root))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of each of the 76 features in the saved compact forest."""
    return forests.importances(spark, load_compact_model(spark, root))


def top_features(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return forests.top_features(feature_importances(spark, root), k)


# ---------------------------------------------------------------- scalers on P


def feature_scale_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample and population standard deviation of each feature over P."""
    return scaling.feature_statistics(prepared(spark, root))


def redundant_features(spark: SparkSession, root: str, min_correlation: float = 0.95) -> DataFrame:
    """Pairs of features that order the prepared flows nearly alike, or nearly in reverse: candidates to leave out."""
    pairs = correlation.rank_correlations(prepared(spark, root), "flow_id").filter(F.abs("correlation") >= min_correlation)
    names = F.array(*map(F.lit, FEATURES))
    return pairs.select(F.get(names, F.col("one")).alias("feature_a"), F.get(names, F.col("two")).alias("feature_b"), "correlation")


REDUNDANT_FEATURES_SQL = f"""
WITH cells AS (SELECT flow_id, unnest(range({len(FEATURES)})) AS i, unnest({sql_array("{c} + 0.0")}) AS x FROM ({PREPARED_SQL})),
r AS (SELECT flow_id, i, rank() OVER (PARTITION BY i ORDER BY x) + (count(*) OVER (PARTITION BY i, x) - 1) / 2 AS r FROM cells),
varied AS (SELECT * FROM r WHERE i IN (SELECT i FROM r GROUP BY i HAVING min(r) < max(r))),
pairs AS (SELECT a.i AS one, b.i AS two, corr(a.r, b.r) AS correlation
          FROM varied a JOIN varied b ON a.flow_id = b.flow_id AND a.i < b.i GROUP BY a.i, b.i)
SELECT {list(FEATURES)}[one + 1] AS feature_a, {list(FEATURES)}[two + 1] AS feature_b, correlation FROM pairs WHERE abs(correlation) >= 0.95
"""


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Each P row divided by the per-feature sample deviation, without centring."""
    p = prepared(spark, root)
    stats = scaling.fit_statistics(p)
    return p.select("flow_id", scaling.scaled(stats).alias("scaled"))


def standardized_table(spark: SparkSession, root: str) -> DataFrame:
    """P standardized with its own mean and population deviation: flow_id, features, target."""
    p = staged_flows(spark, root)
    stats = scaling.fit_statistics(p)
    return p.select("flow_id", scaling.standardized(stats).alias("features"), "target")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Each P row as z-scores with the population standard deviation."""
    return standardized_table(spark, root).select("flow_id", F.col("features").alias("standardized"))


def _minority(df: DataFrame) -> float:
    counts = class_counts(df)
    return min(counts.items(), key=lambda kv: (kv[1], kv[0]))[0]


def minority_nearest_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k nearest other minority rows of every minority row in standardized feature space."""
    s = standardized_table(spark, root)
    mino = s.filter(F.col("target") == F.lit(_minority(s)))
    nn = nearest_neighbours(mino, k=k, key="flow_id", col="features")
    return nn.select(F.col("id").alias("flow_id"), "rank", F.col("nbr").alias("neighbour_id"), "distance")


def smote_balance(spark: SparkSession, root: str) -> DataFrame:
    """Standardized P with synthetic minority rows added until both classes are equal."""
    return smote(standardized_table(spark, root))


# ---------------------------------------------------------------- attack kinds


def attack_kinds_path(spark: SparkSession, root: str) -> str:
    return work_path(spark, "models", data_key(spark, root, "flow_records"), "attack_kinds")


def train_attack_kind_forest(spark: SparkSession, root: str) -> DataFrame:
    """Train a forest that names the kind of attack, save it with its label names, and report how well it knows each label."""
    flows = prepared_flows(read_table(spark, root, "flow_records"), target=normalized_label("label"))
    labelled = flows.filter(F.col("target").isNotNull()).select("flow_id", feature_array().alias("features"), F.col("target").alias("label"))
    split = stage_table(sampling.stratified_split(labelled, "label", 0.2, SEED), fresh_path(spark, "kind_split"))
    model = forests.fit_kinds(split.filter("split = 'train'"))
    path = attack_kinds_path(spark, root)
    model.write().overwrite().save(path)
    scored = forests.name_kinds(PipelineModel.load(path), split.filter("split = 'test'"))
    return evaluation.label_report(scored, split.select("label").distinct())


# ---------------------------------------------------------------- balanced forest


def _balanced_fit(train: DataFrame):
    """Standardize on train, SMOTE the minority, fit the deep forest.  Returns (stats, model, seconds)."""
    stats = scaling.fit_statistics(train)
    train_std = train.select("flow_id", scaling.standardized(stats).alias("features"), "target")
    resampled = smote(train_std)
    path = fresh_path(train.sparkSession, "resampled")
    resampled = stage_table(resampled, path)
    model, seconds = forests.fit_forest(resampled)
    return stats, model, seconds


def _balanced_scores(stats, model, test: DataFrame) -> DataFrame:
    test_std = test.select("flow_id", scaling.standardized(stats).alias("features"), "target")
    return forests.score_forest(model, test_std)


def _split_p(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = stage_table(prepared(spark, root), fresh_path(spark, "prepared"))
    split = stage_table(sampling.stratified_split(p, "target", 0.2, SEED), fresh_path(spark, "split"))
    return (split.filter(F.col("split") == "train").drop("split"),
            split.filter(F.col("split") == "test").drop("split"))


def train_balanced_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the deep forest on standardized, oversampled training rows and report hold-out errors.

    Saves the model with its standardization, the standardized test rows with
    their targets and the feature-importance table next to it.
    """
    train, test = _split_p(spark, root)
    stats, model, seconds = _balanced_fit(train)
    base = work_path(spark, "models", data_key(spark, root, "flow_records"), "balanced")
    forests.standardized_pipeline(stats, model).write().overwrite().save(base + "/model")
    test.select("flow_id", scaling.standardized(stats).alias("features"), "target") \
        .write.mode("overwrite").parquet(base + "/test_rows")
    forests.importances(spark, model).write.mode("overwrite").option("header", True).csv(base + "/importances")
    scored = _balanced_scores(stats, model, test).persist()
    cm = evaluation.confusion_matrix(scored)
    rates = evaluation.error_rates(scored)
    auc = evaluation.roc_auc(scored).select("auc")
    row = cm.first().asDict() | rates.first().asDict() | auc.first().asDict()
    scored.unpersist()
    return spark.createDataFrame(
        [(row["tn"], row["fp"], row["fn"], row["tp"], row["fpr"], row["fnr"], row["auc"], float(seconds))],
        "tn long, fp long, fn long, tp long, fpr double, fnr double, auc double, train_seconds double")


def compare_forests(spark: SparkSession, root: str) -> DataFrame:
    """Both forests fitted on the same stratified training rows and scored on the same test rows."""
    train, test = _split_p(spark, root)
    compact = forests.fit_compact(train)
    compact_scored = forests.score(compact, test).withColumn("model", F.lit("compact"))
    stats, model, _ = _balanced_fit(train)
    balanced_scored = _balanced_scores(stats, model, test).withColumn("model", F.lit("balanced"))
    both = compact_scored.unionByName(balanced_scored)
    t, p = F.col("target"), F.col("prediction")
    cm = both.groupBy("model").agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 1) & (p == 1)).alias("tp"))
    s = evaluation.class_scores(cm)
    z = F.lit(0.0)
    weighted = F.coalesce(F.try_divide(F.col("f1_0") * F.col("n0") + F.col("f1_1") * F.col("n1"),
                                       F.col("n").cast("double")), z)
    return s.select("model", F.col("n").alias("n_test"),
                    F.coalesce(F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("n").cast("double")),
                               z).alias("accuracy"),
                    weighted.alias("weighted_f1"), F.col("f1_1").alias("attack_f1"))


def cross_validate_forest(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Attack-class F1 of the balanced forest per stratified fold, with their mean and population std.

    Standardization and resampling are fitted inside each fold on its training
    part only, so no fold's test rows leak into its training.  Some folds are trained
    at the same time.
    """
    p = stage_table(prepared(spark, root), fresh_path(spark, "prepared"))
    p = stage_table(sampling.stratified_folds(p, folds, "target", SEED), fresh_path(spark, "folds"))

    def evaluate(f: int) -> tuple[int, int, float]:
        train = p.filter(F.col("fold") != f).drop("fold")
        test = p.filter(F.col("fold") == f).drop("fold")
        stats, model, _ = _balanced_fit(train)
        m = evaluation.accuracy_f1(_balanced_scores(stats, model, test)).first()
        return f, int(m["n_test"]), float(m["attack_f1"])

    with ThreadPool(min(folds, FOLDS_AT_ONCE)) as pool:
        results = pool.map(inheritable_thread_target(spark)(evaluate), range(folds))
    scores = [r[2] for r in results]
    mean = sum(scores) / len(scores)
    std = math.sqrt(sum((x - mean) ** 2 for x in scores) / len(scores))
    return spark.createDataFrame([(f, n, a, mean, std) for f, n, a in results],
                                 "fold int, n_rows long, attack_f1 double, mean_f1 double, std_f1 double")
