"""Random-forest attack classifiers with MLlib.

Two presets: the compact forest served by the live monitor (assembler, scaler
dividing by the sample deviation, 20 trees of depth 8) and the balanced forest
(standardized, SMOTE-resampled training rows, 100 trees of depth 20).  Training
and inference run in the JVM; only model parameters reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.operators.scaling import STANDARDIZED_PREFIX, Stats, standardize_sql
from flowscope.schema import FEATURES
from flowscope.sources.tables import shared_dir

# The served model's forest: Gini impurity, 32 bins, bootstrap, automatic feature subsets.
COMPACT_FOREST = dict(numTrees=20, maxDepth=8, impurity="gini", maxBins=32, featureSubsetStrategy="auto",
                      bootstrap=True, seed=42)
# The balanced trainer's forest: 100 deep trees with at least 4 rows per leaf.  The minimum of
# 10 rows to split a node has no MLlib parameter; minInstancesPerNode bounds leaf size instead.
BALANCED_FOREST = dict(numTrees=100, maxDepth=20, minInstancesPerNode=4, impurity="gini", maxBins=32,
                       featureSubsetStrategy="auto", bootstrap=True, seed=42)
# Execution settings for deep trees: keep each row's node ids cached on the executors (and
# checkpointed) instead of shipping the growing trees every level; larger node batches per pass.
DEEP_TREE_EXECUTION = dict(cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512)


def wide(df: DataFrame, col: str = "features", names: Sequence[str] = FEATURES) -> DataFrame:
    """Replace an ARRAY<DOUBLE> feature column by one double column per feature."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(col)[i].alias(n) for i, n in enumerate(names)])


def compact_pipeline(names: Sequence[str] = FEATURES, label: str = "target", **forest) -> Pipeline:
    params = {**COMPACT_FOREST, **forest}
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep"),
        StandardScaler(inputCol="features", outputCol="scaledFeatures", withStd=True, withMean=False),
        RandomForestClassifier(featuresCol="scaledFeatures", labelCol=label, **params),
    ])


def fit_compact(train: DataFrame, label: str = "target", **forest) -> PipelineModel:
    """Fit the served pipeline on rows with an ARRAY<DOUBLE> ``features`` column."""
    return compact_pipeline(label=label, **forest).fit(wide(train))


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("flow_id", "target")) -> DataFrame:
    """Score rows with an ARRAY<DOUBLE> ``features`` column: prediction and class-1 probability."""
    out = model.transform(wide(rows))
    return out.select(*keep, F.col("prediction"),
                      vector_to_array("probability")[1].alias("attack_probability"))


def fit_kinds(train: DataFrame, label: str = "label", **forest) -> PipelineModel:
    """Fit the served pipeline on the text labels of rows with an ARRAY<DOUBLE> ``features`` column.

    The fitted pipeline names its prediction in a column ``predicted``, so the label names
    are saved with it.
    """
    # One row for each kind of attack.
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    number = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)) - 1
    numbered = train.select("features", number.cast("double").alias("kind"))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return PipelineModel(stages=[*compact_pipeline(label="kind", **forest).fit(wide(numbered)).stages, names])


def name_kinds(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("flow_id", "label")) -> DataFrame:
    """Rows with an ARRAY<DOUBLE> ``features`` column and the label that the model gives them, ``predicted``."""
    return model.transform(wide(rows)).select(*keep, "predicted")


def in_tree_order(rows: DataFrame) -> DataFrame:
    """The same rows (``vec``, ``label``), dealt evenly over the cores, with rows that reach the same leaf of one small tree together.

    Training adds every row to the statistics of one node in each tree.  Rows that are alike
    mostly reach the same nodes, so in this order the statistics stay in the processor's caches.
    """
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", leafCol="leaf", maxDepth=12, minInstancesPerNode=100,
                                  maxMemoryInMB=DEEP_TREE_EXECUTION["maxMemoryInMB"], seed=BALANCED_FOREST["seed"])
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, -(-rows.rdd.getNumPartitions() // cores))
    return tree.fit(rows).transform(rows).repartition(parts).sortWithinPartitions("leaf").select("vec", "label")


def fit_forest(train: DataFrame, label: str = "target", col: str = "features", **forest
               ) -> tuple[RandomForestClassificationModel, float]:
    """Fit a forest on already prepared array features; returns the model and the fit time in seconds."""
    params = {**BALANCED_FOREST, **DEEP_TREE_EXECUTION, **forest}
    rows = train.select(array_to_vector(col).alias("vec"), F.col(label).cast("double").alias("label"))
    shared_dir(train.sparkSession)
    clf = RandomForestClassifier(featuresCol="vec", labelCol="label", **params)
    start = time.perf_counter()
    model = clf.fit(in_tree_order(rows))
    return model, time.perf_counter() - start


def score_forest(model: RandomForestClassificationModel, rows: DataFrame, col: str = "features",
                 keep: Sequence[str] = ("flow_id", "target")) -> DataFrame:
    out = model.transform(rows.withColumn("vec", array_to_vector(col)))
    return out.select(*keep, F.col("prediction"), vector_to_array("probability")[1].alias("attack_probability"))


def standardized_pipeline(stats: Stats, model: RandomForestClassificationModel,
                          names: Sequence[str] = FEATURES) -> PipelineModel:
    """The balanced forest with its standardization, as one saveable pipeline over wide feature columns."""
    std_cols = [STANDARDIZED_PREFIX + n for n in names]
    return PipelineModel(stages=[
        SQLTransformer(statement=standardize_sql(stats, names)),
        VectorAssembler(inputCols=std_cols, outputCol="vec", handleInvalid="keep"),
        model,
    ])


def importances(spark: SparkSession, model, names: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importance of each feature: feature, position, importance (normalized to sum 1)."""
    forest = model.stages[-1] if isinstance(model, PipelineModel) else model
    values = forest.featureImportances.toArray().tolist()
    rows = [(n, i, float(values[i]) if i < len(values) else 0.0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def top_features(importance: DataFrame, k: int = 20) -> DataFrame:
    """The k most important features: rank, feature, importance (ties by feature name)."""
    ranked = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
