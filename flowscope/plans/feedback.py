"""Jobs that use the labels given to live flows afterwards: detection rates and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import attack_target, normalized_label
from flowscope.operators import evaluation, forests
from flowscope.operators.ordering import rank_in_blocks
from flowscope.plans.models import load_compact_model, prepared, stage_table
from flowscope.plans.serving import publish_model, serving_folder
from flowscope.plans.topics import flow_messages
from flowscope.sources.tables import fresh_path, read_table
from flowscope.streaming.monitor import POSITION, decoded_flows, score_decoded

#: One fifth of the labelled live flows, the newest, test the models.
TEST_PART = 5
MINUTE = 60_000_000


def latest_labels(labels: DataFrame) -> DataFrame:
    """The label each position was given last; a NULL given last counts, whatever came before."""
    return labels.groupBy(*POSITION).agg(F.max_by("label", "labelled_at").alias("label"))


def live_flows(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable position of the flow topic with zero-filled features."""
    return decoded_flows(flow_messages(spark, root)).filter(~F.col("corrupt")).select(*POSITION, "broker_ts", "features")


def live_detection_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and label given afterwards: how many live flows there were, and how many the served model flags."""
    scored = score_decoded(load_compact_model(spark, root), live_flows(spark, root)).select(*POSITION, "broker_ts", "prediction")
    day = F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / F.lit(24 * 60 * MINUTE)).cast("int")).alias("day")
    labelled = scored.join(latest_labels(read_table(spark, root, "message_labels")), list(POSITION), "left")
    report = labelled.groupBy(day, normalized_label("label").alias("label")).agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("prediction") == 1).alias("flagged"))
    return report.withColumn("flagged_share", F.col("flagged") / F.col("flows"))


def split_by_time(flows: DataFrame, part: int = TEST_PART) -> DataFrame:
    """Adds ``test``: whether a row is among the last of every ``part`` rows by broker time and position, rounded up."""
    n = flows.count()
    ranked = rank_in_blocks(flows, [], F.floor(F.unix_micros("broker_ts") / F.lit(MINUTE)), ["broker_ts", *POSITION], "place")
    return ranked.withColumn("test", F.col("place") > n - -(-n // part)).drop("place")


def retrain_on_live_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fits the served forest again with labelled live flows added, and publishes the better model on the newest of them.

    The candidate, the published copy of the better model and the comparison are stored;
    the saved model that was in use before stays as it is.
    """
    labels = latest_labels(read_table(spark, root, "message_labels")).filter("label is not null")
    live = live_flows(spark, root).join(labels, list(POSITION)).select(*POSITION, "broker_ts", "features", attack_target("label").alias("target"))
    live = stage_table(live, fresh_path(spark, "labelled_live_flows"))
    split = stage_table(split_by_time(live), fresh_path(spark, "live_split"))
    train = prepared(spark, root).select("features", "target").unionByName(split.filter("not test").select("features", "target"))

    folder = serving_folder(spark, root)
    models = {"current": load_compact_model(spark, root), "candidate": forests.fit_compact(train)}
    models["candidate"].write().save(fresh_path(spark, "models", "candidate"))
    found = {}
    for name, model in models.items():
        scored = forests.score(model, split.filter("test"), keep=("target",))
        found[name] = evaluation.class_scores(evaluation.confusion_matrix(scored)).first()
    chosen = "candidate" if found["candidate"].f1_1 > found["current"].f1_1 else "current"
    publish_model(spark, models[chosen], folder)
    rows = [(name, r.n, r.tn, r.fp, r.fn, r.tp, r.f1_1, name == chosen) for name, r in found.items()]
    report = spark.createDataFrame(rows, "model string, n_test long, tn long, fp long, fn long, tp long, attack_f1 double, chosen boolean")
    return stage_table(report.coalesce(1), fresh_path(spark, "models", "retraining_report"))
