"""The live flow monitor: decode, score, archive, measure and alert per micro-batch.

Each micro-batch of the flow topic is handled by one ``foreachBatch`` call:

1. positions landed twice inside the batch collapse to one (a position never
   spans two batches, see :mod:`flowscope.streaming.sources`);
2. payloads are decoded; corrupt ones are written to the quarantine table and
   neither scored nor counted;
3. features are zero-filled (NULL, NaN and ±Infinity become 0.0) and scored by
   the saved compact model inside the JVM;
4. every scored row is archived under ``batch_id=<n>``;
5. the 13 traffic metrics are aggregated; a batch with flows stores one metric
   point, and a batch with attacks publishes one alert **before** the point is
   written; each carries the key (stream, batch_id);
6. one progress row (records read, corrupt and repeated ones included, class split,
   seconds, records per second) is logged.

Every write replaces the folder of its batch, so a batch replayed after a
failure or restart rewrites the same rows instead of adding duplicates; any
failed write raises and fails the batch, which the query then retries from its
checkpointed offsets.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.functions import floor_time, zero_if_not_finite
from flowscope.operators.metrics import METRIC_INPUTS, finalize_metrics, traffic_metrics
from flowscope.schema import FEATURES, METRICS
from flowscope.sources.messages import FLOW_STRUCT, decode_columns, distinct_positions, parse_values, require_fields
from flowscope.streaming.alerts import alert_messages, publish_alerts

POSITION = ("kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class MonitorSinks:
    """Where the monitor writes; each folder gets one sub-folder per micro-batch."""

    root: str
    stream: str = "flow_monitor"
    source: str = "spark_streaming"
    #: Options of the alert topic, when a broker takes the alerts.
    alert_topic: dict | None = None

    @property
    def archive(self) -> str:
        return self.root + "/archive"

    @property
    def points(self) -> str:
        return self.root + "/points"

    @property
    def alerts(self) -> str:
        return self.root + "/alerts"

    @property
    def quarantine(self) -> str:
        return self.root + "/quarantine"

    @property
    def progress(self) -> str:
        return self.root + "/progress"

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def decoded_flows(batch: DataFrame) -> DataFrame:
    """One row per position: broker time, corrupt flag, reason, value text and 76 zero-filled features."""
    d = decode_columns("value")
    return parse_values(distinct_positions(batch, ("topic", *POSITION))).select(
        *POSITION, "broker_ts", d["corrupt"].alias("corrupt"), d["reason"].alias("reason"),
        F.make_valid_utf8(F.col("_text")).alias("value_text"),
        F.transform(d["features"], zero_if_not_finite).alias("features"))


def score_decoded(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Score zero-filled flows: positions, broker time, features, prediction, attack_probability."""
    wide = flows.select(*POSITION, "broker_ts", F.col("features").alias("flow_features"),
                        *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)])
    out = model.transform(wide)
    return out.select(*POSITION, "broker_ts", F.col("flow_features").alias("features"), "prediction",
                      vector_to_array("probability")[1].alias("attack_probability"))


def _metric_inputs(scored: DataFrame) -> DataFrame:
    idx = {n: i for i, n in enumerate(FEATURES)}
    return scored.select("broker_ts", "prediction", *[F.col("features")[idx[c]].alias(c) for c in METRIC_INPUTS])


def handle_batch(model: PipelineModel | None, sinks: MonitorSinks):
    """The ``foreachBatch`` function of the monitor (archive only when ``model`` is None)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        read = Observation()
        flows = decoded_flows(batch.observe(read, F.count(F.lit(1)).alias("records"))).persist()
        try:
            _write_batch(flows.filter("corrupt").select(*POSITION, "broker_ts", "reason", "value_text"),
                         sinks.quarantine, batch_id)
            good = flows.filter(~F.col("corrupt")).select(*POSITION, "broker_ts", "features")
            if model is None:
                _write_batch(good, sinks.archive, batch_id)
                return
            scored = score_decoded(model, good).persist()
            try:
                _write_batch(scored, sinks.archive, batch_id)
                metrics = finalize_metrics(traffic_metrics(_metric_inputs(scored))).persist()
                stamped = metrics.select(
                    F.current_timestamp().alias("time"), F.lit(sinks.source).alias("source"),
                    F.lit(sinks.stream).alias("run_id"), F.lit(batch_id).cast("long").alias("batch_id"), *METRICS)
                non_empty = stamped.filter(F.col("total_flows") > 0)
                alert = alert_messages(non_empty.filter(F.col("attack_count") >= 1)).drop("batch_id")
                publish_alerts(alert, f"{sinks.alerts}/batch_id={batch_id}", sinks.alert_topic)
                _write_batch(non_empty, sinks.points, batch_id)
                row = metrics.first()
                seconds = time.time() - started
                records = read.get["records"]
                progress = batch.sparkSession.createDataFrame(
                    [(sinks.stream, int(batch_id), records, row["benign_count"], row["attack_count"], seconds,
                      records / seconds if seconds > 0 else 0.0)],
                    "run_id string, batch_id long, records long, benign long, attack long, seconds double, "
                    "records_per_s double").withColumn("trigger_ts", F.current_timestamp())
                _write_batch(progress, sinks.progress, batch_id)
                metrics.unpersist()
            finally:
                scored.unpersist()
        finally:
            flows.unpersist()
    return handle


def load_model(path: str) -> PipelineModel:
    """Load the saved compact model at start-up; raises (stopping the monitor) if it cannot be read."""
    return PipelineModel.load(path)


def run_monitor(messages: DataFrame, sinks: MonitorSinks, model_path: str | None,
                available_now: bool = True, processing_time: str | None = None, schema: StructType = FLOW_STRUCT):
    """Start the monitor on a streaming DataFrame of topic messages; returns the StreamingQuery.

    Fails, naming the missing features, if the topic's declared ``schema`` lacks any that the model reads.
    """
    require_fields(schema)
    model = load_model(model_path) if model_path else None
    w = messages.writeStream.foreachBatch(handle_batch(model, sinks)).option("checkpointLocation", sinks.checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(folder + "/batch_id=*")


def archive(spark: SparkSession, sinks: MonitorSinks) -> DataFrame:
    return _read(spark, sinks.archive)


def points(spark: SparkSession, sinks: MonitorSinks) -> DataFrame:
    return _read(spark, sinks.points)


def progress(spark: SparkSession, sinks: MonitorSinks) -> DataFrame:
    return _read(spark, sinks.progress)


def alerts(spark: SparkSession, sinks: MonitorSinks) -> DataFrame:
    """Published alert messages: run_id, key, value, batch_id."""
    return _read(spark, sinks.alerts)


def windowed_metrics(archived: DataFrame, seconds: int = 60) -> DataFrame:
    """The 13 metrics per epoch-aligned broker-time window over the archived, scored flows."""
    rows = _metric_inputs(archived)
    return traffic_metrics(rows, by=[floor_time("broker_ts", seconds).alias("window_start")])
