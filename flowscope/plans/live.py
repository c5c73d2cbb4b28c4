"""Streaming jobs: the live monitor, its restart behaviour, the archive, scoring and alert texts.

Each job runs a real Structured Streaming query over the landed topic, replayed
as a file stream of broker-time slices (one micro-batch per slice), with its
checkpoint and sinks in a new folder below the shared checkpoint folder.  The
returned DataFrame reads what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.plans.models import compact_model_path, load_compact_model
from flowscope.sources.messages import ALERT_STRUCT
from flowscope.sources.tables import fresh_path, read_table
from flowscope.streaming import alerts as alert_stream
from flowscope.streaming import monitor as mon
from flowscope.streaming.sources import landed_stream, slice_stream, stage_topic_slices

SLICES = 6
#: Files of a micro-batch: at least, and at most however large the topic is.
FEWEST_FILES, MOST_FILES = 2, 64


def replay_through_monitor(spark: SparkSession, root: str, sinks: mon.MonitorSinks, model_path: str | None,
                           stops: tuple[int, ...] = ()) -> None:
    """Replay the landed flow topic through the monitor, stopping and restarting after each slice in ``stops``."""
    messages = read_table(spark, root, "flow_messages")
    topic = sinks.root + "/topic"
    bounds = [*stops, SLICES]
    start = 0
    # As many files as the scan of the topic has tasks, so that each stays small.
    files = max(FEWEST_FILES, -(-messages.rdd.getNumPartitions() // SLICES))
    for stop in bounds:
        stage_topic_slices(messages, topic, SLICES, start, stop, files)
        stream = slice_stream(spark, topic, messages.schema, min(files, MOST_FILES))
        query = mon.run_monitor(stream, sinks, model_path, available_now=True)
        query.awaitTermination()
        start = stop


def _monitored(spark: SparkSession, root: str, stops: tuple[int, ...] = ()) -> mon.MonitorSinks:
    load_compact_model(spark, root)
    sinks = mon.MonitorSinks(fresh_path(spark, "monitor"))
    replay_through_monitor(spark, root, sinks, compact_model_path(spark, root), stops)
    return sinks


def monitor_flow_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live detection over the flow topic; returns the 13 metrics per one-minute broker-time window."""
    sinks = _monitored(spark, root)
    return mon.windowed_metrics(mon.archive(spark, sinks))


def resume_flow_monitor(spark: SparkSession, root: str, stops: tuple[int, ...] = (2, 4)) -> DataFrame:
    """The monitor stopped after some slices and restarted from its checkpoint until the topic is read.

    The windowed metrics equal those of one uninterrupted run.
    """
    sinks = _monitored(spark, root, stops)
    return mon.windowed_metrics(mon.archive(spark, sinks))


def archive_flow_stream(spark: SparkSession, root: str, stops: tuple[int, ...] = (3,)) -> DataFrame:
    """Decoded, zero-filled flows archived by a stream that is stopped and restarted once."""
    sinks = mon.MonitorSinks(fresh_path(spark, "archive"))
    replay_through_monitor(spark, root, sinks, None, stops)
    return mon.archive(spark, sinks).select("kafka_partition", "kafka_offset", "broker_ts", "features")


def score_flow_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable flow-topic message scored by the saved compact model."""
    sinks = _monitored(spark, root)
    return mon.archive(spark, sinks).select("kafka_partition", "kafka_offset", "prediction", "attack_probability")


def per_trigger_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's progress log: per micro-batch records, class split, seconds and records per second."""
    sinks = _monitored(spark, root)
    return mon.progress(spark, sinks).select("run_id", "batch_id", "trigger_ts", "records", "benign", "attack",
                                             "seconds", "records_per_s")


def render_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Consume the alert topic as a stream and render each alert as a notification text."""
    base = fresh_path(spark, "alerts")
    stream = landed_stream(spark, root, "alert_messages")
    query = alert_stream.run_alert_consumer(stream, base + "/rendered", base + "/checkpoint",
                                            alert_stream.file_delivery(base + "/outbox"))
    query.awaitTermination()
    return alert_stream.rendered_alerts(spark, base + "/rendered")


def monitor_points(spark: SparkSession, root: str) -> DataFrame:
    """Metric points stored by a monitor run (one per non-empty micro-batch)."""
    sinks = _monitored(spark, root)
    return mon.points(spark, sinks).select("time", "source", "run_id", "batch_id", *mon.METRICS)


def monitor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts published by a monitor run: one per micro-batch with attacks, keyed by (stream, batch_id)."""
    sinks = _monitored(spark, root)
    metrics = F.from_json("value", ALERT_STRUCT)
    return mon.alerts(spark, sinks).select(F.col("run_id").alias("stream"), F.col("batch_id").cast("long"), metrics.alias("m")).select("stream", "batch_id", "m.*")
