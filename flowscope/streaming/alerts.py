"""Alert notifications: render each alert of the alert topic as a Markdown text and deliver it.

The consumer is a streaming query.  Each micro-batch renders its alerts with
built-in string functions, writes them to the rendered table keyed by batch, and
hands the texts to a delivery callback; a failed delivery is logged and recorded
but does not stop the consumer.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import two_decimals
from flowscope.schema import ALERT_FIELDS, COUNT_METRICS, METRICS
from flowscope.sources.messages import decode_alerts

log = logging.getLogger(__name__)

# Bullet captions of the notification, one per field of ALERT_FIELDS.
CAPTIONS = {
    "total_flows": "Flows in batch",
    "attack_count": "Flows flagged as attacks",
    "fwd_pkt_len_max": "Largest forward packet (bytes)",
    "flow_duration": "Mean flow duration ({unit})",
    "flow_packets_s": "Mean packets per second",
    "flow_bytes_s": "Mean bytes per second",
    "syn_flags": "SYN flags",
    "rst_flags": "RST flags",
    "ack_flags": "ACK flags",
    "fin_flags": "FIN flags",
    "psh_flags": "PSH flags",
}


def _printed(c: str):
    if c in COUNT_METRICS:
        return F.coalesce(F.col(c).cast("string"), F.lit("0"))
    return two_decimals(c)


def render_alerts(alerts: DataFrame, duration_unit: str = "µs") -> DataFrame:
    """Alert-topic rows → kafka_offset, values ('|'-joined fields) and text (Markdown).

    Rows whose value is NULL, empty or not a JSON object are skipped; missing
    fields print as 0 or 0.00.
    """
    decoded = decode_alerts(alerts)
    printed = {c: _printed(c) for c in ALERT_FIELDS}
    lines = [F.lit("*Intrusion alert: attack traffic in the latest batch*"), F.lit("")]
    for c in ALERT_FIELDS:
        lines.append(F.concat(F.lit("- " + CAPTIONS[c].format(unit=duration_unit) + ": "), printed[c]))
    lines += [F.lit(""), F.lit("_Open the monitoring dashboard for the full series._")]
    return decoded.select(
        "kafka_offset",
        F.concat_ws("|", *[printed[c] for c in ALERT_FIELDS]).alias("values"),
        F.concat_ws("\n", *lines).alias("text"),
    )


def alert_messages(points: DataFrame) -> DataFrame:
    """One message for each metric point: run_id, batch_id, ``key`` (run and batch) and ``value``, a JSON object of the 13 metrics.

    Doubles are spelled so that reading them gives the same value; infinite ones are the bare
    word ``Infinity``, which the JSON functions would put in quotes.
    """
    fields = [F.concat(F.lit(f'"{c}":'), F.col(c).cast("string")) for c in METRICS]
    return points.select("run_id", "batch_id", F.concat_ws("/", "run_id", "batch_id").alias("key"),
                         F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")).alias("value"))


def publish_alerts(messages: DataFrame, path: str, kafka_options: dict | None = None) -> None:
    """Publishes keyed messages to the alert topic (Kafka options given) or as a table at ``path``; returns when all are delivered."""
    if kafka_options:
        messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")).write.format("kafka").options(**kafka_options).save()
    else:
        messages.write.mode("overwrite").parquet(path)


def file_delivery(path: str) -> Callable[[DataFrame, int], None]:
    """A delivery callback that appends each batch's texts to a notification folder, keyed by batch."""
    def deliver(texts: DataFrame, batch_id: int) -> None:
        texts.select("text").write.mode("overwrite").text(f"{path}/batch_id={batch_id}")
    return deliver


def run_alert_consumer(alerts_stream: DataFrame, rendered_path: str, checkpoint: str,
                       deliver: Callable[[DataFrame, int], None] | None = None, available_now: bool = True,
                       duration_unit: str = "µs"):
    """Start the consumer: render, store keyed by batch (idempotent on replay), then deliver."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rendered = render_alerts(batch, duration_unit).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rendered.persist()
        try:
            rendered.write.mode("overwrite").parquet(f"{rendered_path}/batch_id={batch_id}")
            if deliver is not None:
                try:
                    deliver(rendered, batch_id)
                except Exception:
                    log.exception("alert delivery failed for batch %s; the consumer goes on", batch_id)
        finally:
            rendered.unpersist()

    w = alerts_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def rendered_alerts(spark: SparkSession, rendered_path: str) -> DataFrame:
    """The rendered table written by the consumer, in topic order."""
    return (spark.read.option("basePath", rendered_path).parquet(rendered_path)
            .select("kafka_offset", "values", "text").orderBy("kafka_offset"))
