"""Jobs over the stored metric time series: dedup, dashboard series, rollups, alerts, gaps.

The monitoring dashboard shows the last hour of points in 10-second buckets.
Here every series is computed over an explicit observation window, by default
the landed data's period, 2024-03-04 00:00 to 2024-03-09 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import hour_of
from flowscope.operators import timeseries as ts
from flowscope.operators.ordering import previous_in_order
from flowscope.schema import POINT_COLUMNS
from flowscope.sources.tables import fresh_path, read_table
from flowscope.streaming import alerts

UTC = dt.timezone.utc
OBSERVATION_START = dt.datetime(2024, 3, 4, tzinfo=UTC)
OBSERVATION_END = dt.datetime(2024, 3, 9, tzinfo=UTC)
EVERY_SECONDS = 10

FLAGS = ("syn_flags", "ack_flags", "rst_flags", "fin_flags", "psh_flags")


def points(spark: SparkSession, root: str) -> DataFrame:
    """Stored points, one per (run, batch): the earliest write of a replayed batch."""
    return ts.distinct_points(read_table(spark, root, "metric_points").select(*POINT_COLUMNS))


DISTINCT_POINTS_SQL = """
SELECT * FROM metric_points
QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY time) = 1
"""


def distinct_metric_points(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's point once, so that series count every batch once."""
    return points(spark, root)


def recent_points(spark: SparkSession, root: str, now: dt.datetime | None = None,
                  lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Points with now − lookback ≤ time ≤ now; ``now`` defaults to the last stored write."""
    p = points(spark, root)
    if now is None:
        now_us = p.agg(F.unix_micros(F.max("time")).alias("t")).first()["t"]
        if now_us is None:
            return p.limit(0)
    else:
        now_us = ts.epoch_micros(now)
    lo = now_us - int(lookback.total_seconds() * 1_000_000)
    t = F.unix_micros("time")
    return p.filter((t >= F.lit(lo)) & (t <= F.lit(now_us)))


RECENT_POINTS_SQL = f"""
WITH p AS ({DISTINCT_POINTS_SQL})
SELECT * FROM p WHERE time >= (SELECT max(time) FROM p) - INTERVAL 1 HOUR AND time <= (SELECT max(time) FROM p)
"""


def _series(spark, root, aggs, start, end, every):
    return ts.bucket_series(points(spark, root), aggs, start, end, every)


def total_flows_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                       end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """The flow count of the last point in each bucket (not a sum); empty buckets NULL."""
    return _series(spark, root, [ts.last_in_bucket("total_flows")], start, end, every_seconds)


def attack_count_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                        end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """The attack count of the last point in each bucket; empty buckets NULL."""
    return _series(spark, root, [ts.last_in_bucket("attack_count")], start, end, every_seconds)


def tcp_flag_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                    end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """Mean per-batch sum of each TCP flag per bucket."""
    return _series(spark, root, [ts.mean_in_bucket(c) for c in FLAGS], start, end, every_seconds)


def throughput_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                      end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """Unweighted mean of the per-batch packet and byte rates per bucket."""
    aggs = [ts.mean_in_bucket("flow_packets_s"), ts.mean_in_bucket("flow_bytes_s")]
    return _series(spark, root, aggs, start, end, every_seconds)


def packet_length_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                         end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """Mean (not maximum) of the per-batch forward and backward packet-length maxima per bucket."""
    aggs = [ts.mean_in_bucket("fwd_pkt_len_max"), ts.mean_in_bucket("bwd_pkt_len_max")]
    return _series(spark, root, aggs, start, end, every_seconds)


def flow_duration_series(spark: SparkSession, root: str, start: dt.datetime = OBSERVATION_START,
                         end: dt.datetime = OBSERVATION_END, every_seconds: int = EVERY_SECONDS) -> DataFrame:
    """Unweighted mean of the per-batch mean flow duration per bucket, in the stored unit."""
    return _series(spark, root, [ts.mean_in_bucket("flow_duration")], start, end, every_seconds)


def latest_throughput_values(spark: SparkSession, root: str) -> DataFrame:
    """Last non-empty value of the packet-rate and byte-rate series, as the rate panel's legend shows."""
    return ts.latest_values(throughput_series(spark, root), ["flow_packets_s", "flow_bytes_s"])


def threshold_bands(spark: SparkSession, root: str) -> DataFrame:
    """Attack-count buckets coloured by the dashboard thresholds: green from 0, red from 80."""
    return ts.threshold_bands(attack_count_series(spark, root), "attack_count", ((0, "green"), (80, "red")))


def _bucket_sql(select_list: str, last: bool, start=OBSERVATION_START, end=OBSERVATION_END,
                every=EVERY_SECONDS) -> str:
    lo = -(-ts.epoch_micros(start) // (every * 1_000_000))
    hi = -(-ts.epoch_micros(end) // (every * 1_000_000))
    bucket = f"to_timestamp((epoch_us(time) // {every * 1_000_000}) * {every})"
    if last:
        body = f"""SELECT bucket_start, {select_list} FROM (
          SELECT *, {bucket} AS bucket_start FROM p)
          QUALIFY row_number() OVER (PARTITION BY bucket_start ORDER BY time DESC, batch_id DESC, run_id DESC) = 1"""
    else:
        body = f"SELECT {bucket} AS bucket_start, {select_list} FROM p GROUP BY 1"
    return f"""
WITH p AS ({DISTINCT_POINTS_SQL}),
spine AS (SELECT to_timestamp(i * {every}) AS bucket_start FROM range({lo}, {hi}) r(i)),
a AS ({body})
SELECT spine.bucket_start, a.* EXCLUDE (bucket_start) FROM spine LEFT JOIN a USING (bucket_start)
ORDER BY spine.bucket_start
"""


TOTAL_FLOWS_SERIES_SQL = _bucket_sql("total_flows", last=True)
ATTACK_COUNT_SERIES_SQL = _bucket_sql("attack_count", last=True)
TCP_FLAG_SERIES_SQL = _bucket_sql(", ".join(f"avg({c}) AS {c}" for c in FLAGS), last=False)
THROUGHPUT_SERIES_SQL = _bucket_sql("avg(flow_packets_s) AS flow_packets_s, avg(flow_bytes_s) AS flow_bytes_s",
                                    last=False)
PACKET_LENGTH_SERIES_SQL = _bucket_sql(
    "avg(fwd_pkt_len_max) AS fwd_pkt_len_max, avg(bwd_pkt_len_max) AS bwd_pkt_len_max", last=False)
FLOW_DURATION_SERIES_SQL = _bucket_sql("avg(flow_duration) AS flow_duration", last=False)
LATEST_THROUGHPUT_VALUES_SQL = f"""
WITH s AS ({THROUGHPUT_SERIES_SQL}),
u AS (SELECT 'flow_packets_s' AS series, bucket_start, flow_packets_s AS value FROM s
      UNION ALL SELECT 'flow_bytes_s', bucket_start, flow_bytes_s FROM s),
names AS (SELECT * FROM (VALUES ('flow_packets_s'), ('flow_bytes_s')) v(series)),
l AS (SELECT series, bucket_start, value FROM u WHERE value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series ORDER BY bucket_start DESC) = 1)
SELECT names.series, l.bucket_start, l.value FROM names LEFT JOIN l USING (series)
"""
THRESHOLD_BANDS_SQL = f"""
SELECT bucket_start, attack_count,
       CASE WHEN attack_count IS NULL THEN NULL WHEN attack_count >= 80 THEN 'red' ELSE 'green' END AS band
FROM ({ATTACK_COUNT_SERIES_SQL})
"""


def hourly_point_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stored points rolled up to hourly totals per writer tag."""
    p = points(spark, root)
    counts = ["total_flows", "attack_count", "benign_count", *FLAGS]
    return p.groupBy(hour_of("time").alias("hour"), "source").agg(
        F.count(F.lit(1)).alias("points"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in counts],
        F.max("fwd_pkt_len_max").alias("max_fwd_pkt_len"),
        F.max("bwd_pkt_len_max").alias("max_bwd_pkt_len"),
    )


HOURLY_POINT_ROLLUP_SQL = f"""
SELECT to_timestamp((epoch_us(time) // 3600000000) * 3600) AS hour, source, CAST(count(*) AS BIGINT) AS points,
       {", ".join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in
                  ["total_flows", "attack_count", "benign_count", *FLAGS])},
       max(fwd_pkt_len_max) AS max_fwd_pkt_len, max(bwd_pkt_len_max) AS max_bwd_pkt_len
FROM ({DISTINCT_POINTS_SQL}) GROUP BY 1, 2
"""


def attack_alert_points(spark: SparkSession, root: str, min_attacks: int = 1) -> DataFrame:
    """The alerts the stored series implies: each distinct batch point with at least one attack."""
    p = ts.filled_point_metrics(points(spark, root))
    return p.filter(F.col("attack_count") >= F.lit(min_attacks))


ATTACK_ALERT_POINTS_SQL = f"""
SELECT time, source, run_id, batch_id,
       {", ".join(f"coalesce({c}, 0) AS {c}" for c in
                  ["total_flows", "attack_count", "benign_count", *FLAGS])},
       {", ".join(f"coalesce({c}, 0.0) AS {c}" for c in
                  ["flow_packets_s", "flow_bytes_s", "fwd_pkt_len_max", "bwd_pkt_len_max", "flow_duration"])}
FROM ({DISTINCT_POINTS_SQL}) WHERE coalesce(attack_count, 0) >= 1
"""


def publish_attack_alerts(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Publish one alert message for every stored batch with attacks, keyed by run and batch; returns the messages.

    They go to the alert topic when Kafka options are given, otherwise to a table at ``out``
    (a new folder below the shared checkpoint folder by default).
    """
    messages = alerts.alert_messages(attack_alert_points(spark, root))
    path = out or fresh_path(spark, "attack_alerts")
    alerts.publish_alerts(messages, path, kafka_options)
    published = messages if kafka_options else spark.read.schema(messages.schema).parquet(path)
    return published.select("run_id", "batch_id", "value")


def stream_outage_gaps(spark: SparkSession, root: str, gap_seconds: float = 60.0,
                       batch_block: int = 4096) -> DataFrame:
    """Stops of each streaming run: consecutive points (by batch id) more than ``gap_seconds`` apart."""
    p = points(spark, root).select("run_id", "batch_id", "time")
    p = previous_in_order(p, ["run_id"], F.floor(F.col("batch_id") / F.lit(batch_block)), "batch_id", ["time"])
    gap = (F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0)
    return (p.filter(F.col("prev_batch_id").isNotNull())
            .select("run_id", F.col("prev_batch_id").alias("from_batch"), F.col("batch_id").alias("to_batch"),
                    F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    gap.alias("gap_seconds"))
            .filter(F.col("gap_seconds") > F.lit(float(gap_seconds))))


STREAM_OUTAGE_GAPS_SQL = f"""
WITH p AS ({DISTINCT_POINTS_SQL}),
l AS (SELECT run_id, lag(batch_id) OVER w AS from_batch, batch_id AS to_batch,
             lag(time) OVER w AS gap_start, time AS gap_end
      FROM p WINDOW w AS (PARTITION BY run_id ORDER BY batch_id))
SELECT run_id, from_batch, to_batch, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM l WHERE from_batch IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 60
"""
