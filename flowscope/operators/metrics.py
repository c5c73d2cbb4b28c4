"""The monitor's 13 traffic metrics over scored flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.schema import COUNT_METRICS, METRICS


def traffic_metric_columns(prediction: str = "prediction") -> list[Column]:
    """Aggregate expressions for the 13 metrics.

    Flows are scored rows holding the snake_case feature columns and a 0/1
    prediction.  Flag sums are truncated to integers; rates and duration are means
    over all flows; packet lengths are maxima.
    """
    p = F.col(prediction)

    def flag_sum(c: str) -> Column:
        return F.sum(c).try_cast("long")

    return [
        F.count(F.lit(1)).alias("total_flows"),
        F.count_if(p == 1).alias("attack_count"),
        F.count_if(p == 0).alias("benign_count"),
        flag_sum("syn_flag_count").alias("syn_flags"),
        flag_sum("ack_flag_count").alias("ack_flags"),
        flag_sum("rst_flag_count").alias("rst_flags"),
        flag_sum("fin_flag_count").alias("fin_flags"),
        flag_sum("psh_flag_count").alias("psh_flags"),
        F.avg("flow_packets_s").alias("flow_packets_s"),
        F.avg("flow_bytes_s").alias("flow_bytes_s"),
        F.max("fwd_packet_length_max").alias("fwd_pkt_len_max"),
        F.max("bwd_packet_length_max").alias("bwd_pkt_len_max"),
        F.avg("flow_duration").alias("flow_duration"),
    ]


METRIC_INPUTS = (
    "syn_flag_count", "ack_flag_count", "rst_flag_count", "fin_flag_count", "psh_flag_count",
    "flow_packets_s", "flow_bytes_s", "fwd_packet_length_max", "bwd_packet_length_max",
    "flow_duration",
)


def traffic_metrics(scored: DataFrame, by: Sequence[Column | str] = (), prediction: str = "prediction") -> DataFrame:
    """The 13 metrics per group (a batch id, an hour, a window) or over the whole input.

    One aggregation: partial per partition, final after a shuffle of one small row
    per group and partition.
    """
    cols = traffic_metric_columns(prediction)
    if by:
        return scored.groupBy(*by).agg(*cols)
    return scored.agg(*cols)


def finalize_metrics(metrics: DataFrame) -> DataFrame:
    """Stored form of a metrics row: NULL counts become 0, NULL rates 0.0."""
    out = []
    for c in metrics.columns:
        if c in COUNT_METRICS:
            out.append(F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c))
        elif c in METRICS:
            out.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return metrics.select(*out)
