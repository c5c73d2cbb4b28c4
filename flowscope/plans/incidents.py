"""Attack incidents and feature drift: what happened in the traffic, and whether it still looks like the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import feature_array, normalized_label
from flowscope.operators import drift
from flowscope.operators.cleaning import one_row_per_flow
from flowscope.operators.sessions import gap_sessions
from flowscope.plans.common import SQL_NORMALIZED, flow_records
from flowscope.plans.topics import flow_messages
from flowscope.schema import BENIGN, FEATURES
from flowscope.sources import messages as msg

GAP_SECONDS = 600


def attack_incidents(spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """When each attack of a kind began and ended over all capture files, with its flows, ports and files.

    Flows of one label that start at most ``gap_seconds`` after the one before belong together.
    """
    flows = flow_records(spark, root).select("flow_id", normalized_label("label").alias("label"), "flow_start", "dst_port", "capture_file")
    attacks = one_row_per_flow(flows.filter((F.col("label") != BENIGN) & F.col("flow_start").isNotNull()))
    found = gap_sessions(attacks, "label", "flow_start", gap_seconds, ("dst_port", "capture_file"))
    return found.select("label", F.col("start").alias("incident_start"), F.col("end").alias("incident_end"), F.col("events").alias("flows"),
                        F.col("dst_port").alias("ports"), F.col("capture_file").alias("capture_files"))


ATTACK_INCIDENTS_SQL = f"""
WITH f AS (SELECT DISTINCT flow_id, {SQL_NORMALIZED.format(x="label")} AS label, flow_start, dst_port, capture_file FROM flow_records),
a AS (SELECT *, coalesce(flow_start - lag(flow_start) OVER w > INTERVAL {GAP_SECONDS} SECOND, true) AS begins
      FROM f WHERE label <> '{BENIGN}' AND flow_start IS NOT NULL WINDOW w AS (PARTITION BY label ORDER BY flow_start, flow_id)),
i AS (SELECT *, count_if(begins) OVER (PARTITION BY label ORDER BY flow_start, flow_id ROWS UNBOUNDED PRECEDING) AS incident FROM a)
SELECT label, min(flow_start) AS incident_start, max(flow_start) AS incident_end, count(*) AS flows,
       count(DISTINCT dst_port) AS ports, count(DISTINCT capture_file) AS capture_files
FROM i GROUP BY label, incident
"""


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: how far its distribution in live traffic is from that in the exported flows, with counts of usable and missing values."""
    exported = one_row_per_flow(flow_records(spark, root).select("flow_id", *FEATURES)).select(feature_array().alias("features"))
    live = msg.decode_flow_messages(msg.distinct_positions(flow_messages(spark, root))).filter(~F.col("corrupt")).select("features")
    found = drift.distribution_distances(exported, live)
    names = spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
    count = [F.coalesce(F.col(f"{c}_{what}"), F.lit(0).cast("long")).alias(f"{name}_{what}")
             for what in ("values", "missing") for c, name in (("one", "exported"), ("two", "live"))]
    return names.join(F.broadcast(found), "position", "left").select("feature", "position", *count, "distance")
