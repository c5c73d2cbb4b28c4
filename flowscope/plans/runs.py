"""Jobs over the streaming progress log: per-batch and per-run throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.sources.tables import read_table


def _seconds(ms: str = "duration_ms"):
    return F.col(ms) / F.lit(1000.0)


def _per_second(n, secs):
    return F.coalesce(F.try_divide(n.cast("double"), secs), F.lit(0.0))


def batch_throughput_table(progress: DataFrame) -> DataFrame:
    """Per non-empty batch: records, class split, seconds and records per second (0 if no time passed)."""
    p = progress.dropDuplicates(["run_id", "batch_id"]).filter(F.col("num_input_rows") != 0)
    return p.select(
        "run_id", "batch_id", "trigger_ts",
        F.col("num_input_rows").alias("records"),
        F.col("benign_rows").alias("benign"),
        F.col("attack_rows").alias("attack"),
        _seconds().alias("seconds"),
        _per_second(F.col("num_input_rows"), _seconds()).alias("records_per_s"),
    )


def batch_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch throughput of the logged streaming runs."""
    return batch_throughput_table(read_table(spark, root, "batch_progress"))


BATCH_THROUGHPUT_SQL = """
SELECT run_id, batch_id, trigger_ts, num_input_rows AS records, benign_rows AS benign, attack_rows AS attack,
       duration_ms / 1000.0 AS seconds,
       CASE WHEN duration_ms = 0 THEN 0.0 ELSE num_input_rows / (duration_ms / 1000.0) END AS records_per_s
FROM (SELECT * FROM batch_progress QUALIFY row_number() OVER (PARTITION BY run_id, batch_id) = 1)
WHERE num_input_rows <> 0
"""


def run_throughput_summary_table(progress: DataFrame) -> DataFrame:
    """Per run: batches, empty batches, records, attacks, busy seconds, overall rate, first and last trigger."""
    records = F.sum("num_input_rows").cast("long")
    seconds = F.sum(_seconds())
    return progress.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("num_input_rows") == 0).alias("empty_batches"),
        records.alias("records"),
        F.sum(F.coalesce(F.col("attack_rows"), F.lit(0))).cast("long").alias("attack"),
        seconds.alias("seconds"),
        F.min("trigger_ts").alias("first_trigger"),
        F.max("trigger_ts").alias("last_trigger"),
    ).select("run_id", "batches", "empty_batches", "records", "attack", "seconds",
             _per_second(F.col("records"), F.col("seconds")).alias("records_per_s"),
             "first_trigger", "last_trigger")


def run_throughput_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each logged streaming run."""
    return run_throughput_summary_table(read_table(spark, root, "batch_progress"))


RUN_THROUGHPUT_SUMMARY_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS batches, CAST(count_if(num_input_rows = 0) AS BIGINT) AS empty_batches,
       CAST(sum(num_input_rows) AS BIGINT) AS records, CAST(sum(coalesce(attack_rows, 0)) AS BIGINT) AS attack,
       sum(duration_ms / 1000.0) AS seconds,
       CASE WHEN sum(duration_ms / 1000.0) = 0 THEN 0.0 ELSE sum(num_input_rows) / sum(duration_ms / 1000.0) END
         AS records_per_s,
       min(trigger_ts) AS first_trigger, max(trigger_ts) AS last_trigger
FROM batch_progress GROUP BY run_id
"""
