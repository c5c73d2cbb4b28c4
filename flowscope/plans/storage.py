"""Jobs that store flows compactly, each feature in its narrowest type, and read such tables back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.functions import feature_array, is_finite, normalized_label
from flowscope.operators import profiling
from flowscope.plans.common import SQL_NORMALIZED, flow_records, sql_array
from flowscope.schema import FEATURES, LABEL
from flowscope.sources.parquet import read_flow_parquet
from flowscope.sources.tables import fresh_path


def cleaned_flows(records: DataFrame) -> DataFrame:
    """One row for each distinct clean flow of a capture file, with ``n`` copies, and one for all its other rows.

    A row is ``complete`` if it has 76 finite features and a label; only complete rows carry
    features and label (benign spellings unified).  Copies keep their smallest flow id.
    """
    complete = F.forall(feature_array(), is_finite) & F.col(LABEL).isNotNull()
    rows = records.withColumn("complete", complete).select(
        "capture_file", "flow_id", "complete", F.when(F.col("complete"), normalized_label(LABEL)).alias(LABEL),
        *[F.when(F.col("complete"), F.col(c)).alias(c) for c in FEATURES])
    return rows.groupBy("capture_file", "complete", LABEL, *FEATURES).agg(F.min("flow_id").alias("flow_id"), F.count(F.lit(1)).alias("n"))


def write_narrow(flows: DataFrame, path: str) -> None:
    """Writes flows to ``path``, one folder for each capture file, and their schema to ``path``_schema.

    Each feature has the narrowest type that holds all its values.  The schema makes a table
    without rows readable.
    """
    types = {r.feature: r.narrow_type for r in profiling.narrowest_types(flows).collect()}
    narrow = profiling.shrink_types(flows, types).select("flow_id", *FEATURES, LABEL, "capture_file")
    narrow.hint("rebalance", "capture_file").write.mode("overwrite").partitionBy("capture_file").parquet(path)
    flows.sparkSession.createDataFrame([(narrow.schema.json(),)], "schema string").write.mode("overwrite").json(path + "_schema")


def read_narrow(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_narrow`, in its stored types."""
    stored = spark.read.schema("schema string").json(path + "_schema").first().schema
    return spark.read.schema(StructType.fromJson(json.loads(stored))).parquet(path)


def store_clean_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans the exported flows, stores them compactly below ``out`` and reads them back.

    ``out`` is a new folder below the shared checkpoint folder by default.  Row counts per
    capture file after each step are stored beside the table, see :func:`stored_counts`.
    """
    path = out or fresh_path(spark, "narrow_flows")
    steps = cleaned_flows(flow_records(spark, root)).persist()
    try:
        write_narrow(steps.filter("complete"), path)
        counts = steps.groupBy("capture_file").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0)).alias("complete_rows"),
            F.count_if("complete").alias("distinct_rows"))
        counts.write.mode("overwrite").parquet(path + "_counts")
    finally:
        steps.unpersist()
    return read_narrow(spark, path).select("flow_id", "capture_file", feature_array().alias("features"), LABEL)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per capture file of a stored table: all rows, complete ones, and those left after removing copies."""
    return spark.read.schema("capture_file string, rows long, complete_rows long, distinct_rows long").parquet(path + "_counts")


STORE_CLEAN_FLOWS_SQL = f"""
SELECT min(flow_id) AS flow_id, capture_file, features, label
FROM (SELECT flow_id, capture_file, {sql_array("{c} + 0.0")} AS features, {SQL_NORMALIZED.format(x="label")} AS label
      FROM flow_records WHERE label IS NOT NULL AND {" AND ".join(f"coalesce(isfinite({c}), false)" for c in FEATURES)})
GROUP BY capture_file, features, label
"""


def read_mixed_type_flow_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flow files below ``folder``, each in types of its own, as one table; ``source_file`` is the folder that holds a file."""
    flows = read_flow_parquet(spark, folder, name_from="folder")
    return flows.select("source_file", "flow_id", feature_array().alias("features"), LABEL)


MIXED_TYPE_FILES_SQL = f"SELECT capture_file AS source_file, flow_id, {sql_array()} AS features, label FROM flow_records"
