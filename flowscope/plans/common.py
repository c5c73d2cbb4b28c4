"""Pieces shared by the job definitions and their DuckDB check statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.schema import FEATURES
from flowscope.sources.tables import read_table

FEATURE_LIST_SQL = ", ".join(FEATURES)


def sql_array(template: str = "{c}") -> str:
    """A DuckDB list literal of the 76 features, each written through ``template``."""
    return "[" + ", ".join(template.format(c=c) for c in FEATURES) + "]"


# DuckDB expressions mirroring the column functions, for the check statements.
SQL_BENIGN = "lower(trim({x})) = 'benign'"
SQL_TARGET = "CASE WHEN lower(trim({x})) = 'benign' THEN 0.0 ELSE 1.0 END"
SQL_NORMALIZED = "CASE WHEN lower(trim({x})) = 'benign' THEN 'Benign' ELSE trim({x}) END"
SQL_ZERO_NONFINITE = "CASE WHEN isfinite({c}) THEN {c} ELSE 0.0 END"
SQL_ZERO_MISSING = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
SQL_HOUR = "to_timestamp((epoch_us({x}) // 3600000000) * 3600)"

# The prepared model-input table P: one row per flow id, finite rates, zero-filled features.
PREPARED_SQL = f"""
SELECT flow_id, {", ".join(SQL_ZERO_MISSING.format(c=c) + " AS " + c for c in FEATURES)},
       {SQL_TARGET.format(x="label")} AS target
FROM (SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id) = 1) f
WHERE flow_bytes_s IS NOT NULL AND flow_packets_s IS NOT NULL
  AND flow_bytes_s NOT IN ('inf'::DOUBLE, '-inf'::DOUBLE)
  AND flow_packets_s NOT IN ('inf'::DOUBLE, '-inf'::DOUBLE)
"""


def flow_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_records")
