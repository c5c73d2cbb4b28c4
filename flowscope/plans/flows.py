"""Jobs over exported flow records: labels, value cleaning, profiles and hourly traffic.

Each job takes a SparkSession and the data folder holding the landed tables and
returns a lazy DataFrame.  Where a job's result is exactly defined, a DuckDB
statement over the same tables (registered as views under their names) states it
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import (
    attack_target,
    feature_array,
    finite_or_null,
    hour_of,
    is_benign,
    normalized_label,
    zero_if_missing,
    zero_if_not_finite,
)
from flowscope.operators import cleaning, profiling, sampling
from flowscope.operators.metrics import METRIC_INPUTS, traffic_metrics
from flowscope.plans.common import (
    SQL_HOUR,
    SQL_NORMALIZED,
    SQL_TARGET,
    SQL_ZERO_MISSING,
    SQL_ZERO_NONFINITE,
    flow_records,
    sql_array,
)
from flowscope.schema import FEATURES, LABEL

ROW_COLUMNS = ("flow_id", "capture_file", "flow_start", "dst_port")


def _as_rows(df: DataFrame, transform=None) -> DataFrame:
    """flow_id, capture_file, flow_start, dst_port, features (array), label."""
    return df.select(*ROW_COLUMNS, feature_array(FEATURES, transform).alias("features"), LABEL)


# ---------------------------------------------------------------- labels

def binary_target(spark: SparkSession, root: str) -> DataFrame:
    """Every flow row with its binary attack target (0.0 benign, 1.0 otherwise)."""
    return flow_records(spark, root).select("flow_id", LABEL, attack_target(LABEL).alias("target"))


BINARY_TARGET_SQL = f"SELECT flow_id, label, {SQL_TARGET.format(x='label')} AS target FROM flow_records"


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw label spelling with its unified form, binary target and row count."""
    df = flow_records(spark, root)
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        LABEL,
        normalized_label(LABEL).alias("normalized"),
        F.when(is_benign(LABEL), F.lit(0)).otherwise(F.lit(1)).alias("target"),
        "rows",
    )


NORMALIZE_LABELS_SQL = f"""
SELECT label, {SQL_NORMALIZED.format(x='label')} AS normalized,
       CAST(CASE WHEN lower(trim(label)) = 'benign' THEN 0 ELSE 1 END AS INTEGER) AS target,
       CAST(count(*) AS BIGINT) AS rows
FROM flow_records GROUP BY label
"""

# ---------------------------------------------------------------- value policies


def nullify_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Every flow row with NaN and ±Infinity features turned into NULL."""
    return _as_rows(flow_records(spark, root), finite_or_null)


NULLIFY_NON_FINITE_SQL = f"""
SELECT flow_id, capture_file, flow_start, dst_port,
       {sql_array('CASE WHEN isfinite({c}) THEN {c} END')} AS features, label
FROM flow_records
"""


def drop_incomplete_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flow rows whose 76 features are present and finite and whose label is present."""
    return _as_rows(cleaning.drop_incomplete(flow_records(spark, root)))


DROP_INCOMPLETE_FLOWS_SQL = f"""
SELECT flow_id, capture_file, flow_start, dst_port, {sql_array()} AS features, label
FROM flow_records
WHERE label IS NOT NULL AND {" AND ".join(f"coalesce(isfinite({c}), false)" for c in FEATURES)}
"""


def filter_infinite_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flow rows whose byte and packet rates are present and not infinite (NaN passes)."""
    return _as_rows(cleaning.filter_infinite_rates(flow_records(spark, root)))


FILTER_INFINITE_RATES_SQL = f"""
SELECT flow_id, capture_file, flow_start, dst_port, {sql_array()} AS features, label
FROM flow_records
WHERE flow_bytes_s IS NOT NULL AND flow_packets_s IS NOT NULL
  AND flow_bytes_s NOT IN ('inf'::DOUBLE, '-inf'::DOUBLE)
  AND flow_packets_s NOT IN ('inf'::DOUBLE, '-inf'::DOUBLE)
"""


def fill_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Every flow row's features with NULL and NaN zero-filled; infinities stay."""
    df = flow_records(spark, root)
    return df.select("flow_id", feature_array(FEATURES, zero_if_missing).alias("features"))


FILL_MISSING_FEATURES_SQL = f"SELECT flow_id, {sql_array(SQL_ZERO_MISSING)} AS features FROM flow_records"

# ---------------------------------------------------------------- profiles


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per capture file and normalized label."""
    return profiling.class_distribution(flow_records(spark, root))


CLASS_DISTRIBUTION_SQL = f"""
SELECT capture_file, {SQL_NORMALIZED.format(x='label')} AS label, CAST(count(*) AS BIGINT) AS rows
FROM flow_records GROUP BY ALL
"""


def imbalance_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Benign and attack flow counts (one row per flow id) and their ratio."""
    benign_flag = F.coalesce(is_benign(LABEL), F.lit(False))
    flows = cleaning.one_row_per_flow(flow_records(spark, root).select("flow_id", benign_flag.alias("_benign")))
    benign = F.count_if(F.col("_benign"))
    attack = F.count_if(~F.col("_benign"))
    return flows.agg(benign.alias("benign_rows"), attack.alias("attack_rows")).select(
        "benign_rows", "attack_rows",
        F.try_divide(F.col("benign_rows").cast("double"), F.col("attack_rows").cast("double")).alias("ratio"))


IMBALANCE_RATIO_SQL = """
WITH f AS (SELECT flow_id, any_value(label) AS label FROM flow_records GROUP BY flow_id),
c AS (SELECT CAST(count_if(coalesce(lower(trim(label)) = 'benign', false)) AS BIGINT) AS benign_rows,
             CAST(count_if(NOT coalesce(lower(trim(label)) = 'benign', false)) AS BIGINT) AS attack_rows FROM f)
SELECT benign_rows, attack_rows,
       CASE WHEN attack_rows = 0 THEN NULL ELSE benign_rows / attack_rows END AS ratio FROM c
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (NULL or NaN) per column of the flow table, with the total."""
    return profiling.null_profile(flow_records(spark, root))


def _null_profile_sql() -> str:
    cols = ["flow_id", "capture_file", "flow_start", "dst_port", *FEATURES, LABEL]
    parts = []
    for c in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in FEATURES else "")
        parts.append(f"SELECT '{c}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS missing FROM flow_records")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH p AS ({union})
SELECT column_name, missing, CAST(sum(missing) OVER () AS BIGINT) AS total_missing
FROM p QUALIFY missing > 0
"""


NULL_PROFILE_SQL = _null_profile_sql()


def infinity_profile(spark: SparkSession, root: str) -> DataFrame:
    """±Infinity cells per feature that has any, with the total."""
    return profiling.infinity_profile(flow_records(spark, root))


def _infinity_profile_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count_if({c} = 'inf'::DOUBLE) AS BIGINT) AS pos_inf, "
        f"CAST(count_if({c} = '-inf'::DOUBLE) AS BIGINT) AS neg_inf FROM flow_records"
        for c in FEATURES
    ]
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH p AS ({union})
SELECT column_name, pos_inf, neg_inf, CAST(sum(pos_inf + neg_inf) OVER () AS BIGINT) AS total_inf
FROM p QUALIFY pos_inf + neg_inf > 0
"""


INFINITY_PROFILE_SQL = _infinity_profile_sql()


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, classes of copies and duplicates beyond the first, per capture file."""
    return profiling.duplicate_count(flow_records(spark, root))


DUPLICATE_COUNT_SQL = f"""
WITH c AS (SELECT capture_file, count(*) AS n FROM flow_records GROUP BY capture_file, label, {", ".join(FEATURES)})
SELECT capture_file, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicates
FROM c GROUP BY capture_file
"""


def drop_duplicate_flows(spark: SparkSession, root: str) -> DataFrame:
    """One row per class of copies within each capture file, keeping the smallest flow id."""
    dedup = cleaning.drop_duplicate_flows(flow_records(spark, root))
    return dedup.select("flow_id", "capture_file", feature_array().alias("features"), LABEL)


DROP_DUPLICATE_FLOWS_SQL = f"""
SELECT min(flow_id) AS flow_id, capture_file, {sql_array()} AS features, label
FROM flow_records GROUP BY capture_file, label, {", ".join(FEATURES)}
"""


def capture_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per capture file: repeats, copies, missing, infinite, late rows."""
    return profiling.capture_quality(flow_records(spark, root))


CAPTURE_QUALITY_REPORT_SQL = f"""
WITH base AS (
  SELECT capture_file, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) - count(DISTINCT flow_id) AS BIGINT) AS repeats,
         CAST(count_if({" OR ".join(f"{c} IS NULL OR isnan({c})" for c in FEATURES)}) AS BIGINT) AS rows_missing,
         CAST(count_if({" OR ".join(f"coalesce(isinf({c}), false)" for c in FEATURES)}) AS BIGINT) AS rows_infinite,
         CAST(count_if(label IS NULL) AS BIGINT) AS null_labels,
         CAST(count_if(flow_start IS NULL) AS BIGINT) AS null_starts
  FROM flow_records GROUP BY capture_file),
copies AS (
  SELECT capture_file, CAST(sum(n) - count(*) AS BIGINT) AS copies
  FROM (SELECT capture_file, count(*) AS n FROM flow_records GROUP BY capture_file, label, {", ".join(FEATURES)})
  GROUP BY capture_file),
ids AS (SELECT capture_file, flow_id, count(*) AS n, max(flow_start) AS flow_start
        FROM flow_records GROUP BY capture_file, flow_id),
late AS (
  SELECT capture_file, CAST(sum(CASE WHEN flow_start < before THEN n ELSE 0 END) AS BIGINT) AS late_rows
  FROM (SELECT *, max(flow_start) OVER (PARTITION BY capture_file ORDER BY flow_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM ids)
  GROUP BY capture_file)
SELECT b.capture_file, rows, repeats, copies, rows_missing, rows_infinite, null_labels, null_starts, late_rows
FROM base b JOIN copies USING (capture_file) JOIN late USING (capture_file)
"""

# ---------------------------------------------------------------- hourly traffic


def _hourly_scored(spark: SparkSession, root: str) -> DataFrame:
    """One row per flow id with a start time: hour, label-derived prediction, zero-filled metric inputs."""
    # Copies of a flow id are equal, so the row filter and the derived columns come before the
    # dedup: the filter reaches the scan and the dedup runs as a hash aggregate on fixed-width columns.
    df = flow_records(spark, root).filter(F.col("flow_start").isNotNull()).select(
        "flow_id",
        hour_of("flow_start").alias("hour"),
        attack_target(LABEL).cast("int").alias("prediction"),
        *[zero_if_not_finite(c).alias(c) for c in METRIC_INPUTS],
    )
    return cleaning.one_row_per_flow(df).drop("flow_id")


def hourly_traffic_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's 13 traffic metrics per UTC hour of labelled flows (label as prediction)."""
    return traffic_metrics(_hourly_scored(spark, root), by=["hour"])


def _hourly_metrics_sql() -> str:
    zero = {c: SQL_ZERO_NONFINITE.format(c=c) for c in METRIC_INPUTS}
    return f"""
WITH f AS (SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id) = 1),
s AS (SELECT {SQL_HOUR.format(x='flow_start')} AS hour,
             CASE WHEN lower(trim(label)) = 'benign' THEN 0 ELSE 1 END AS prediction,
             {", ".join(f"{zero[c]} AS {c}" for c in METRIC_INPUTS)}
      FROM f WHERE flow_start IS NOT NULL)
SELECT hour, CAST(count(*) AS BIGINT) AS total_flows,
       CAST(count_if(prediction = 1) AS BIGINT) AS attack_count,
       CAST(count_if(prediction = 0) AS BIGINT) AS benign_count,
       CAST(trunc(sum(syn_flag_count)) AS BIGINT) AS syn_flags,
       CAST(trunc(sum(ack_flag_count)) AS BIGINT) AS ack_flags,
       CAST(trunc(sum(rst_flag_count)) AS BIGINT) AS rst_flags,
       CAST(trunc(sum(fin_flag_count)) AS BIGINT) AS fin_flags,
       CAST(trunc(sum(psh_flag_count)) AS BIGINT) AS psh_flags,
       avg(flow_packets_s) AS flow_packets_s, avg(flow_bytes_s) AS flow_bytes_s,
       max(fwd_packet_length_max) AS fwd_pkt_len_max, max(bwd_packet_length_max) AS bwd_pkt_len_max,
       avg(flow_duration) AS flow_duration
FROM s GROUP BY hour
"""


HOURLY_TRAFFIC_METRICS_SQL = _hourly_metrics_sql()


def attack_hours_report(spark: SparkSession, root: str, min_attacks: int = 1) -> DataFrame:
    """One alert row per hour with any attack flow, with the hour's attack share and traffic shape."""
    m = hourly_traffic_metrics(spark, root).filter(F.col("attack_count") >= F.lit(min_attacks))
    return m.select(
        "hour", "total_flows", "attack_count",
        (F.col("attack_count") / F.col("total_flows")).alias("attack_share"),
        "syn_flags", "flow_packets_s", "flow_bytes_s", "fwd_pkt_len_max", "flow_duration",
    )


ATTACK_HOURS_REPORT_SQL = f"""
SELECT hour, total_flows, attack_count, attack_count / total_flows AS attack_share,
       syn_flags, flow_packets_s, flow_bytes_s, fwd_pkt_len_max, flow_duration
FROM ({HOURLY_TRAFFIC_METRICS_SQL}) m WHERE attack_count >= 1
"""


def attack_mix_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Attack kinds per UTC hour with their counts and share of all the hour's flows."""
    df = flow_records(spark, root).filter(F.col("flow_start").isNotNull()).select(
        "flow_id", hour_of("flow_start").alias("hour"), normalized_label(LABEL).alias("label"))
    df = cleaning.one_row_per_flow(df).drop("flow_id")
    per_label = df.groupBy("hour", "label").agg(F.count(F.lit(1)).alias("flows"))
    per_hour = per_label.groupBy("hour").agg(F.sum("flows").alias("_hour_flows"))
    return (per_label.filter(F.col("label").isNotNull() & (F.col("label") != F.lit("Benign")))
            .join(per_hour, "hour")
            .select("hour", "label", "flows", (F.col("flows") / F.col("_hour_flows")).alias("share")))


ATTACK_MIX_BY_HOUR_SQL = f"""
WITH f AS (SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id) = 1),
s AS (SELECT {SQL_HOUR.format(x='flow_start')} AS hour, {SQL_NORMALIZED.format(x='label')} AS label
      FROM f WHERE flow_start IS NOT NULL),
c AS (SELECT hour, label, count(*) AS flows FROM s GROUP BY ALL)
SELECT hour, label, CAST(flows AS BIGINT) AS flows, flows / sum(flows) OVER (PARTITION BY hour) AS share
FROM c QUALIFY label IS NOT NULL AND label <> 'Benign'
"""

# ---------------------------------------------------------------- storage types


def narrowest_feature_types(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: finite min and max and the narrowest type that holds every value."""
    return profiling.narrowest_types(flow_records(spark, root))


def _narrowest_sql() -> str:
    parts = []
    for c in FEATURES:
        parts.append(f"""SELECT '{c}' AS feature,
  min(CASE WHEN isfinite({c}) THEN {c} END) AS min_value, max(CASE WHEN isfinite({c}) THEN {c} END) AS max_value,
  count({c}) AS n, count_if({c} IS NOT NULL AND NOT isfinite({c})) AS bad,
  count_if(isfinite({c}) AND {c} <> floor({c})) AS frac FROM flow_records""")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH s AS ({union})
SELECT feature, min_value, max_value,
  CASE WHEN n = 0 OR bad > 0 OR frac > 0 THEN 'DOUBLE'
       WHEN min_value >= -128 AND max_value <= 127 THEN 'TINYINT'
       WHEN min_value >= -32768 AND max_value <= 32767 THEN 'SMALLINT'
       WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'INT'
       WHEN min_value >= -9223372036854775808.0 AND max_value < 9223372036854775808.0 THEN 'BIGINT'
       ELSE 'DOUBLE' END AS narrow_type
FROM s
"""


NARROWEST_FEATURE_TYPES_SQL = _narrowest_sql()

# ---------------------------------------------------------------- sampling and heads


def head_per_capture(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` flows of each capture file in export (flow id) order."""
    df = flow_records(spark, root).select("capture_file", "flow_id")
    head = sampling.head_per_group(df, n, ["capture_file"], "flow_id", "position")
    return head.select("capture_file", F.col("position").cast("int").alias("position"), "flow_id")


HEAD_PER_CAPTURE_SQL = """
SELECT capture_file, CAST(position AS INTEGER) AS position, flow_id
FROM (SELECT capture_file, flow_id,
             row_number() OVER (PARTITION BY capture_file ORDER BY flow_id) AS position FROM flow_records)
WHERE position <= 10000
"""


def sample_flows(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of flow ids (all rows of a kept id), reproducible by seed."""
    df = flow_records(spark, root).select("flow_id", "capture_file")
    return sampling.sample_flows(df, fraction, seed)


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """About 80/20 train/test split of the prepared flows, reproducible by seed."""
    p = cleaning.prepared_flows(flow_records(spark, root), cleaning.RATE_COLUMNS).select("flow_id", "target")
    return sampling.random_split(p, (0.8, 0.2), ("train", "test"), seed)


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Shuffled 80/20 split of the prepared flows that keeps class proportions exactly."""
    p = cleaning.prepared_flows(flow_records(spark, root), cleaning.RATE_COLUMNS).select("flow_id", "target")
    return sampling.stratified_split(p, "target", test_size, seed)
