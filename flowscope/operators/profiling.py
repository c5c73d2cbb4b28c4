"""Data-quality profiles of flow tables.

Each profile is one aggregation pass whose single wide row is unpivoted with
``explode`` on the same executor, so no second shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import is_finite, normalized_label
from flowscope.operators.cleaning import drop_duplicate_flows
from flowscope.operators.ordering import running_before
from flowscope.schema import FEATURES, LABEL

INF = float("inf")
FLOAT_TYPES = ("double", "float")


def _missing(name: str, dtype: str) -> Column:
    m = F.col(name).isNull()
    if dtype in FLOAT_TYPES:
        m = m | F.isnan(name)
    return m


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells (NULL, or NaN in a float column) per column that has any.

    Columns: column_name, missing, total_missing (the sum over all columns).
    """
    cols = df.dtypes
    counts = df.agg(*[F.count_if(_missing(n, t)).alias(n) for n, t in cols])
    total = sum((F.col(n) for n, _ in cols), F.lit(0))
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("missing")) for n, _ in cols])
    return (counts.select(F.explode(entries).alias("e"), total.cast("long").alias("total_missing"))
            .select("e.column_name", "e.missing", "total_missing")
            .filter(F.col("missing") > 0))


def infinity_profile(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """±Infinity cells per feature that has any: column_name, pos_inf, neg_inf, total_inf.

    Only infinite cells are unpivoted and counted, so the shuffle carries one
    small row per feature and partition.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_x")) for c in cols])
    inf = (df.select(F.inline(cells)).filter(F.abs("_x") == F.lit(INF))
           .groupBy("column_name").agg(F.count_if(F.col("_x") > 0).alias("pos_inf"),
                                       F.count_if(F.col("_x") < 0).alias("neg_inf")))
    total = F.sum(F.col("pos_inf") + F.col("neg_inf")).over(Window.partitionBy()).cast("long")
    return inf.select("column_name", "pos_inf", "neg_inf", total.alias("total_inf"))


def class_distribution(df: DataFrame, by: Sequence[str] = ("capture_file",), label: str = LABEL) -> DataFrame:
    """Rows per group and normalized label; NULL labels form their own group."""
    return df.groupBy(*by, normalized_label(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_count(df: DataFrame, by: str = "capture_file", cols: Sequence[str] = FEATURES,
                    label: str = LABEL) -> DataFrame:
    """Per ``by`` group: rows, distinct_rows (classes of copies) and duplicates beyond the first."""
    classes = (df.groupBy(by, label, *cols).agg(F.count(F.lit(1)).alias("_n")))
    return (classes.groupBy(by)
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicates", F.col("rows") - F.col("distinct_rows")))


def capture_quality(df: DataFrame, cols: Sequence[str] = FEATURES, id_block: int = 65536) -> DataFrame:
    """One data-quality line per capture file.

    rows; repeats (rows beyond the first per flow id); copies (duplicates beyond
    the first, ignoring ids and times); rows_missing (a NULL or NaN feature);
    rows_infinite (a ±Infinity feature); null_labels; null_starts; late_rows
    (flow_start earlier than the latest flow_start among the file's rows with a
    smaller flow id).
    """
    any_missing = F.lit(False)
    any_inf = F.lit(False)
    for c in cols:
        any_missing = any_missing | F.col(c).isNull() | F.isnan(c)
        any_inf = any_inf | (F.abs(F.col(c)) == F.lit(INF))
    flagged = df.select(
        "capture_file", "flow_id", "flow_start",
        any_missing.alias("_missing"), any_inf.alias("_inf"),
        F.col(LABEL).isNull().alias("_nolabel"),
    )
    # Repeats of an id are equal rows, so each (file, id) group carries its flags once.
    per_id = flagged.groupBy("capture_file", "flow_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("flow_start").alias("flow_start"),
        F.max(F.col("_missing").cast("int")).alias("_missing"),
        F.max(F.col("_inf").cast("int")).alias("_inf"),
        F.max(F.col("_nolabel").cast("int")).alias("_nolabel"),
    )
    per_id = running_before(per_id, ["capture_file"], F.floor(F.col("flow_id") / F.lit(id_block)),
                            "flow_id", "flow_start", "_latest_before", how="max")
    late = F.coalesce(F.col("flow_start") < F.col("_latest_before"), F.lit(False))
    files = per_id.groupBy("capture_file").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.sum(F.col("n") * F.col("_missing")).cast("long").alias("rows_missing"),
        F.sum(F.col("n") * F.col("_inf")).cast("long").alias("rows_infinite"),
        F.sum(F.col("n") * F.col("_nolabel")).cast("long").alias("null_labels"),
        F.sum(F.when(F.col("flow_start").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_starts"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("late_rows"),
    )
    copies = duplicate_count(df, "capture_file", cols).select("capture_file", F.col("duplicates").alias("copies"))
    return files.join(copies, "capture_file", "left").select(
        "capture_file", "rows", "repeats", "copies", "rows_missing", "rows_infinite",
        "null_labels", "null_starts", "late_rows")


INT_TYPES = (
    ("TINYINT", -(2**7), 2**7 - 1),
    ("SMALLINT", -(2**15), 2**15 - 1),
    ("INT", -(2**31), 2**31 - 1),
)


def narrowest_types(df: DataFrame, cols: Sequence[str] = FEATURES, by: Sequence[str] = ()) -> DataFrame:
    """Per column (and ``by`` group): min and max over finite values and the narrowest type that holds them.

    A column whose present values are all finite and whole gets the first of
    TINYINT, SMALLINT, INT, BIGINT that holds its range; any NaN, infinite or
    fractional value, or no value at all, keeps it DOUBLE.

    Columns are unpivoted to (position, value) cells and aggregated by position:
    five small aggregates keep generated code compact, and the map-side partial
    aggregation reduces each partition to one row per column before the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("_pos"), F.col(c).cast("double").alias("_x"))
                      for i, c in enumerate(cols)])
    long = df.select(*by, F.inline(cells))
    x = F.col("_x")
    fin = is_finite(x)
    stats = long.groupBy(*by, "_pos").agg(
        F.min(F.when(fin, x)).alias("min_value"),
        F.max(F.when(fin, x)).alias("max_value"),
        F.count(x).alias("_n"),
        F.count_if(x.isNotNull() & ~fin).alias("_bad"),
        F.count_if(fin & (x != F.floor(x))).alias("_frac"),
    )
    lo, hi = F.col("min_value"), F.col("max_value")
    whole = (F.col("_n") > 0) & (F.col("_bad") == 0) & (F.col("_frac") == 0)
    t = F.when(~whole, F.lit("DOUBLE"))
    for name, mn, mx in INT_TYPES:
        t = t.when((lo >= F.lit(float(mn))) & (hi <= F.lit(float(mx))), F.lit(name))
    t = t.when((lo >= F.lit(-(2.0**63))) & (hi < F.lit(2.0**63)), F.lit("BIGINT")).otherwise(F.lit("DOUBLE"))
    names = F.array(*[F.lit(c) for c in cols])
    return stats.select(*by, F.get(names, F.col("_pos")).alias("feature"), "min_value", "max_value",
                        t.alias("narrow_type"))


SPARK_TYPES = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint", "DOUBLE": "double"}


def shrink_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the chosen narrow types (a mapping column → TINYINT/…/DOUBLE).

    Run on cleaned data, where every value is finite, so the cast changes no value.
    """
    return df.select(*[F.col(c).cast(SPARK_TYPES[types[c]]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


__all__ = [
    "capture_quality",
    "class_distribution",
    "drop_duplicate_flows",
    "duplicate_count",
    "infinity_profile",
    "narrowest_types",
    "null_profile",
    "shrink_types",
]
