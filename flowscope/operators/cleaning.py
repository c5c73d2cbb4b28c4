"""Row and value cleaning of flow tables.

Three missing-value policies coexist, each where its consumer needs it:

* cleaning for storage drops every row with a NaN, infinite or missing feature
  (:func:`drop_incomplete`);
* preparing model input drops rows whose flow rates are infinite or missing and
  zero-fills the rest, leaving other infinities (:func:`prepared_flows`);
* live monitoring zero-fills everything that is not finite (:func:`zero_fill_all`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions import (
    attack_target,
    finite_or_null,
    is_finite,
    zero_if_missing,
    zero_if_not_finite,
)
from flowscope.schema import FEATURES, LABEL

RATE_COLUMNS = ("flow_bytes_s", "flow_packets_s")


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def one_row_per_flow(df: DataFrame) -> DataFrame:
    """Drop exact repeats of an exported flow: rows with equal ids are equal, keep one.

    Because repeats are whole-row copies, a row-level distinct gives one row per id.
    Keyed by every column it runs as a hash aggregate with no aggregate buffers
    (a key-only dedup would carry a ``first`` buffer per column, which for 76
    features leaves generated code), and copies collapse map-side before the
    shuffle.  Project before calling so that only needed columns are shuffled.
    """
    return df.distinct()


def nullify_non_finite(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """NaN and ±Infinity become NULL in the given columns, in one projection."""
    wanted = set(cols)
    return df.select(*[finite_or_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Keep rows whose features are all present and finite and whose label is present."""
    conds = [is_finite(c) for c in cols]
    if label is not None:
        conds.append(F.col(label).isNotNull())
    return df.filter(_all(conds))


def filter_infinite_rates(df: DataFrame, cols: Sequence[str] = RATE_COLUMNS) -> DataFrame:
    """Drop rows whose flow rates are missing or ±Infinity; NaN rates pass, as in training."""
    inf = float("inf")
    conds = [F.col(c).isNotNull() & (F.col(c) != F.lit(inf)) & (F.col(c) != F.lit(-inf)) for c in cols]
    return df.filter(_all(conds))


def fill_missing(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """NULL and NaN become 0.0 in the given columns; infinities stay."""
    wanted = set(cols)
    return df.select(*[zero_if_missing(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def zero_fill_all(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """NULL, NaN and ±Infinity all become 0.0 in the given columns."""
    wanted = set(cols)
    return df.select(*[zero_if_not_finite(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def with_target(df: DataFrame, label: str = LABEL, target: str = "target") -> DataFrame:
    """Add the binary attack target (0.0 benign, 1.0 otherwise, NULL label included)."""
    return df.withColumn(target, attack_target(label))


def prepared_flows(flow_records: DataFrame, cols: Sequence[str] = FEATURES, target: Column | None = None) -> DataFrame:
    """The model-input table: one row per flow id, finite rates, zero-filled features, target.

    Columns: flow_id, the feature columns and target (binary unless another is given).
    Infinities in features other than the two rates stay, as the trainers see them.
    """
    target = attack_target(LABEL) if target is None else target
    # Copies of a flow id are equal rows, so filtering and deriving the target before the
    # dedup gives the same rows; it lets the filter reach the scan and keeps the dedup on
    # fixed-width columns (a hash aggregate rather than a sort).
    df = filter_infinite_rates(flow_records.select("flow_id", target.alias("target"), *cols))
    df = one_row_per_flow(df)
    df = fill_missing(df, cols)
    return df.select("flow_id", *cols, "target")


def drop_duplicate_flows(df: DataFrame, by: str = "capture_file", cols: Sequence[str] = FEATURES,
                         label: str = LABEL, key: str = "flow_id") -> DataFrame:
    """One row per class of copies within each ``by`` group, keeping the smallest id.

    Copies are equal in ``by``, every feature and the label; Spark's grouping treats
    NULL as equal to NULL, NaN as equal to NaN and −0.0 as equal to 0.0.  The
    aggregation is partial on the map side, so repeated rows collapse before the
    shuffle, and the grouping key spreads a large file over many reducers.
    """
    return df.groupBy(by, label, *cols).agg(F.min(key).alias(key))
