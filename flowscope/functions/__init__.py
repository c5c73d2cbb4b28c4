"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from flowscope.functions.labels import attack_target, is_benign, normalized_label
from flowscope.functions.values import (
    feature_array,
    feature_columns,
    finite_or_null,
    is_finite,
    parse_number,
    zero_if_missing,
    zero_if_not_finite,
)
from flowscope.functions.random import uniform
from flowscope.functions.time import floor_time, hour_of
from flowscope.functions.text import two_decimals

__all__ = [
    "attack_target",
    "feature_array",
    "feature_columns",
    "finite_or_null",
    "floor_time",
    "hour_of",
    "is_benign",
    "is_finite",
    "normalized_label",
    "parse_number",
    "two_decimals",
    "uniform",
    "zero_if_missing",
    "zero_if_not_finite",
]
