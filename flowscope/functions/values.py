"""Numeric value rules: finiteness tests, the three missing-value policies and parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.schema import FEATURES

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a present, finite number; False for NULL, NaN and ±Infinity."""
    x = _col(c)
    return F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(INF)), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """NaN and ±Infinity become NULL; finite values and NULL pass unchanged."""
    x = _col(c)
    return F.when(is_finite(x), x)


def zero_if_missing(c: Column | str) -> Column:
    """NULL and NaN become 0.0; ±Infinity is left as it is (the model-input fill)."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def zero_if_not_finite(c: Column | str) -> Column:
    """NULL, NaN and ±Infinity all become 0.0 (the monitoring fill)."""
    x = _col(c)
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def feature_columns(names: Sequence[str] = FEATURES) -> list[Column]:
    return [F.col(n).cast("double") for n in names]


def feature_array(names: Sequence[str] = FEATURES, transform=None) -> Column:
    """The features as one ARRAY<DOUBLE> in the given order, optionally transformed."""
    cols = feature_columns(names)
    if transform is not None:
        cols = [transform(c) for c in cols]
    return F.array(*cols)


# A CSV number cell: a decimal number or one of the words for ±infinity and NaN.
NUMBER_CELL_PATTERN = (r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
                       r"|Infinity|inf|-Infinity|-inf|NaN|nan)$")


def parse_number(text: Column | str) -> Column:
    """Parse one CSV field to a double.

    ``Infinity``/``inf`` give +∞, ``-Infinity``/``-inf`` give −∞, ``NaN``/``nan``
    give NaN, a decimal number gives its double and anything else (empty or
    unparsable) gives NULL.  The field is trimmed first.  One pattern test and
    one cast per cell keep 76 parsed cells small enough for generated code.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_CELL_PATTERN), t.try_cast("double"))
