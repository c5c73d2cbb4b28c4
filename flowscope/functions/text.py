"""Number formatting for notification texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c: Column | str) -> Column:
    """A double printed with exactly two decimals and no thousands separator.

    ``format_number`` rounds the exact binary value half to even (0.125 → 0.12,
    2.675 → 2.67), which is how the notification texts print floats.  Infinities
    print as ``inf``/``-inf`` and NaN as ``nan``; NULL prints as ``0.00``.
    """
    x = F.col(c) if isinstance(c, str) else c
    return (
        F.when(x.isNull(), F.lit("0.00"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.regexp_replace(F.format_number(x, 2), ",", ""))
    )
