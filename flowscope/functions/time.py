"""Epoch-aligned time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts`` (a TIMESTAMP)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(t.cast("timestamp"))
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def hour_of(ts: Column | str) -> Column:
    """The UTC hour that holds ``ts``."""
    return floor_time(ts, 3600)
