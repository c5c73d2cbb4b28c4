"""Reproducible per-row randomness.

Sampling and splitting must not depend on partitioning, row order or executor
count, so a row's random number is a hash of (purpose, seed, key) rather than a
draw from a per-partition generator.  ``xxhash64`` is a built-in JVM expression,
so the hash stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """A number in [0, 1) fixed by the key, the seed and the purpose.

    ``purpose`` keeps different uses independent: a 10% sample and a 20% test
    split drawn with the same seed would otherwise select nested row sets.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), k)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
