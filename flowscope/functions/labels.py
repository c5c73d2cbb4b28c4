"""Label handling: one benign spelling and the binary attack target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.schema import BENIGN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_benign(label: Column | str) -> Column:
    """True when the label, trimmed of spaces, equals 'benign' in any case; NULL stays NULL."""
    return F.lower(F.trim(_col(label))) == F.lit("benign")


def normalized_label(label: Column | str) -> Column:
    """Trimmed label with every case of 'benign' unified to 'Benign'.

    Other labels are kept byte for byte after trimming, so dash variants and
    replacement characters in attack names are not merged.
    """
    trimmed = F.trim(_col(label))
    return F.when(F.lower(trimmed) == F.lit("benign"), F.lit(BENIGN)).otherwise(trimmed)


def attack_target(label: Column | str) -> Column:
    """0.0 for benign traffic, 1.0 for everything else, a missing label included."""
    return F.when(is_benign(label), F.lit(0.0)).otherwise(F.lit(1.0))
