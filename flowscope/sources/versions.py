"""Versions of stored data with a pointer to the current one, which switches in one step.

A small file named by the next number appears in ``served``; the file of the highest number
names the current version.  It is renamed into place, so a reader sees either the version
before or the new one, whenever a job fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from flowscope.sources.tables import stored_file


def _pointers(spark: SparkSession, folder: str) -> list[str]:
    files, place = stored_file(spark, folder + "/served")
    if not files.exists(place):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(place) if s.getPath().getName().isdigit())


def publish_version(spark: SparkSession, folder: str, path: str) -> None:
    """Makes ``path``, which must be complete, the current version of ``folder``."""
    files, draft = stored_file(spark, f"{folder}/served/draft-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(path.encode()))
    out.close()
    while True:
        last = int((_pointers(spark, folder) or ["0"])[-1])
        # Another job may have taken the number meanwhile.
        if files.rename(draft, stored_file(spark, f"{folder}/served/{last + 1:012d}")[1]):
            return


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the current version; None before the first one is published."""
    known = _pointers(spark, folder)
    return spark.read.text(f"{folder}/served/{known[-1]}").first().value if known else None
