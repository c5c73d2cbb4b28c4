"""Rewrites the monitor's archive, which gains small files with every micro-batch, as few large files for each day.

A run takes the batches that no earlier run has taken and rewrites only the days that they touch.
A version names the files of each day and the batches inside, and becomes the current one in one
step when all is written.  A run that fails before that changes nothing for readers, and the next
one takes the same batches again.  The files of batches and of earlier versions stay where they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.sources.tables import stored_file
from flowscope.sources.versions import current_version, publish_version
from flowscope.streaming.monitor import POSITION

_VERSION = "schema string, batches array<string>, days map<string, string>"


def utc_day(time: str) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(time)) / 86_400_000_000).cast("int"))


def _version(spark: SparkSession, out: str) -> tuple[str | None, set[str], dict[str, str]]:
    """Of the current version: the schema of its rows, the batches inside, and the folder of each day."""
    path = current_version(spark, out)
    if path is None:
        return None, set(), {}
    found = spark.read.schema(_VERSION).json(path + "/version").first()
    return found.schema, set(found.batches), found.days


def _complete_batches(spark: SparkSession, archive: str) -> list[str]:
    """Names of the batch folders whose write has ended."""
    files, place = stored_file(spark, archive)
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(n for n in names if n.startswith("batch_id=") and files.exists(stored_file(spark, f"{archive}/{n}/_SUCCESS")[1]))


def _files_and_rows(flows: DataFrame, when: str) -> DataFrame:
    return flows.groupBy("day").agg(F.count_distinct("file").alias(f"files_{when}"), F.count(F.lit(1)).alias(f"rows_{when}"))


def compact_archive(spark: SparkSession, archive: str, out: str) -> DataFrame | None:
    """Brings the compact archive in ``out`` up to date with the batches in ``archive``.

    Rows of one position are copies, of which one stays.  Returns files and rows of each rewritten
    day before and after, or None if there was no new batch.
    """
    schema, taken, days = _version(spark, out)
    new = [n for n in _complete_batches(spark, archive) if n not in taken]
    if not new:
        return None
    file = F.col("_metadata.file_path").alias("file")
    flows = spark.read.parquet(*[f"{archive}/{n}" for n in new])
    flows = flows.select("*", utc_day("broker_ts").alias("day"), file)
    touched = [str(r.day) for r in flows.select("day").distinct().collect()]
    if old := [days[d] for d in touched if d in days]:
        flows = flows.unionByName(spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*old).select("*", file))

    path = f"{out}/{uuid.uuid4().hex}"
    # The day stands in the files too: their statistics let a filter on it skip whole files.
    kept = flows.drop("file").dropDuplicates(list(POSITION)).withColumn("folder", F.coalesce(F.col("day").cast("string"), F.lit("None")))
    kept.hint("rebalance", "folder").write.partitionBy("folder").parquet(path + "/flows")
    days = days | {d: f"{path}/flows/folder={d}" for d in touched}
    told = (kept.drop("folder").schema.json(), sorted(taken.union(new)), days)
    spark.createDataFrame([told], _VERSION).coalesce(1).write.json(path + "/version")

    if touched:
        written = spark.read.schema(kept.drop("folder").schema).parquet(*[days[d] for d in touched]).select("day", file)
        report = _files_and_rows(flows, "before").join(_files_and_rows(written, "after"), "day")
        report.write.parquet(path + "/report")
    publish_version(spark, out, path)
    return spark.read.parquet(path + "/report") if touched else None


def compacted_flows(spark: SparkSession, out: str) -> DataFrame:
    """The compact archive with each row's UTC ``day``; without any flow it has no rows."""
    schema, _, days = _version(spark, out)
    if schema is None:
        return spark.createDataFrame([], "kafka_partition int, kafka_offset long, broker_ts timestamp, features array<double>, day date")
    stored = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(stored).parquet(*days.values()) if days else spark.createDataFrame([], stored)
