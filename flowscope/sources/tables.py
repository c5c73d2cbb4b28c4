"""Landed tables and the job's working storage."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flow_records",
    "capture_lines",
    "flow_messages",
    "metric_points",
    "alert_messages",
    "batch_progress",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of the data folder ``root`` as a DataFrame (lazy Parquet scan)."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir``); staging, models and
    streaming checkpoints live below it so that they survive the loss of any
    executor.  Only a local-mode session without one gets a new folder of its
    own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder")
        d = tempfile.mkdtemp(prefix="flowscope-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "flowscope", *parts])


def stored_file(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its path there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = stored_file(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than one file."""
    files, place = stored_file(spark, path)
    return files.getFileStatus(place).isDirectory()


def data_key(spark: SparkSession, root: str, name: str) -> str:
    """A short key for the present state of a table: its place, size and time of change.

    What is derived from the table is reused while it stays the same.
    """
    files, place = stored_file(spark, table_path(root, name))
    status, size = files.getFileStatus(place), files.getContentSummary(place)
    told = (status.getPath().toString(), size.getLength(), size.getFileCount(), status.getModificationTime())
    return hashlib.sha1(repr(told).encode()).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path below the shared folder (for one run's outputs)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])
