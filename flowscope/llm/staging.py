"""Tables and files that a job puts into the cluster's shared folder while it runs."""

from __future__ import annotations

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from flowscope.sources.tables import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then start from the files, whichever executors are lost meanwhile.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, name: str, content: bytes) -> str:
    """Writes a small file to the shared folder, from where every executor fetches it; returns its name for :func:`local_copy`."""
    path = f"{fresh_path(spark, name)}-{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def local_copy(name: str) -> str:
    """Path of a published file on the machine that runs the task."""
    return SparkFiles.get(name)
