"""Streaming sources for topics.

Offline, a landed topic table stands in for the broker: its Parquet files are read
with the file stream source, whose committed file log gives the same
restart-from-checkpoint behaviour as Kafka offsets.  :func:`stage_topic_slices`
lays a landed table out as files of contiguous offset ranges, the way a Kafka
consumer receives a topic in micro-batches, so that one position never spans
two batches.  With a broker, :func:`kafka_stream` reads the topic itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.sources.tables import is_folder, read_table, table_path


def landed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table ``name`` of the data folder ``root`` as a streaming DataFrame."""
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source watches folders, so a table of one file is picked from the folder around it.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path.rsplit("/", 1)[0])


def topic_slices(messages: DataFrame, slices: int, time: str = "broker_ts") -> DataFrame:
    """Add ``slice`` 0…slices−1: equal ranges of broker time, in arrival order.

    Rows landed twice at one position share their broker time, so they always
    fall in the same slice, as a Kafka consumer reads each position in exactly
    one micro-batch.
    """
    bounds = messages.agg(F.min(F.unix_micros(time)).alias("lo"), F.max(F.unix_micros(time)).alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    width = max(1, (hi - lo) // slices + 1)
    return messages.withColumn("slice", F.floor((F.unix_micros(time) - F.lit(lo)) / F.lit(width)).cast("int"))


def stage_topic_slices(messages: DataFrame, path: str, slices: int, start: int = 0, stop: int | None = None,
                       files_per_slice: int = 1) -> None:
    """Append slices [start, stop) of a landed topic to ``path`` in one write, ``files_per_slice`` files each on average.

    Files are ranges of (broker time, position), so every copy of a position lands in
    one file and therefore in one micro-batch.  Appending later slices while a
    stream is stopped stands in for new topic data.
    """
    stop = slices if stop is None else stop
    order = ("broker_ts", "kafka_partition", "kafka_offset")
    (topic_slices(messages, slices).filter(F.col("slice").between(start, stop - 1)).drop("slice")
     .repartitionByRange((stop - start) * files_per_slice, *order).sortWithinPartitions(*order)
     .write.mode("append").parquet(path))


def slice_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Staged topic slices as a stream, ``max_files_per_trigger`` slices per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic read from a Kafka broker (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", F.col("partition").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
                                F.col("key").alias("msg_key"), "value")
