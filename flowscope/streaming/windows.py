"""Traffic metrics per capture file and minute, kept up to date while sensors still export flows.

The stream brings each file's flows in the order of their ids, in micro-batches of any size.
A flow that starts more than ``LATE_SECONDS`` before the latest start among the file's earlier
flows is too late: it is set aside and counts in no window.  So a window is finished once the
file has reached its end plus that time; it is written then, and forgotten.

What a later micro-batch needs is small and stored with each one: for each file the last id
and the latest start, and the open windows as sums, counts and maxima.  A batch starts from
what the one before left and replaces only its own folders, so stops, restarts and batches
repeated after a failure change nothing.  A file that sends most flows is worked on by many
tasks, as its running maximum is computed in blocks of ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import floor_time
from flowscope.operators.cleaning import one_row_per_flow, zero_fill_all
from flowscope.operators.ordering import running_before
from flowscope.schema import FEATURES
from flowscope.sources.tables import stored_file

WINDOW_SECONDS, LATE_SECONDS = 60, 600
ID_BLOCK = 1 << 16

#: Metrics of a window by how they are put together from parts: sums, means and maxima of features.
SUMS = {"syn_flags": "syn_flag_count", "ack_flags": "ack_flag_count", "rst_flags": "rst_flag_count", "fin_flags": "fin_flag_count", "psh_flags": "psh_flag_count"}
MEANS = {"flow_packets_s": "flow_packets_s", "flow_bytes_s": "flow_bytes_s", "flow_duration": "flow_duration"}
MAXIMA = {"fwd_pkt_len_max": "fwd_packet_length_max", "bwd_pkt_len_max": "bwd_packet_length_max"}
KEY = ("capture_file", "window_start")
COUNTS = ("total_flows", "attack_count", "benign_count")
OPEN = ("capture_file string, window_start timestamp, " + ", ".join(f"{c} long" for c in COUNTS) + ", "
        + ", ".join(f"{c} double" for c in (*SUMS, *MEANS, *MAXIMA)))
FILES = "capture_file string, last_id long, latest long"


@dataclass(frozen=True)
class WindowTables:
    """Where the stream writes; every table has one folder for each micro-batch."""

    root: str

    def part(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"


def _batches(spark: SparkSession, tables: WindowTables, table: str) -> list[int]:
    files, place = stored_file(spark, f"{tables.root}/{table}")
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch_id="))


def _left_by(spark: SparkSession, tables: WindowTables, table: str, schema: str, before: int | None = None) -> DataFrame:
    """What the last batch, or the last one before ``before``, left in a table of states."""
    done = [b for b in _batches(spark, tables, table) if before is None or b < before]
    return spark.read.schema(schema).parquet(tables.part(table, done[-1])) if done else spark.createDataFrame([], schema)


def _combined(parts: DataFrame) -> DataFrame:
    """Partial windows put together by file and minute."""
    return parts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in (*COUNTS, *SUMS, *MEANS)], *[F.max(c).alias(c) for c in MAXIMA])


def with_lateness(flows: DataFrame, files: DataFrame) -> DataFrame:
    """New flows with ``late``, given each file's last id and latest start so far.

    Flows at or before the last id are repeats of an export and left out.
    """
    flows = flows.join(files, "capture_file", "left").filter(F.col("last_id").isNull() | (F.col("flow_id") > F.col("last_id")))
    flows = flows.withColumn("start", F.unix_micros("flow_start"))
    flows = running_before(flows, ["capture_file"], F.floor(F.col("flow_id") / F.lit(ID_BLOCK)), "flow_id", "start", "earlier", how="max")
    late = F.col("start") < F.greatest("earlier", "latest") - LATE_SECONDS * 1_000_000
    return flows.withColumn("late", F.coalesce(late, F.lit(False)))


def window_parts(scored: DataFrame) -> DataFrame:
    """Partial windows of scored flows."""
    prediction = F.col("prediction")
    return scored.groupBy("capture_file", floor_time("flow_start", WINDOW_SECONDS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("total_flows"), F.count_if(prediction == 1).alias("attack_count"), F.count_if(prediction == 0).alias("benign_count"),
        *[F.sum(x).alias(c) for c, x in (SUMS | MEANS).items()], *[F.max(x).alias(c) for c, x in MAXIMA.items()])


def _metrics() -> list[Column]:
    """A window's key and 13 metrics from its sums, counts and maxima."""
    return [*map(F.col, (*KEY, *COUNTS)), *[F.col(c).try_cast("long").alias(c) for c in SUMS],
            *[(F.col(c) / F.col("total_flows")).alias(c) for c in ("flow_packets_s", "flow_bytes_s")], *map(F.col, MAXIMA), (F.col("flow_duration") / F.col("total_flows")).alias("flow_duration")]


def update_windows(model: PipelineModel, tables: WindowTables):
    """The ``foreachBatch`` function: adds a micro-batch of flows to the open windows and writes those that are finished."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = _left_by(spark, tables, "files", FILES, batch_id)
        flows = one_row_per_flow(batch.filter("flow_start is not null").select("capture_file", "flow_id", "flow_start", *FEATURES))
        flows = with_lateness(flows, files).persist()
        try:
            flows.filter("late").select("capture_file", "flow_id", "flow_start").write.mode("overwrite").parquet(tables.part("late", batch_id))
            seen = flows.select("capture_file", F.col("flow_id").alias("last_id"), F.col("start").alias("latest"))
            seen = seen.unionByName(files).groupBy("capture_file").agg(F.max("last_id").alias("last_id"), F.max("latest").alias("latest"))
            seen.write.mode("overwrite").parquet(tables.part("files", batch_id))
            scored = model.transform(zero_fill_all(flows.filter("not late").select("capture_file", "flow_start", *FEATURES)))
            new = window_parts(scored.select("capture_file", "flow_start", "prediction", *{**SUMS, **MEANS, **MAXIMA}.values()))
            windows = _combined(new.unionByName(_left_by(spark, tables, "open", OPEN, batch_id)))
            ends = F.unix_micros("window_start") + (WINDOW_SECONDS + LATE_SECONDS) * 1_000_000
            reached = spark.read.schema(FILES).parquet(tables.part("files", batch_id)).select("capture_file", "latest")
            windows = windows.join(reached, "capture_file").withColumn("finished", ends <= F.col("latest")).persist()
            try:
                windows.filter("finished").select(*_metrics()).write.mode("overwrite").parquet(tables.part("finished", batch_id))
                windows.filter("not finished").drop("finished", "latest").write.mode("overwrite").parquet(tables.part("open", batch_id))
            finally:
                windows.unpersist()
        finally:
            flows.unpersist()

    return update


def run_traffic_windows(flows: DataFrame, tables: WindowTables, model_path: str):
    """Starts the stream over all flows that are there and returns the query; a later run continues where it ended."""
    model = PipelineModel.load(model_path)
    return (flows.writeStream.foreachBatch(update_windows(model, tables)).option("checkpointLocation", tables.checkpoint)
            .trigger(availableNow=True).start())


def traffic_windows(spark: SparkSession, tables: WindowTables, ended: bool = False) -> DataFrame:
    """The finished windows; once the stream has ended, the open ones too."""
    still_open = _left_by(spark, tables, "open", OPEN).select(*_metrics())
    parts = [tables.part("finished", b) for b in _batches(spark, tables, "finished")]
    done = spark.read.schema(still_open.schema).parquet(*parts) if parts else still_open.limit(0)
    return done.unionByName(still_open) if ended else done


def late_flows(spark: SparkSession, tables: WindowTables) -> DataFrame:
    """Flows that came too late to count."""
    return spark.read.schema("capture_file string, flow_id long, flow_start timestamp").parquet(tables.root + "/late")
