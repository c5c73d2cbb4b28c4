import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.functions import floor_time
from flowscope.operators.metrics import traffic_metrics
from flowscope.plans import live, models, topics
from flowscope.schema import FEATURES
from flowscope.sources.messages import FLOW_STRUCT
from flowscope.streaming import monitor as mon
from flowscope.streaming.alerts import render_alerts
from flowscope.streaming.sources import slice_stream, stage_topic_slices
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def _rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def _batch_windows(spark, root):
    """The same windowed metrics computed as one batch job over the landed table."""
    decoded = topics.decode_flow_messages(spark, root).filter(~F.col("corrupt"))
    filled = decoded.select("kafka_partition", "kafka_offset", "broker_ts",
                            F.transform("features", lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)
                                        .otherwise(0.0)).alias("features"))
    model = models.load_compact_model(spark, root)
    scored = mon.score_decoded(model, filled)
    idx = {n: i for i, n in enumerate(FEATURES)}
    from flowscope.operators.metrics import METRIC_INPUTS
    rows = scored.select("broker_ts", "prediction", *[F.col("features")[idx[c]].alias(c) for c in METRIC_INPUTS])
    return traffic_metrics(rows, by=[floor_time("broker_ts", 60).alias("window_start")])


def test_stream_equals_batch_and_restart(spark, root):
    streamed = live.monitor_flow_stream(spark, root)
    assert _rows(streamed) == _rows(_batch_windows(spark, root))
    resumed = live.resume_flow_monitor(spark, root)
    assert _rows(resumed) == _rows(streamed)
    for r in streamed.collect():
        assert r.attack_count + r.benign_count == r.total_flows


def test_replayed_batch_adds_nothing(spark, root, scratch_dir):
    models.load_compact_model(spark, root)
    sinks = mon.MonitorSinks(os.path.join(scratch_dir, "replay"))
    messages = spark.read.parquet(f"{root}/flow_messages.parquet")
    topic = sinks.root + "/topic"
    stage_topic_slices(messages, topic, 4, files_per_slice=1)

    def run():
        q = mon.run_monitor(slice_stream(spark, topic, messages.schema, 1), sinks,
                            models.compact_model_path(spark, root))
        q.awaitTermination()

    run()
    before = (mon.archive(spark, sinks).count(), mon.points(spark, sinks).count(), mon.alerts(spark, sinks).count())
    # Forget that the last batch was committed, as after a crash between its writes and its commit.
    commits = sorted(glob.glob(os.path.join(sinks.checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    after = (mon.archive(spark, sinks).count(), mon.points(spark, sinks).count(), mon.alerts(spark, sinks).count())
    assert before == after
    positions = mon.archive(spark, sinks).groupBy("kafka_partition", "kafka_offset").count()
    assert positions.filter("count > 1").count() == 0
    per_batch = mon.points(spark, sinks).groupBy("batch_id").count()
    assert per_batch.filter("count > 1").count() == 0
    alerts = mon.alerts(spark, sinks)
    assert alerts.count() > 0 and alerts.groupBy("key").count().filter("count > 1").count() == 0
    assert all(r.key == f"{sinks.stream}/{r.batch_id}" for r in alerts.collect())
    # Every record read is logged, corrupt and repeated ones included.
    assert mon.progress(spark, sinks).agg(F.sum("records")).first()[0] == messages.count()


def test_monitor_stops_when_model_missing(spark, root, scratch_dir):
    sinks = mon.MonitorSinks(os.path.join(scratch_dir, "nomodel"))
    messages = spark.read.parquet(f"{root}/flow_messages.parquet")
    with pytest.raises(Exception):
        mon.run_monitor(slice_stream(spark, root, messages.schema), sinks, os.path.join(scratch_dir, "absent"))


def test_incomplete_topic_schema_stops_the_jobs(spark, root, scratch_dir):
    schema = StructType([f for f in FLOW_STRUCT if f.name not in ("Flow Duration", "SYN Flag Count")])
    with pytest.raises(ValueError, match="2 feature.*Flow Duration, SYN Flag Count"):
        topics.missing_feature_keys(spark, root, schema)
    messages = spark.read.parquet(f"{root}/flow_messages.parquet")
    with pytest.raises(ValueError, match="SYN Flag Count"):
        mon.run_monitor(slice_stream(spark, root, messages.schema), mon.MonitorSinks(os.path.join(scratch_dir, "lacking")), None, schema=schema)


def test_empty_batch_stores_no_point(spark, root, scratch_dir):
    sinks = mon.MonitorSinks(os.path.join(scratch_dir, "empty"))
    messages = spark.read.parquet(f"{root}/flow_messages.parquet")
    handle = mon.handle_batch(models.load_compact_model(spark, root), sinks)
    handle(messages.limit(0), 0)
    handle(messages.limit(3).withColumn("value", F.lit("{").cast("binary")), 1)
    log = {r.batch_id: (r.records, r.benign, r.attack) for r in mon.progress(spark, sinks).collect()}
    assert log[0] == (0, 0, 0) and log[1] == (3, 0, 0)
    assert mon.points(spark, sinks).count() == 0 and mon.alerts(spark, sinks).count() == 0


def test_archive_stream_positions_once(spark, root):
    arch = live.archive_flow_stream(spark, root)
    decoded = topics.decode_flow_messages(spark, root).filter(~F.col("corrupt"))
    assert arch.count() == decoded.count()
    assert arch.groupBy("kafka_partition", "kafka_offset").count().filter("count > 1").count() == 0
    assert arch.filter(F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")) | x.isNull())).count() == 0


def _fmt_int(v):
    return "0" if v is None else str(int(v))


def _fmt_float(v):
    if v is None:
        return "0.00"
    if math.isinf(v):
        return "inf" if v > 0 else "-inf"
    if math.isnan(v):
        return "nan"
    return "%.2f" % v


def test_alert_texts_match_python_formatting(spark):
    import json
    root = data_root("sf0.01")
    fields = ["total_flows", "attack_count", "fwd_pkt_len_max", "flow_duration", "flow_packets_s", "flow_bytes_s",
              "syn_flags", "rst_flags", "ack_flags", "fin_flags", "psh_flags"]
    floats = {"fwd_pkt_len_max", "flow_duration", "flow_packets_s", "flow_bytes_s"}
    want = {}
    for r in pq.read_table(f"{root}/alert_messages.parquet").to_pylist():
        try:
            obj = json.loads(r["value"].decode("utf-8")) if r["value"] else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            continue
        want[r["kafka_offset"]] = "|".join(
            _fmt_float(obj.get(f)) if f in floats else _fmt_int(obj.get(f)) for f in fields)
    got = {r.kafka_offset: r["values"] for r in live.render_alert_messages(spark, root).collect()}
    assert got == want


def test_alert_number_edges(spark):
    # made-up alert payloads covering rounding ties, infinity, missing fields and non-objects
    payloads = [
        (1, '{"total_flows": 5, "attack_count": 2, "fwd_pkt_len_max": 0.125, "flow_duration": 2.675,'
            ' "flow_packets_s": 1234.5, "flow_bytes_s": Infinity}'),
        (2, ''), (3, None), (4, '[1, 2]'), (5, '{"attack_count": 1}'),
    ]
    df = spark.createDataFrame([(o, p.encode() if p is not None else None) for o, p in payloads],
                               "kafka_offset long, value binary")
    out = {r.kafka_offset: r["values"] for r in render_alerts(df).collect()}
    assert out == {1: "5|2|0.12|2.67|1234.50|inf|0|0|0|0|0", 5: "0|1|0.00|0.00|0.00|0.00|0|0|0|0|0"}
