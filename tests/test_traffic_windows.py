"""Metrics per file and minute while flows arrive, against a plain version over all flows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flowscope.plans import models
from flowscope.schema import FEATURES, METRICS
from flowscope.sources.tables import read_table
from flowscope.streaming import windows

LATE, MINUTE = dt.timedelta(seconds=600), dt.timedelta(minutes=1)


def plain(rows, prediction):
    """Windows and late ids of (file, id, start, ...) rows, file by file in the order of ids."""
    found, late, latest = {}, set(), {}
    for file, number, start, *values in sorted({r[:2]: r for r in rows if r[2] is not None}.values()):
        if file in latest and start < latest[file] - LATE:
            late.add(number)
        else:
            found.setdefault((file, start.replace(second=0, microsecond=0)), []).append((prediction[number], *values))
        latest[file] = max(latest.get(file, start), start)
    return {k: (len(v), sum(x[0] for x in v), sum(x[1] for x in v), sum(x[2] for x in v) / len(v), max(x[3] for x in v)) for k, v in found.items()}, late


def run(spark, path, flows, deliveries, model_path):
    tables = windows.WindowTables(str(path / "tables"))
    for k, own in enumerate(deliveries):
        own.write.mode("append").parquet(str(path / "flows"))
        windows.run_traffic_windows(spark.readStream.schema(flows.schema).parquet(str(path / "flows")), tables, model_path).awaitTermination()
    return tables


@pytest.fixture(scope="module")
def model_path(spark, root):
    models.load_compact_model(spark, root)
    return models.compact_model_path(spark, root)


def as_rows(table):
    return {(r.capture_file, r.window_start): (r.total_flows, r.attack_count, r.syn_flags, r.flow_packets_s, r.fwd_pkt_len_max) for r in table.collect()}


def assert_same(found, want):
    assert found.keys() == want.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9) for k, row in want.items() for a, b in zip(found[k], row))


def test_windows_do_not_depend_on_deliveries(spark, model_path, tmp_path):
    # made-up flows: one file with most rows, late ones, repeats at the border of deliveries, missing starts
    rng, start = random.Random(6), dt.datetime(2024, 3, 5, 10)
    rows = []
    for k in range(900):
        at = start + dt.timedelta(seconds=8 * k - (rng.choice([0, 100, 599, 900, 4000]) if rng.random() < 0.2 else 0))
        rows.append(("big" if k % 6 else "small", k, None if k % 97 == 0 else at, float(k % 2), float(k), rng.choice([1.0, 50.0])))
    schema = "capture_file string, flow_id long, flow_start timestamp, syn_flag_count double, flow_packets_s double, fwd_packet_length_max double"
    flows = spark.createDataFrame(rows, schema)
    flows = flows.select("capture_file", "flow_id", "flow_start", *[F.col(c) if c in flows.columns else F.lit(float("nan")).alias(c) for c in FEATURES])
    scored = models.PipelineModel.load(model_path).transform(windows.zero_fill_all(flows)).select("flow_id", "prediction").collect()
    want, late = plain(rows, {r.flow_id: int(r.prediction) for r in scored})
    assert late
    for name, borders in (("one", [900]), ("many", [10, 11, 400, 650, 900])):
        parts = [flows.filter(F.col("flow_id").between(a - 1, b - 1)) for a, b in zip([0, *borders], borders)]
        (tmp_path / name).mkdir()
        tables = run(spark, tmp_path / name, flows, parts, model_path)
        done, everything = as_rows(windows.traffic_windows(spark, tables)), as_rows(windows.traffic_windows(spark, tables, ended=True))
        assert_same(everything, want)
        newest = {f: max(r[2] for r in rows if r[0] == f and r[2]) for f in ("big", "small")}
        assert done.keys() == {(f, w) for f, w in want if w + MINUTE + LATE <= newest[f]}
        assert {r.flow_id for r in windows.late_flows(spark, tables).collect()} == late
        kept = spark.read.parquet(tables.part("open", len(borders) - 1))
        assert kept.count() == len(want) - len(done)

        # A batch that is repeated after a failure writes the same again.
        last = parts[-1]
        windows.update_windows(models.PipelineModel.load(model_path), tables)(last, len(borders) - 1)
        assert_same(as_rows(windows.traffic_windows(spark, tables, ended=True)), want)


def test_landed_flows(spark, root, model_path, tmp_path):
    flows = read_table(spark, root, "flow_records")
    tables = run(spark, tmp_path, flows, [flows], model_path)
    found = windows.traffic_windows(spark, tables, ended=True)
    assert found.columns == ["capture_file", "window_start", *METRICS]
    scored = models.PipelineModel.load(model_path).transform(windows.zero_fill_all(flows.select("flow_id", *FEATURES)))
    prediction = {r.flow_id: int(r.prediction) for r in scored.select("flow_id", "prediction").collect()}
    rows = windows.zero_fill_all(flows).select("capture_file", "flow_id", "flow_start", "syn_flag_count", "flow_packets_s", "fwd_packet_length_max").collect()
    assert_same(as_rows(found), plain([tuple(r) for r in rows], prediction)[0])
