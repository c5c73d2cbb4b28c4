"""Payloads, models and tables that jobs must refuse or cope with.  All payloads are made up for the tests."""

import os
import uuid

import pytest

from flowscope.plans import captures, flows, live, models
from flowscope.schema import CANONICAL_FEATURES
from flowscope.sources.messages import decode_flow_messages
from flowscope.sources.tables import data_key, exists

CASES = {
    '{"Flow Duration": 1}': None,
    ' {"Flow Duration": Infinity, "note": "+INF"} ': None,
    "{'Flow Duration': 1}": "not_object",
    '{"Flow Duration": 1} trailing': "not_object",
    '{"Flow Duration": 1}{"Flow Duration": 2}': "not_object",
    '{"Flow Duration": 1},"x":{}': "not_object",
    "[1]": "not_object",
    '{"Flow Duration": "+INF"}': "bad_value",
    '{"Flow Duration": "+Infinity"}': "bad_value",
}


def test_only_whole_json_objects_are_decoded(spark):
    rows = [(k, text.encode()) for k, text in enumerate(CASES)]
    found = decode_flow_messages(spark.createDataFrame(rows, "kafka_offset long, value binary"), ["kafka_offset"]).collect()
    assert {list(CASES)[r.kafka_offset]: r.reason for r in found} == CASES
    assert found[0].features[CANONICAL_FEATURES.index("Flow Duration")] == 1.0


def copy_of(spark, root, scratch_dir, name, rows=None):
    """A folder that holds one table as part files."""
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    table = spark.read.parquet(f"{root}/{name}.parquet")
    (table if rows is None else table.limit(rows)).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_alert_table_may_be_a_folder(spark, root, scratch_dir):
    folder = copy_of(spark, root, scratch_dir, "alert_messages")
    assert live.render_alert_messages(spark, folder).count() == live.render_alert_messages(spark, root).count() > 0


def test_capture_files_without_clean_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    spark.createDataFrame([("csv/a.csv", 1, ",".join(["Dst Port", *CANONICAL_FEATURES, "Label"])), ("csv/a.csv", 2, "1,2")],
                          "capture_file string, line_no long, line string").write.parquet(f"{folder}/capture_lines.parquet")
    assert captures.clean_capture_files(spark, folder).count() == 0


def test_damaged_model_raises_and_stays(spark, root, scratch_dir):
    folder = copy_of(spark, root, scratch_dir, "flow_records", 50)
    path = models.compact_model_path(spark, folder)
    spark.createDataFrame([("not a model",)], "value string").write.text(path)
    with pytest.raises(Exception):
        models.load_compact_model(spark, folder)
    assert exists(spark, path) and spark.read.text(path).first().value == "not a model"


def test_changed_data_has_another_key(spark, root, scratch_dir):
    folder = copy_of(spark, root, scratch_dir, "flow_records", 50)
    before = data_key(spark, folder, "flow_records")
    assert data_key(spark, folder + "/", "flow_records") == before
    spark.read.parquet(f"{root}/flow_records.parquet").limit(5).write.mode("append").parquet(f"{folder}/flow_records.parquet")
    assert data_key(spark, folder, "flow_records") != before


def test_splits_read_only_what_they_need(spark, root):
    plan = flows.random_split(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "fwd_iat_mean" not in plan
