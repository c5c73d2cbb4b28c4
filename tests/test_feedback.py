import datetime as dt
import json
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowscope.operators import evaluation, forests
from flowscope.plans import dashboard, feedback, live, models, serving, topics
from flowscope.schema import COUNT_METRICS, METRICS
from flowscope.sources.tables import read_table
from flowscope.streaming.alerts import alert_messages, render_alerts


def named(label):
    return None if label is None else "Benign" if label.strip(" ").lower() == "benign" else label.strip(" ")


@pytest.fixture(scope="module")
def labels(spark, root):
    newest = {}
    for r in read_table(spark, root, "message_labels").collect():
        at = (r.kafka_partition, r.kafka_offset)
        newest[at] = max(newest.get(at, (dt.datetime.min, "")), (r.labelled_at, r.label), key=lambda x: x[0])
    return {at: label for at, (_, label) in newest.items()}


def test_live_detection_counts_every_scored_flow(spark, root, labels):
    # The stream scores each position; the report must count the same flows and predictions.
    scored = {(r.kafka_partition, r.kafka_offset): r.prediction for r in live.score_flow_stream(spark, root).collect()}
    days = {(r.kafka_partition, r.kafka_offset): r.day for r in topics.flow_messages(spark, root).selectExpr(
        "kafka_partition", "kafka_offset", "to_date(broker_ts) as day").collect()}
    want = {}
    for at, prediction in scored.items():
        key = (days[at], named(labels.get(at)))
        flows, flagged = want.get(key, (0, 0))
        want[key] = flows + 1, flagged + int(prediction)
    found = feedback.live_detection_report(spark, root).collect()
    assert {(r.day, r.label): (r.flows, r.flagged) for r in found} == want
    assert all(math.isclose(r.flagged_share, r.flagged / r.flows) for r in found)


def test_a_label_given_last_counts_even_if_null(spark):
    # made-up labels
    t = dt.datetime(2024, 3, 5)
    rows = [(0, 1, t, "Bot"), (0, 1, t + dt.timedelta(1), None), (0, 2, t + dt.timedelta(1), "DDoS"), (0, 2, t, None), (0, 2, t + dt.timedelta(1), "DDoS")]
    found = feedback.latest_labels(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, labelled_at timestamp, label string"))
    assert {(r.kafka_offset, r.label) for r in found.collect()} == {(1, None), (2, "DDoS")}


@pytest.mark.parametrize("n", [0, 1, 5, 6, 35, 77])
def test_newest_fifth_is_for_testing(spark, n):
    t = dt.datetime(2024, 3, 5)
    rows = [(k % 3, k, t + dt.timedelta(seconds=31 * (k // 4))) for k in range(n)]
    split = feedback.split_by_time(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_ts timestamp").repartition(3))
    order = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    assert {r.kafka_offset for r in split.filter("test").collect()} == {r[1] for r in order[n - math.ceil(n / 5):]}


def test_retraining_publishes_the_better_model(spark, root, labels):
    before = models.score_flows(spark, root).agg(F.sum("attack_probability")).first()[0]
    rows = {r.model: r for r in feedback.retrain_on_live_labels(spark, root).collect()}
    good = [(r.broker_ts, r.kafka_partition, r.kafka_offset) for r in topics.decode_flow_messages(spark, root).collect() if not r.corrupt]
    judged = sorted(x for x in good if labels.get(x[1:]) is not None)
    test = [named(labels[x[1:]]) for x in judged[len(judged) - math.ceil(len(judged) / 5):]]
    attacks = sum(label != "Benign" for label in test)
    for r in rows.values():
        assert (r.n_test, r.fn + r.tp, r.tn + r.fp) == (len(test), attacks, len(test) - attacks)
        assert math.isclose(r.attack_f1, 2 * r.tp / max(1, 2 * r.tp + r.fp + r.fn))
    better = rows["candidate"].attack_f1 > rows["current"].attack_f1
    assert (rows["candidate"].chosen, rows["current"].chosen) == (better, not better)

    # The model in use before is unchanged, and a restarted job loads the published one.
    assert models.score_flows(spark, root).agg(F.sum("attack_probability")).first()[0] == before
    folder = serving.serving_folder(spark, root)
    served = PipelineModel.load(serving.served_model_path(spark, folder))
    scored = forests.score(served, models.prepared(spark, root))
    assert better or scored.agg(F.sum("attack_probability")).first()[0] == before


def test_the_last_published_model_is_served(spark, root, tmp_path):
    folder, model = str(tmp_path / "serving"), models.load_compact_model(spark, root)
    assert serving.served_model_path(spark, folder) is None
    first = serving.publish_model(spark, model, folder)
    assert serving.served_model_path(spark, folder) == first
    second = serving.publish_model(spark, model, folder)
    assert serving.served_model_path(spark, folder) == second != first
    assert PipelineModel.load(first).stages and PipelineModel.load(second).stages


def test_attack_kinds(spark, root):
    report = models.train_attack_kind_forest(spark, root).collect()
    flows = models.prepared_flows(read_table(spark, root, "flow_records"), target=models.normalized_label("label")).filter("target is not null")
    sizes = {r.target: r["count"] for r in flows.groupBy("target").count().collect()}
    assert {r.label: r.support for r in report} == {label: math.ceil(n / 5) for label, n in sizes.items()}
    assert sum(r.predicted for r in report) == sum(r.support for r in report)
    assert sum(r.correct for r in report) > max(r.support for r in report)
    saved = PipelineModel.load(models.attack_kinds_path(spark, root))
    named_rows = forests.name_kinds(saved, models.prepared(spark, root), keep=("flow_id",))
    assert {r.predicted for r in named_rows.select("predicted").distinct().collect()} <= set(sizes)


def test_label_report_counts(spark):
    pairs = [("a", "a")] * 3 + [("a", "b")] * 2 + [("b", "b"), ("c", "a")]
    found = evaluation.label_report(spark.createDataFrame(pairs, "label string, predicted string"), spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "label string"))
    rows = {r.label: tuple(r)[1:] for r in found.collect()}
    assert rows["a"] == (5, 4, 3, 0.75, 0.6, pytest.approx(2 * 0.75 * 0.6 / 1.35))
    assert rows["b"] == (1, 3, 1, pytest.approx(1 / 3), 1.0, 0.5)
    assert rows["c"] == (1, 0, 0, 0.0, 0.0, 0.0) and rows["d"] == (0, 0, 0, 0.0, 0.0, 0.0)


def test_published_alerts_decode_to_the_same_metrics(spark, root, tmp_path):
    wanted = {(r.run_id, r.batch_id): r for r in dashboard.attack_alert_points(spark, root).collect()}
    published = dashboard.publish_attack_alerts(spark, root, str(tmp_path / "alerts"))
    rows = published.collect()
    assert published.columns == ["run_id", "batch_id", "value"] and len(rows) == len(wanted)
    for r in rows:
        point = wanted[r.run_id, r.batch_id]
        metrics = json.loads(r.value)
        assert len(metrics) == 13 and all(metrics[c] == point[c] and type(metrics[c]) is type(point[c]) for c in metrics)
    assert {r.key for r in spark.read.parquet(str(tmp_path / "alerts")).collect()} == {f"{run}/{batch}" for run, batch in wanted}
    assert render_alerts(published.selectExpr("0L as kafka_offset", "cast(value as binary) as value")).count() == len(wanted)


def test_odd_numbers_in_alerts(spark):
    # made-up point
    values = {c: 2**53 + 1 if c in COUNT_METRICS else 0.1 + 0.2 for c in METRICS} | {"flow_bytes_s": math.inf, "flow_duration": 1e-300}
    schema = "run_id string, batch_id long, " + ", ".join(f"{c} {'long' if c in COUNT_METRICS else 'double'}" for c in METRICS)
    row = alert_messages(spark.createDataFrame([("r", 1, *values.values())], schema)).first()
    assert json.loads(row.value) == values and '"flow_bytes_s":Infinity' in row.value
