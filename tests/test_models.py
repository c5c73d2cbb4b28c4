import math
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowscope.operators import evaluation, forests, sampling
from flowscope.plans import flows, models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def prepared_rows(spark, root):
    return models.prepared(spark, root).collect()


def _bound(n, p):
    return 4 * math.sqrt(p * (1 - p) * n) + 1


def test_sample_flows_keeps_whole_ids_within_bounds(spark, root):
    fr = spark.read.parquet(f"{root}/flow_records.parquet")
    ids = fr.select("flow_id").distinct().count()
    s = flows.sample_flows(spark, root)
    kept = s.select("flow_id").distinct().count()
    assert abs(kept - 0.1 * ids) <= _bound(ids, 0.1)
    per_id = fr.groupBy("flow_id").count().join(s.groupBy("flow_id").count().withColumnRenamed("count", "k"),
                                                "flow_id")
    assert per_id.filter(F.col("count") != F.col("k")).count() == 0
    other = sampling.sample_flows(fr.select("flow_id"), 0.1, seed=7).select("flow_id").distinct()
    assert other.exceptAll(s.select("flow_id").distinct()).count() > 0


def test_random_split_bounds_and_partition_independence(spark, root):
    p = models.prepared(spark, root).select("flow_id", "target")
    a = {r.flow_id: r.split for r in sampling.random_split(p).collect()}
    b = {r.flow_id: r.split for r in sampling.random_split(p.repartition(5)).collect()}
    assert a == b
    n, t = len(a), sum(1 for v in a.values() if v == "test")
    assert abs(t - 0.2 * n) <= _bound(n, 0.2)


def test_stratified_split_exact_counts(spark, root):
    p = models.prepared(spark, root).select("flow_id", "target")
    s = flows.stratified_split(spark, root)
    counts = {(r.target, r.split): r["count"] for r in s.groupBy("target", "split").count().collect()}
    sizes = {r.target: r["count"] for r in p.groupBy("target").count().collect()}
    for cls, n in sizes.items():
        assert counts[(cls, "test")] == math.ceil(0.2 * n)
        assert counts[(cls, "train")] == n - math.ceil(0.2 * n)
    again = sampling.stratified_split(p.repartition(3), "target", 0.2, 42)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.select(*s.columns).collect()))


def test_folds_balanced_within_class(spark, root):
    p = models.prepared(spark, root).select("flow_id", "target")
    f = sampling.stratified_folds(p, 5).groupBy("target", "fold").count().collect()
    for cls in {r.target for r in f}:
        sizes = [r["count"] for r in f if r.target == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_prepare_training_table_is_a_sample_of_p(spark, root, prepared_rows):
    t = models.prepare_training_table(spark, root).collect()
    n = len(prepared_rows)
    assert abs(len(t) - 0.1 * n) <= _bound(n, 0.1)
    by_id = {r.flow_id: r for r in prepared_rows}
    for r in t:
        assert r.target == by_id[r.flow_id].target
        assert list(r.features) == list(by_id[r.flow_id].features)


def _brute_metrics(rows):
    tn = sum(1 for r in rows if r.target == 0 and r.prediction == 0)
    fp = sum(1 for r in rows if r.target == 0 and r.prediction == 1)
    fn = sum(1 for r in rows if r.target == 1 and r.prediction == 0)
    tp = sum(1 for r in rows if r.target == 1 and r.prediction == 1)
    pos = [r.attack_probability for r in rows if r.target == 1]
    neg = [r.attack_probability for r in rows if r.target == 0]
    pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return tn, fp, fn, tp, pairs / (len(pos) * len(neg))


def test_compact_model_metrics_match_brute_force(spark, root):
    models.train_compact_forest(spark, root).collect()
    scored = models.compact_test_scores(spark, root)
    rows = scored.collect()
    tn, fp, fn, tp, auc = _brute_metrics(rows)
    cm = evaluation.confusion_matrix(scored).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (tn, fp, fn, tp)
    assert math.isclose(evaluation.roc_auc(scored).first().auc, auc, rel_tol=1e-12)
    acc = evaluation.accuracy_f1(scored).first()
    assert math.isclose(acc.accuracy, (tn + tp) / len(rows))
    majority = max(tn + fp, fn + tp) / len(rows)
    assert acc.accuracy > majority
    report = {r.label: r for r in evaluation.classification_report(scored).collect()}
    assert report["Benign"].support + report["Attack"].support == len(rows)
    assert math.isclose(acc.weighted_f1, report["weighted avg"].f1)
    for r in rows:
        assert (r.prediction == 1.0) == (r.attack_probability > 0.5)


def test_roc_auc_blocks_and_ties(spark):
    # made-up scores with ties and both classes
    rows = [(0.1, 0.0), (0.1, 1.0), (0.5, 0.0), (0.5, 1.0), (0.5, 1.0), (0.9, 1.0), (0.0, 0.0), (1.0, 0.0)]
    df = spark.createDataFrame(rows, "attack_probability double, target double")
    pos = [s for s, t in rows if t == 1]
    neg = [s for s, t in rows if t == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    for blocks in (1, 2, 1024):
        assert math.isclose(evaluation.roc_auc(df, blocks=blocks).first().auc, want)
    one_class = spark.createDataFrame([(0.3, 1.0)], "attack_probability double, target double")
    assert evaluation.roc_auc(one_class).first().auc is None


def test_importances_and_reload(spark, root):
    imp = models.feature_importances(spark, root).collect()
    assert len(imp) == 76
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp)
    bulk = [r for r in imp if "bulk" in r.feature]
    assert all(r.importance == 0.0 for r in bulk)
    top = models.top_features(spark, root).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    first = sorted(map(tuple, models.score_flows(spark, root).collect()))
    second = sorted(map(tuple, models.score_flows(spark, root).collect()))
    assert first == second


def test_scalers_match_numpy(spark, root, prepared_rows):
    x = np.array([list(r.features) for r in prepared_rows], dtype=float)
    stats = {r.feature: r for r in models.feature_scale_statistics(spark, root).collect()}
    assert len(stats) == 76
    s = x.std(axis=0, ddof=1)
    p = x.std(axis=0)
    m = x.mean(axis=0)
    from flowscope.schema import FEATURES
    for i, name in enumerate(FEATURES):
        assert math.isclose(stats[name].mean, m[i], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(stats[name].sample_std, s[i], rel_tol=1e-6, abs_tol=1e-9)
    ids = [r.flow_id for r in prepared_rows]
    scaled = {r.flow_id: r.scaled for r in models.scale_features(spark, root).collect()}
    std = {r.flow_id: r.standardized for r in models.standardize_features(spark, root).collect()}
    for j, fid in enumerate(ids[:200]):
        want_s = [x[j, i] / s[i] if s[i] > 0 else 0.0 for i in range(76)]
        want_z = [(x[j, i] - m[i]) / p[i] if p[i] > 0 else 0.0 for i in range(76)]
        assert np.allclose(scaled[fid], want_s, rtol=1e-6, atol=1e-9)
        assert np.allclose(std[fid], want_z, rtol=1e-6, atol=1e-7)


def test_standardized_flows_are_deduplicated_once(spark, root):
    # What reads them several times must not shuffle all flows each time.
    assert "Exchange" not in models.standardized_table(spark, root)._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def minority(spark, root):
    s = models.standardized_table(spark, root)
    return s.filter(F.col("target") == 1.0)


def _brute_knn(rows, k=5):
    ids = np.array([r.flow_id for r in rows])
    x = np.array([list(r.features) for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    order = np.lexsort((np.broadcast_to(ids, d.shape), d), axis=1)[:, :k]
    return ids, x, d, {ids[i]: set(ids[order[i]]) for i in range(len(ids))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_nearest_neighbours_of_landed_flows_equal_brute_force(spark, which):
    table = models.standardized_table(spark, data_root(which))
    ids, _, d, truth = _brute_knn(table.filter(F.col("target") == models._minority(table)).collect())
    index = {fid: i for i, fid in enumerate(ids)}
    found = {}
    for r in models.minority_nearest_neighbours(spark, data_root(which)).collect():
        assert math.isclose(r.distance, d[index[r.flow_id], index[r.neighbour_id]], rel_tol=1e-9, abs_tol=1e-12)
        found.setdefault(r.flow_id, set()).add(r.neighbour_id)
    assert found == truth


def test_training_order_keeps_all_rows_and_puts_like_ones_together(spark):
    # made-up rows: eight kinds of flows in mixed order, with repeats
    kinds = np.random.default_rng(4).integers(0, 8, 4000)
    rows = [(Vectors.dense([float(k), float(i % 3)]), float(k % 2)) for i, k in enumerate(kinds)]
    table = spark.createDataFrame(rows, ["vec", "label"])
    ordered = forests.in_tree_order(table).withColumn("part", F.spark_partition_id()).collect()
    assert Counter((tuple(r.vec), r.label) for r in ordered) == Counter((tuple(v), y) for v, y in rows)
    changes = sum(a.part == b.part and a.vec[0] != b.vec[0] for a, b in zip(ordered, ordered[1:]))
    assert changes <= 7 * len({r.part for r in ordered})


def test_balanced_forest_report_is_consistent(spark, root):
    row = models.train_balanced_forest(spark, root).first()
    split = flows.stratified_split(spark, root)
    test = {r.target: r["count"] for r in split.filter("split = 'test'").groupBy("target").count().collect()}
    assert row.tn + row.fp == test[0.0]
    assert row.fn + row.tp == test[1.0]
    assert math.isclose(row.fpr, row.fp / (row.fp + row.tn))
    assert math.isclose(row.fnr, row.fn / (row.fn + row.tp))
    assert 0.0 <= row.auc <= 1.0 and row.train_seconds > 0


def test_compare_forests_share_test_rows(spark, root):
    rows = {r.model: r for r in models.compare_forests(spark, root).collect()}
    assert set(rows) == {"compact", "balanced"}
    assert rows["compact"].n_test == rows["balanced"].n_test
    for r in rows.values():
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.weighted_f1, r.attack_f1))


def test_folds_are_trained_at_the_same_time(spark, root, monkeypatch):
    together = threading.Barrier(2)
    waiting = iter([True] * 2 + [False] * 3)

    def fit(train):
        if next(waiting):
            together.wait(timeout=60)
        return None, None, 0.0

    monkeypatch.setattr(models, "_balanced_fit", fit)
    monkeypatch.setattr(models, "_balanced_scores", lambda stats, model, test: test.withColumn("prediction", F.col("target")))
    rows = models.cross_validate_forest(spark, root).collect()
    assert [r.fold for r in rows] == list(range(5))
    assert sum(r.n_rows for r in rows) == models.prepared(spark, root).count()
    assert all((r.attack_f1, r.mean_f1, r.std_f1) == (1.0, 1.0, 0.0) for r in rows)
