import numpy as np
import pandas as pd
import pytest

from flowscope.operators import correlation
from flowscope.operators.correlation import rank_correlations
from flowscope.plans import models
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_redundant_features_match_duckdb_statement(spark, which):
    root = data_root(which)
    assert_same_rows(models.redundant_features(spark, root), models.REDUNDANT_FEATURES_SQL, root)


def test_correlations_equal_a_plain_version(spark):
    # made-up columns: all different values, ties, mostly one value, infinities, both zeros, a constant, a reversed copy
    rng = np.random.default_rng(3)
    x, n = rng.normal(size=5000), 5000
    columns = [x, np.round(x), np.where(rng.random(n) < 0.9, 0.0, x), np.where(x > 1, np.inf, np.where(x < -1, -np.inf, x)),
               np.where(rng.random(n) < 0.5, -0.0, 0.0), np.ones(n), -1000 * x, np.where(x > 0, x, -0.0)]
    table = pd.DataFrame(dict(enumerate(columns)))
    want = (table + 0.0).rank().corr()
    rows = spark.createDataFrame([(k, r) for k, r in enumerate(np.stack(columns, 1).tolist())], "id long, features array<double>")
    found = {(r.one, r.two): r.correlation for r in rank_correlations(rows.repartition(7), "id").collect()}
    varied = [0, 1, 2, 3, 6, 7]
    assert set(found) == {(a, b) for a in varied for b in varied if a < b}
    assert all(found[a, b] == pytest.approx(want.loc[a, b], abs=1e-10) for a, b in found)
    assert found[0, 6] == pytest.approx(-1, abs=1e-12)


@pytest.mark.parametrize("n", [0, 1])
def test_too_few_rows_have_no_correlations(spark, n):
    rows = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(n)], "id long, features array<double>")
    assert rank_correlations(rows, "id").collect() == []


def test_many_ranges_give_the_same_correlations(spark, monkeypatch):
    # made-up columns: all different values, and few different ones
    monkeypatch.setattr(correlation, "RANGE", 60)
    x = np.random.default_rng(5).normal(size=(2000, 3))
    x[:, 1], x[:, 2] = np.round(x[:, 0] * 2), x[:, 0] + x[:, 2]
    rows = spark.createDataFrame([(k, r) for k, r in enumerate(x.tolist())], "id long, features array<double>")
    want = pd.DataFrame(x).rank().corr()
    found = rank_correlations(rows.repartition(5), "id").collect()
    assert len(found) == 3
    assert all(r.correlation == pytest.approx(want.loc[r.one, r.two], abs=1e-10) for r in found)


def test_a_block_sends_each_value_once(spark):
    # made-up rows with three different values of one feature and one of the other
    rows = spark.createDataFrame([([float(k % 3), 1.0],) for k in range(5000)], "features array<double>").coalesce(1)
    blocks = rows.mapInArrow(correlation._columns, correlation.COLUMNS).collect()
    assert {(r.position, tuple(r["values"])) for r in blocks} == {(0, (0.0, 1.0, 2.0)), (1, (1.0,))}
    assert sum(sum(r.counts) for r in blocks) == 2 * 5000
