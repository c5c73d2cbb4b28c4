import datetime as dt
import math
import random

import numpy as np
import pytest

from flowscope.operators import drift
from flowscope.operators.sessions import gap_sessions
from flowscope.plans import incidents, topics
from flowscope.plans.common import flow_records
from flowscope.schema import FEATURES
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_incidents_match_duckdb_statement(spark, which):
    root = data_root(which)
    assert_same_rows(incidents.attack_incidents(spark, root), incidents.ATTACK_INCIDENTS_SQL, root)


def test_sessions_equal_a_plain_version(spark):
    # made-up events: one session over many blocks, gaps of exactly the limit, a key with most rows, ties and missing ports
    rng, start = random.Random(4), dt.datetime(1969, 12, 31, 23, 30)
    events = [("hot", start + dt.timedelta(seconds=7 * k), rng.choice([None, 1, 2, k])) for k in range(3000)]
    events += [("edge", start + dt.timedelta(seconds=s, microseconds=m), None) for s, m in ((0, 0), (60, 0), (120, 0), (180, 1), (180, 1), (900, 0))]
    events += [("some", start + dt.timedelta(seconds=rng.randrange(40000)), rng.randrange(5)) for _ in range(400)]
    want = []
    for key in ("hot", "edge", "some"):
        last = None
        for _, time, port in sorted((e for e in events if e[0] == key), key=lambda e: e[1]):
            if last is None or time - last > dt.timedelta(seconds=60):
                want.append([key, time, time, 0, set()])
            last = want[-1][2] = time
            want[-1][3] += 1
            want[-1][4] |= {port} - {None}
    table = spark.createDataFrame(events, "kind string, at timestamp, port int").repartition(6)
    found = gap_sessions(table, "kind", "at", 60, ["port"]).selectExpr("kind", "unix_micros(start)", "unix_micros(end)", "events", "port").collect()
    epoch = dt.datetime(1970, 1, 1)
    micros = [(k, *(round((t - epoch) / dt.timedelta(microseconds=1)) for t in (a, b)), n, len(p)) for k, a, b, n, p in want]
    assert sorted(map(tuple, found)) == sorted(micros)


def distance(one, two):
    one, two = (np.sort([x for x in v if x is not None and math.isfinite(x)]) for v in (one, two))
    if not len(one) or not len(two):
        return None
    at = np.concatenate([one, two])
    return float(np.abs(np.searchsorted(one, at, "right") / len(one) - np.searchsorted(two, at, "right") / len(two)).max())


def test_distances_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    odd = [None, math.nan, math.inf, -math.inf]
    one = [rng.normal(size=3000), rng.integers(0, 4, 3000), np.zeros(3000), np.arange(3000) % 10, [odd[k % 4] for k in range(3000)], [odd[k % 4] if k % 3 else -k for k in range(3000)]]
    two = [rng.normal(0.3, 1, 500), rng.integers(1, 5, 500), -np.zeros(500), np.arange(500) % 10, rng.normal(size=500), [odd[k % 4] if k % 2 else -k for k in range(500)]]

    def rows(columns):
        return spark.createDataFrame([([None if x is None else float(x) for x in row],) for row in zip(*columns)], "features array<double>").repartition(4)

    for a, b in ((one, two), (two, one)):
        found = sorted(drift.distribution_distances(rows(a), rows(b)).collect())
        for r, x, y in zip(found, a, b, strict=True):
            assert (r.one_values + r.one_missing, r.two_values + r.two_missing) == (len(x), len(y))
            want = distance(x, y)
            assert r.distance is None if want is None else math.isclose(r.distance, want, abs_tol=1e-12)
        assert found[2].distance == found[3].distance == 0
    nothing = rows(one).limit(0)
    assert all(r.distance is None and r.two_values == 0 for r in drift.distribution_distances(rows(one), nothing).collect())


def test_drift_report_of_landed_tables(spark, root):
    exported = {r.flow_id: r for r in flow_records(spark, root).select("flow_id", *FEATURES).collect()}.values()
    live = [r.features for r in topics.decode_flow_messages(spark, root).collect() if not r.corrupt]
    report = incidents.feature_drift_report(spark, root).collect()
    assert sorted(r.position for r in report) == list(range(76))
    for r in report:
        one, two = [f[r.feature] for f in exported], [f[r.position] for f in live]
        assert (r.exported_values + r.exported_missing, r.live_values + r.live_missing) == (len(one), len(two))
        assert r.feature == FEATURES[r.position] and math.isclose(r.distance, distance(one, two), abs_tol=1e-12)
