import json
import math

import pyarrow.parquet as pq
import pytest

from flowscope.plans import topics
from flowscope.schema import CANONICAL_FEATURES
from tests.conftest import data_root
from tests.oracle import assert_same_rows

NUMBER_WORDS = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def decode_by_hand(value):
    """Plain-Python decoding of one payload: (corrupt, reason, features)."""
    empty = [None] * len(CANONICAL_FEATURES)
    if value is None:
        return False, None, empty
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return True, "not_object", empty
    if not isinstance(obj, dict):
        return True, "not_object", empty
    out, bad = [], False
    for name in CANONICAL_FEATURES:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif isinstance(v, bool):
            out.append(None)
            bad = True
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif isinstance(v, str) and v in NUMBER_WORDS:
            out.append(NUMBER_WORDS[v])
        else:
            out.append(None)
            bad = True
    return bad, ("bad_value" if bad else None), out


def _positions(root):
    t = pq.read_table(f"{root}/flow_messages.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return seen


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, which):
    root = data_root(which)
    expected = {k: decode_by_hand(r["value"]) for k, r in _positions(root).items()}
    got = topics.decode_flow_messages(spark, root).collect()
    assert len(got) == len(expected)
    for row in got:
        corrupt, _, feats = expected[(row["kafka_partition"], row["kafka_offset"])]
        assert row["corrupt"] == corrupt, (row["kafka_offset"], row["corrupt"])
        assert all(_same(a, b) for a, b in zip(row["features"], feats)), row["kafka_offset"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, which):
    root = data_root(which)
    expected = {k: decode_by_hand(r["value"])[1] for k, r in _positions(root).items()}
    got = {(r["kafka_partition"], r["kafka_offset"]): r["reason"]
           for r in topics.quarantine_corrupt_messages(spark, root).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_missing_feature_keys(spark, which):
    root = data_root(which)
    objects = []
    for r in _positions(root).values():
        try:
            obj = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if isinstance(obj, dict):
            objects.append(obj)
    got = {r["feature"]: (r["messages"], r["missing"]) for r in topics.missing_feature_keys(spark, root).collect()}
    assert set(got) == set(CANONICAL_FEATURES)
    for name in CANONICAL_FEATURES:
        assert got[name] == (len(objects), sum(1 for o in objects if name not in o)), name


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_and_resent(spark, which):
    root = data_root(which)
    assert_same_rows(topics.landing_duplicates(spark, root), topics.LANDING_DUPLICATES_SQL, root)
    assert_same_rows(topics.resent_payloads(spark, root), topics.RESENT_PAYLOADS_SQL, root)


def test_replay_round_trip(spark):
    """Decoding a replayed message gives back every non-NULL feature exactly, NaN and infinities included."""
    from flowscope.schema import FEATURES
    root = data_root("sf0.01")
    replay = {(r["capture_file"], r["flow_id"]): r["value"]
              for r in topics.replay_flows_to_topic(spark, root).collect()}
    rows = pq.read_table(f"{root}/flow_records.parquet").to_pylist()
    assert len(replay) > 0
    for r in rows:
        key = (r["capture_file"], r["flow_id"])
        if key not in replay:
            continue
        _, _, feats = decode_by_hand(replay[key].encode("utf-8"))
        for name, got in zip(FEATURES, feats):
            assert _same(got, r[name]), (key, name)
