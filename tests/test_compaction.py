import datetime as dt

import pytest

from flowscope.streaming import compaction

SCHEMA = "kafka_partition int, kafka_offset long, broker_ts timestamp, features array<double>"


def flow(offset):
    """A made-up flow: ten each day, the first one a microsecond before midnight."""
    time = dt.datetime(2024, 3, 4, 23, 59, 59, 999999) + dt.timedelta(days=offset // 10, microseconds=offset % 10)
    return offset % 2, offset, time, [float(offset), float("inf"), None]


def add_batch(spark, archive, number, offsets):
    spark.createDataFrame([flow(k) for k in offsets], SCHEMA).repartition(3).write.parquet(f"{archive}/batch_id={number}")


def stored(spark, out):
    return sorted((*r[:3], r.features, r.day) for r in compaction.compacted_flows(spark, out).collect())


def wanted(offsets):
    return [(*flow(k), flow(k)[2].date()) for k in sorted(offsets, key=lambda k: (k % 2, k))]


def test_each_flow_is_kept_once_over_several_runs(spark, tmp_path):
    archive, out = str(tmp_path / "archive"), str(tmp_path / "out")
    for number, offsets in enumerate([range(12), range(12, 25), range(12), []]):
        add_batch(spark, archive, number, offsets)
    report = {r.day.day: tuple(r[1:]) for r in compaction.compact_archive(spark, archive, out).collect()}
    assert {day: (before, after) for day, (_, before, _, after) in report.items()} == {4: (2, 1), 5: (20, 10), 6: (11, 10), 7: (4, 4)}
    assert all(before > after == 1 for before, _, after, _ in report.values())
    assert stored(spark, out) == wanted(range(25))
    assert compaction.compact_archive(spark, archive, out) is None
    add_batch(spark, archive, 7, [3, 40, 41])
    assert compaction.compact_archive(spark, archive, out).count() == 3
    assert stored(spark, out) == wanted([*range(25), 40, 41])


def test_a_failed_run_changes_nothing(spark, tmp_path, monkeypatch):
    archive, out = str(tmp_path / "archive"), str(tmp_path / "out")
    assert compaction.compact_archive(spark, archive, out) is None and stored(spark, out) == []
    add_batch(spark, archive, 0, range(5))
    compaction.compact_archive(spark, archive, out)
    add_batch(spark, archive, 1, range(5, 9))

    def fail(*_):
        raise OSError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "publish_version", fail)
        with pytest.raises(OSError):
            compaction.compact_archive(spark, archive, out)
    assert stored(spark, out) == wanted(range(5))
    compaction.compact_archive(spark, archive, out)
    assert stored(spark, out) == wanted(range(9))
    (tmp_path / "archive" / "batch_id=5").mkdir()
    assert compaction.compact_archive(spark, archive, out) is None
