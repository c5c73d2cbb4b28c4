import pytest

from flowscope.plans import dashboard as d
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    ("distinct_metric_points", d.distinct_metric_points, d.DISTINCT_POINTS_SQL),
    ("recent_points", d.recent_points, d.RECENT_POINTS_SQL),
    ("total_flows_series", d.total_flows_series, d.TOTAL_FLOWS_SERIES_SQL),
    ("attack_count_series", d.attack_count_series, d.ATTACK_COUNT_SERIES_SQL),
    ("tcp_flag_series", d.tcp_flag_series, d.TCP_FLAG_SERIES_SQL),
    ("throughput_series", d.throughput_series, d.THROUGHPUT_SERIES_SQL),
    ("packet_length_series", d.packet_length_series, d.PACKET_LENGTH_SERIES_SQL),
    ("flow_duration_series", d.flow_duration_series, d.FLOW_DURATION_SERIES_SQL),
    ("latest_throughput_values", d.latest_throughput_values, d.LATEST_THROUGHPUT_VALUES_SQL),
    ("threshold_bands", d.threshold_bands, d.THRESHOLD_BANDS_SQL),
    ("hourly_point_rollup", d.hourly_point_rollup, d.HOURLY_POINT_ROLLUP_SQL),
    ("attack_alert_points", d.attack_alert_points, d.ATTACK_ALERT_POINTS_SQL),
    ("stream_outage_gaps", d.stream_outage_gaps, d.STREAM_OUTAGE_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, which, name, job, sql):
    root = data_root(which)
    ordered = name.endswith("_series")
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)


def test_series_has_every_bucket(spark):
    s = d.total_flows_series(spark, data_root("sf0.01"))
    assert s.count() == 5 * 24 * 360


def test_outage_gaps_across_blocks(spark):
    """Blocks of two batch ids force the previous point to come from an earlier block."""
    root = data_root("sf0.01")
    small = d.stream_outage_gaps(spark, root, batch_block=2).collect()
    big = d.stream_outage_gaps(spark, root).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, big))
