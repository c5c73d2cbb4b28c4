import pytest

from flowscope.plans import flows
from tests.oracle import assert_same_rows

EXACT = [
    ("binary_target", flows.binary_target, flows.BINARY_TARGET_SQL),
    ("normalize_labels", flows.normalize_labels, flows.NORMALIZE_LABELS_SQL),
    ("nullify_non_finite", flows.nullify_non_finite, flows.NULLIFY_NON_FINITE_SQL),
    ("drop_incomplete_flows", flows.drop_incomplete_flows, flows.DROP_INCOMPLETE_FLOWS_SQL),
    ("filter_infinite_rates", flows.filter_infinite_rates, flows.FILTER_INFINITE_RATES_SQL),
    ("fill_missing_features", flows.fill_missing_features, flows.FILL_MISSING_FEATURES_SQL),
    ("class_distribution", flows.class_distribution, flows.CLASS_DISTRIBUTION_SQL),
    ("imbalance_ratio", flows.imbalance_ratio, flows.IMBALANCE_RATIO_SQL),
    ("null_profile", flows.null_profile, flows.NULL_PROFILE_SQL),
    ("infinity_profile", flows.infinity_profile, flows.INFINITY_PROFILE_SQL),
    ("duplicate_count", flows.duplicate_count, flows.DUPLICATE_COUNT_SQL),
    ("drop_duplicate_flows", flows.drop_duplicate_flows, flows.DROP_DUPLICATE_FLOWS_SQL),
    ("capture_quality_report", flows.capture_quality_report, flows.CAPTURE_QUALITY_REPORT_SQL),
    ("hourly_traffic_metrics", flows.hourly_traffic_metrics, flows.HOURLY_TRAFFIC_METRICS_SQL),
    ("attack_hours_report", flows.attack_hours_report, flows.ATTACK_HOURS_REPORT_SQL),
    ("attack_mix_by_hour", flows.attack_mix_by_hour, flows.ATTACK_MIX_BY_HOUR_SQL),
    ("narrowest_feature_types", flows.narrowest_feature_types, flows.NARROWEST_FEATURE_TYPES_SQL),
    ("head_per_capture", flows.head_per_capture, flows.HEAD_PER_CAPTURE_SQL),
]


@pytest.mark.parametrize("name,job,sql", [e for e in EXACT if e[2] is not None], ids=[e[0] for e in EXACT if e[2]])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, which, name, job, sql):
    from tests.conftest import data_root
    root = data_root(which)
    assert_same_rows(job(spark, root), sql, root)
