import pytest

from flowscope.plans import captures as c
from flowscope.plans import runs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    ("resolve_capture_headers", c.resolve_capture_headers, c.RESOLVE_CAPTURE_HEADERS_SQL),
    ("parse_capture_lines", c.parse_capture_lines, c.PARSE_CAPTURE_LINES_SQL),
    ("clean_capture_files", c.clean_capture_files, c.CLEAN_CAPTURE_FILES_SQL),
    ("cleaning_step_counts", c.cleaning_step_counts, c.CLEANING_STEP_COUNTS_SQL),
    ("union_flow_sources", c.union_flow_sources, c.UNION_FLOW_SOURCES_SQL),
    ("batch_throughput", runs.batch_throughput, runs.BATCH_THROUGHPUT_SQL),
    ("run_throughput_summary", runs.run_throughput_summary, runs.RUN_THROUGHPUT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, which, name, job, sql):
    root = data_root(which)
    assert_same_rows(job(spark, root), sql, root)
