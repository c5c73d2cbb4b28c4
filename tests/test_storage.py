import pytest
from pyspark.sql import functions as F

from flowscope.plans import storage
from flowscope.schema import FEATURES
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_flows_match_duckdb_statement(spark, which, tmp_path):
    root, path = data_root(which), str(tmp_path / "flows")
    kept = assert_same_rows(storage.store_clean_flows(spark, root, path), storage.STORE_CLEAN_FLOWS_SQL, root)
    counts = storage.stored_counts(spark, path).agg(F.sum("rows"), F.sum("distinct_rows")).first()
    assert tuple(counts) == (storage.flow_records(spark, root).count(), kept)


def made_up(spark, values):
    """Rows whose features all have the value given, but for the first, which counts up."""
    rows = [(k, "a.csv", value, label) for k, (value, label) in enumerate(values)]
    flows = spark.createDataFrame(rows, "flow_id long, capture_file string, x double, label string")
    return flows.select("flow_id", "capture_file", "label", F.col("flow_id").cast("double").alias(FEATURES[0]), *[F.col("x").alias(c) for c in FEATURES[1:]])


@pytest.mark.parametrize("values,stored", [((1, -128), "tinyint"), ((-129,), "smallint"), ((40000,), "int"), ((2.0**40,), "bigint"), ((0.1, 3), "double"), ((1e300,), "double")])
def test_types_and_values_survive_the_round_trip(spark, tmp_path, values, stored):
    flows = made_up(spark, [(float(v), "Bot") for v in values])
    storage.write_narrow(flows, str(tmp_path / "t"))
    back = storage.read_narrow(spark, str(tmp_path / "t"))
    assert dict(back.dtypes)[FEATURES[1]] == stored and dict(back.dtypes)[FEATURES[0]] == "tinyint"
    assert sorted(r[0] for r in back.select(F.col(FEATURES[1]).cast("double")).collect()) == sorted(map(float, values))


def test_clean_flows_keep_the_smallest_id_of_copies(spark):
    nan, inf = float("nan"), float("inf")
    flows = made_up(spark, [(1.0, "Bot"), (nan, "Bot"), (inf, "Bot"), (None, "Bot"), (1.0, None)]).withColumn(FEATURES[0], F.lit(-0.0))
    again = flows.withColumn("flow_id", F.col("flow_id") + 10).withColumn(FEATURES[0], F.lit(0.0))
    found = {(r.complete, r.flow_id, r.n) for r in storage.cleaned_flows(flows.union(again)).collect()}
    assert found == {(True, 0, 2), (False, 1, 8)}


def test_files_of_different_types_become_one_table(spark, tmp_path):
    parts = {"byte one": ("tinyint", 7.0), "long": ("bigint", 2.0**40), "float": ("float", 0.5), "double": ("double", float("inf")), "missing": ("double", None)}
    for name, (kind, value) in parts.items():
        flows = made_up(spark, [(value, None), (value, " BENIGN ")]).drop("capture_file")
        flows.select("flow_id", "label", *[F.col(c).cast(kind) for c in FEATURES]).write.parquet(str(tmp_path / "in" / kind / name))
    back = storage.read_mixed_type_flow_files(spark, str(tmp_path / "in"))
    assert back.dtypes == [("source_file", "string"), ("flow_id", "bigint"), ("features", "array<double>"), ("label", "string")]
    want = {(name, k, float(k), value, label) for name, (_, value) in parts.items() for k, label in enumerate((None, " BENIGN "))}
    assert {(r.source_file, r.flow_id, r.features[0], r.features[75], r.label) for r in back.collect()} == want
