import os

import pyarrow as pa
import pyarrow.parquet as pq

from flowscope.sources.parquet import read_flow_parquet


def test_mixed_type_files_load_as_doubles(spark, scratch_dir):
    # made-up files: one column stored as tinyint, int64 and float, another missing from one file
    base = os.path.join(scratch_dir, "mixed")
    os.makedirs(base, exist_ok=True)
    pq.write_table(pa.table({"flow_duration": pa.array([1, -128, 127], pa.int8()),
                             "syn_flag_count": pa.array([0, 1, None], pa.int8()),
                             "label": ["Benign", "DDoS", None]}), os.path.join(base, "a.parquet"))
    pq.write_table(pa.table({"flow_duration": pa.array([2**40, 5], pa.int64()),
                             "label": ["Benign", "PortScan"]}), os.path.join(base, "b.parquet"))
    pq.write_table(pa.table({"flow_duration": pa.array([0.5, float("nan")], pa.float32()),
                             "syn_flag_count": pa.array([1.0, 0.0], pa.float32()),
                             "label": ["Bot", "Benign"]}), os.path.join(base, "c.parquet"))
    df = read_flow_parquet(spark, base)
    assert dict(df.dtypes)["flow_duration"] == "double"
    assert dict(df.dtypes)["syn_flag_count"] == "double"
    rows = sorted((r.source_file, r.flow_duration, r.syn_flag_count, r.label) for r in df.collect()
                  if r.flow_duration == r.flow_duration)
    assert ("a.parquet", -128.0, 1.0, "DDoS") in rows
    assert ("b.parquet", float(2**40), None, "Benign") in rows
    assert ("c.parquet", 0.5, 1.0, "Bot") in rows
    assert df.count() == 7
