"""Loading a folder of CSV captures as they arrive.  All files are made up."""

import os

import pytest

from flowscope.plans import captures
from flowscope.schema import CANONICAL_FEATURES

HEADER = ["Destination Port", *CANONICAL_FEATURES, "Label"]


def line(value, label="BENIGN", port="80"):
    return ",".join([port, *[str(value)] * len(CANONICAL_FEATURES), label])


def put(folder, name, *lines, end="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(text + end for text in lines))


def rows(table):
    return sorted((r.capture_file, r.features[0], len(set(r.features)), r.label) for r in table.collect())


def test_files_are_loaded_once_over_several_runs(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "flows")
    header = ",".join(HEADER)
    put(landing, "a.csv", header, line(1), line(1), line(2, "DDoS"), "", header, "1,2,3", line("NaN"), line(3, " "))
    put(landing, "deep/er/b c+d%20.csv", "﻿" + ",".join(f" {h} " for h in HEADER), line(1), line(5, " benign "), end="\r\n")
    put(landing, "header only.csv", header)
    put(landing, "empty.csv")
    put(landing, "notes.txt", "not a capture")
    want = [("a.csv", 1.0, 1, "Benign"), ("a.csv", 2.0, 1, "DDoS"), ("deep/er/b c+d%20.csv", 1.0, 1, "Benign"), ("deep/er/b c+d%20.csv", 5.0, 1, "Benign")]
    assert rows(captures.load_capture_folder(spark, landing, table, files_per_batch=1)) == want

    # A further run adds nothing; a later one picks up what has arrived, old files included.
    assert rows(captures.load_capture_folder(spark, landing, table)) == want
    put(landing, "deep/late.csv", header, line(7, "Bot"))
    os.utime(os.path.join(landing, "deep/late.csv"), (1e9, 1e9))
    want = sorted([*want, ("deep/late.csv", 7.0, 1, "Bot")])
    assert rows(captures.load_capture_folder(spark, landing, table)) == want

    counts = {r.capture_file: tuple(r)[1:6] for r in captures.stored_step_counts(spark, table).collect()}
    assert counts == {"a.csv": (9, 5, 3, 3, 2), "deep/er/b c+d%20.csv": (3, 2, 0, 2, 2), "header only.csv": (1, 0, 0, 0, 0), "deep/late.csv": (2, 1, 0, 1, 1)}


def test_large_files_are_split_between_tasks(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Captures of different columns, far larger than a block.
    put(landing, "long.csv", ",".join(HEADER), *[line(k) for k in range(2000)])
    put(landing, "turned.csv", ",".join(reversed(HEADER)), *[",".join(reversed(line(-k, "Bot").split(","))) for k in range(2000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = rows(captures.load_capture_folder(spark, landing, str(tmp_path / "flows")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted([("long.csv", float(k), 1, "Benign") for k in range(2000)] + [("turned.csv", -float(k), 1, "Bot") for k in range(2000)])


@pytest.mark.parametrize("lines", [[], [",".join(HEADER)], [",".join(HEADER), line("inf")]])
def test_without_clean_rows(spark, tmp_path, lines):
    put(str(tmp_path / "landing"), "a.csv", *lines)
    assert captures.load_capture_folder(spark, str(tmp_path / "landing"), str(tmp_path / "flows")).count() == 0


def test_clean_table_has_its_counts_beside_it(spark, root, tmp_path):
    captures.clean_capture_files(spark, root, str(tmp_path / "clean"))
    assert sorted(captures.stored_step_counts(spark, str(tmp_path / "clean")).collect()) == sorted(captures.cleaning_step_counts(spark, root).collect())
