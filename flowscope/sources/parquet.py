"""Flow Parquet files whose numeric column types differ from file to file.

Per-file type narrowing stores one feature as TINYINT in one file and FLOAT or BIGINT in
another.  Spark cannot merge such schemas.  It does read 32-bit and smaller numbers as
doubles, but not BIGINT; so files are grouped by what their columns can be read as, and each
group is one scan (with pruning and pushdown).  Tasks read the files' footers; the driver
holds only the list of paths.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
#: Types that Spark reads as a double without loss.
AS_DOUBLE = (T.ByteType, T.ShortType, T.IntegerType, T.FloatType)
_AS_DOUBLE = (pa.int8(), pa.int16(), pa.int32(), pa.float32(), pa.float64())


def _layouts(batches: Iterable[pa.RecordBatch]):
    """Each file's columns with ``double`` or their own type; NULL where Arrow cannot open the store."""
    for batch in batches:
        found = []
        for path in batch.column(0).to_pylist():
            try:
                files, place = pyarrow.fs.FileSystem.from_uri(path)
            except (ValueError, OSError):
                found.append(None)
                continue
            with files.open_input_file(place) as file:
                schema = pyarrow.parquet.read_schema(file)
            found.append(json.dumps(sorted((f.name, "double" if f.type in _AS_DOUBLE else str(f.type)) for f in schema)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["path", "layout"])


def files_by_layout(spark: SparkSession, root: str, glob: str = "*.parquet") -> list[list[str]]:
    """Paths of the files under ``root`` (recursively) that match ``glob``, in groups that one scan can read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root).select("path"))
    known = files.mapInArrow(_layouts, "path string, layout string").checkpoint()
    groups = [sorted(r.paths) for r in known.filter("layout is not null").groupBy("layout").agg(F.collect_list("path").alias("paths")).collect()]
    # In stores that only Spark opens, each file is a group of its own.
    return sorted(groups + [[r.path] for r in known.filter("layout is null").select("path").collect()])


def source_name(name_from: str) -> F.Column:
    """The file's base name, or the name of the folder that holds it (of a partition folder, its value)."""
    if name_from == "file":
        return F.col("_metadata.file_name")
    folder = F.url_decode(F.replace(F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1), F.lit("+"), F.lit("%2B")))
    value = F.url_decode(F.replace(F.regexp_extract(folder, r"^[^=]*=(.*)$", 1), F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(folder, F.lit("=")), value).otherwise(folder)


def read_flow_parquet(spark: SparkSession, root: str, glob: str = "*.parquet", name_from: str = "file",
                      ids: Sequence[str] = ("flow_id",)) -> DataFrame:
    """All flow files under ``root`` as one table: numeric columns as double, ``ids`` as BIGINT, plus ``source_file``.

    ``source_file`` is each file's base name, or with ``name_from="folder"`` the
    name of the folder holding it (for tables written by Spark, one folder per
    source).  Columns missing from some files are NULL there.
    """
    out = None
    for paths in files_by_layout(spark, root, glob):
        own = spark.read.parquet(paths[0]).schema.fields
        read_as = [T.StructField(f.name, T.LongType() if f.name in ids else T.DoubleType() if isinstance(f.dataType, AS_DOUBLE) else f.dataType) for f in own]
        scan = spark.read.schema(T.StructType(read_as)).parquet(*paths)
        columns = [F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, NUMERIC) and f.name not in ids else F.col(f.name) for f in own]
        part = scan.select(source_name(name_from).alias("source_file"), *columns)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no files matching {glob} under {root}")
    return out
