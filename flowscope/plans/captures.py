"""Jobs over raw CSV capture files: header resolution, parsing, cleaning and step counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import feature_array, is_finite, normalized_label
from flowscope.schema import CANONICAL_FEATURES, FEATURES, HEADER_ALIASES, LABEL
from flowscope.sources import captures
from flowscope.sources.tables import fresh_path, read_table, shared_dir

CLEAN_COLUMNS = len(FEATURES) + 1


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_lines")


def resolve_capture_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every header field of every capture file with its canonical column or why it is dropped."""
    return captures.resolve_headers(capture_lines(spark, root))


def parse_capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted data lines of the capture files as typed rows, columns lined up by header name."""
    return captures.parse_lines(capture_lines(spark, root))


def source_file_name(path) -> F.Column:
    """Base name of a capture path with its ``.csv`` extension swapped for ``.parquet``."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", ".parquet")


def cleaning_steps(classified: DataFrame) -> DataFrame:
    """Classified lines → one row for each file, step reached and clean row, with the number ``n`` of such lines.

    ``accepted`` marks data lines, ``complete`` those with 76 finite features and a label.
    Only complete rows carry features and label (benign spellings unified), so copies
    within a file collapse into one row, and so do all other lines of a step.
    """
    parsed = captures.parse_classified(classified)
    complete = F.col("accepted") & F.forall("features", is_finite) & F.col("label").isNotNull()
    steps = parsed.withColumn("complete", complete).select(
        F.col("source_file").alias("capture_file"), "accepted", "complete",
        F.when(F.col("complete"), F.col("features")).alias("features"),
        F.when(F.col("complete"), normalized_label("label")).alias("label"))
    return steps.groupBy("capture_file", "accepted", "complete", "features", "label").agg(F.count(F.lit(1)).alias("n"))


def count_steps(steps: DataFrame, layout: DataFrame) -> DataFrame:
    """Per capture file: row and column counts after every cleaning step."""
    per_file = steps.groupBy("capture_file").agg(
        F.sum("n").alias("other_lines"),
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("data_rows"),
        F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0)).alias("complete_rows"),
        F.count_if("complete").alias("distinct_rows"))
    out = layout.select("capture_file", F.col("n_fields").alias("columns_in")).join(per_file, "capture_file", "left")
    zero = F.lit(0).cast("long")
    data_rows = F.coalesce(F.col("data_rows"), zero).cast("long")
    other = F.coalesce(F.col("other_lines"), zero).cast("long")
    return out.select(
        "capture_file", (other + 1).alias("lines"), data_rows.alias("data_rows"),
        (other - data_rows).alias("rejected"),
        F.coalesce(F.col("complete_rows"), zero).cast("long").alias("complete_rows"),
        F.coalesce(F.col("distinct_rows"), zero).cast("long").alias("distinct_rows"),
        F.col("columns_in").cast("int").alias("columns_in"),
        F.lit(CLEAN_COLUMNS).cast("int").alias("columns_out"),
    )


def counts_path(table: str) -> str:
    """Where the step counts of a clean table lie."""
    return table.rstrip("/") + "_counts"


def write_clean_flows(steps: DataFrame, layout: DataFrame, path: str, name: str, value: F.Column) -> None:
    """Writes the clean rows to ``path``, one folder for each ``value``, and the step counts beside it.

    Only the folders of the given capture files are replaced.  Spark evens out the sizes of
    the written files: small captures get one each, a huge one is split.
    """
    steps = steps.persist()
    try:
        clean = steps.filter("complete").select(value.alias(name), "features", LABEL)
        for table, folder, key in ((clean, path, name), (count_steps(steps, layout), counts_path(path), "capture_file")):
            (table.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(key).parquet(folder))
    finally:
        steps.unpersist()


def read_clean_flows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table written by :func:`write_clean_flows`.  With the schema given, one without any clean row can be read too."""
    return spark.read.schema(f"features array<double>, {LABEL} string, {name} string").parquet(path).select(name, "features", LABEL)


STEP_COUNTS = ("capture_file string, lines long, data_rows long, rejected long, complete_rows long, distinct_rows long, "
               "columns_in int, columns_out int")


def stored_step_counts(spark: SparkSession, path: str) -> DataFrame:
    """The step counts stored beside the clean table at ``path``."""
    columns = [c.split()[0] for c in STEP_COUNTS.split(", ")]
    return spark.read.schema(STEP_COUNTS).parquet(counts_path(path)).select(columns)


def clean_capture_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw capture files → one clean flow table, written partitioned by output file and read back.

    The table is written under ``out`` (a new folder below the shared checkpoint
    folder by default), so that training reads storage rather than recomputing
    the parse; row counts after each step are stored beside it.
    """
    lines = capture_lines(spark, root)
    layout = captures.file_layouts(lines)
    path = out or fresh_path(spark, "clean_flows")
    write_clean_flows(cleaning_steps(captures.classify_lines(lines)), layout, path, "source_file", source_file_name(F.col("capture_file")))
    return read_clean_flows(spark, path, "source_file")


def load_capture_folder(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Loads the CSV files that have arrived below ``folder`` since the last run into the clean table ``table``, and returns it.

    A stream keeps the list of loaded files beside the table, so each file is loaded once
    over any number of runs.  A micro-batch holds whole files and replaces their folders
    of the table only; one that is repeated after a failure therefore adds nothing.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        classified, layout = captures.classify_text(captures.numbered_text(spark, batch, folder))
        write_clean_flows(cleaning_steps(classified), layout, table, "capture_file", F.col("capture_file"))

    # Files count as new however old they are.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    shared_dir(spark)
    query = (captures.read_capture_text(reader, folder).writeStream.foreachBatch(load)
             .option("checkpointLocation", table.rstrip("/") + "_loaded").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_clean_flows(spark, table, "capture_file")


def cleaning_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per capture file: row and column counts after every cleaning step, from one pass over the lines."""
    lines = capture_lines(spark, root)
    return count_steps(cleaning_steps(captures.classify_lines(lines)), captures.file_layouts(lines))


def union_flow_sources(spark: SparkSession, root: str) -> DataFrame:
    """Exported flows and parsed capture lines stacked by column name, nothing merged."""
    fr = read_table(spark, root, "flow_records").select(
        F.lit("flow_records").alias("source"), F.col("capture_file").alias("source_file"), "flow_id",
        F.lit(None).cast("long").alias("line_no"), feature_array().alias("features"), LABEL)
    parsed = parse_capture_lines(spark, root).select(
        F.lit("capture_lines").alias("source"), "source_file", F.lit(None).cast("long").alias("flow_id"),
        "line_no", "features", LABEL)
    return fr.unionByName(parsed)


# ---------------------------------------------------------------- DuckDB check statements

def _aliases_values() -> str:
    entries = dict(HEADER_ALIASES)
    for name in captures.TARGETS:
        entries.setdefault(name, name)
    return ", ".join("('{}', '{}')".format(k.replace("'", "''"), v.replace("'", "''")) for k, v in entries.items())


_HEADER = "regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '')"

RESOLVE_CAPTURE_HEADERS_SQL = f"""
WITH aliases(raw, canonical) AS (VALUES {_aliases_values()}),
hdr AS (SELECT capture_file, string_split({_HEADER}, ',') AS parts FROM capture_lines WHERE line_no = 1),
f AS (SELECT capture_file, parts, unnest(range(1, len(parts) + 1)) AS position FROM hdr),
g AS (SELECT capture_file, position, parts[position] AS raw_name, trim(parts[position]) AS name FROM f),
r AS (SELECT g.*, min(position) OVER (PARTITION BY capture_file, name) AS first, a.canonical AS mapped
      FROM g LEFT JOIN aliases a ON a.raw = g.name),
s AS (SELECT *, CASE WHEN name IN ('Destination Port', 'Dst Port') THEN 'drop_port'
                     WHEN position > first THEN 'drop_repeat'
                     WHEN mapped IS NOT NULL THEN 'keep' ELSE 'unmapped' END AS action FROM r)
SELECT capture_file, CAST(position AS INTEGER) AS position, raw_name,
       CASE WHEN action = 'keep' THEN mapped WHEN action = 'unmapped' THEN name END AS canonical, action
FROM s
"""


def _sql_number(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN {t} IN ('Infinity', 'inf') THEN 'inf'::DOUBLE "
            f"WHEN {t} IN ('-Infinity', '-inf') THEN '-inf'::DOUBLE "
            f"WHEN {t} IN ('NaN', 'nan') THEN 'nan'::DOUBLE "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _parse_sql() -> str:
    pivot = ", ".join(f"max(position) FILTER (WHERE canonical = '{t}') AS s{i}"
                      for i, t in enumerate(captures.TARGETS))
    feats = "[" + ", ".join(_sql_number(f"fields[s{i}]") for i in range(len(CANONICAL_FEATURES))) + "]"
    label = f"nullif(trim(fields[s{len(CANONICAL_FEATURES)}]), '')"
    return f"""
WITH res AS ({RESOLVE_CAPTURE_HEADERS_SQL}),
slots AS (SELECT capture_file, {pivot}
          FROM (SELECT capture_file, canonical, min(position) AS position FROM res WHERE action = 'keep' GROUP BY ALL)
          GROUP BY capture_file),
hdr AS (SELECT capture_file, {_HEADER} AS header FROM capture_lines WHERE line_no = 1),
d AS (SELECT l.capture_file, l.line_no, regexp_replace(l.line, chr(13) || '$', '') AS text, h.header
      FROM capture_lines l JOIN hdr h USING (capture_file) WHERE l.line_no <> 1),
acc AS (SELECT d.*, string_split(text, ',') AS fields FROM d
        WHERE trim(text) <> '' AND text <> header
          AND len(string_split(text, ',')) = len(string_split(header, ',')))
SELECT acc.capture_file AS source_file, line_no, {feats} AS features, {label} AS label
FROM acc LEFT JOIN slots USING (capture_file)
"""


PARSE_CAPTURE_LINES_SQL = _parse_sql()

_COMPLETE = " AND ".join(f"coalesce(isfinite(features[{i + 1}]), false)" for i in range(len(FEATURES)))

CLEAN_CAPTURE_FILES_SQL = f"""
SELECT DISTINCT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', '.parquet') AS source_file,
       features, CASE WHEN lower(label) = 'benign' THEN 'Benign' ELSE label END AS label
FROM ({PARSE_CAPTURE_LINES_SQL}) p
WHERE label IS NOT NULL AND {_COMPLETE}
"""

CLEANING_STEP_COUNTS_SQL = f"""
WITH p AS ({PARSE_CAPTURE_LINES_SQL}),
lines AS (SELECT capture_file, count(*) AS lines FROM capture_lines GROUP BY ALL),
hdr AS (SELECT capture_file, len(string_split({_HEADER}, ',')) AS columns_in FROM capture_lines WHERE line_no = 1),
data AS (SELECT source_file AS capture_file, count(*) AS data_rows FROM p GROUP BY ALL),
comp AS (SELECT source_file AS capture_file, count(*) AS complete_rows FROM p
         WHERE label IS NOT NULL AND {_COMPLETE} GROUP BY ALL),
dist AS (SELECT capture_file, count(*) AS distinct_rows FROM (
           SELECT DISTINCT source_file AS capture_file, features,
                  CASE WHEN lower(label) = 'benign' THEN 'Benign' ELSE label END AS label
           FROM p WHERE label IS NOT NULL AND {_COMPLETE}) GROUP BY ALL)
SELECT capture_file, CAST(lines AS BIGINT) AS lines, CAST(coalesce(data_rows, 0) AS BIGINT) AS data_rows,
       CAST(lines - 1 - coalesce(data_rows, 0) AS BIGINT) AS rejected,
       CAST(coalesce(complete_rows, 0) AS BIGINT) AS complete_rows,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(columns_in AS INTEGER) AS columns_in, CAST(77 AS INTEGER) AS columns_out
FROM lines LEFT JOIN hdr USING (capture_file) LEFT JOIN data USING (capture_file)
     LEFT JOIN comp USING (capture_file) LEFT JOIN dist USING (capture_file)
"""

UNION_FLOW_SOURCES_SQL = f"""
SELECT 'flow_records' AS source, capture_file AS source_file, flow_id, CAST(NULL AS BIGINT) AS line_no,
       [{", ".join(FEATURES)}] AS features, label FROM flow_records
UNION ALL
SELECT 'capture_lines', source_file, CAST(NULL AS BIGINT), line_no, features, label
FROM ({PARSE_CAPTURE_LINES_SQL}) p
"""
