"""Raw CSV capture files, read as text lines and lined up by header name.

Capture files come in three header styles (long names padded with spaces and a
repeated ``Fwd Header Length``, abbreviated names, canonical names), may start
with a byte-order mark and end lines with ``\\r``, and carry blank, truncated and
repeated header lines.  Spark's CSV reader would keep the padding, suffix the
repeated names and infer a string type for a column holding ``Infinity``, so the
files are read as lines (one row per line, with file and line number) and split
here.  Each file's header becomes a small per-file layout: for every target
column, the position of the field that holds it.  Data lines are then parsed by
one projection against that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import parse_number
from flowscope.schema import CANONICAL_FEATURES, CANONICAL_LABEL, HEADER_ALIASES, PORT_HEADERS

TARGETS: tuple[str, ...] = CANONICAL_FEATURES + (CANONICAL_LABEL,)
BOM = "\ufeff"


def read_capture_text(reader, folder: str, glob: str = "*.csv") -> DataFrame:
    """The lines of all CSV files below ``folder``, with the file and block of each.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  Large files are split between
    tasks.  Lines end at line feeds only, so a carriage return stays in its line.
    """
    lines = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    return lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").alias("line"))


def in_folder(path: Column, spark: SparkSession, folder: str) -> Column:
    """A file's path below ``folder``, with special characters as they are in its name."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.instr(plain, root) + F.lit(len(root)))


def numbered_text(spark: SparkSession, text: DataFrame, folder: str) -> DataFrame:
    """:func:`read_capture_text` as (capture_file, first_block, at, line); ``at`` grows along the lines of a block."""
    return text.select(in_folder(F.col("file_path"), spark, folder).alias("capture_file"), (F.col("file_block_start") == 0).alias("first_block"),
                       F.monotonically_increasing_id().alias("at"), "line")


def classify_text(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The classified lines (see :func:`classify_lines`) and the layouts of files given as :func:`numbered_text`.

    One task reads a block in order, so a file's header is the first line of its first
    block; no file has to fit in one row or one task.
    """
    headers = text.filter("first_block").groupBy("capture_file").agg(F.min("at").alias("first"), F.min_by("line", "at").alias("line"))
    headers = headers.withColumn("line_no", F.lit(1)).checkpoint()
    layout = file_layouts(headers).join(headers.select("capture_file", "first"), "capture_file").checkpoint()
    return classify_data(text.withColumnRenamed("at", "line_no"), layout, F.col("line_no") != F.col("first")), layout


def _strip_line_end(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def header_text(line: Column) -> Column:
    """A header line without byte-order mark and trailing carriage return."""
    return _strip_line_end(F.regexp_replace(line, "^" + BOM, ""))


def _alias_map() -> Column:
    entries = dict(HEADER_ALIASES)
    for name in TARGETS:
        entries.setdefault(name, name)
    return F.create_map(*[F.lit(x) for kv in entries.items() for x in kv])


def resolve_headers(lines: DataFrame) -> DataFrame:
    """One row per header field: capture_file, position (1-based), raw_name, canonical, action.

    action is ``drop_port`` for a destination-port column, ``drop_repeat`` for a
    trimmed name already seen in the same header, ``keep`` for a known spelling
    (canonical is its canonical name) and ``unmapped`` otherwise (canonical is the
    trimmed name).
    """
    h = lines.filter(F.col("line_no") == 1).select("capture_file", header_text(F.col("line")).alias("header"))
    fields = h.select("capture_file", F.posexplode(F.split("header", ",", -1)).alias("i", "raw_name"))
    name = F.trim("raw_name")
    fields = fields.select("capture_file", (F.col("i") + 1).cast("int").alias("position"), "raw_name",
                           name.alias("_name"))
    first = fields.groupBy("capture_file", "_name").agg(F.min("position").alias("_first"))
    fields = fields.join(first, ["capture_file", "_name"], "left")
    mapped = _alias_map()[F.col("_name")]
    action = (F.when(F.col("_name").isin(*PORT_HEADERS), F.lit("drop_port"))
              .when(F.col("position") > F.col("_first"), F.lit("drop_repeat"))
              .when(mapped.isNotNull(), F.lit("keep"))
              .otherwise(F.lit("unmapped")))
    canonical = (F.when(action == "keep", mapped)
                 .when(action == "unmapped", F.col("_name")))
    return fields.select("capture_file", "position", "raw_name", canonical.alias("canonical"), action.alias("action"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: header text, field count and the 1-based field position of each target column.

    ``slots`` lists positions in :data:`TARGETS` order (76 features then the label);
    a target missing from the header has a NULL slot.  One row per file.
    """
    fields = resolve_headers(lines)
    kept = (fields.filter(F.col("action") == "keep")
            .groupBy("capture_file", "canonical").agg(F.min("position").alias("position")))
    slots = kept.groupBy("capture_file").agg(
        F.map_from_entries(F.collect_list(F.struct("canonical", "position"))).alias("_slots"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "capture_file", header_text(F.col("line")).alias("header"))
    headers = headers.withColumn("n_fields", F.size(F.split("header", ",", -1)))
    layout = headers.join(slots, "capture_file", "left")
    return layout.select("capture_file", "header", "n_fields",
                         F.array(*[F.col("_slots")[F.lit(t)] for t in TARGETS]).alias("slots"))


# Layouts up to this many bytes are broadcast to the line scan; larger ones are shuffle-joined,
# where adaptive execution splits the partition of a file holding very many lines.
LAYOUT_BROADCAST_BYTES = 64 * 1024 * 1024


def with_layout(data: DataFrame, layout: DataFrame, limit: int = LAYOUT_BROADCAST_BYTES) -> DataFrame:
    """Join data lines to their file layout, broadcasting the layout only when measured small.

    The layout has one row per file; its size is measured (header text plus the
    slot array) in one small aggregation before deciding.
    """
    size = layout.agg(F.coalesce(F.sum(F.length("header") + F.lit(4 * len(TARGETS) + 64)), F.lit(0))
                      .alias("bytes")).first()["bytes"]
    side = F.broadcast(layout) if size <= limit else layout
    return data.join(side, "capture_file", "inner")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its file layout, fields and whether it is an accepted data line.

    A line is rejected when blank, equal to the header or of another field count.
    """
    return classify_data(lines.filter(F.col("line_no") != 1), file_layouts(lines))


def classify_data(lines: DataFrame, layout: DataFrame, among: Column | None = None) -> DataFrame:
    """:func:`classify_lines` for lines without headers; ``among`` tells lines from headers once the layout is known."""
    # Split before the join, so that predicates pushed into the join read the split
    # fields instead of splitting the line again for every cell they touch.
    text = _strip_line_end(F.col("line"))
    data = lines.select("capture_file", "line_no", text.alias("text"), F.split(text, ",", -1).alias("fields"))
    data = with_layout(data, layout)
    data = data if among is None else data.filter(among)
    accepted = ((F.trim("text") != F.lit("")) & (F.col("text") != F.col("header"))
                & (F.size("fields") == F.col("n_fields")))
    return data.select("capture_file", "line_no", "fields", "slots", accepted.alias("accepted"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted data lines as typed rows: source_file, line_no, features (76 doubles), label.

    Fields are trimmed; numbers parse as in :func:`flowscope.functions.parse_number`;
    the label is the trimmed text, NULL if empty.
    """
    return parse_classified(classify_lines(lines).filter("accepted")).drop("accepted")


def parse_classified(c: DataFrame) -> DataFrame:
    """Parse classified lines (keeping the ``accepted`` flag); see :func:`parse_lines`."""
    def field(i: int) -> Column:
        return F.get(F.col("fields"), F.col("slots")[i] - 1)

    # The 76 cells are gathered into one array and parsed by one lambda, so the
    # generated code holds the parser once rather than 76 times.
    cells = F.array(*[field(i) for i in range(len(CANONICAL_FEATURES))])
    features = F.transform(cells, parse_number)
    label = F.trim(field(len(CANONICAL_FEATURES)))
    label = F.when(label != F.lit(""), label)
    return c.select(F.col("capture_file").alias("source_file"), "line_no", features.alias("features"),
                    label.alias("label"), "accepted")
