"""Topic messages: decoding flow payloads and alert payloads landed from the broker.

A landed topic table has one row per message with its position (topic, partition,
offset), broker timestamp and binary value.  A position read twice by the landing
job appears twice with equal rows; a payload the producer sent again appears at
a new position and counts again.

Decoding runs two built-in JSON parses over the same text, both inside the JVM:
a parse to ``map<string,string>`` tells whether the value is one JSON object and
which keys it has, and a parse to the 76-double struct gives the values and marks
fields that hold something other than a number or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.schema import CANONICAL_FEATURES, COUNT_METRICS, METRICS

POSITION = ("topic", "kafka_partition", "kafka_offset")
CORRUPT_FIELD = "_corrupt_record"

FLOW_STRUCT = T.StructType(
    [T.StructField(n, T.DoubleType(), True) for n in CANONICAL_FEATURES]
    + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)
KEY_MAP = T.MapType(T.StringType(), T.StringType(), True)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}
#: Spellings of infinity that the JSON reader takes for numbers but the topic does not allow.
FOREIGN_NUMBERS = ("+INF", "-INF", "+Infinity")


def distinct_positions(messages: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """One row per topic position; rows landed twice at a position are equal, keep one."""
    return messages.dropDuplicates(list(position))


def value_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def object_map(text: Column) -> Column:
    """Top-level keys and values, as text, of a JSON object; NULL when the text is not exactly one JSON object.

    The reader stops after the first value, so text behind it goes unseen.  Hence the text
    is also read as a value inside an object that ends with a key made from its hash:
    only a single complete value leaves that object with just these two keys.
    """
    last = F.sha2(text, 256)
    around = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"'), last, F.lit('":1}')), KEY_MAP, JSON_OPTIONS)
    return F.when(F.map_keys(around) == F.array(F.lit("v"), last), F.from_json(text, KEY_MAP, JSON_OPTIONS))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not exactly one JSON object."""
    return F.map_keys(object_map(text))


def has_foreign_number(fields: Column) -> Column:
    """Whether a feature's value is a spelling of infinity that the topic does not allow."""
    odd = F.map_filter(fields, lambda k, v: v.isin(*FOREIGN_NUMBERS) & k.isin(*CANONICAL_FEATURES))
    return F.coalesce(F.size(odd) > 0, F.lit(False))


def parse_values(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the JSON parses of ``value`` as columns ``_text``, ``_keys``, ``_foreign`` and ``_parsed``.

    Parsing happens once per row in this projection; :func:`decode_columns`
    then reads the parsed columns instead of re-parsing for every feature.
    """
    text = value_text(value)
    return (messages.withColumn("_text", text)
            .withColumn("_map", object_map(F.col("_text")))
            .withColumn("_keys", F.map_keys("_map")).withColumn("_foreign", has_foreign_number(F.col("_map"))).drop("_map")
            .withColumn("_parsed", F.from_json(F.col("_text"), FLOW_STRUCT, JSON_OPTIONS)))


PARSED_COLUMNS = ("_text", "_keys", "_foreign", "_parsed")


def decode_columns(value: str = "value") -> dict[str, Column]:
    """Expressions over a :func:`parse_values` result for decoding a flow payload.

    Returns ``features`` (76 doubles in model order, all NULL unless the value is
    an object), ``is_object``, ``corrupt``, ``reason`` (``not_object`` or
    ``bad_value``; NULL when not corrupt) and ``keys``.  A NULL value is not corrupt.
    """
    v = F.col(value)
    valid = F.coalesce(F.is_valid_utf8(F.col("_text")), F.lit(False))
    keys = F.col("_keys")
    parsed = F.col("_parsed")
    is_object = v.isNotNull() & valid & keys.isNotNull()
    bad_value = is_object & (parsed[CORRUPT_FIELD].isNotNull() | F.col("_foreign"))
    not_object = v.isNotNull() & ~is_object
    features = F.when(is_object, F.array(*[parsed[n] for n in CANONICAL_FEATURES])).otherwise(
        F.array_repeat(F.lit(None).cast("double"), len(CANONICAL_FEATURES)))
    reason = F.when(not_object, F.lit("not_object")).when(bad_value, F.lit("bad_value"))
    return {
        "features": features,
        "is_object": is_object,
        "corrupt": not_object | bad_value,
        "reason": reason,
        "keys": keys,
    }


def decode_flow_messages(messages: DataFrame, keep: Sequence[str] = ("kafka_partition", "kafka_offset", "broker_ts")
                         ) -> DataFrame:
    """Landed flow messages → (position columns, corrupt, reason, features) per row."""
    d = decode_columns("value")
    return parse_values(messages).select(*keep, d["corrupt"].alias("corrupt"), d["reason"].alias("reason"),
                                         d["features"].alias("features"))


def require_fields(schema: T.StructType, names: Sequence[str] = CANONICAL_FEATURES) -> None:
    """Fail, naming the missing fields, unless a topic's schema has every field in ``names``."""
    missing = [n for n in names if n not in schema.names]
    if missing:
        raise ValueError(f"the topic's schema lacks {len(missing)} feature(s): {', '.join(missing)}")


ALERT_STRUCT = T.StructType(
    [T.StructField(c, T.LongType(), True) for c in COUNT_METRICS]
    + [T.StructField(c, T.DoubleType(), True) for c in METRICS if c not in COUNT_METRICS]
)


def decode_alerts(alerts: DataFrame, keep: Sequence[str] = ("kafka_offset",)) -> DataFrame:
    """Alert payloads that are JSON objects, with their 13 metric fields (missing ones NULL)."""
    text = value_text("value")
    is_object = F.col("value").isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False)) \
        & object_keys(text).isNotNull()
    parsed = F.from_json(text, ALERT_STRUCT)
    return alerts.filter(is_object).select(*keep, *[parsed[c].alias(c) for c in METRICS])
