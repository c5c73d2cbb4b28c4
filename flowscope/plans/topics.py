"""Jobs over landed topic messages: decoding, quarantine, landing duplicates and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.operators import sampling
from flowscope.schema import CANONICAL_FEATURES, FEATURES
from flowscope.sources import messages as msg
from flowscope.sources.tables import fresh_path, read_table

REPLAY_ROWS_PER_FILE = 10_000


def flow_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_messages")


def decode_flow_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct flow-topic position decoded into 76 nullable doubles, corrupt payloads marked."""
    m = msg.distinct_positions(flow_messages(spark, root))
    return msg.decode_flow_messages(m).select("kafka_partition", "kafka_offset", "broker_ts", "corrupt", "features")


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Positions whose payload cannot be decoded, with the reason and the value as text."""
    d = msg.decode_columns("value")
    text = F.make_valid_utf8(F.col("_text"))
    return msg.parse_values(messages).select("kafka_partition", "kafka_offset", "broker_ts", d["corrupt"].alias("_corrupt"),
                           d["reason"].alias("reason"), text.alias("value_text")).filter("_corrupt").drop("_corrupt")


def quarantine_corrupt_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside undecodable flow messages in their own table, so that they are neither scored nor counted."""
    bad = corrupt_messages(msg.distinct_positions(flow_messages(spark, root)))
    path = out or fresh_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Topic positions landed more than once, with their copy count."""
    m = flow_messages(spark, root)
    return (m.groupBy(*msg.POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


LANDING_DUPLICATES_SQL = """
SELECT topic, kafka_partition, kafka_offset, CAST(count(*) AS BIGINT) AS copies
FROM flow_messages GROUP BY ALL HAVING count(*) > 1
"""


def resent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads found at two or more topic positions: first position, count and time span.

    Payloads are compared by their SHA-256, so only digests are shuffled.  Grouping
    combines on the map side: a payload resent very many times collapses before the shuffle.
    """
    digest = F.when(F.length("value") > 0, F.sha2("value", 256)).alias("digest")
    m = msg.distinct_positions(flow_messages(spark, root).select(*msg.POSITION, "broker_ts", digest))
    m = m.filter(F.col("digest").isNotNull())
    first = F.min_by(F.struct("kafka_partition", "kafka_offset"),
                     F.struct("broker_ts", "kafka_partition", "kafka_offset"))
    g = m.groupBy("digest").agg(first.alias("_first"), F.count(F.lit(1)).alias("positions"),
                                F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"))
    return g.filter(F.col("positions") >= 2).select(
        F.col("_first.kafka_partition").alias("first_partition"), F.col("_first.kafka_offset").alias("first_offset"),
        "positions", "first_ts", "last_ts")


RESENT_PAYLOADS_SQL = """
WITH p AS (SELECT * FROM flow_messages QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1),
g AS (SELECT value, arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS first_partition,
             arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS first_offset,
             CAST(count(*) AS BIGINT) AS positions, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
      FROM p WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value)
SELECT first_partition, first_offset, positions, first_ts, last_ts FROM g WHERE positions >= 2
"""


def missing_feature_keys(spark: SparkSession, root: str, schema: StructType = msg.FLOW_STRUCT) -> DataFrame:
    """Per canonical feature: decodable messages (JSON objects) and how many lack that exact key.

    Fails, naming the missing features, if the topic's declared ``schema`` lacks any.
    """
    msg.require_fields(schema)
    m = msg.distinct_positions(flow_messages(spark, root))
    d = msg.decode_columns("value")
    objs = msg.parse_values(m).select(d["keys"].alias("keys"), d["is_object"].alias("_object")).filter("_object")
    aggs = [F.count(F.lit(1)).alias("_messages")]
    aggs += [F.count_if(~F.array_contains("keys", n)).alias(f"_m{i}") for i, n in enumerate(CANONICAL_FEATURES)]
    one = objs.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_m{i}").alias("missing"))
                        for i, n in enumerate(CANONICAL_FEATURES)])
    return one.select(F.explode(entries).alias("e"), "_messages").select(
        "e.feature", F.col("_messages").alias("messages"), "e.missing")


def encode_flows(df) -> F.Column:
    """A flat JSON object of the features under their canonical names; NULL features are left out."""
    return F.to_json(F.struct(*[F.col(f).alias(c) for f, c in zip(FEATURES, CANONICAL_FEATURES)]))


def replay_messages(flow_records: DataFrame, n: int = REPLAY_ROWS_PER_FILE) -> DataFrame:
    """The first ``n`` rows of each capture file in export order as label-free JSON flow messages."""
    fr = flow_records.select("capture_file", "flow_id", *FEATURES)
    head = sampling.head_per_group(fr, n, ["capture_file"], "flow_id", "position")
    return head.select("capture_file", "flow_id", F.col("position").cast("int").alias("position"),
                       encode_flows(head).alias("value"))


def replay_flows_to_topic(spark: SparkSession, root: str, n: int = REPLAY_ROWS_PER_FILE,
                          out: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Replay captured flows: publish the first ``n`` rows of each file as JSON messages.

    Messages go to the flow topic when Kafka options are given, otherwise to a
    file sink (a new folder below the shared checkpoint folder by default) in one
    write, so the sink is flushed once at the end.  Returns the published rows.
    """
    messages = replay_messages(read_table(spark, root, "flow_records"), n)
    path = out or fresh_path(spark, "replay")
    messages.write.mode("overwrite").parquet(path)
    published = spark.read.parquet(path)
    publish_flows(published, path + "_values", kafka_options)
    return published


def publish_flows(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish message values to the flow topic (Kafka options given) or to text files at ``path``.

    One write per call, so the sink is flushed once at the end.
    """
    if kafka_options:
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**kafka_options).save())
    else:
        messages.select("value").write.mode("overwrite").text(path)
