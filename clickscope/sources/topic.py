"""Click records from a message queue, in Spark's Kafka source shape.

Records are identified by (topic, partition, offset); a redelivered record is an exact copy
and is kept once. Keys and values are UTF-8 text; each ill-formed byte sequence becomes one
U+FFFD, so no record is lost to a decoding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.sources.lines import click_fields, java_trim

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "clicks",
               starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` by name. Progress is kept in the query checkpoint, so a restart
    resumes after the last committed offsets rather than at ``starting_offsets``."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def read_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records captured from the queue as a table of the Kafka source's shape."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{data_dir.rstrip('/')}/topic_records.parquet")


def utf8_text(c: str) -> F.Column:
    """Binary as UTF-8 text, each maximal ill-formed subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(c).cast("string"))


def decode(records: DataFrame) -> DataFrame:
    """Position, broker time, and key and value as text (plus the raw value)."""
    return records.select(
        "partition", "offset", F.col("timestamp").alias("record_ts"),
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"), "value")


def topic_records(records: DataFrame, topic: str = "clicks") -> DataFrame:
    """Records of ``topic`` (exact name) of a table, one per (partition, offset), decoded.
    Copies are equal in every field, so a ``distinct`` (a hash aggregate with map-side
    partial aggregation) keeps one of each."""
    mine = records.where(F.col("topic") == F.lit(topic))
    return decode(mine.select("key", "value", "partition", "offset", "timestamp").distinct())


def parse_topic_clicks(decoded: DataFrame) -> DataFrame:
    """Add ``ok``, ``user``, ``url``, ``ts_ms`` parsed from the value as a click line."""
    p = decoded.withColumn("_p", click_fields(F.col("value_text")))
    ok = F.col("value_text").isNotNull() & F.coalesce(F.col("_p.ok"), F.lit(False))
    return p.select("*", ok.alias("ok"), "_p.user", "_p.url", "_p.ts_ms").drop("_p")


def json_click_fields(text: F.Column) -> F.Column:
    """Struct(user, url, ts_ms) from a click written as a JSON object, or null.

    ``user`` and ``url`` must be strings, ``ts`` a whole 64-bit number written without fraction or exponent.
    """
    value = F.try_parse_json(text)
    kind = lambda name: F.schema_of_variant(F.variant_get(value, f"$.{name}", "variant"))
    ok = (kind("user") == "STRING") & (kind("url") == "STRING") & (kind("ts") == "BIGINT")
    return F.when(ok, F.struct(
        java_trim(F.try_variant_get(value, "$.user", "string")).alias("user"),
        java_trim(F.try_variant_get(value, "$.url", "string")).alias("url"),
        F.try_variant_get(value, "$.ts", "bigint").alias("ts_ms")))
