"""The click log: a table of parsed clicks in arrival order.

``seq`` is the arrival position of a click. Delivery is at-least-once, so a click can appear more
than once, always as an exact copy with the same ``seq``; every job counts a ``seq`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope.session import prepare

CLICK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("shard", T.IntegerType()),
])

CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]


def click_events_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/click_events.parquet"


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw click log (copies included) with its declared schema."""
    return spark.read.schema(CLICK_SCHEMA).parquet(path)


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """Keep one row per ``seq``; project the needed columns (with ``seq``) first.

    Copies are equal in every column, so a plain ``distinct`` over the projected columns keeps
    exactly one row per ``seq``. It runs as a hash aggregate with map-side partial aggregation:
    copies that sit in one input split collapse before the shuffle, so even a ``seq`` repeated
    millions of times sends at most one row per split. (A ``dropDuplicates(["seq"])`` would
    keep ``first()`` of each string column, which Spark can only run as a sort aggregate, and
    its shape changes with column pruning, so two branches of one plan could not share it.)
    """
    return clicks.distinct()


def read_clicks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The deduplicated clicks of ``data_dir/click_events.parquet``: ``seq`` and ``cols``
    (all columns when none are named)."""
    prepare(spark)
    raw = read_click_log(spark, click_events_path(data_dir))
    return dedupe_clicks(raw.select("seq", *cols) if cols else raw)
