"""Small click tables built by the tests, written where the jobs expect their inputs."""

from __future__ import annotations

import os

from clickscope.sources.clicks import CLICK_SCHEMA
from clickscope.sources.lines import CLICK_LINE_SCHEMA, TEXT_LINE_SCHEMA

# Nine out-of-order clicks; seq is the arrival position.
CLICKS9 = [
    (1, "Mary", "./home", 1000),
    (2, "Bob", "./cart", 2000),
    (3, "Alice", "./prod?id=100", 3000),
    (4, "Alice", "./prod?id=200", 3500),
    (5, "Bob", "./prod?id=2", 2500),
    (6, "Alice", "./prod?id=300", 3600),
    (7, "Bob", "./home", 3000),
    (8, "Bob", "./prod?id=1", 2300),
    (9, "Bob", "./prod?id=3", 3300),
]

# Twelve clicks of a small CSV log, in timestamp order.
CLICKS12 = [
    ("Mary", "./home", 1000), ("Alice", "./cart", 2000), ("Bob", "./prod?id=100", 3000),
    ("Bob", "./cart", 4000), ("Bob", "./home", 5000), ("Mary", "./home", 6000),
    ("Bob", "./home", 7000), ("Bob", "./home", 8000), ("Bob", "./prod?id=10", 9000),
    ("Mary", "./home", 11000), ("Bob", "./cart", 13000), ("Bob", "./cart", 15000),
]

WORDS = ["hello world", "hello flink", "hello java", "python python", "shell shell",
         "spark spark spar", "scala scala"]


def click_rows(rows, shard_of=lambda seq: seq % 2):
    """(seq, user, url, ts_ms) tuples to full click rows; arrival trails event time by 100 ms."""
    return [(seq, user, url, ts, ts + 100, shard_of(seq)) for seq, user, url, ts in rows]


def write_clicks(spark, folder, rows) -> str:
    """Write click rows as ``folder/click_events.parquet`` and return ``folder``."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(click_rows(rows), CLICK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "click_events.parquet"))
    return folder


def write_click_lines(spark, folder, lines) -> str:
    os.makedirs(folder, exist_ok=True)
    rows = [(i + 1, "logs/a.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, CLICK_LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "click_lines.parquet"))
    return folder


def write_text_lines(spark, folder, lines) -> str:
    os.makedirs(folder, exist_ok=True)
    rows = [(i + 1, "notes/a.txt", line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, TEXT_LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "text_lines.parquet"))
    return folder


def order_key(row):
    """Sort key that puts nulls last and never compares None with a value."""
    return tuple((v is None, "" if v is None else v) for v in row)


def collect(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=order_key)
