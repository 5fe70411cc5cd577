"""Jobs that plug caller-supplied Python logic into the click log.

Each shows one extension point with a function a data team would write, and each has a
built-in job or a plain-Python computation that gives the same answer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import render_url_view_count
from clickscope.operators import custom as C
from clickscope.operators import event_time as et
from clickscope.operators.scans import SeqBuckets
from clickscope.session import prepare
from clickscope.sources.clicks import click_events_path, dedupe_clicks, read_click_log, read_clicks


def _clicks(spark: SparkSession, data_dir: str, *cols: str) -> tuple[DataFrame, SeqBuckets]:
    prepare(spark)
    raw = read_click_log(spark, click_events_path(data_dir))
    return dedupe_clicks(raw.select("seq", *cols)), SeqBuckets.plan(raw)


def page_of(rows: pd.DataFrame) -> pd.Series:
    """The page of a URL: the text before its query string."""
    return rows["url"].str.split("?", n=1).str[0]


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vectorized Python scalar over every click: the page its URL points at."""
    clicks = read_clicks(spark, data_dir, "url")
    return C.map_rows(clicks, page_of, "page")


def query_values(rows: pd.DataFrame) -> pd.DataFrame:
    """Zero or more rows per click: one per value of its URL's query string, in order."""
    out = []
    for seq, url in zip(rows["seq"].tolist(), rows["url"].tolist()):
        if url is None or "?" not in url:
            continue
        for pos, pair in enumerate(url.split("?", 1)[1].split("&")):
            name, _, value = pair.partition("=")
            out.append((seq, pos, name, value))
    return pd.DataFrame(out, columns=["seq", "pos", "name", "value"]).astype({"seq": "int64", "pos": "int32"})


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python zero-to-many function over every click: its URL's query parameters."""
    clicks = read_clicks(spark, data_dir, "url")
    return C.flat_map_rows(clicks, query_values,
                           "seq long, pos int, name string, value string")


def later_click(a: dict, b: dict) -> dict:
    """Keep the click with the greater event time; the earlier arrival wins ties."""
    return b if b["ts_ms"] > a["ts_ms"] else a


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks folded in arrival order by a two-argument Python function."""
    clicks, buckets = _clicks(spark, data_dir, "user", "url", "ts_ms")
    folded = C.reduce_by_key(clicks, ["user"], later_click,
                             ["seq", "url", "ts_ms"], buckets)
    return folded.select("user", F.col("seq").alias("best_seq"), F.col("url").alias("best_url"),
                         F.col("ts_ms").alias("best_ts_ms"))


def aggregate_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python accumulator (create, add, merge, result): each user's click count and
    truncated mean event time, built map-side and merged per user."""
    clicks = read_clicks(spark, data_dir, "user", "ts_ms")

    def create():
        return [0, 0]

    def add(acc, row):
        acc[0] += int(row["ts_ms"])
        acc[1] += 1
        return acc

    def merge(a, b):
        return [a[0] + b[0], a[1] + b[1]]

    def result(acc):
        total, n = acc
        q = abs(total) // n
        return {"clicks": n, "avg_ts_ms": q if total >= 0 else -q}

    return C.aggregate_custom(clicks, ["user"], create, add, merge, result, ["ts_ms"],
                              "user string, clicks long, avg_ts_ms long")


def render_window(rows: pd.DataFrame) -> pd.DataFrame:
    """Per (url, window) aggregate row to UrlViewCount text, in Python."""
    def stamp(ms: pd.Series) -> pd.Series:
        t = pd.to_datetime(ms, unit="ms")
        frac = (ms % 1000).map(lambda v: f"{int(v):03d}".rstrip("0") or "0")
        return t.dt.strftime("%Y-%m-%d %H:%M:%S.") + frac

    url = rows["url"].fillna("null")
    line = ("UrlViewCount{url='" + url + "', count=" + rows["view_count"].astype(str)
            + ", windowStart=" + stamp(rows["window_start_ms"]) + ", windowEnd=" + stamp(rows["window_end_ms"]) + "}")
    return pd.DataFrame({"url": rows["url"], "window_start_ms": rows["window_start_ms"], "line": line})


def process_window(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """A Python function over each (url, window)'s bounds and incremental count."""
    clicks, buckets = _clicks(spark, data_dir, "url", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, 0)
    return C.process_window(kept, ["url"], [F.count(F.lit(1)).alias("view_count")], render_window,
                            "url string, window_start_ms long, line string")


def process_window_builtin(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """The same rendering with built-in expressions, for comparison."""
    clicks, buckets = _clicks(spark, data_dir, "url", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, 0)
    counts = et.window_counts(kept, ["url"], size_ms, "view_count")
    return counts.select("url", "window_start_ms", render_url_view_count().alias("line"))
