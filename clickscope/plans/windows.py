"""Event-time window jobs over the click log: page views, visitors, means, and late data.

Each job takes a Spark session and the folder holding ``click_events.parquet`` and returns a
DataFrame. Parameters default to the values of the original streaming jobs (10 s windows, 0-2 s
disorder bounds, 10 min allowed lateness).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import render_url_view_count
from clickscope.operators import event_time as et
from clickscope.operators.scans import SeqBuckets
from clickscope.session import prepare
from clickscope.sinks import files
from clickscope.sources.clicks import click_events_path, dedupe_clicks, read_click_log, read_clicks


def _clicks(spark: SparkSession, data_dir: str, *cols: str) -> tuple[DataFrame, SeqBuckets]:
    prepare(spark)
    raw = read_click_log(spark, click_events_path(data_dir))
    clicks = dedupe_clicks(raw.select("seq", *cols) if cols else raw)
    return clicks, SeqBuckets.plan(raw)


def url_view_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                   delay_ms: int = 0, out_dir: str | None = None) -> DataFrame:
    """Page views per URL per tumbling event-time window, clicks of fired windows dropped.
    With ``out_dir`` the counts are also written there as a table."""
    clicks, buckets = _clicks(spark, data_dir, "url", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, delay_ms)
    counts = et.window_counts(kept, ["url"], size_ms, "view_count")
    counts = counts.select("url", "window_start_ms", "window_end_ms", "view_count")
    if out_dir:
        files.write_table(counts, out_dir)
    return counts


def user_window_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                      delay_ms: int = 1_000) -> DataFrame:
    """Clicks per user per tumbling event-time window, with the window bounds."""
    clicks, buckets = _clicks(spark, data_dir, "user", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, delay_ms)
    counts = et.window_counts(kept, ["user"], size_ms, "clicks")
    return counts.select("user", "window_start_ms", "window_end_ms", "clicks")


def window_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
              delay_ms: int = 2_000) -> DataFrame:
    """Exact distinct users per tumbling window over all clicks (null user is one value)."""
    clicks, buckets = _clicks(spark, data_dir, "user", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, delay_ms)
    return et.window_distinct(kept, "user", size_ms, "uv").select("window_start_ms", "window_end_ms", "uv")


def approx_window_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                     delay_ms: int = 2_000, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per tumbling window with HyperLogLog sketches.

    Each window keeps a sketch of at most 2^lg_k registers instead of its set of users (about
    0.8% relative error at the default); sketches merge map-side, start compact for small
    windows, and can be stored and unioned later. A null user is sketched as a value of its
    own that no login can equal.
    """
    clicks, buckets = _clicks(spark, data_dir, "user", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, delay_ms)
    user_key = F.when(F.col("user").isNull(), F.lit("null")).otherwise(F.concat(F.lit("#"), F.col("user")))
    return (
        kept.groupBy("window_start_ms")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user_key, lg_k)).cast("bigint").alias("uv_estimate"))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
        .select("window_start_ms", "window_end_ms", "uv_estimate")
    )


def sliding_pv_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                  slide_ms: int = 2_000, delay_ms: int = 0) -> DataFrame:
    """PV, exact UV and the truncated PV/UV ratio per sliding window."""
    clicks, buckets = _clicks(spark, data_dir, "user", "ts_ms")
    kept = et.sliding_windows_kept(clicks, buckets, size_ms, slide_ms, delay_ms).select("window_start_ms", "user")
    per_user = kept.groupBy("window_start_ms", "user").agg(F.count(F.lit(1)).alias("n"))
    out = per_user.groupBy("window_start_ms").agg(
        F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return out.select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "pv", "uv",
        F.expr("pv div uv").cast("double").alias("pv_per_uv"),
    )


def window_avg_timestamp(spark: SparkSession, data_dir: str, size_ms: int = 1_000,
                         delay_ms: int = 0) -> DataFrame:
    """Truncated mean event time per user per tumbling window, summed as DECIMAL(38,0)
    so that no number of clicks overflows."""
    clicks, buckets = _clicks(spark, data_dir, "user", "ts_ms")
    kept = et.drop_late(clicks, buckets, size_ms, delay_ms)
    agg = kept.groupBy("user", "window_start_ms").agg(
        F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("clicks"))
    # Truncation toward zero, as integer division does.
    avg = F.expr("cast(_sum div clicks AS BIGINT)")
    return agg.select(
        "user", "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        avg.alias("avg_ts_ms"), "clicks",
    )


def top_url_per_window(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                       delay_ms: int = 0) -> DataFrame:
    """The most viewed URL(s) of each window; tied URLs each get a row.

    The per-window maximum is an aggregate joined back on the window, rather than a window
    function over each window's URLs, so a window with very many URLs is not one task's sort.
    """
    counts = url_view_count(spark, data_dir, size_ms, delay_ms)
    best = counts.groupBy("window_start_ms").agg(F.max("view_count").alias("view_count"))
    return counts.join(best, ["window_start_ms", "view_count"], "left_semi").select(
        "window_start_ms", "window_end_ms", "url", "view_count")


def render_url_view_counts(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                           delay_ms: int = 0, tz: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """The flagship counts rendered as ``UrlViewCount{...}`` text lines, for export; with
    ``out_dir`` the lines are written there as UTF-8 text."""
    counts = url_view_count(spark, data_dir, size_ms, delay_ms)
    rendered = counts.select("url", "window_start_ms", render_url_view_count(tz=tz).alias("line"))
    if out_dir:
        files.write_text_lines(rendered, out_dir, by_processing_hour=False)
    return rendered


def classify_lateness(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                      delay_ms: int = 2_000, lateness_ms: int = 600_000) -> DataFrame:
    """Label every click on_time, late or too_late for its tumbling window."""
    clicks, buckets = _clicks(spark, data_dir, "ts_ms")
    c = et.classify_lateness(clicks, buckets, size_ms, delay_ms, lateness_ms)
    return c.select("seq", "window_end_ms", "watermark_ms", "kind")


def lateness_summary(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                     delay_ms: int = 2_000, lateness_ms: int = 600_000) -> DataFrame:
    """How many clicks fall in each lateness class."""
    c = classify_lateness(spark, data_dir, size_ms, delay_ms, lateness_ms)
    return c.groupBy("kind").agg(F.count(F.lit(1)).alias("clicks"))


def drop_late(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
              delay_ms: int = 0) -> DataFrame:
    """The clicks that the default late-data rule keeps (zero allowed lateness)."""
    clicks, buckets = _clicks(spark, data_dir, "user", "url", "ts_ms")
    return et.drop_late(clicks, buckets, size_ms, delay_ms).select("seq", "user", "url", "ts_ms")


def with_event_time(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Clicks with their event time attached and a watermark declared ``delay_ms`` behind."""
    clicks = read_clicks(spark, data_dir, "ts_ms")
    return et.with_event_time(clicks, delay_ms).select("seq", "ts_ms", "event_time")


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Each click with the watermark it met, M - d - 1, M the greatest earlier event time."""
    clicks, buckets = _clicks(spark, data_dir, "ts_ms")
    p = et.with_progress(clicks, buckets)
    return p.select("seq", "ts_ms", (F.col("progress_ms") - F.lit(delay_ms + 1)).alias("watermark_ms"))

