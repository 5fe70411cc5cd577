"""Event time, watermarks, windows and late data for click tables in batch.

Time rules. Let M be the greatest event time among clicks that arrived earlier (smaller
``seq``), over all keys, and d the out-of-order bound. The watermark a click meets is M - d
(null for the first click). Windows are epoch-aligned and half-open, [start, start + size).
A window fires once the watermark reaches its end, and its state is dropped once the watermark
reaches end + L, L being the allowed lateness. So a click is

* ``on_time`` if it is the first click or W < end,
* ``late`` if end <= W < end + L (counted, and the window re-fires with a corrected count),
* ``too_late`` otherwise (not counted; sent to a side output).

Lateness is judged by the window's end, per window for sliding windows. The watermark here
advances after every click: the deterministic limit of a periodically emitted watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.operators.scans import SeqBuckets, global_running_max

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts``; floors negative times too."""
    return ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))


def with_event_time(clicks: DataFrame, delay_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Add ``event_time`` (the instant of ``ts`` at millisecond precision) and declare a watermark
    trailing the greatest event time by ``delay_ms``. Works for tables and streams alike."""
    out = clicks.withColumn("event_time", F.timestamp_millis(F.col(ts)))
    return out.withWatermark("event_time", f"{int(delay_ms)} milliseconds")


def with_progress(clicks: DataFrame, buckets: SeqBuckets, order: str = "seq",
                  ts: str = "ts_ms", out: str = "progress_ms") -> DataFrame:
    """Add ``out`` = M, the greatest ``ts`` among rows of smaller ``order`` (null for the first)."""
    return global_running_max(clicks, F.col(ts), out, buckets, order=order, inclusive=False)


def lateness_kind(watermark: Column, end: Column, lateness_ms: int) -> Column:
    return (
        F.when(watermark.isNull() | (watermark < end), F.lit(ON_TIME))
        .when(watermark < end + F.lit(lateness_ms), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )


def classify_lateness(clicks: DataFrame, buckets: SeqBuckets, size_ms: int, delay_ms: int,
                      lateness_ms: int, order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``watermark_ms`` (M - d) and ``kind``."""
    p = with_progress(clicks, buckets, order=order, ts=ts)
    start = window_start(F.col(ts), size_ms)
    return (
        p.withColumn("window_start_ms", start)
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
        .withColumn("watermark_ms", F.col("progress_ms") - F.lit(delay_ms))
        .withColumn("kind", lateness_kind(F.col("watermark_ms"), F.col("window_end_ms"), lateness_ms))
        .drop("progress_ms")
    )


def drop_late(clicks: DataFrame, buckets: SeqBuckets, size_ms: int, delay_ms: int,
              order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Keep the clicks whose tumbling window has not fired yet (zero allowed lateness).

    The result carries ``window_start_ms`` and ``window_end_ms`` of each kept click.
    """
    c = classify_lateness(clicks, buckets, size_ms, delay_ms, 0, order=order, ts=ts)
    return c.where(F.col("kind") == ON_TIME).drop("kind", "watermark_ms")


def sliding_windows_kept(clicks: DataFrame, buckets: SeqBuckets, size_ms: int, slide_ms: int,
                         delay_ms: int, order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """One row per (click, sliding window it lies in and counts for).

    Windows start at every multiple of ``slide_ms``; a click lies in ceil(size/slide) windows
    or fewer. Lateness is judged per window: a click counts in those windows whose end the
    watermark it met has not reached.
    """
    p = with_progress(clicks, buckets, order=order, ts=ts)
    last_start = window_start(F.col(ts), slide_ms)
    n = -(-size_ms // slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last_start - i.cast("bigint") * slide_ms)
    e = p.withColumn("window_start_ms", F.explode(starts))
    e = e.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    watermark = F.col("progress_ms") - F.lit(delay_ms)
    return (
        e.where(F.col("window_end_ms") > F.col(ts))
        .where(watermark.isNull() | (watermark < F.col("window_end_ms")))
        .drop("progress_ms")
    )


def window_counts(kept: DataFrame, keys: list[str], size_ms: int, out: str) -> DataFrame:
    """Count kept clicks per (keys, window); partial counts are combined map-side."""
    return (
        kept.groupBy(*keys, "window_start_ms")
        .agg(F.count(F.lit(1)).alias(out))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def window_distinct(kept: DataFrame, value: str, size_ms: int, out: str) -> DataFrame:
    """Exact number of distinct ``value`` per window, null counting as one value.

    Two aggregates: distinct (window, value) pairs first, keyed by both, then a count per window.
    No task ever holds a window's whole set of values, and a hot window spreads over its values.
    """
    pairs = kept.select("window_start_ms", value).distinct()
    return (
        pairs.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias(out))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )
