"""How visitors move through the site: page transitions, carts, retention, and views per page.

These reports go by event time and count every click, however late it arrived. A user's clicks are scanned in
(user, time range) slices, so a very active user is spread over many tasks. Clicks without a user cannot be linked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.running import previous_row
from clickscope.operators.scans import SeqBuckets, keyed_scan
from clickscope.session import prepare
from clickscope.sources.clicks import click_events_path, read_click_log, read_clicks
from clickscope.sources.lines import parse_click_lines, read_click_lines
from clickscope.sources.topic import parse_topic_clicks, read_topic_table, topic_records

VISIT_GAP_MS = 1_800_000
HOUR_MS, DAY_MS = 3_600_000, 86_400_000
CART, PRODUCT = "./cart", "./prod?id="


def _time_ranges(spark: SparkSession, data_dir: str) -> SeqBuckets:
    return SeqBuckets.plan(read_click_log(spark, click_events_path(data_dir)), order="ts_ms")


def floor_div(value: str, size: int) -> Column:
    """``value`` in whole steps of ``size``, rounded down, for all 64-bit numbers."""
    return F.expr(f"{value} div {int(size)} - if({value} % {int(size)} < 0, 1, 0)")


def page_transitions(spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """How often each page is followed by each next page within ``gap_ms``, and by how many users."""
    clicks = read_clicks(spark, data_dir, "user", "url", "ts_ms").where(F.col("user").isNotNull())
    linked = previous_row(clicks, ["user"], _time_ranges(spark, data_dir), fields=("seq", "url"), order="ts_ms", ties=("seq",))
    steps = linked.where(F.col("ts_ms") - F.col("prev.order") <= gap_ms).select(
        "user", F.col("prev.url").alias("from_url"), F.col("url").alias("to_url"))
    by_user = steps.groupBy("from_url", "to_url", "user").agg(F.count(F.lit(1)).alias("n"))
    return by_user.groupBy("from_url", "to_url").agg(F.sum("n").alias("transition_count"), F.count(F.lit(1)).alias("user_count"))


def product_cart_conversion(spark: SparkSession, data_dir: str, within_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Views of each product page, and how many of them the same user followed with a cart visit in time.

    A scan backwards in time finds the user's next cart visit after each view, so views and visits are never paired.
    """
    product = F.col("url").startswith(PRODUCT)
    clicks = read_clicks(spark, data_dir, "user", "url", "ts_ms").where(product | (F.col("url") == CART))
    clicks = clicks.select("user", "url", (-F.col("ts_ms")).alias("back_ms"), F.when(F.col("url") == CART, F.col("ts_ms")).alias("cart_ms"))
    later = keyed_scan(
        clicks, ["user"], SeqBuckets.plan(clicks, order="back_ms"),
        within=lambda w: {"_near": F.min("cart_ms").over(w.rangeBetween(-(2 ** 63), -1))},
        per_bucket={"_least": F.min("cart_ms")},
        carry=lambda before, all_: {"_far": F.min("_least").over(before)},
        combine={"next_cart_ms": F.least("_near", "_far")},
        order="back_ms")
    carted = F.col("user").isNotNull() & (F.col("next_cart_ms") + F.col("back_ms") <= within_ms)
    return later.where(product).groupBy("url").agg(
        F.count(F.lit(1)).alias("view_count"), F.count_if(carted).alias("carted_count"))


def landing_page_report(spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """For each page on which visits begin: its visits, those that end right there, those that reach the cart, and their clicks.

    A visit ends when its user makes no click for more than ``gap_ms``. Each click is marked with the latest start
    of a visit at or before it, so a visit may run over many time ranges.
    """
    clicks = read_clicks(spark, data_dir, "user", "url", "ts_ms").where(F.col("user").isNotNull())
    ranges = _time_ranges(spark, data_dir)
    linked = previous_row(clicks, ["user"], ranges, fields=("seq",), order="ts_ms", ties=("seq",))
    begins = F.col("prev").isNull() | (F.col("ts_ms") - F.col("prev.order") > gap_ms)
    marked = keyed_scan(
        linked.withColumn("_start", F.when(begins, F.struct("ts_ms", "seq", "url"))), ["user"], ranges,
        within=lambda w: {"_near": F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))},
        per_bucket={"_last": F.max("_start")},
        carry=lambda before, all_: {"_far": F.max("_last").over(before)},
        combine={"start": F.greatest("_near", "_far")},
        order="ts_ms", ties=("seq",))
    visits = marked.groupBy("user", "start").agg(
        F.count(F.lit(1)).alias("clicks"), F.coalesce(F.bool_or(F.col("url") == CART), F.lit(False)).alias("carted"))
    return visits.groupBy("start.url").agg(
        F.count(F.lit(1)).alias("visit_count"), F.count_if(F.col("clicks") == 1).alias("bounce_count"),
        F.count_if("carted").alias("cart_count"), F.sum("clicks").alias("click_count"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many were active on that day and on each later day."""
    clicks = read_click_log(prepare(spark), click_events_path(data_dir)).where(F.col("user").isNotNull())
    days = clicks.select("user", floor_div("ts_ms", DAY_MS).alias("day")).groupBy("user").agg(F.collect_set("day").alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("active_day"))
    return active.groupBy("cohort_day", "active_day").agg(F.count(F.lit(1)).alias("user_count"))


def normalized_page(url: Column) -> Column:
    """The page of a URL, whatever its case (A-Z), leading space, and slashes or space at its end."""
    trimmed = F.regexp_replace(F.regexp_replace(url, r"\A[\x00-\x20]+", ""), r"(?<![\x00-\x20/])[\x00-\x20/]+\z", "")
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def url_normalized_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of each page, the variants of its URL counted as one."""
    clicks = read_clicks(spark, data_dir, "url")
    by_url = clicks.groupBy("url").agg(F.count(F.lit(1)).alias("n"))  # each URL is normalized once
    return by_url.groupBy(normalized_page(F.col("url")).alias("page")).agg(F.sum("n").alias("view_count"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of each hour in the event log, the CSV lines and the topic, so that lost ones stand out."""
    feeds = {
        "event_clicks": read_clicks(spark, data_dir, "ts_ms"),
        "line_clicks": parse_click_lines(read_click_lines(spark, data_dir).select("line")).where("ok"),
        "topic_clicks": parse_topic_clicks(topic_records(read_topic_table(spark, data_dir))).where("ok"),
    }
    hours = None
    for name, clicks in feeds.items():
        counts = clicks.groupBy(floor_div("ts_ms", HOUR_MS).alias("hour")).agg(F.count(F.lit(1)).alias(name))
        hours = counts if hours is None else hours.unionByName(counts, allowMissingColumns=True)
    return hours.groupBy("hour").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in feeds])
