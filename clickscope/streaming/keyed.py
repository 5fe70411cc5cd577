"""Keyed state on a stream, without one task for each key.

Each micro-batch is scanned as the batch jobs scan a table: in (key, seq range) slices, so that the clicks of a
very active user are spread over many tasks. What a key needs from earlier micro-batches is one row of a carry
table, which enters the scan as the slice before all others. Output and carry of a micro-batch are written once,
under its id; after a stop, the next call with the same run folder goes on from there.

Each function here takes a click stream and a run folder, takes in what has arrived, and returns the result so
far. The stream must arrive in ``seq`` order across micro-batches; redelivered copies count once. The ``stream_*``
jobs replay a table through them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators import running as R
from clickscope.operators.event_time import window_start
from clickscope.operators.custom import accumulate, accumulated_results, merge_accumulators
from clickscope.operators.scans import SeqBuckets
from clickscope.session import file_system, run_folder
from clickscope.streaming.jobs import _read_or_empty, _replayed_clicks
from clickscope.streaming.ordered import read_batch, start_ordered, write_batch, write_batch_by
from clickscope.streaming.replay import run_available

HOUR_MS = 3_600_000

#: What a step gives back: the rows to write to each output folder, and the new carry.
Step = Callable[[DataFrame, DataFrame, SeqBuckets, int], tuple[dict[str, DataFrame], DataFrame]]


class CarryTable:
    """One row for each key between micro-batches, in ``folder``.

    A carry is kept until the one after the next is written, as the last micro-batch may be run again.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self.made: set[int] = set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        last = read_batch(spark, self.folder, batch_id - 1)
        return spark.createDataFrame([], self.schema) if last is None else last

    def write(self, carry: DataFrame, batch_id: int) -> None:
        if write_batch(carry, self.folder, batch_id):
            self.made.add(batch_id)
        if batch_id - 2 in self.made:  # older runs' carries stay
            fs, path = file_system(carry.sparkSession, self.folder)
            fs.delete(path(f"{self.folder}/batch_id={batch_id - 2}"), True)
            self.made.remove(batch_id - 2)


def run_keyed(stream: DataFrame, run: str, schema: str, step: Step) -> None:
    """Take in what has arrived: ``step(rows, carry, buckets, batch_id)`` for the new clicks of each micro-batch.

    ``schema`` is that of the carry; its column ``last_seq`` has the last ``seq`` that each key has handled.
    """
    table = CarryTable(f"{run}/carry", schema)

    def each(batch: DataFrame, batch_id: int) -> None:
        carry = table.before(batch.sparkSession, batch_id)
        handled = carry.agg(F.max("last_seq")).first()[0]
        rows = (batch if handled is None else batch.where(F.col("seq") > handled)).distinct().persist()
        try:
            outputs, carried = step(rows, carry, SeqBuckets.plan(rows), batch_id)
            for name, output in outputs.items():
                write_batch(output, f"{run}/{name}", batch_id)
            table.write(carried, batch_id)
        finally:
            rows.unpersist()

    run_available(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/checkpoint")
                  .trigger(availableNow=True).start())


def last_carry(spark: SparkSession, run: str, schema: str) -> DataFrame:
    """The carry after the last micro-batch so far."""
    fs, path = file_system(spark, run)
    folder = path(f"{run}/carry")
    done = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder)
            if s.getPath().getName().startswith("batch_id=")] if fs.exists(folder) else []
    return read_batch(spark, f"{run}/carry", max(done)) if done else spark.createDataFrame([], schema)


def _counted(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``n``, ``last_seq``: all clicks so far and the last of them."""
    own = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq"))
    return own.unionByName(carry.select(own.columns)).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("last_seq").alias("last_seq"))


def running_counts(clicks: DataFrame, run: str) -> DataFrame:
    """After each click, how many clicks its user has made so far."""

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        counted = R.running_count(rows, ["user"], buckets, earlier=carry.drop("last_seq"))
        return {"output": counted.select("seq", "user", "clicks")}, _counted(rows, carry, ["user"])

    run_keyed(clicks.select("seq", "user"), run, "user string, n bigint, last_seq bigint", step)
    return _read_or_empty(clicks.sparkSession, f"{run}/output", "seq bigint, user string, clicks bigint").select("seq", "user", "clicks")


def previous_clicks(clicks: DataFrame, run: str) -> DataFrame:
    """For each click, the same user's click before it."""

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        traced = R.previous_row(rows, ["user"], buckets, earlier=carry.drop("last_seq"))
        own = rows.groupBy("user").agg(F.max(R.row_record()).alias("last"))
        last = own.unionByName(carry.drop("last_seq")).groupBy("user").agg(F.max("last").alias("last"))
        return {"output": traced.select("seq", "user", F.col("prev.order").alias("prev_seq"), F.col("prev.url").alias("prev_url"),
                                        F.col("prev.ts_ms").alias("prev_ts_ms"))}, last.withColumn("last_seq", F.col("last.order"))

    run_keyed(clicks.select("seq", "user", "url", "ts_ms"), run,
              "user string, last struct<order: bigint, url: string, ts_ms: bigint>, last_seq bigint", step)
    return _read_or_empty(clicks.sparkSession, f"{run}/output",
                          "seq bigint, user string, prev_seq bigint, prev_url string, prev_ts_ms bigint").drop("batch_id")


def group_means(clicks: DataFrame, run: str, n: int = 5) -> DataFrame:
    """On each user's n-th, 2n-th... click, the truncated mean event time of those n clicks.

    The carry has each user's last group, full or not.
    """

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        earlier = carry.select("user", ((F.col("group_no") - 1) * n + F.col("size")).alias("n"))
        numbered = R.groups_of_n(R.running_count(rows, ["user"], buckets, earlier=earlier), ["user"], n)
        own = numbered.select("user", "group_no", F.lit(1).cast("bigint").alias("size"), F.col("seq").alias("last_seq"),
                              F.col("ts_ms").cast("decimal(38,0)").alias("total"))
        groups = own.unionByName(carry.withColumn("carried", F.lit(True)), allowMissingColumns=True).groupBy("user", "group_no").agg(
            F.sum("size").alias("size"), F.max("last_seq").alias("last_seq"), F.sum("total").cast("decimal(38,0)").alias("total"),
            F.max(F.col("carried").isNull()).alias("grown"))
        full = groups.where((F.col("size") == n) & F.col("grown")).select(
            "user", "group_no", "last_seq", F.expr(f"cast(total div {int(n)} as bigint)").alias("avg_ts_ms"))
        last = groups.groupBy("user").agg(F.max(F.struct("group_no", "size", "last_seq", "total")).alias("g")).select("user", "g.*")
        return {"output": full}, last

    run_keyed(clicks.select("seq", "user", "ts_ms"), run,
              "user string, group_no bigint, size bigint, last_seq bigint, total decimal(38,0)", step)
    return _read_or_empty(clicks.sparkSession, f"{run}/output",
                          "user string, group_no bigint, last_seq bigint, avg_ts_ms bigint").drop("batch_id")


def buffered_chunks(clicks: DataFrame, run: str, n: int = 10) -> DataFrame:
    """Deliver each shard's clicks in chunks of exactly ``n``; fewer than ``n`` clicks a shard wait in the carry."""

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        new = R.running_count(rows, ["shard"], buckets, out="place", earlier=carry.select("shard", "n")).select("shard", "place", "seq")
        held = carry.select("shard", "n", F.size("held").alias("size"), F.posexplode("held").alias("at", "seq")).select(
            "shard", (F.col("n") - F.col("size") + F.col("at") + 1).alias("place"), "seq")
        totals = _counted(rows, carry, ["shard"])
        # One row for each shard; the join leaves the rows where they are if Spark finds it small.
        placed = new.unionByName(held).join(totals.withColumnRenamed("last_seq", "_last"), "shard")
        full = F.expr(f"(place - 1) div {int(n)} < n div {int(n)}")
        chunks = placed.where(full).select("shard", F.expr(f"(place - 1) div {int(n)} + 1").alias("chunk_no"),
                                           F.expr(f"cast((place - 1) % {int(n)} + 1 as int)").alias("position"), "seq")
        waiting = placed.where(~full).groupBy("shard").agg(F.array_sort(F.collect_list("seq")).alias("held"))
        carried = totals.join(waiting, "shard", "left").select(
            "shard", "n", "last_seq", F.coalesce("held", F.array().cast("array<bigint>")).alias("held"))
        return {"output": chunks}, carried

    run_keyed(clicks.select("seq", "shard"), run, "shard int, n bigint, last_seq bigint, held array<bigint>", step)
    return _read_or_empty(clicks.sparkSession, f"{run}/output",
                          "shard int, chunk_no bigint, position int, seq bigint").drop("batch_id")


def accumulated(clicks: DataFrame, run: str, keys: list[str], create: Callable, add: Callable, merge: Callable,
                result: Callable, value_cols: list[str], out_schema: str) -> DataFrame:
    """Aggregate each key with a caller's accumulator over all micro-batches, as ``aggregate_custom`` does a table.

    The carry holds the accumulators, which each micro-batch's own are merged into.
    """
    spark = clicks.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clicks.select(*keys).schema) + ", _acc binary, last_seq bigint"

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        own = accumulate(rows, keys, create, add, value_cols)
        merged = merge_accumulators(carry.drop("last_seq").unionByName(own), keys, merge)
        handled = rows.select("seq").union(carry.select("last_seq")).agg(F.max("seq")).first()[0]
        return {}, merged.withColumn("last_seq", F.lit(handled).cast("bigint"))

    run_keyed(clicks.select("seq", *dict.fromkeys([*keys, *value_cols])), run, schema, step)
    return accumulated_results(last_carry(spark, run, schema).drop("last_seq"), keys, result, out_schema)


def _handled(rows: DataFrame, carry: DataFrame) -> DataFrame:
    """A carry of one row: the last ``seq`` so far."""
    return rows.select(F.col("seq").alias("last_seq")).unionByName(carry).agg(F.max("last_seq").alias("last_seq"))


def _written(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    write_batch(df, folder, batch_id)
    return read_batch(df.sparkSession, folder, batch_id)


def _join_null_safe(rows: DataFrame, table: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` with the columns of ``table``, where null keys are equal."""
    named = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(named, same, how).drop(*[f"_{k}" for k in keys])


def _read_days(spark: SparkSession, folder: str, days: list[str]) -> DataFrame:
    """Clicks by user, URL, day and micro-batch, from the folders of some days."""
    schema = "user string, url string, n bigint, day bigint, batch_id bigint"
    return spark.read.schema(schema).option("basePath", folder).parquet(*days) if days else spark.createDataFrame([], schema)


def flood_filter(clicks: DataFrame, run: str, limit: int = 10) -> DataFrame:
    """Block a user's clicks on one URL beyond ``limit`` a day (UTC, by arrival) and report each such case.

    Passed clicks go to ``<run>/passed``, unchanged. Clicks without a user cannot be told apart and always pass.

    ``<run>/counts`` has the clicks of each user, URL and day by micro-batch; only those of a micro-batch's own days
    are read again. Clicks are put in order only where a day's count passes the limit, and only the first ``limit``.
    """
    keys = ["user", "url", "day"]

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        days = rows.withColumn("day", F.expr("cast(floor(arrival_ms / 86400000D) as bigint)"))
        named = days.where(F.col("user").isNotNull())
        touched = write_batch_by(named.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), f"{run}/counts", "day", batch_id)
        counted = _read_days(rows.sparkSession, f"{run}/counts", touched)
        own = F.col("batch_id") == batch_id
        over = counted.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("earlier"), F.bool_or(own).alias("own"))
        # Both tables of cases are written out, so that Spark knows their size and broadcasts them if they are small.
        over = _written(over.where(F.col("own") & (F.col("n") > limit)).select(*keys, "earlier"), f"{run}/over", batch_id)
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
        first = _join_null_safe(named.select(*keys, "seq"), over, keys, "inner").withColumn("place", place).where(F.col("place") <= limit)
        last = F.max(F.when(F.col("earlier") + F.col("place") <= limit, F.col("seq")))
        cases = _written(first.groupBy(*keys).agg(last.alias("last_passed"), F.lit(True).alias("over")), f"{run}/cases", batch_id)
        judged = _join_null_safe(days, cases, keys, "left")
        blocks = F.col("over").isNotNull() & (F.col("last_passed").isNull() | (F.col("seq") > F.col("last_passed")))
        blocked = judged.where(blocks).groupBy(*keys).agg(
            F.min("seq").alias("first_blocked_seq"), F.count(F.lit(1)).alias("blocked_count"))
        return {"passed": judged.where(~blocks).select(rows.columns), "blocked": blocked}, _handled(rows, carry)

    run_keyed(clicks, run, "last_seq bigint", step)
    blocked = _read_or_empty(clicks.sparkSession, f"{run}/blocked",
                             "user string, url string, day bigint, first_blocked_seq bigint, blocked_count bigint")
    return blocked.groupBy(*keys).agg(F.min("first_blocked_seq").alias("first_blocked_seq"), F.sum("blocked_count").alias("blocked_count"))


def _merge_sessions(parts: DataFrame, gap_ms: int, keys: list[str]) -> DataFrame:
    """Join stretches (``start_ms``, ``last_ms``, ``views``) of equal ``keys`` that lie at most ``gap_ms`` apart."""
    order = Window.partitionBy(*keys).orderBy("start_ms", "last_ms")
    reached = F.max("last_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("_new", F.coalesce((F.col("start_ms") > reached + gap_ms).cast("int"), F.lit(1)))
    numbered = opened.withColumn("_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_no").agg(
        F.min("start_ms").alias("start_ms"), F.max("last_ms").alias("last_ms"), F.sum("views").alias("views")).drop("_no")


def user_sessions(clicks: DataFrame, run: str, gap_ms: int = 1_800_000, delay_ms: int = 1_000) -> DataFrame:
    """Page views of each user's sessions; a session ends when the user makes no click for ``gap_ms``.

    A late click can join two sessions. So a session stays in the carry until the watermark leaves no click that
    could still reach it, and is written once then. Clicks of a very active user are first joined within each
    stretch of ``gap_ms``, so that a user's own task only sees a row for each stretch. Sessions still open are part
    of the result, not of ``<run>/closed``.
    """
    schema = "user string, start_ms bigint, last_ms bigint, views bigint"
    table = CarryTable(f"{run}/carry", schema)
    spark = clicks.sparkSession

    def emit(classified: DataFrame, batch_id: int) -> None:
        classified = classified.persist()
        watermark = F.col("progress_ms") - delay_ms
        kept = classified.where(F.col("progress_ms").isNull() | (watermark < F.col("ts_ms") + gap_ms))
        own = kept.select("user", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("last_ms"), F.lit(1).cast("bigint").alias("views"),
                          F.floor(F.col("ts_ms") / gap_ms).alias("stretch"))
        stretches = _merge_sessions(own, gap_ms, ["user", "stretch"]).drop("stretch")
        carry = table.before(classified.sparkSession, batch_id)
        sessions = _merge_sessions(stretches.unionByName(carry), gap_ms, ["user"]).persist()
        reached = classified.agg(F.max(F.greatest("progress_ms", "ts_ms"))).first()[0]
        # A click that may still count is later than the watermark less the gap, and reaches back by one more gap.
        closed = F.lit(False) if reached is None else F.col("last_ms") + 2 * gap_ms <= reached - delay_ms
        write_batch(sessions.where(closed), f"{run}/closed", batch_id)
        table.write(sessions.where(~closed), batch_id)
        sessions.unpersist()
        classified.unpersist()

    run_available(start_ordered(clicks.select("seq", "user", "ts_ms"), f"{run}/order", emit))
    closed = _read_or_empty(spark, f"{run}/closed", schema).select("user", "start_ms", "last_ms", "views")
    every = closed.unionByName(last_carry(spark, run, schema))
    return every.select("user", F.col("start_ms").alias("session_start_ms"), (F.col("last_ms") + gap_ms).alias("session_end_ms"),
                        F.col("views").alias("view_count"))


def ingest_delays(clicks: DataFrame, run: str) -> DataFrame:
    """How long clicks took to reach each shard, by hour of arrival: exact median, 99th percentile and maximum.

    A micro-batch leaves the number of clicks for each delay, so the report never sorts single clicks.
    """
    group = ["shard", "hour"]

    def step(rows: DataFrame, carry: DataFrame, buckets: SeqBuckets, batch_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
        delays = rows.select("shard", window_start(F.col("arrival_ms"), HOUR_MS).alias("from_ms"),
                             (F.col("arrival_ms") - F.col("ts_ms")).alias("delay_ms"))
        counted = delays.groupBy("shard", F.expr(f"from_ms div {HOUR_MS}").alias("hour"), "delay_ms").agg(F.count(F.lit(1)).alias("n"))
        return {"delays": counted}, _handled(rows, carry)

    run_keyed(clicks.select("seq", "shard", "ts_ms", "arrival_ms"), run, "last_seq bigint", step)
    counted = _read_or_empty(clicks.sparkSession, f"{run}/delays", "shard int, hour bigint, delay_ms bigint, n bigint")
    every = counted.groupBy(*group, "delay_ms").agg(F.sum("n").alias("n"))
    w = Window.partitionBy(*group)
    ranked = every.select("*", F.sum("n").over(w.orderBy("delay_ms")).alias("upto"), F.sum("n").over(w).alias("total"))
    least = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay_ms")))
    return ranked.groupBy(*group).agg(F.sum("n").alias("click_count"), least(50).alias("p50_ms"), least(99).alias("p99_ms"),
                                      F.max("delay_ms").alias("max_ms"))


# ---------------------------------------------------------------- tables replayed as streams

def stream_running_count(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Per-user running click count on a stream, one row per arriving click."""
    run = run_folder(spark, "stream_running_count")
    return running_counts(_replayed_clicks(spark, data_dir, run, files), run)


def stream_previous_event(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Per-user previous click on a stream, one row per arriving click."""
    run = run_folder(spark, "stream_previous_event")
    return previous_clicks(_replayed_clicks(spark, data_dir, run, files), run)


def stream_avg_every_n(spark: SparkSession, data_dir: str, n: int = 5, files: int | None = None) -> DataFrame:
    """Truncated mean event time of each user's consecutive groups of ``n`` clicks."""
    run = run_folder(spark, "stream_avg_every_n")
    return group_means(_replayed_clicks(spark, data_dir, run, files), run, n)


def stream_write_buffered(spark: SparkSession, data_dir: str, n: int = 10, files: int | None = None) -> DataFrame:
    """Chunks of exactly ``n`` clicks per shard, each delivered once; the remainder waits."""
    run = run_folder(spark, "stream_write_buffered")
    return buffered_chunks(_replayed_clicks(spark, data_dir, run, files), run, n)


def click_flood_filter(spark: SparkSession, data_dir: str, limit: int = 10, files: int | None = None) -> DataFrame:
    """Users whose clicks on one URL were blocked on a day, and how many; all other clicks pass."""
    run = run_folder(spark, "click_flood_filter")
    return flood_filter(_replayed_clicks(spark, data_dir, run, files), run, limit)


def session_window_counts(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Page views per user session."""
    run = run_folder(spark, "session_window_counts")
    return user_sessions(_replayed_clicks(spark, data_dir, run, files), run)


def ingest_delay_report(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Delays of the clicks of each shard and hour, to find slow ingest tasks and choose lateness bounds."""
    run = run_folder(spark, "ingest_delay_report")
    return ingest_delays(_replayed_clicks(spark, data_dir, run, files), run)
