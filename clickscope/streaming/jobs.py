"""Streaming click jobs, restartable from their checkpoints.

Each ``*_stream`` function takes a streaming DataFrame and output folders and starts (or
restarts, from the same checkpoint) the query; each query-named function replays a table
through it and returns the final result, equal to the batch job's. Live input comes from
``spark.readStream`` over Kafka or a folder of files instead of a replay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from clickscope.functions.text import render_event, split_on_space
from clickscope.operators.event_time import with_event_time
from clickscope.session import prepare, run_folder
from clickscope.sinks.files import ROLL_BYTES, write_text_lines
from clickscope.sources.clicks import click_events_path, read_click_log
from clickscope.sources.lines import CLICK_LINE_SCHEMA, TEXT_LINE_SCHEMA, parse_click_lines
from clickscope.streaming import processors as P
from clickscope.streaming.ordered import write_batch
from clickscope.streaming.replay import replay, run_available, run_until_timers_fire

#: Groups of users that share a timer in ``stream_delayed_notice``.
USER_GROUPS = 1 << 10


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replayed_clicks(spark: SparkSession, data_dir: str, run: str, files: int | None) -> DataFrame:
    prepare(spark)
    return replay(read_click_log(spark, click_events_path(data_dir)), f"{run}/input", "seq", files)


def _to_files(df: DataFrame, out: str, checkpoint: str, mode: str = "append", partition_by=None):
    w = df.writeStream.format("parquet").outputMode(mode).option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(availableNow=True).start()


# ---------------------------------------------------------------- caller's logic per key

def process_stream(stream: DataFrame, key: str, processor: StatefulProcessor, output: str, run: str,
                   time_mode: str = "None") -> DataFrame:
    """Run a caller's keyed logic over the stream and return its rows so far.

    ``processor`` keeps value, list or map state for each key and may set timers, in event time (the stream then
    needs a watermark) or processing time: ``time_mode`` is None, EventTime or ProcessingTime. ``output`` is the
    schema of the rows it returns. Called again with the same run folder, it goes on from the checkpoint there.
    Jobs that only need a key's running values are better written like those of ``streaming.keyed``, which split
    very active keys.
    """
    prepare(stream.sparkSession)
    rows = stream.groupBy(key).transformWithStateInPandas(processor, output, "Append", time_mode)
    run_available(_to_files(rows, f"{run}/output", f"{run}/checkpoint"))
    return _read_or_empty(stream.sparkSession, f"{run}/output", output)


def visit_summaries(clicks: DataFrame, run: str, gap_ms: int = 1_800_000, delay_ms: int = 1_000) -> DataFrame:
    """A summary of each visit, once its user has made no click for ``gap_ms``; see ``processors.VisitSummary``."""
    timed = with_event_time(clicks.select("seq", "user", "url", "ts_ms"), delay_ms)
    return process_stream(timed, "user", P.VisitSummary(gap_ms), P.VisitSummary.OUTPUT, run, "EventTime")


def process_keyed(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Caller-supplied keyed logic with state and timers: here a summary of each finished visit."""
    run = run_folder(spark, "process_keyed")
    return visit_summaries(_replayed_clicks(spark, data_dir, run, files), run)


def stream_delayed_notice(spark: SparkSession, data_dir: str, delay_ms: int = 10_000,
                          files: int | None = None) -> DataFrame:
    """Arrival notices and processing-time timer notices ``delay_ms`` later, per user.

    Timers fire on wall-clock time, so a bounded replay reports the timers that came due
    while the stream ran; a live stream reports all of them.
    """
    run = run_folder(spark, "stream_delayed_notice")
    stream = _replayed_clicks(spark, data_dir, run, files).select("seq", "user")
    grouped = stream.withColumn("users", F.pmod(F.xxhash64("user"), F.lit(USER_GROUPS)))
    rows = grouped.groupBy("users").transformWithStateInPandas(
        P.DelayedNotice(delay_ms), P.DelayedNotice.OUTPUT, "Append", "ProcessingTime")
    # Timers need the query to keep running after the input ends, so this stream runs on a
    # processing-time trigger instead of running to the end of the input and stopping.
    q = (rows.writeStream.format("parquet").outputMode("append").option("path", f"{run}/output")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(processingTime="1 second").start())
    run_until_timers_fire(q, delay_ms + 3000)
    return _read_or_empty(spark, f"{run}/output", P.DelayedNotice.OUTPUT)


# ---------------------------------------------------------------- global and per-word aggregates

def drop_redeliveries(stream: DataFrame, horizon: int = 1_000_000) -> DataFrame:
    """Drop redelivered copies from a click stream that arrives in ``seq`` order.

    The dedupe watermark runs on ``seq`` itself: a new click always has a greater ``seq`` than
    every earlier one, so it is never late, while a copy is dropped either as a duplicate
    within ``horizon`` seq values of its original or as late after that. State is bounded by
    the horizon. A watermark starts at zero and drops what is at it, so the first ``seq`` (0)
    is put one past it.
    """
    keyed = stream.withColumn("_seq_time", F.timestamp_millis(F.col("seq") + 1))
    return (keyed.withWatermark("_seq_time", f"{int(horizon)} milliseconds")
            .dropDuplicatesWithinWatermark(["seq"]).drop("_seq_time"))


def stream_most_active_user_final(spark: SparkSession, data_dir: str, files: int | None = None,
                                  dedupe_horizon: int = 1_000_000) -> DataFrame:
    """The user with the most clicks so far, recomputed as a complete result per micro-batch.

    Redelivered copies are dropped first (``drop_redeliveries``); counts per user live in the
    aggregation state.
    """
    run = run_folder(spark, "stream_most_active_user_final")
    stream = _replayed_clicks(spark, data_dir, run, files)
    deduped = drop_redeliveries(stream, dedupe_horizon)
    per_user = deduped.groupBy("user").agg(F.count(F.lit(1)).alias("leader_count"), F.max("seq").alias("reached_seq"))
    leader = per_user.orderBy(F.desc("leader_count"), F.desc("reached_seq")).limit(1)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/output", batch_id)

    q = (leader.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    boards = _read_or_empty(spark, f"{run}/output", "user string, leader_count bigint, reached_seq bigint, batch_id int")
    latest = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == F.lit(latest)).select(
        F.col("user").alias("leader_user"), "leader_count", "reached_seq")


def word_count_stream(lines: DataFrame, out: str, checkpoint: str):
    """Word counts updated per micro-batch; each batch's changed counts are appended with
    the batch id, so the current table is the latest row per word."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("version", F.lit(batch_id).cast("bigint")), out, batch_id)

    words = lines.select(F.explode(split_on_space(F.col("line"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return (counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    changes = _read_or_empty(spark, out, "word string, word_count bigint, version bigint")
    return changes.groupBy("word").agg(F.max_by("word_count", "version").alias("word_count"))


def stream_word_count(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Word counts over text lines arriving as a stream, kept as an updatable table."""
    prepare(spark)
    run = run_folder(spark, "stream_word_count")
    lines = spark.read.schema(TEXT_LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/text_lines.parquet")
    stream = replay(lines, f"{run}/input", "line_id", files)
    run_available(word_count_stream(stream, f"{run}/output", f"{run}/checkpoint"))
    return current_word_counts(spark, f"{run}/output")


# ---------------------------------------------------------------- ingest and file sinks

def csv_click_ingest_stream(lines: DataFrame, clicks_out: str, rejected_out: str, checkpoint: str):
    """Parse arriving click lines; valid lines append to the click table, the others to the
    quarantine, both committed once per micro-batch."""

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch).persist()
        try:
            write_batch(parsed.where(F.col("ok")).select("line_id", "file_name", "user", "url", "ts_ms"),
                        clicks_out, batch_id)
            write_batch(parsed.where(~F.col("ok")).select("line_id", "file_name", "line"), rejected_out, batch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def stream_csv_click_ingest(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Continuously parse new click log files into a typed click table with a quarantine."""
    prepare(spark)
    run = run_folder(spark, "stream_csv_click_ingest")
    lines = spark.read.schema(CLICK_LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/click_lines.parquet")
    stream = replay(lines, f"{run}/input", "line_id", files)
    run_available(csv_click_ingest_stream(stream, f"{run}/clicks", f"{run}/rejected", f"{run}/checkpoint"))
    return _read_or_empty(spark, f"{run}/clicks",
                          "line_id bigint, file_name string, user string, url string, ts_ms bigint") \
        .select("line_id", "file_name", "user", "url", "ts_ms")


def write_text_stream(clicks: DataFrame, out: str, checkpoint: str, writers: int = 4,
                      max_bytes: int = ROLL_BYTES, every: str | None = None, tz: str = "UTC"):
    """Render arriving clicks (with distinct ``seq``) as Event text and write UTF-8 text files with ``writers``
    writers, in folders by processing hour.

    Each micro-batch is written once, under ``<out>/batch_id=<id>``, in files of at most ``max_bytes``. No file is
    open for longer than a micro-batch takes: with ``every``, such as ``15 minutes``, the stream goes on and starts
    one that often; else it takes what has arrived and ends.
    """
    lines = clicks.select("seq", render_event(tz=tz).alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_text_lines(batch, f"{out}/batch_id={batch_id}", writers=writers, max_bytes=max_bytes, order="seq")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_write_text(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Event text lines written by the streaming file sink, read back with their seq."""
    run = run_folder(spark, "stream_write_text")
    stream = _replayed_clicks(spark, data_dir, run, files)
    deduped = drop_redeliveries(stream)
    run_available(write_text_stream(deduped, f"{run}/output", f"{run}/checkpoint"))
    written = spark.read.option("lineSep", "\n").text(f"{run}/output").groupBy(F.col("value").alias("line")).agg(
        F.count(F.lit(1)).alias("in_files"))
    # Each line is paired back with the clicks it renders; a line survives only when the files
    # hold it exactly as often as the clicks render it, so a lost or doubled line shows.
    rendered = read_click_log(spark, click_events_path(data_dir)).select("seq", "user", "url", "ts_ms") \
        .distinct().select("seq", render_event().alias("line"))
    expected = rendered.groupBy("line").agg(F.count(F.lit(1)).alias("expected"))
    exact = written.join(expected, "line").where(F.col("in_files") == F.col("expected")).select("line")
    return rendered.join(exact, "line").select("seq", "line")
