"""Jobs over the message queue's 'clicks' topic: decoded records and a typed click table.

``ingest_stream`` and ``read_topic_stream`` are restartable streams over ``spark.readStream`` (Kafka,
or files of the same shape); the batch forms read a captured table of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.event_time import window_start
from clickscope.session import prepare, run_folder
from clickscope.sources.lines import click_fields
from clickscope.sources.topic import (TOPIC_SCHEMA, decode, json_click_fields, parse_topic_clicks, read_topic_table,
                                      topic_records, utf8_text)
from clickscope.streaming.ordered import read_batch, write_batch
from clickscope.streaming.replay import replay, run_available

ACCEPTED = ["partition", "offset", "record_ts", "user", "url", "ts_ms"]
ACCEPTED_SCHEMA = "partition int, offset bigint, record_ts timestamp, user string, url string, ts_ms bigint"


def read_topic(spark: SparkSession, data_dir: str, topic: str = "clicks") -> DataFrame:
    """Each record of the topic once, with key and value decoded as UTF-8 text."""
    prepare(spark)
    recs = topic_records(read_topic_table(spark, data_dir), topic)
    return recs.select("partition", "offset", "record_ts", "key_text", "value_text")


def topic_click_ingest(spark: SparkSession, data_dir: str, topic: str = "clicks", files: int | None = None) -> DataFrame:
    """The topic streamed into a typed click table; records that are no clicks go to a quarantine.

    Captured records are replayed in offset order, as each queue partition delivers them.
    """
    prepare(spark)
    run = run_folder(spark, "topic_click_ingest")
    records = replay(read_topic_table(spark, data_dir), f"{run}/input", "offset", files)
    run_available(ingest_stream(records, f"{run}/clicks", f"{run}/rejected", f"{run}/checkpoint", topic))
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{run}/clicks").select(*ACCEPTED)


def topic_clicks(spark: SparkSession, data_dir: str, topic: str = "clicks") -> DataFrame:
    """Accepted click records of a captured topic, read as a table."""
    prepare(spark)
    parsed = parse_topic_clicks(topic_records(read_topic_table(spark, data_dir), topic))
    return parsed.where(F.col("ok")).select(*ACCEPTED)


def topic_quarantine(spark: SparkSession, data_dir: str, topic: str = "clicks") -> DataFrame:
    """Records of the topic that are not click lines, with their position and raw value."""
    prepare(spark)
    parsed = parse_topic_clicks(topic_records(read_topic_table(spark, data_dir), topic))
    return parsed.where(~F.col("ok")).select("partition", "offset", "value")


def _new_records(batch: DataFrame, topic: str, offsets: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's records of ``topic`` not handled before, decoded, and the greatest offset of
    each queue partition up to and including this batch."""
    fresh = (batch.where(F.col("topic") == F.lit(topic))
             .select("key", "value", "partition", "offset", "timestamp").distinct())
    reached = fresh.groupBy("partition").agg(F.max("offset").alias("done_offset"))
    done = read_batch(batch.sparkSession, offsets, batch_id - 1)
    if done is not None:
        done = done.select("partition", "done_offset")
        # One row per queue partition: a small, bounded table.
        fresh = (fresh.join(F.broadcast(done), "partition", "left")
                 .where(F.col("done_offset").isNull() | (F.col("offset") > F.col("done_offset")))
                 .drop("done_offset"))
        reached = reached.unionByName(done).groupBy("partition").agg(F.max("done_offset").alias("done_offset"))
    return decode(fresh), reached


def ingest_stream(records: DataFrame, clicks_out: str, rejected_out: str, checkpoint: str,
                  topic: str = "clicks", trigger_once: bool = True):
    """Stream the topic into a click table and a quarantine, committed once per micro-batch.

    Offsets of a queue partition arrive in order, so a redelivered record is either a copy
    inside its micro-batch or at or below the greatest offset already handled for its
    partition. Those offsets are kept per micro-batch under ``checkpoint`` (one row per queue
    partition), so nothing is dropped for being late and the dedupe state stays the size of the
    partition count. After a stop the query resumes from its checkpoint.
    """
    offsets = f"{checkpoint}_offsets"

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh, reached = _new_records(batch, topic, offsets, batch_id)
            parsed = parse_topic_clicks(fresh)
            write_batch(parsed.where(F.col("ok")).select(*ACCEPTED), clicks_out, batch_id)
            write_batch(parsed.where(~F.col("ok")).select("partition", "offset", "value"), rejected_out, batch_id)
            write_batch(reached, offsets, batch_id)
        finally:
            batch.unpersist()

    return _start(records, split, checkpoint, trigger_once)


def recover_missed_clicks(spark: SparkSession, data_dir: str, topic: str = "clicks", retry_topic: str = "clicks-retry",
                          unreadable_dir: str | None = None) -> DataFrame:
    """Clicks that the ingest of ``topic`` misses: JSON clicks of both topics, and lines of the retry topic only.

    Each missed click is returned once. Records that hold no click in either form go, with position and raw value,
    to ``unreadable_dir``, by default a folder of this run.
    """
    prepare(spark)
    folder = unreadable_dir or f"{run_folder(spark, 'recover_missed_clicks')}/unreadable"
    both = read_topic_table(spark, data_dir).where(F.col("topic").isin(topic, retry_topic))
    records = both.select("topic", "partition", "offset", "value").distinct()
    text = utf8_text("value")
    line = click_fields(text)
    read = records.select("*", F.when(line["ok"], line).alias("line"), json_click_fields(text).alias("json"))
    read.where("line is null and json is null").select("topic", "partition", "offset", "value").write.mode("ignore").parquet(folder)
    is_known = F.col("line").isNotNull() & (F.col("topic") == topic)
    fields = ["user", "url", "ts_ms"]
    clicks = read.where("line is not null or json is not null").select(is_known.alias("known"), *[
        F.when(F.col("line").isNotNull(), F.col(f"line.{name}")).otherwise(F.col(f"json.{name}")).alias(name) for name in fields])
    return clicks.groupBy(*fields).agg(F.bool_or("known").alias("known")).where("not known").select(*fields)


def topic_url_traffic(spark: SparkSession, data_dir: str, topic: str = "clicks", files: int | None = None) -> DataFrame:
    """Views and distinct users of each URL in each window, from the topic's records replayed in offset order."""
    prepare(spark)
    run = run_folder(spark, "topic_url_traffic")
    return url_traffic(replay(read_topic_table(spark, data_dir), f"{run}/input", "offset", files), run, topic)


def url_traffic(records: DataFrame, run: str, topic: str = "clicks", size_ms: int = 10_000, lateness_ms: int = 600_000) -> DataFrame:
    """Take in the topic's records that have arrived; return views and distinct users per URL and window so far.

    A click is too late if the broker received it ``lateness_ms`` or more after its window's end. Such clicks go to
    ``<run>/too_late``, and records that are no clicks to ``<run>/rejected``; with the counted ones they make up the
    topic. A micro-batch leaves one row for each URL, window and user, so no window's users are ever held together.
    Called again with the same run folder, it goes on where it stopped.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh, reached = _new_records(batch, topic, f"{run}/offsets", batch_id)
        parsed = parse_topic_clicks(fresh).persist()
        try:
            clicks = parsed.where("ok").withColumn("window_start_ms", window_start(F.col("ts_ms"), size_ms))
            late = F.unix_millis("record_ts") - F.lit(size_ms + lateness_ms) >= F.col("window_start_ms")
            counted = clicks.where(~late).groupBy("url", "window_start_ms", "user").agg(F.count(F.lit(1)).alias("views"))
            write_batch(counted, f"{run}/counted", batch_id)
            write_batch(clicks.where(late).select(*ACCEPTED), f"{run}/too_late", batch_id)
            write_batch(parsed.where("not ok").select("partition", "offset", "value"), f"{run}/rejected", batch_id)
            write_batch(reached, f"{run}/offsets", batch_id)
        finally:
            parsed.unpersist()
            batch.unpersist()

    run_available(_start(records, split, f"{run}/checkpoint", True))
    counted = records.sparkSession.read.schema("url string, window_start_ms bigint, user string, views bigint").parquet(f"{run}/counted")
    by_user = counted.groupBy("url", "window_start_ms", "user").agg(F.sum("views").alias("views"))
    traffic = by_user.groupBy("url", "window_start_ms").agg(F.sum("views").alias("view_count"), F.count(F.lit(1)).alias("user_count"))
    return traffic.select("url", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "view_count", "user_count")


def read_topic_stream(records: DataFrame, out: str, checkpoint: str, topic: str = "clicks",
                      trigger_once: bool = True):
    """Stream the topic's records, decoded and each delivered once, to Parquet under ``out``.
    After a stop the query resumes after the last handled offsets."""
    offsets = f"{checkpoint}_offsets"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        fresh, reached = _new_records(batch, topic, offsets, batch_id)
        write_batch(fresh.drop("value"), out, batch_id)
        write_batch(reached, offsets, batch_id)

    return _start(records, deliver, checkpoint, trigger_once)


def _start(records: DataFrame, each, checkpoint: str, trigger_once: bool):
    w = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_once else w).start()
