"""Streams stopped mid-way and restarted from their checkpoints give the batch answer."""

import os

from pyspark.sql import functions as F
from clickscope.sources.clicks import click_events_path, read_click_log
from clickscope.sources.topic import read_topic_table
from clickscope.plans import topic as topic_jobs
from clickscope.streaming import jobs as J
from clickscope.streaming.ordered import write_batch
from clickscope.streaming.replay import replay_stream, run_available, stage_replay
from fixtures import collect


def _stage_half(df, folder, order, files, first_half, cut, base):
    part = df.where(F.col(order) <= cut) if first_half else df.where(F.col(order) > cut)
    stage_replay(part, folder, order, files)


def test_word_counts_survive_restart(spark, sf_small, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_small, "text_lines.parquet"))
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    inp, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for first, base in ((True, 10 ** 12), (False, 2 * 10 ** 12)):
        _stage_half(lines, inp, "line_id", 2, first, cut, base)
        run_available(J.word_count_stream(replay_stream(spark, inp, lines.schema), out, ck))
    from clickscope.plans import text
    assert collect(J.current_word_counts(spark, out), "word", "word_count") == \
        collect(text.batch_word_count(spark, sf_small), "word", "word_count")


def test_topic_streams_survive_restart(spark, sf_small, tmp_path):
    recs = read_topic_table(spark, sf_small)
    cut = recs.approxQuantile("offset", [0.5], 0.0)[0]
    inp, clicks, rejected, ck, text, text_ck = (
        str(tmp_path / n) for n in ("in", "clicks", "rejected", "ck", "text", "text_ck"))
    for first, base in ((True, 10 ** 12), (False, 2 * 10 ** 12)):
        _stage_half(recs, inp, "offset", 2, first, cut, base)
        run_available(topic_jobs.ingest_stream(replay_stream(spark, inp, recs.schema), clicks, rejected, ck))
        run_available(topic_jobs.read_topic_stream(replay_stream(spark, inp, recs.schema), text, text_ck))
    cols = ("partition", "offset", "user", "url", "ts_ms")
    assert collect(spark.read.parquet(clicks), *cols) == collect(topic_jobs.topic_clicks(spark, sf_small), *cols)
    cols = ("partition", "offset", "value")
    assert collect(spark.read.parquet(rejected), *cols) == collect(topic_jobs.topic_quarantine(spark, sf_small), *cols)
    cols = ("partition", "offset", "key_text", "value_text")
    assert collect(spark.read.parquet(text), *cols) == collect(topic_jobs.read_topic(spark, sf_small), *cols)


def test_replayed_batch_counts_once(spark, tmp_path):
    folder = str(tmp_path / "out")
    rows = spark.range(3)
    write_batch(rows, folder, 0)
    names = spark.read.parquet(folder).inputFiles()
    write_batch(rows, folder, 0)
    assert spark.read.parquet(folder).inputFiles() == names
    assert spark.read.parquet(folder).count() == 3


def test_processing_time_notices(spark, sf_small):
    got = J.stream_delayed_notice(spark, sf_small, delay_ms=1, files=3)
    arrivals = got.where("kind = 'arrival'")
    clicks = read_click_log(spark, click_events_path(sf_small)).select("seq", "user").distinct()
    assert collect(arrivals, "seq", "user") == collect(clicks, "seq", "user")
    timers = got.where("kind = 'timer'")
    # Each timer is one per (user, time), due after one of that user's arrivals.
    assert timers.count() == timers.select("user", "at_ms").distinct().count() > 0
    late = timers.alias("t").join(arrivals.alias("a"), F.col("t.user").eqNullSafe(F.col("a.user")) & (F.col("a.at_ms") + 1 == F.col("t.at_ms")), "left_anti")
    assert late.count() == 0
