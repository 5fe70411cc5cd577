"""Estimated counts include null users and empty words, and stream dedupe keeps the first click."""

from clickscope.plans import text, windows
from clickscope.streaming.jobs import drop_redeliveries
from clickscope.streaming.replay import replay_stream, run_available, stage_replay


def test_empty_words_count(spark, tmp_path):
    rows = [(1, "f", ""), (2, "f", "")]
    spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    assert text.approx_distinct_words(spark, str(tmp_path)).first()[0] == 1


def test_null_users_count(spark, tmp_path):
    rows = [(i, None, "./home", 1000 + i, 1000 + i, 0) for i in range(3)]
    schema = "seq long, user string, url string, ts_ms long, arrival_ms long, shard int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "click_events.parquet"))
    assert [r.uv_estimate for r in windows.approx_window_uv(spark, str(tmp_path)).collect()] == [1]


def test_stream_dedupe_keeps_seq_zero_and_drops_later_copies(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    clicks = lambda *seqs: spark.createDataFrame([(s, "u") for s in seqs], "seq long, user string")
    stage_replay(clicks(0, 1, 1), source, "seq", 1)
    stage_replay(clicks(1, 2), source, "seq", 1)
    stream = drop_redeliveries(replay_stream(spark, source, clicks(0).schema))
    run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "c"))
                  .trigger(availableNow=True).start())
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [0, 1, 2]
