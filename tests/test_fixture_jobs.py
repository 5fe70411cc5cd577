"""Jobs over small hand-built click tables with known answers."""

import os

import pytest

from clickscope.plans import clicks as C
from clickscope.plans import text as T
from clickscope.plans import windows as W
from fixtures import (CLICKS9, CLICKS12, WORDS, collect, write_clicks,
                      write_text_lines)


@pytest.fixture(scope="module")
def clicks9(spark, tmp_path_factory):
    # A redelivered copy of seq 4 checks that every job counts a seq once.
    rows = CLICKS9 + [CLICKS9[3]]
    return write_clicks(spark, str(tmp_path_factory.mktemp("clicks9")), rows)


@pytest.fixture(scope="module")
def clicks12(spark, tmp_path_factory):
    rows = [(i + 1, u, url, ts) for i, (u, url, ts) in enumerate(CLICKS12)]
    return write_clicks(spark, str(tmp_path_factory.mktemp("clicks12")), rows)


def test_user_windows_and_means(spark, clicks9):
    assert collect(W.user_window_count(spark, clicks9, delay_ms=0), "user", "window_start_ms", "clicks") == [
        ("Alice", 0, 3), ("Bob", 0, 5), ("Mary", 0, 1)]
    got = collect(W.window_avg_timestamp(spark, clicks9, delay_ms=10_000), "user", "window_start_ms", "avg_ts_ms")
    assert got == [("Alice", 3000, 3366), ("Bob", 2000, 2266), ("Bob", 3000, 3150), ("Mary", 1000, 1000)]


def test_gather_renders_in_partition_zero(spark, clicks9):
    rows = C.gather_rendered(spark, clicks9, tz="Asia/Shanghai").collect()
    assert {r["partition_id"] for r in rows} == {0} and len(rows) == 9
    line = {r["seq"]: r["line"] for r in rows}[4]
    assert line == "Event{user='Alice', url='./prod?id=200', timestamp=1970-01-01 08:00:03.5}"


def test_url_windows_pv_uv(spark, clicks12):
    assert collect(W.url_view_count(spark, clicks12), "window_start_ms", "url", "view_count") == [
        (0, "./cart", 2), (0, "./home", 5), (0, "./prod?id=10", 1), (0, "./prod?id=100", 1),
        (10000, "./cart", 2), (10000, "./home", 1)]
    assert collect(W.window_uv(spark, clicks12), "window_start_ms", "uv") == [(0, 3), (10000, 2)]
    got = collect(W.sliding_pv_uv(spark, clicks12), "window_start_ms", "pv", "uv", "pv_per_uv")
    assert [g[0] // 1000 for g in got] == [-8, -6, -4, -2, 0, 2, 4, 6, 8, 10, 12, 14]
    assert [g[1] for g in got] == [1, 3, 5, 7, 9, 9, 8, 7, 5, 3, 2, 1]
    assert [g[2] for g in got] == [1, 3, 3, 3, 3, 3, 2, 2, 2, 2, 1, 1]
    assert [g[3] for g in got] == [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 4.0, 3.0, 2.0, 1.0, 2.0, 1.0]
    assert sum(g[1] for g in got) == 5 * 12


def test_lateness_boundaries(spark, tmp_path):
    ts = [1000, 11999, 9000, 12000, 8000, 611999, 7000, 612000, 6000]
    rows = [(i + 1, "u", "./home", t) for i, t in enumerate(ts)]
    folder = write_clicks(spark, str(tmp_path), rows)
    got = collect(W.classify_lateness(spark, folder), "seq", "watermark_ms", "kind")
    assert got == [(1, None, "on_time"), (2, -1000, "on_time"), (3, 9999, "on_time"), (4, 9999, "on_time"),
                   (5, 10000, "late"), (6, 10000, "on_time"), (7, 609999, "late"), (8, 609999, "on_time"),
                   (9, 610000, "too_late")]
    trace = collect(W.watermark_trace(spark, folder, delay_ms=2000), "seq", "watermark_ms")
    assert [w for _, w in trace] == [None, -1001, 9998, 9998, 9999, 9999, 609998, 609998, 609999]


def test_window_edges_and_empty_input(spark, tmp_path):
    folder = write_clicks(spark, str(tmp_path / "edge"), [(1, "u", "a", 9999), (2, "u", "a", 10000), (3, "u", "a", -1)])
    got = collect(W.url_view_count(spark, folder, delay_ms=20_000), "window_start_ms", "view_count")
    assert got == [(-10000, 1), (0, 1), (10000, 1)]
    empty = write_clicks(spark, str(tmp_path / "empty"), [])
    assert W.url_view_count(spark, empty).count() == 0


def test_word_counts(spark, tmp_path):
    folder = write_text_lines(spark, str(tmp_path), WORDS)
    counts = dict(collect(T.batch_word_count(spark, folder), "word", "word_count"))
    assert counts == {"hello": 3, "python": 2, "shell": 2, "spark": 2, "scala": 2,
                      "world": 1, "flink": 1, "java": 1, "spar": 1}
    assert T.running_word_count(spark, folder).count() == 15
