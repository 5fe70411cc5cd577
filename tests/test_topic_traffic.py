"""Traffic and feed reports over the message queue, against plain Python."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickscope.plans import journeys, topic
from clickscope.sources.lines import CLICK_LINE_SCHEMA
from clickscope.sources.clicks import CLICK_SCHEMA
from clickscope.sources.topic import TOPIC_SCHEMA
from clickscope.streaming.replay import replay_stream, stage_replay
from fixtures import collect, order_key


def _records():
    """Clicks of three users, some received long after their window, with bad values and another topic."""
    rows = []
    for i in range(200):
        ts = i * 3_000
        value = [f"u{i % 3}, ./p{i % 4}, {ts}", f"u{i % 3},./p{i % 4},{ts},x", "u1,./p", None, f"u1, ./p, {ts}x"][i % 7 % 5]
        received = ts + (620_000 if i % 6 == 0 else 605_000 if i % 6 == 1 else 100)
        rows.append((b"k", value and value.encode(), "clicks" if i % 11 else "other", i % 2, i // 2 * 3,
                     datetime.fromtimestamp(received / 1000, timezone.utc), 0))
    return rows


def _parse(value):
    fields = [f.strip() for f in (value or b"").decode().split(",")]
    return (*fields[:2], int(fields[2])) if len(fields) > 2 and fields[2].isdigit() else None


def test_url_traffic_after_a_restart(spark, tmp_path):
    rows, run = _records(), str(tmp_path / "run")
    for part in (rows[:90], rows[80:]):  # some records are delivered again
        stage_replay(spark.createDataFrame(part + part[:9], TOPIC_SCHEMA), str(tmp_path / "in"), "offset", 2)
        got = topic.url_traffic(replay_stream(spark, str(tmp_path / "in"), TOPIC_SCHEMA), run)
    views, users, late, bad = Counter(), defaultdict(set), 0, 0
    for _, value, name, _, _, received, _ in rows:
        if name != "clicks":
            continue
        click = _parse(value)
        if click is None:
            bad += 1
        elif received.timestamp() * 1000 >= click[2] // 10_000 * 10_000 + 610_000:
            late += 1
        else:
            key = (click[1], click[2] // 10_000 * 10_000)
            views[key] += 1
            users[key].add(click[0])
    want = sorted((*key, key[1] + 10_000, n, len(users[key])) for key, n in views.items())
    assert collect(got, *got.columns) == want
    assert spark.read.parquet(f"{run}/too_late").count() == late > 0
    assert spark.read.parquet(f"{run}/rejected").count() == bad > 0


def test_recover_missed_clicks(spark, tmp_path):
    now = datetime.fromtimestamp(0, timezone.utc)
    values = {
        "clicks": ["a,./p,1", " a , ./p ,2,more", '{"user":" b ","url":"./p","ts":3,"x":[1]}', '{"user":"a","url":"./p","ts":1}',
                   '{"user":"b","url":"./p","ts":3.0}', '{"user":"b","url":"./p","ts":3e0}', '{"user":"b","url":"./p","ts":"3"}',
                   '{"user":7,"url":"./p","ts":3}', '{"user":"b","url":null,"ts":3}', '{"user":"b","url":"./p","ts":9223372036854775808}',
                   '["b","./p",3]', '{"user":"b"', None, "", '{"user":"b","url":"./q","ts":-9223372036854775808}'],
        "clicks-retry": ["a,./p,1", "a,./p,2", "c,./p,4", "c,./p,4", '{"user":"b","url":"./p","ts":3}', "nothing"],
        "Clicks": ["d,./p,5"],
    }
    rows = [(None, None if v is None else v.encode(), name, 0, i, now, 0) for name, own in values.items() for i, v in enumerate(own)]
    rows.append((None, b"e\xff,./p,6", "clicks-retry", 1, 0, now, 0))
    spark.createDataFrame(rows + rows[:5], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    got = topic.recover_missed_clicks(spark, str(tmp_path), unreadable_dir=f"{tmp_path}/unreadable")
    assert collect(got, "user", "url", "ts_ms") == [("b", "./p", 3), ("b", "./q", -2 ** 63), ("c", "./p", 4), ("e\ufffd", "./p", 6)]
    unreadable = collect(spark.read.parquet(f"{tmp_path}/unreadable"), "topic", "offset")
    assert unreadable == [("clicks", i) for i in range(4, 14)] + [("clicks-retry", 5)]


def test_feed_reconciliation(spark, tmp_path):
    hour = 3_600_000
    clicks = [(1, "a", "./p", -1, 0, 0), (1, "a", "./p", -1, 0, 0), (2, None, None, 5, 0, 0)]
    lines = [(i, "f", i, line) for i, line in enumerate(["a, ./p, 7", "a, ./p, 7", f"a,b,{2 * hour}", "a,b", "a,b,c", f"a,b,{-2 ** 63}"])]
    spark.createDataFrame(clicks, CLICK_SCHEMA).write.parquet(f"{tmp_path}/click_events.parquet")
    spark.createDataFrame(lines, CLICK_LINE_SCHEMA).write.parquet(f"{tmp_path}/click_lines.parquet")
    spark.createDataFrame(_records() + _records()[:9], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    topic_hours = Counter(click[2] // hour for _, value, name, *_ in _records() if name == "clicks" and (click := _parse(value)))
    want = {-1: (1, 0), 0: (1, 2), 2: (0, 1), -2 ** 63 // hour: (0, 1)}
    got = journeys.feed_reconciliation(spark, str(tmp_path))
    assert collect(got, "hour", "event_clicks", "line_clicks", "topic_clicks") == sorted(
        (h, *want.get(h, (0, 0)), topic_hours[h]) for h in {*want, *topic_hours})


def test_a_line_break_of_another_script_is_no_end_of_a_csv_line(spark):
    from clickscope.sources.lines import parse_csv_records
    rows = spark.createDataFrame([("a,b,5",), ("a,b,5\r",), ("a,b,5\u0085",), ("a,b,5\u2029",)], "line string")
    assert [r.ok for r in parse_csv_records(rows).orderBy(F.length("line"), "line").collect()] == [True, True, False, False]
