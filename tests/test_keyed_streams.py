"""Keyed jobs on a stream that is stopped and started again, against plain Python and the batch jobs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickscope.operators import running as R
from clickscope.operators.scans import SeqBuckets
from clickscope.sources.clicks import CLICK_SCHEMA
from clickscope.streaming import jobs as J
from clickscope.streaming import keyed as K
from clickscope.streaming.replay import replay_stream, stage_replay
from fixtures import collect, order_key

DAY = 86_400_000


def _clicks():
    """A very active user, a null user and null URLs, late clicks, days that change, and redelivered copies."""
    rng = random.Random(8)
    rows, now = [], DAY - 3_000_000
    for seq in range(1, 900):
        now += rng.choice([0, 500, 20_000]) + (4_000_000 if seq % 90 == 0 else 0)
        user = rng.choice(["hot"] * 6 + ["ann", "bob", "Bob", None])
        late = rng.choice([0] * 8 + [5_000, 1_900_000, 9_000_000])
        rows.append((seq * 3, user, rng.choice(["./home", "./cart", "", None]), now - late, now, seq % 3))
    return rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clicks"))
    spark.createDataFrame(_clicks() + _clicks()[100:120], CLICK_SCHEMA).write.parquet(f"{folder}/click_events.parquet")
    return folder


@pytest.fixture
def restarted(spark, tmp_path):
    """Runs a job over the first part of the clicks, then again over the rest, with some copies redelivered."""

    def run(job):
        rows = _clicks()
        for part in (rows[:400], rows[380:]):
            stage_replay(spark.createDataFrame(part + part[30:50], CLICK_SCHEMA), str(tmp_path / "in"), "seq", 2)
            got = job(replay_stream(spark, str(tmp_path / "in"), CLICK_SCHEMA), str(tmp_path / "run"))
        return got

    return run


def test_ingest_delays_after_a_restart(restarted):
    groups = defaultdict(list)
    for _, _, _, ts, arrival, shard in _clicks():
        groups[shard, arrival // 3_600_000].append(arrival - ts)
    want = []
    for key, own in groups.items():
        own.sort()
        want.append((*key, len(own), *(own[-(-len(own) * percent // 100) - 1] for percent in (50, 99, 100))))
    assert collect(restarted(K.ingest_delays), "shard", "hour", "click_count", "p50_ms", "p99_ms", "max_ms") == sorted(want)


def test_a_very_active_user_is_spread_over_tasks(spark):
    rows = spark.createDataFrame(_clicks(), CLICK_SCHEMA)
    earlier = spark.createDataFrame([("hot", 1000)], "user string, n bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = R.running_count(rows, ["user"], SeqBuckets.plan(rows), earlier=earlier).where("user = 'hot'")
        parts = counted.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len({r.task for r in parts}) > 2
    assert sorted(r.clicks for r in parts) == list(range(1001, 1001 + len(parts)))


def test_caller_s_accumulator(spark, restarted):
    def add(acc, row):
        return {**acc, row["url"]: acc.get(row["url"], 0) + 1}

    def merge(a, b):
        return dict(Counter(a) + Counter(b))

    got = restarted(lambda clicks, run: K.accumulated(
        clicks, run, ["user"], dict, add, merge, lambda acc: {"pages": len(acc), "views": sum(acc.values())}, ["url"],
        "user string, pages long, views long"))
    pages = defaultdict(list)
    for _, user, url, *_ in _clicks():
        pages[user].append(url)
    assert collect(got, "user", "pages", "views") == sorted(((u, len(set(p)), len(p)) for u, p in pages.items()), key=order_key)


def test_flood_filter(spark, tmp_path, restarted):
    got = restarted(lambda clicks, run: K.flood_filter(clicks, run, limit=10))
    seen, passed, blocked = Counter(), [], defaultdict(list)
    for row in _clicks():
        case = (row[1], row[2], row[4] // DAY)
        seen[case] += 1
        if row[1] is None or seen[case] <= 10:
            passed.append(row)
        else:
            blocked[case].append(row[0])
    assert collect(got, *got.columns) == sorted(((*c, s[0], len(s)) for c, s in blocked.items()), key=order_key)
    assert collect(spark.read.parquet(str(tmp_path / "run/passed")), *CLICK_SCHEMA.names) == sorted(passed, key=order_key)
    assert len(blocked) > 4
    # Between micro-batches there is one row, and no count is written a second time, however many days there are.
    assert K.last_carry(spark, str(tmp_path / "run"), "last_seq bigint").count() == 1
    counts = spark.read.parquet(str(tmp_path / "run/counts"))
    assert counts.agg(F.sum("n")).first()[0] == sum(n for case, n in seen.items() if case[0] is not None)


def test_sessions(spark, tmp_path, restarted):
    gap, delay = 1_800_000, 1_000
    times, greatest = defaultdict(list), None
    for _, user, _, ts, *_ in _clicks():
        if greatest is None or greatest - delay < ts + gap:
            times[user].append(ts)
        greatest = ts if greatest is None else max(greatest, ts)
    want = []
    for user, own in times.items():
        for ts in sorted(own):
            if want and want[-1][0] == user and ts <= want[-1][2]:
                want[-1] = (user, want[-1][1], ts + gap, want[-1][3] + 1)
            else:
                want.append((user, ts, ts + gap, 1))
    got = restarted(lambda clicks, run: K.user_sessions(clicks, run, gap, delay))
    assert collect(got, "user", "session_start_ms", "session_end_ms", "view_count") == sorted(want, key=order_key)
    assert len(_clicks()) > sum(w[3] for w in want) and spark.read.parquet(str(tmp_path / "run/closed")).count() > 5


def test_visit_summaries_use_state_and_timers(spark, tmp_path):
    minute = 60_000
    parts = [[(1, "ann", "./home", 1), (2, "bob", "./cart", 2), (3, "ann", "./cart", 3), (4, "ann", "./cart", 4)],
             [(5, "ann", "./fav", 5), (6, "bob", "./home", 51)],
             [(7, "cy", "./home", 100)], [(8, "cy", "./home", 101)]]
    for part in parts:
        rows = [(seq, user, url, at * minute, at * minute, 0) for seq, user, url, at in part]
        stage_replay(spark.createDataFrame(rows, CLICK_SCHEMA), str(tmp_path / "in"), "seq", 1)
        got = J.visit_summaries(replay_stream(spark, str(tmp_path / "in"), CLICK_SCHEMA), str(tmp_path / "run"))
    assert sorted((u, start // minute, end // minute, *rest) for u, start, end, *rest in got.select(*got.columns[:7]).collect()) == [
        ("ann", 1, 5, 4, 3, "./cart", ["./cart", "./cart", "./fav"]),
        ("bob", 2, 2, 1, 1, "./cart", ["./cart"]),
        ("bob", 51, 51, 1, 1, "./home", ["./home"])]
