"""The distributed prefix scans against plain Python, with a hot key, nulls and many buckets."""

import random

from pyspark.sql import functions as F

from clickscope.operators import running as R
from clickscope.operators.scans import SeqBuckets, global_running_max


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    users = ["hot"] * 40 + ["a", "b", "c", None, "Hot", "hot "]  # one user holds most rows
    seqs = rnd.sample(range(1, 50 * n), n)
    return [(s, rnd.choice(users), f"./p{rnd.randint(0, 9)}", rnd.randint(-5000, 5000)) for s in seqs]


def _df(spark, rows):
    return spark.createDataFrame(rows, "seq long, user string, url string, ts_ms long").repartition(5)


def test_global_running_max_matches_python(spark):
    rows = _rows()
    buckets = SeqBuckets.equal_width(1, 997, 200)  # many small buckets
    got = {r["seq"]: r["m"] for r in global_running_max(_df(spark, rows), F.col("ts_ms"), "m", buckets).collect()}
    best = None
    for seq, _, _, ts in sorted(rows):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_keyed_scans_match_python(spark):
    rows = _rows()
    df = _df(spark, rows)
    buckets = SeqBuckets.equal_width(1, 1013, 200)
    counts = {r["seq"]: r["clicks"] for r in R.running_count(df, ["user"], buckets).collect()}
    firsts = {r["seq"]: (r["first_url"], r["max_ts_ms"]) for r in R.running_max_first(df, ["user"], buckets).collect()}
    bests = {r["seq"]: r["best"]["order"] for r in R.running_max_by(df, ["user"], buckets).collect()}
    prevs = {r["seq"]: (r["prev"]["order"] if r["prev"] else None) for r in R.previous_row(df, ["user"], buckets).collect()}
    state = {}
    for seq, user, url, ts in sorted(rows):
        n, first, mx, best, prev = state.get(user, (0, url, ts, (ts, seq), None))
        n, mx = n + 1, max(mx, ts)
        if (ts, -seq) > (best[0], -best[1]):
            best = (ts, seq)
        assert counts[seq] == n and firsts[seq] == (first, mx) and bests[seq] == best[1] and prevs[seq] == prev
        state[user] = (n, first, mx, best, seq)


def test_leader_trace_matches_python(spark):
    rows = _rows(800, seed=3)
    buckets = SeqBuckets.equal_width(1, 311, 200)
    counted = R.running_count(_df(spark, rows), ["user"], buckets)
    got = {r["seq"]: (r["leader"]["key"], r["leader"]["count"]) for r in R.leader_trace(counted, buckets).collect()}
    per, leader = {}, None
    for seq, user, _, _ in sorted(rows):
        per[user] = per.get(user, 0) + 1
        if leader is None or per[user] >= leader[1]:
            leader = (user, per[user])
        assert got[seq] == leader


def test_buckets_are_balanced_whatever_the_distribution(spark):
    # Dense arrivals, a far cluster, and a few huge outliers.
    values = list(range(0, 60_000)) + list(range(10 ** 12, 10 ** 12 + 30_000)) + [10 ** 15 + i for i in range(10)]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    b = SeqBuckets.plan(df, rows_per_bucket=10, max_buckets=128)
    assert b.count <= 128
    sizes = [r["count"] for r in df.groupBy(b.column("seq").alias("b")).count().collect()]
    assert sum(sizes) == len(values) and max(sizes) <= 3 * len(values) / 64
    # Buckets are contiguous, rising ranges.
    ranges = df.groupBy(b.column("seq").alias("b")).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("b").collect()
    assert all(x["hi"] < y["lo"] for x, y in zip(ranges, ranges[1:]))
