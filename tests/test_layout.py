"""Layout operators: where rows land, checked with spark_partition_id()."""

from pyspark.sql import functions as F

from clickscope.operators import layout
from clickscope.operators.scans import SeqBuckets


def _placed(df):
    return sorted((r["value"], r["p"]) for r in df.select("value", F.spark_partition_id().alias("p")).collect())


def test_partition_custom_uses_the_value(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "value int")
    out = layout.partition_custom(df, 4, F.col("value") % 2)
    assert out.rdd.getNumPartitions() == 4
    assert all(p == v % 2 for v, p in _placed(out))


def test_rescale_keeps_shards_apart(spark):
    df = spark.createDataFrame([(i, i, i % 2) for i in range(1, 9)], "value int, seq long, shard int")
    out, n = layout.rescale(df, SeqBuckets.equal_width(1, 3, 3), 2)
    placed = {r["value"]: r["p"] for r in out.select("value", F.spark_partition_id().alias("p")).collect()}
    assert n == 4
    assert {placed[v] for v in (2, 4, 6, 8)} == {0, 1} and {placed[v] for v in (1, 3, 5, 7)} == {2, 3}
    assert sorted(list(placed.values()).count(p) for p in range(4)) == [2, 2, 2, 2]


def test_replicate_puts_a_copy_in_each_partition(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "value int")
    out = layout.replicate(df, 4)
    got = _placed(out)
    assert len(got) == 20 and all(sum(1 for v, p in got if p == k) == 5 for k in range(4))


def test_rebalance_evens_out_a_hot_key(spark):
    df = spark.createDataFrame([(i, "hot" if i % 10 else f"u{i}") for i in range(4000)], "value int, user string")
    sizes = layout.rebalance(df.repartition(3, "user"), 4).groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in sizes]
    assert sum(counts) == 4000 and max(counts) - min(counts) <= 3


def test_partition_by_key_groups_users(spark):
    df = spark.createDataFrame([(i, [None, "a", "b", "A"][i % 4]) for i in range(100)], "value int, user string")
    out = layout.partition_by_key(df, 3, "user").select("user", F.spark_partition_id().alias("p"))
    per_user = out.groupBy("user").agg(F.countDistinct("p").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_user) and len(per_user) == 4


def test_gather_uses_one_partition(spark):
    df = spark.range(100).repartition(7)
    assert layout.gather(df).rdd.getNumPartitions() == 1
