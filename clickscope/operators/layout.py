"""Control over how rows are laid out across partitions, e.g. before a keyed write.

Except for ``replicate``, these keep the rows unchanged and only move them. Each returns the
DataFrame after the exchange, so ``spark_partition_id()`` reports where a row landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.running import running_count
from clickscope.operators.scans import SeqBuckets

# Largest counted side that a layout operator broadcasts.
BROADCAST_ROWS = 100_000


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so that equal keys (null included) share one."""
    return df.repartition(n, *keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin rows over ``n`` partitions, evening out any key skew."""
    return df.repartition(n)


def gather(df: DataFrame) -> DataFrame:
    """Move every row to one partition. Meant for results that are already small."""
    return df.repartition(1)


def partition_custom(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Send each row to the partition that the integer expression names (modulo ``n``).

    Unlike ``repartition(n, expr)`` the value is used as is, never hashed, so a partitioner
    that leaves partitions empty keeps them empty.
    """
    return df.repartitionById(n, partition.cast("int"))


def replicate(df: DataFrame, n: int, out: str = "partition_id") -> DataFrame:
    """Copy every row to each of ``n`` partitions, tagging the copy with its partition."""
    copies = df.withColumn(out, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(out))


def rescale(df: DataFrame, buckets: SeqBuckets, fanout: int, shard: str = "shard",
            order: str = "seq", out: str = "target") -> tuple[DataFrame, int]:
    """Give each input shard its own group of ``fanout`` output partitions, round-robin inside.

    Shards are ranked r = 0, 1, ... by value; the shard's rows in ``order`` take positions
    p = 0, 1, ...; a row goes to partition r * fanout + p mod fanout. Returns the laid-out rows
    and the partition count. The shard ranking is computed over the distinct shard values, a
    table the size of the ingest task count.
    """
    shards = df.select(shard).distinct()
    ranked = shards.withColumn("_rank", F.dense_rank().over(Window.orderBy(shard)) - 1)
    n_shards = ranked.count()
    positioned = running_count(df, [shard], buckets, out="_pos", order=order)
    target = (F.col("_rank") * fanout + F.pmod(F.col("_pos") - 1, F.lit(fanout))).cast("int")
    # The ranking is broadcast only when its counted size is small; otherwise it is joined.
    side = F.broadcast(ranked) if n_shards <= BROADCAST_ROWS else ranked
    placed = positioned.join(side, shard).withColumn(out, target).drop("_rank", "_pos")
    return placed.repartitionById(max(1, n_shards * fanout), F.col(out)), max(1, n_shards * fanout)
