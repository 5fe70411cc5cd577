"""Distributed generation of click and integer tables of any size.

Rows are a pure function of their id and a seed, so a retried task regenerates exactly the same
rows and the tables are reproducible. Useful for load tests of the jobs at a chosen scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The users and pages of the generated click source.
USERS = ["Mary", "Alice", "Bob", "Cary"]
URLS = ["./home", "./cart", "./fav", "./prod?id=1", "./prod?id=2"]


def _pick(values: list[str], id_col: str, seed: int, salt: str) -> F.Column:
    h = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed), F.lit(salt)), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h + 1).cast("int"))


def generate_clicks(spark: SparkSession, rows: int, seed: int = 0, start_ms: int = 0, step_ms: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """``rows`` clicks one ``step_ms`` apart, user and URL drawn uniformly by a seeded hash."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return ids.select(
        (F.col("id") + 1).alias("seq"),
        _pick(USERS, "id", seed, "user").alias("user"),
        _pick(URLS, "id", seed, "url").alias("url"),
        (F.lit(start_ms) + F.col("id") * F.lit(step_ms)).alias("ts_ms"),
    )


def generate_ints(spark: SparkSession, rows: int, shards: int, sequence: bool = False, seed: int = 0) -> DataFrame:
    """An integer table in ``shards`` partitions: random 32-bit values from a seeded hash, or
    with ``sequence`` the numbers 1..rows where shard p holds the values v with v % shards == p."""
    ids = spark.range(0, rows, numPartitions=shards)
    if sequence:
        values = ids.select((F.col("id") + 1).cast("int").alias("value"))
        return values.repartitionById(shards, F.pmod(F.col("value"), F.lit(shards)))
    return ids.select(F.xxhash64(F.col("id"), F.lit(seed)).cast("int").alias("value"))
