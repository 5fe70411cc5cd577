"""Stateless click jobs: projections, filters, expansions, rendering, tables and layout.

Each takes a Spark session and the folder holding ``click_events.parquet``. The same column
expressions serve a table and a stream, since none of them keeps state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import render_event, utf16_length
from clickscope.operators import layout
from clickscope.operators.custom import map_with_setup as _map_with_setup
from clickscope.operators.scans import SeqBuckets
from clickscope.session import prepare, run_folder
from clickscope.sinks import files
from clickscope.sources.clicks import click_events_path, dedupe_clicks, read_click_log


def _clicks(spark: SparkSession, data_dir: str, *cols: str, where=None) -> DataFrame:
    """Deduplicated clicks. A filter is applied to the raw log first: copies of a click are
    equal in every column, so this is the same result, and the filter reaches the Parquet scan
    instead of waiting above the dedupe shuffle."""
    prepare(spark)
    raw = read_click_log(spark, click_events_path(data_dir))
    if where is not None:
        raw = raw.where(where)
    return dedupe_clicks(raw.select("seq", *cols))


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click: its user, its URL and a constant one."""
    return _clicks(spark, data_dir, "user", "url").select("seq", "user", "url", F.lit(1).alias("one"))


def filter_user(spark: SparkSession, data_dir: str, user: str = "Mary") -> DataFrame:
    """The clicks of one user, compared exactly (the filter reaches the Parquet scan)."""
    c = _clicks(spark, data_dir, "user", "url", "ts_ms", where=F.col("user") == F.lit(user))
    return c.select("seq", "user", "url", "ts_ms")


def table_select_where(spark: SparkSession, data_dir: str, user: str = "Alice") -> DataFrame:
    """The click stream treated as a table: user and url of one user, insert-only."""
    c = _clicks(spark, data_dir, "user", "url", where=F.col("user") == F.lit(user))
    return c.select("seq", "user", "url")


def expand_fields(spark: SparkSession, data_dir: str, first: str = "Mary",
                  second: str = "Bob") -> DataFrame:
    """Zero-to-many expansion: the first user gives its name; the second gives name, URL and
    timestamp text; anyone else gives nothing."""
    c = _clicks(spark, data_dir, "user", "url", "ts_ms")
    values = (
        F.when(F.col("user") == F.lit(first), F.array("user"))
        .when(F.col("user") == F.lit(second),
              F.array("user", F.coalesce("url", F.lit("null")), F.col("ts_ms").cast("string")))
    )
    return c.select("seq", F.posexplode(values).alias("pos", "value"))


def describe_clicks(spark: SparkSession, data_dir: str, first: str = "Mary", second: str = "Bob",
                    tz: str = "UTC") -> DataFrame:
    """Per-click descriptions: special text for two users, then every click's Event text."""
    c = _clicks(spark, data_dir, "user", "url", "ts_ms")
    special = (
        F.when(F.col("user") == F.lit(first),
               F.concat(F.col("user"), F.lit(" clicks "), F.coalesce("url", F.lit("null"))))
        .when(F.col("user") == F.lit(second), F.col("user"))
    )
    rows = F.array(
        F.struct(F.lit(0).alias("pos"), special.alias("text")),
        F.struct(F.lit(1).alias("pos"), render_event(tz=tz).alias("text")),
    )
    kept = F.filter(rows, lambda r: r["text"].isNotNull())
    return c.select("seq", F.explode(kept).alias("r")).select("seq", "r.pos", "r.text")


def url_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each click's URL in UTF-16 code units."""
    return _clicks(spark, data_dir, "url").select("seq", utf16_length("url").alias("url_length"))


def map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length computed by a per-task function with setup and teardown, tagged with the
    index of the task that computed it."""
    c = _clicks(spark, data_dir, "url")

    def setup(task_index: int) -> dict:
        return {"task_index": task_index, "rows": 0}

    def per_batch(state: dict, pdf):
        import pandas as pd

        state["rows"] += len(pdf)
        lengths = pdf["url"].map(lambda u: None if u is None else len(u.encode("utf-16-le")) // 2)
        return pd.DataFrame({"seq": pdf["seq"], "url_length": lengths.astype("Int32"),
                             "task_index": pd.Series([state["task_index"]] * len(pdf), dtype="int32")})

    def teardown(state: dict) -> None:
        state.clear()

    return _map_with_setup(c, setup, per_batch, teardown, "seq bigint, url_length int, task_index int")


def gather_rendered(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """All clicks moved to the first partition and rendered as Event text."""
    c = layout.gather(_clicks(spark, data_dir, "user", "url", "ts_ms"))
    return c.select("seq", F.spark_partition_id().alias("partition_id"), render_event(tz=tz).alias("line"))


def write_click_text(spark: SparkSession, data_dir: str, tz: str = "UTC", out_dir: str | None = None,
                     writers: int = 4, max_bytes: int = files.ROLL_BYTES) -> DataFrame:
    """Each click rendered as an Event text line, written as UTF-8 text files by ``writers`` writers.

    The files stay below ``max_bytes`` and lie in folders by processing hour, under ``out_dir`` or else a new folder
    under the checkpoint root. Files that a finished run left in ``out_dir`` stay as they are."""
    rendered = _clicks(spark, data_dir, "user", "url", "ts_ms").select("seq", render_event(tz=tz).alias("line"))
    files.write_text_lines(rendered, out_dir or run_folder(spark, "write_click_text"), writers=writers, max_bytes=max_bytes, order="seq")
    return rendered


def write_labelled(spark: SparkSession, data_dir: str, user: str = "Mary", out_dir: str | None = None) -> DataFrame:
    """Several results of one input under labels: '1' users, '2' URLs, 'filter' the URLs of one
    user's clicks. One DataFrame carries all branches, so one partitioned write (see
    ``sinks.files.write_labelled``) reads the input once."""
    c = _clicks(spark, data_dir, "user", "url")
    branches = F.array(
        F.struct(F.lit("1").alias("label"), F.col("user").alias("value")),
        F.struct(F.lit("2").alias("label"), F.col("url").alias("value")),
        F.when(F.col("user") == F.lit(user), F.struct(F.lit("filter").alias("label"), F.col("url").alias("value"))),
    )
    out = c.select("seq", F.explode(F.filter(branches, lambda b: b.isNotNull())).alias("b"))
    rows = out.select("b.label", "seq", "b.value")
    if out_dir:
        files.write_labelled(rows, out_dir)
    return rows


def sql_over_view(spark: SparkSession, data_dir: str, view: str = "clicks") -> DataFrame:
    """Register all clicks as a temporary view and project url and user with SQL text."""
    _clicks(spark, data_dir, "user", "url").createOrReplaceTempView(view)
    return spark.sql(f"SELECT c.seq, c.url, c.`user` FROM `{view}` AS c")


def namespaced_table(spark: SparkSession, data_dir: str, database: str = "clickstream",
                     table: str = "clicks") -> DataFrame:
    """Declare the click log in a named database and query it by its qualified name.

    The raw log is declared as an external Parquet table (no copy of the data), and the
    deduplicated clicks as a view over it; running the job again gives the same table.
    """
    prepare(spark)
    path = click_events_path(data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # The log table is external (declared over its location): dropping it only forgets the
    # definition, so a rerun, or a run over another folder, declares it afresh.
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}_log`")
    spark.sql(
        f"CREATE TABLE `{database}`.`{table}_log` "
        "(seq BIGINT, `user` STRING, url STRING, ts_ms BIGINT, arrival_ms BIGINT, shard INT) "
        f"USING parquet LOCATION '{path}'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS "
        f"SELECT seq, `user`, url, ts_ms FROM (SELECT DISTINCT * FROM `{database}`.`{table}_log`)"
    )
    return spark.sql(f"SELECT t.seq, t.`user`, t.url, t.ts_ms FROM `{database}`.`{table}` AS t")


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Clicks laid out so that all clicks of one user share a partition."""
    c = layout.partition_by_key(_clicks(spark, data_dir, "user"), n, "user")
    return c.select("seq", "user", F.spark_partition_id().alias("partition_id"))


def rebalance(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks spread round-robin over ``n`` partitions."""
    c = layout.rebalance(_clicks(spark, data_dir), n)
    return c.select("seq", F.spark_partition_id().alias("partition_id"))


def partition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each click sent to partition ``seq mod 2`` of ``n``: partitions 2 and 3 stay empty."""
    c = layout.partition_custom(_clicks(spark, data_dir), n, F.pmod(F.col("seq"), F.lit(2)))
    return c.select("seq", F.spark_partition_id().alias("partition_id"))


def replicate(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every click copied to each of ``n`` partitions."""
    c = layout.replicate(_clicks(spark, data_dir), n, out="_target")
    return c.select("seq", F.spark_partition_id().alias("partition_id"))


def rescale(spark: SparkSession, data_dir: str, fanout: int = 2) -> DataFrame:
    """Each ingest shard feeds only its own ``fanout`` output partitions, round-robin."""
    prepare(spark)
    raw = read_click_log(spark, click_events_path(data_dir))
    c = dedupe_clicks(raw.select("seq", "shard"))
    placed, _ = layout.rescale(c, SeqBuckets.plan(raw), fanout)
    return placed.select("seq", "shard", F.spark_partition_id().alias("partition_id"))
