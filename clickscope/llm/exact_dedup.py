"""Exact deduplication that does not send the copies of very frequent texts through a shuffle.

A Misra-Gries sketch (Spark's ``approx_top_k``) names the digests that may be frequent. Their
winners are computed exactly and broadcast, so all their other copies are decided where they are
read. Whatever remains has no frequent digest left and goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import cut_lineage, lower_ascii, read_table, text_or_empty

#: Counters of the sketch. A digest with more than about 3.5 / TRACKED of all rows is always found.
TRACKED = 2048
#: Digests treated as frequent, and so the most rows that are ever broadcast.
FREQUENT = 512
#: Sketches are merged in this many groups first, so that no task merges one per input split.
SKETCH_GROUPS = 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased; null counts as the empty text."""
    return F.sha2(lower_ascii(text_or_empty(text)), 256)


def frequent_winners(rows: DataFrame, digest: str, id_col: str) -> DataFrame:
    """At most ``FREQUENT`` digests that occur often: digest, greatest id, exact number of rows."""
    sketches = (rows.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate({digest}, {TRACKED})").alias("sketch")))
    top = (sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
           .select(F.expr(f"inline(approx_top_k_estimate(sketch, {FREQUENT}))"))
           .select(F.col("item").alias(digest)))
    return (rows.select(digest, id_col).join(F.broadcast(top), digest, "left_semi")
            .groupBy(digest).agg(F.max(id_col).alias("_top_id"), F.count("*").alias("_top_size"))
            .where("_top_size > 1"))


def mark_copies(rows: DataFrame, digest: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``_keep_id``, ``_group_size`` and ``_kept`` to every row.

    Rows with equal ``digest`` form a group. The row with the largest id stays (null ids come
    last); of rows that share that id, one stays. An empty table gives an empty result. Columns
    that start with ``_`` are the operator's own; all others pass through unchanged.
    """
    winners = cut_lineage(frequent_winners(rows, digest, id_col))
    marked = rows.join(F.broadcast(winners), digest, "left")
    beaten = F.col("_top_id").isNotNull() & (F.col(id_col).isNull() | (F.col(id_col) < F.col("_top_id")))
    decided = marked.where(beaten).withColumns({
        "_keep_id": F.col("_top_id"), "_group_size": F.col("_top_size"), "_kept": F.lit(False)})
    group = Window.partitionBy(digest)
    rest = marked.where(~beaten).withColumns({
        "_keep_id": F.max(id_col).over(group),
        "_group_size": F.coalesce(F.col("_top_size"), F.count("*").over(group)),
        "_kept": F.row_number().over(group.orderBy(F.col(id_col).desc_nulls_last())) == 1})
    return decided.unionByName(rest).drop("_top_id", "_top_size")


def drop_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, all columns unchanged."""
    whole = docs.select(F.struct("*").alias("_row"), text_digest(text).alias("_digest"), id_col)
    return mark_copies(whole, "_digest", id_col).where("_kept").select("_row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which document its text is kept in, and how many share the text."""
    docs = read_table(spark, data_dir, "documents")
    digests = cut_lineage(docs.select("doc_id", text_digest().alias("_digest")))
    return mark_copies(digests, "_digest").select(
        "doc_id", F.col("_keep_id").alias("keep_id"), F.col("_group_size").alias("group_size"),
        F.col("_kept").alias("kept"), F.col("_digest").alias("text_sha256"))
