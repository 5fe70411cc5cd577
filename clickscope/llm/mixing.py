"""Mixing sources to target weights: how often each document is taken, without sorting documents.

Every document has a fixed hash. A histogram of words by source and hash range shows in which range
a source reaches its budget; only that range is summed again in finer steps. The result is one hash
threshold a source, and a document is taken by comparing its own hash with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import WORD, broadcast_if_small, cut_lineage, read_table, text_or_empty

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: The mix holds this many times the words of the corpus, and no source more than MAX_REPEATS times its own.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Hash bits of the first histogram and of the finer one within its boundary range.
COARSE_BITS = FINE_BITS = 12


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``_size`` (words; 0 for null) and ``_hash`` (the same on every run)."""
    return docs.withColumns({
        "_size": F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"),
        "_hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - COARSE_BITS - FINE_BITS)})


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target: words to take from each source.

    Sources share the mix by weight. One that would get more than ``MAX_REPEATS`` times its size
    gets just that, and the excess goes to the others by weight. So all sources below their limit
    get the same number of words for each unit of weight; that level is found from running sums over
    the sources in the order in which they reach their limit.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
               .withColumn("weight", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(MAX_REPEATS)))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * F.lit(TOTAL_SHARE)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    level = left / F.sum("weight").over(onwards)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def source_thresholds(sizes: DataFrame) -> DataFrame:
    """For each source: its target, how often all its documents are taken, and the hash below which
    documents are taken once more."""
    targets = cut_lineage(source_targets(sizes)).withColumn(
        "all_times", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("budget", F.col("target") - F.col("all_times") * F.col("source_size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    coarse = sizes.groupBy("source", F.shiftright("_hash", FINE_BITS).alias("range")).agg(F.sum("_size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("range")
    running = coarse.withColumn("reached", F.sum("words").over(up_to))
    t = broadcast_if_small(targets)
    edge = (running.join(t, same(running, t)).where(F.col("reached") >= F.col("budget"))
            .groupBy(running["source"], "budget")
            .agg(F.min(F.struct("range", (F.col("reached") - F.col("words")).alias("below"))).alias("edge"))
            .select("source", "budget", "edge.*"))
    edge = broadcast_if_small(edge)

    fine = (sizes.join(edge, same(sizes, edge) & (F.shiftright("_hash", FINE_BITS) == edge["range"]))
            .groupBy(sizes["source"], "_hash", "budget", "below").agg(F.sum("_size").alias("words")))
    reached = F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("_hash"))
    miss = lambda words, cut: F.struct(F.abs(words - F.col("budget")).alias("miss"), cut.alias("cut"))
    cuts = (fine.withColumn("reached", reached)
            .groupBy("source")
            .agg(F.min(F.least(miss(F.col("reached") - F.col("words"), F.col("_hash")),
                               miss(F.col("reached").cast("double"), F.col("_hash") + 1)))["cut"].alias("cut")))
    return (targets.join(cuts, same(targets, cuts), "left")
            .select(targets["source"].alias("_source"), "source_size", "target", "all_times",
                    F.coalesce("cut", F.lit(0)).alias("cut")))


def with_times_taken(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``_times`` (0, 1 or 2), ``_source_size`` and ``_target`` to rows that have size and hash.

    A null source is a source of its own, after all others. Repeated rows share a hash and are taken
    alike; documents without words add nothing to the mix. An empty table gives an empty result.
    """
    cuts = broadcast_if_small(source_thresholds(sizes))
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]))
            .withColumns({"_times": F.col("all_times") + (F.col("_hash") < F.col("cut")).cast("long"),
                          "_source_size": F.col("source_size"), "_target": F.col("target")})
            .select(docs.columns + ["_times", "_source_size", "_target"]))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, with all their columns."""
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")
    sized = with_size_and_hash(whole).drop("doc_id", "text")
    taken = with_times_taken(sized, cut_lineage(sized.select("source", "_size", "_hash")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words the mix takes of it."""
    docs = read_table(spark, data_dir, "documents")
    sizes = cut_lineage(with_size_and_hash(docs).select("doc_id", "source", "_size", "_hash"))
    return with_times_taken(sizes, sizes).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_times") * F.col("_size")).alias("taken"))
