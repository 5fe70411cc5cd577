"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (``a``, ``b``); nodes of one component share a root.

    In each round every node moves to the smallest node among itself and its neighbours, and the edges
    move with their ends. Edges within a node vanish; the rest form a much smaller graph with the same
    components. The moves are then chained. Each round is written out, so a lost executor costs one.
    """
    edges = cut_lineage(edges.where("a != b").distinct())
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to")))
        moves.append(move)
        edges = cut_lineage(
            edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root"))
    roots = moves[0].withColumnRenamed("to", "root")
    for move in moves[1:]:
        onward = move.select(F.col("node").alias("root"), "to")
        roots = roots.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return cut_lineage(roots)
