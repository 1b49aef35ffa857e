"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``upward`` moves only neighbours above the node, seen from both ends of each edge;
    otherwise each node and its smaller neighbours move. Smallest nodes are found with
    partial aggregation, so a node with very many neighbours is no single task's work.
    """
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        pairs = pairs.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = pairs.where("v > u") if upward else pairs.union(pairs.select("u", F.col("u").alias("v")))
    return moved.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    ``edges`` has two columns of one orderable type. Alternating large-star and small-star
    steps keep the number of edges in bounds and end after about log2(n) steps; each step is
    written to ``folder`` on shared storage, so lost executors cost one step at most.
    """
    first, second = edges.columns
    edges = edges.where(F.col(first) != F.col(second)).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    edges = stored(edges, folder, "edges-0")
    step, before = 0, None
    while True:
        sign = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if sign == before or sign[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b"))).distinct()
        step, before = step + 1, sign
        edges = stored(_to_smallest(_to_smallest(edges, upward=True), upward=False), folder, f"edges-{step}")
