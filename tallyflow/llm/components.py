"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import in_few_tasks
from tallyflow.runtime import cut_lineage


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (``a``, ``b``), labelled by the smallest node
    of its component.

    Two steps alternate until nothing changes: every node hangs its larger neighbours, then
    its smaller ones, on its smallest neighbour.  Links turn into stars around the smallest
    nodes in a number of rounds that grows with the logarithm of the component's size.
    Minima are combined before the shuffle, so a node with very many links is no burden.  There
    are as many tasks as the links need.
    """
    # links lead from the larger node `a` to the smaller `b`
    edges = in_few_tasks(cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()))
    before = None
    while True:
        tasks = edges.rdd.getNumPartitions()
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = cut_lineage(hung.select("e.a", "e.b").filter("a != b").coalesce(tasks).distinct().coalesce(tasks))
        now = tuple(edges.agg(F.count("a"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
