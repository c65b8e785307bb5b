"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.operators.joins import join_by_key
from cinespark.session import cut_lineage

LINKS_PER_TASK = 200_000


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node of ``links`` (a, b): rows of (node, component).

    A component is named by its least node. Every node points to the least node that it has
    seen, first among all neighbours and then among the lesser ones, which shortens the paths
    until all point to the least; the number of rounds grows with the logarithm of the
    longest path. Links are few beside documents, so a round has as many tasks as they need.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(pairs.distinct())
    count, before = edges.count(), None
    while True:
        tasks = 1 + 2 * count // LINKS_PER_TASK
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = _to_least(both, 2 * count, tasks, "b > a").unionByName(_to_least(edges, count, tasks, "b < a"))
        edges = cut_lineage(moved.distinct().coalesce(tasks))
        count, state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, state) == before:
            break
        before = count, state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _to_least(edges: DataFrame, total: int, tasks: int, which: str) -> DataFrame:
    """Point the neighbours b of each node a, where ``which`` holds, to the least node around a."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("rows_of_key"))
    least = least.coalesce(tasks)
    moved = join_by_key(edges, least, ["a"], total).where(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).where("a > b").coalesce(tasks)
