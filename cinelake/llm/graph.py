"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import written


def _stars(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of them; ``edges`` has ``a > b``.

    With ``all_neighbours`` a node moves its larger neighbours, otherwise itself and its smaller ones.
    """
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if all_neighbours else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    moved = both.join(least, "a")
    if all_neighbours:
        found = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = moved.select("b", "low").toDF("a", "b").union(least.toDF("a", "b"))
    return found.where("a > b").distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none that has a smaller one itself."""
    ends = edges.select("a", F.lit(1).alias("below")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return not nodes.agg(F.count_if(F.expr("below > 1 or (below = 1 and least = 0)"))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``links`` (two columns of ids), for all but those smallest ids.

    Alternates two star operations until each component is a star around its smallest id; the number of rounds grows
    with the logarithm of the longest path. Loops and repeated links do no harm; no links give no rows.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "graph-edges")
    while not _is_settled(edges):
        for all_neighbours in (True, False):
            edges = written(_stars(edges, all_neighbours), "graph-edges")
    return edges.toDF("id", "component")
