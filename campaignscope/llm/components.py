"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignscope.llm.grouping import group_for_join
from campaignscope.llm.storage import Workspace


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Every (node, other) with the smallest id among the node and all its others."""
    least = group_for_join(pairs, ["node"], F.min("other").alias("least"))
    return pairs.join(least.withColumn("least", F.least("node", "least")), "node")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, on which others may hang but which hangs on none."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("other", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs > 0 AND hangs + holds > 1").isEmpty()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns node, other).

    A component is named by its smallest node. Each round hangs every node's larger neighbours,
    then its smaller ones, on the smallest id it knows; the number of rounds grows with the
    logarithm of the graph, not with its diameter. Nodes with very many links are handled by
    map-side minima and by joins that adaptive execution can split. Rounds are stored tables, and
    end as soon as each component is a star around its smallest node.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()
    stored = work.keep(links)
    while not _is_settled(stored):
        both = stored.select("node", "other").union(stored.select("other", "node"))
        larger = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _to_smallest(larger.distinct())
        hung = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        after = work.keep(hung.where("node <> other").distinct())
        work.drop(stored)
        stored = after
    named = stored.select("node", F.col("other").alias("component"))
    return named.union(named.select("component", "component").distinct())
