"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.session import materialize


def _towards_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the larger neighbours (or, one way, all smaller ones and the node) on a node's smallest neighbour."""
    if both_ways:
        links = links.union(links.select("b", "a")).toDF("a", "b")
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = links.join(least, "a")
    if both_ways:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", "least")
    return hung.select("b", "least").union(own).toDF("a", "b").where("a != b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component).

    Each round hangs larger neighbours, then smaller ones, on the smallest
    neighbour, until every node hangs directly on its component's smallest. A
    round only moves links (never a neighbour list), so a node with very many
    links is no larger a row than others. Links with a null end, or from a node
    to itself, count for nothing.
    """
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now = materialize(now.distinct(), "links")
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = mark(now)
    while before[0]:
        now = materialize(_towards_minimum(_towards_minimum(now, True), False), "links")
        if (after := mark(now)) == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
