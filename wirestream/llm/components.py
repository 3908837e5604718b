"""Connected components of a link table, by alternating star contractions.

Every step is a grouped minimum and a join, so a node with very many links is
pre-aggregated inside each task and its join partition can be split. Each
round is written to the shared work folder; nothing but two numbers per round
(row count and checksum) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace


def _signature(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(least.select("u", F.col("low").alias("v")))


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is its smallest reachable node.

    ``edges`` has two columns of one integer type. Self-links, repeated links
    and links with a null end are ignored; no links give an empty table.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = work.save(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((a != b))
        .distinct(),
        "links",
    )
    seen = _signature(current)
    while seen[0]:
        current = work.save(_small_star(_large_star(current)).distinct(), "links")
        now = _signature(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
