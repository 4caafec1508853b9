"""Connected components of an undirected graph given as a table of links.

Two steps alternate until the links stop changing. The first links every larger neighbour of a
node to the smallest node around it; the second links a node and its smaller neighbours to the
smallest of them. Each step keeps the connectivity and shortens paths for whole groups at once,
so a chain of n nodes settles in about log n rounds, and the links end as one star per component
around its smallest node. There is no limit on the rounds: every round that changes something
lowers a link's end, so the loop ends on any graph.

Each round is checkpointed to the session's shared folder. Only a count and a checksum of the
links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bivouac.session import shared_dir, stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("sum")
    ).first()
    return row["n"], row["sum"]


def _link_larger_neighbours(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    # Stored first, so that both sides of the join come straight from an exchange and adaptive
    # execution can split the rows of a node with very many links.
    smallest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest-neighbour")
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _link_smaller_neighbours(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(smallest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(src, dst)`` with a link to another node.

    ``label`` is the smallest node of the component. Nodes may be of any type that Spark orders.
    Links with a NULL end and links of a node to itself connect nothing and are left out; repeated
    links count once; no links give no rows.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(links)
    while now != before:
        links = _link_smaller_neighbours(_link_larger_neighbours(links).checkpoint()).checkpoint()
        before, now = now, _state(links)
    roots = links.select("lo").distinct().select(F.col("lo").alias("node"), F.col("lo").alias("label"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(roots)
