"""Customer identity clusters: codes linked through shared phone numbers.

Graph: customer codes are nodes; two codes are linked when some row pairs each with the same
phone. Instead of emitting every pair of codes that share a phone (quadratic in the group), each
phone links its codes to the smallest of them, a star with the same connectivity. The clusters
are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bivouac.operators.components import connected_components


def phone_links(pairs: DataFrame) -> DataFrame:
    """Star edges ``(src, dst)``: each code sharing a phone, linked to that phone's smallest code."""
    edges = (
        pairs.where(F.col("cust_code").isNotNull() & F.col("cust_phone").isNotNull())
        .select("cust_code", "cust_phone")
        .distinct()
    )
    hubs = (
        edges.groupBy("cust_phone")
        .agg(F.min("cust_code").alias("hub"), F.count(F.lit(1)).alias("_codes"))
        .where(F.col("_codes") >= 2)
        .select("cust_phone", "hub")
    )
    return (
        edges.join(hubs, "cust_phone")
        .where(F.col("cust_code") != F.col("hub"))
        .select(F.col("cust_code").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def phone_clusters(pairs: DataFrame) -> DataFrame:
    """Every code in a group of two or more linked codes, with the group's smallest code and size."""
    components = connected_components(phone_links(pairs))
    sizes = components.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "label").select(
        F.col("node").alias("cust_code"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )
