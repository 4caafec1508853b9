"""Approximate distinct counts with HyperLogLog++ sketches.

``approx_count_distinct`` keeps a fixed-size sketch per group. Sketches are built map-side and
merged after the shuffle, so the shuffle carries one small sketch per group and task instead of
every (group, customer) pair, and a hot customer costs nothing extra. The relative standard
deviation is a parameter; the default of 1% keeps almost every group within 5% of the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def distinct_customers_per_campsite(
    reservation: DataFrame, detail: DataFrame, rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Estimated distinct customers among each site's detail lines joined to their booking."""
    joined = detail.select("book_code", "camp_code").join(
        reservation.select("book_code", "cust_code"), "book_code"
    )
    return joined.groupBy("camp_code").agg(
        F.approx_count_distinct("cust_code", rsd).cast("double").alias("approx_customers")
    )


def distinct_customers_per_month(reservation: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct customers booking in each calendar month."""
    d = F.col("book_date")
    return (
        reservation.where(d.isNotNull())
        .groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
        .agg(F.approx_count_distinct("cust_code", rsd).cast("double").alias("approx_customers"))
    )
