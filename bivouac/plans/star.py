"""Warehouse reports over a stored star: a fact stored by booking year plus its dimensions.

The fact is the expensive part of every warehouse report: it joins the detail lines to their
booking headers, the one large-to-large join of the workload. Stored once (partitioned by
``book_year``), it serves all five reports, and a one-year report reads only that year's
partition. A star is a mapping with the keys ``fact_reservation``, ``dim_time``,
``dim_customer``, ``dim_campsite`` and ``dim_spot_category``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import year_of_key
from bivouac.operators import reports, warehouse
from bivouac.sources import read_table, write_table

Star = Mapping[str, DataFrame]


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store a fact partitioned by booking year and return the stored copy."""
    write_table(fact.withColumn("book_year", year_of_key("time_id")), path, ["book_year"])
    return fact.sparkSession.read.parquet(path)


def live_star(spark: SparkSession, base: str, fact: DataFrame) -> dict[str, DataFrame]:
    """A stored fact of the live dump with the dump's tables as its dimensions."""
    return {
        "fact_reservation": fact,
        "dim_time": warehouse.dim_time(read_table(spark, base, "reservation")),
        "dim_customer": warehouse.dim_customer(read_table(spark, base, "camp_customer")),
        "dim_campsite": warehouse.dim_campsite(read_table(spark, base, "campsite")),
        "dim_spot_category": warehouse.dim_spot_category(read_table(spark, base, "spot_category")),
    }


def normalized_star(tables: Mapping[str, DataFrame], fact: DataFrame) -> dict[str, DataFrame]:
    """A stored fact of normalised tables with those tables as its dimensions."""
    return {
        "fact_reservation": fact,
        "dim_time": warehouse.dim_time(tables["reservation"]),
        "dim_customer": warehouse.dim_customer(tables["customer"]),
        "dim_campsite": warehouse.dim_campsite(tables["campsite"]),
        "dim_spot_category": warehouse.dim_spot_category(tables["spot_category"]),
    }


def _one_year(fact: DataFrame, year: int) -> DataFrame:
    """The fact rows of one booking year, read from that year's partition only."""
    return fact.where(F.col("book_year") == year)


def top_customers_by_value(star: Star, n: int = 100, offset: int = 0) -> DataFrame:
    return reports.top_customers_by_value(star["fact_reservation"], star["dim_customer"], n, offset)


def revenue_by_campsite_category(star: Star, year: int = 2000) -> DataFrame:
    return reports.revenue_by_campsite_category(
        _one_year(star["fact_reservation"], year), star["dim_campsite"], star["dim_spot_category"], year
    )


def monthly_revenue_by_campsite(star: Star, year: int = 2018) -> DataFrame:
    return reports.monthly_revenue_by_campsite(
        _one_year(star["fact_reservation"], year), star["dim_campsite"], year
    )


def persons_rollup(star: Star) -> DataFrame:
    return reports.persons_rollup(
        star["fact_reservation"], star["dim_time"], star["dim_campsite"], star["dim_spot_category"]
    )


def revenue_cube(star: Star) -> DataFrame:
    return reports.revenue_cube(
        star["fact_reservation"], star["dim_time"], star["dim_campsite"], star["dim_spot_category"]
    )


# The warehouse reports, by name.
STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "top_customers_by_value": top_customers_by_value,
    "revenue_by_campsite_category": revenue_by_campsite_category,
    "monthly_revenue_by_campsite": monthly_revenue_by_campsite,
    "persons_rollup": persons_rollup,
    "revenue_cube": revenue_cube,
}
