"""Warehouse building: priced detail lines, the dimensions and the reservation fact.

Plan shape at scale: the detail table is the large input. Spots and categories are master tables
of fixed size, so Spark's size check (the broadcast threshold, re-checked at runtime by adaptive
execution) turns their joins into broadcast hash joins inside one stage. The detail-to-header join
on ``book_code`` is the one large-to-large join and is shuffled on the key; the fact aggregate
then combines partially before its shuffle on the grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bivouac.functions import date_key, line_revenue, nights, to_money

FACT_GRAIN = ["time_id", "cust_code", "camp_code", "cat_code"]
FACT_COLUMNS = FACT_GRAIN + ["total_reservations", "total_revenue", "total_persons"]


def price_lines(detail: DataFrame, spot: DataFrame, spot_category: DataFrame) -> DataFrame:
    """Detail rows joined to their spot and its category, with nights and exact revenue.

    Inner joins: a detail row whose spot is missing, or whose spot has no (or an unknown)
    category, is left out. A key that occurs on several rows of a lookup joins once per row.
    Output keeps ``no_pers`` and the raw ``revenue`` (not yet cast) for later sums.
    """
    spots = spot.select("camp_code", "emp_no", "cat_code")
    prices = spot_category.select("cat_code", "unit_cost")
    return (
        detail.select("book_code", "camp_code", "emp_no", "start_date", "end_date", "no_pers")
        .join(spots, ["camp_code", "emp_no"])
        .join(prices, "cat_code")
        .select(
            "book_code",
            "camp_code",
            "emp_no",
            "cat_code",
            "start_date",
            "end_date",
            nights().alias("nights"),
            "no_pers",
            line_revenue().alias("revenue"),
        )
    )


def priced_detail_lines(detail: DataFrame, spot: DataFrame, spot_category: DataFrame) -> DataFrame:
    """One row per detail row that has a spot and a category: nights and line revenue."""
    return price_lines(detail, spot, spot_category).select(
        "book_code",
        "camp_code",
        "emp_no",
        "cat_code",
        F.col("nights").cast("int").alias("nights"),
        to_money("revenue").alias("line_revenue"),
    )


def unpriced_detail_lines(detail: DataFrame, spot: DataFrame, spot_category: DataFrame) -> DataFrame:
    """Detail lines that ``price_lines`` leaves out, with the reason.

    ``no_spot``: the site code or spot number is NULL or matches no spot; ``no_category``: the
    spot has no category; ``unknown_category``: its category is not in the category table. The
    lookups are master tables, so both outer joins broadcast them and the detail table is read
    once without a shuffle.
    """
    spots = spot.select("camp_code", "emp_no", "cat_code", F.lit(True).alias("_spot"))
    categories = spot_category.select("cat_code", F.lit(True).alias("_category"))
    lines = detail.select("book_code", "camp_code", "emp_no", "start_date", "end_date", "no_pers")
    joined = lines.join(spots, ["camp_code", "emp_no"], "left").join(categories, "cat_code", "left")
    reason = (
        F.when(F.col("_spot").isNull(), F.lit("no_spot"))
        .when(F.col("cat_code").isNull(), F.lit("no_category"))
        .when(F.col("_category").isNull(), F.lit("unknown_category"))
    )
    return joined.select(
        "book_code",
        "camp_code",
        "emp_no",
        "start_date",
        "end_date",
        "no_pers",
        nights().cast("int").alias("nights"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def dim_time(reservation: DataFrame) -> DataFrame:
    """One row per booking date that occurs, with its ``yyyymmdd`` key and calendar parts."""
    d = F.col("full_date")
    return (
        reservation.select(F.col("book_date").alias("full_date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("time_id"),
            d,
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
            F.dayofmonth(d).cast("int").alias("day"),
            F.quarter(d).cast("int").alias("quarter"),
        )
    )


# Columns of the dimensions copied from the operational tables on their natural keys.
DIM_CUSTOMER_COLUMNS = ["cust_code", "cust_name", "cust_surname", "cust_phone"]
DIM_CAMPSITE_COLUMNS = ["camp_code", "camp_name", "num_of_emp"]
DIM_SPOT_CATEGORY_COLUMNS = ["cat_code", "area_m2", "unit_cost"]


def dim_customer(customer: DataFrame) -> DataFrame:
    """The customer dimension: every customer row, keyed by its customer code."""
    return customer.select(*DIM_CUSTOMER_COLUMNS)


def dim_campsite(campsite: DataFrame) -> DataFrame:
    """The site dimension: every site row, keyed by its site code."""
    return campsite.select(*DIM_CAMPSITE_COLUMNS)


def dim_spot_category(spot_category: DataFrame) -> DataFrame:
    """The category dimension: every category with its area and unit price."""
    return spot_category.select(*DIM_SPOT_CATEGORY_COLUMNS)


def fact_lines(
    reservation: DataFrame, detail: DataFrame, spot: DataFrame, spot_category: DataFrame
) -> DataFrame:
    """One row per joined detail line, in the fact's columns, not yet aggregated to its grain.

    Every fact measure is additive (a line counts 1, its revenue and its persons), so a report
    that sums fact rows over coarser groups gets the same result from these rows. Reports that
    do not keep the fact's own grain read them directly and skip the shuffle to that grain, which
    at nearly the size of the detail table is the second largest of the workload.
    """
    headers = reservation.select("book_code", "book_date", "cust_code")
    lines = price_lines(detail, spot, spot_category).join(headers, "book_code")
    return lines.select(
        date_key("book_date").alias("time_id"),
        "cust_code",
        "camp_code",
        "cat_code",
        F.lit(1).alias("total_reservations"),
        F.col("revenue").alias("total_revenue"),
        F.col("no_pers").alias("total_persons"),
    )


def aggregate_fact(lines: DataFrame) -> DataFrame:
    """Aggregate fact-shaped rows (see ``fact_lines``) to the fact grain."""
    return lines.groupBy(*FACT_GRAIN).agg(
        F.sum("total_reservations").cast("int").alias("total_reservations"),
        to_money(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_persons").cast("int").alias("total_persons"),
    )


def fact_reservation(
    reservation: DataFrame, detail: DataFrame, spot: DataFrame, spot_category: DataFrame
) -> DataFrame:
    """Detail lines, revenue and persons per booking date, customer, site and category.

    ``total_reservations`` counts joined detail lines, not bookings. Time is the booking date,
    never a stay date. A NULL customer code forms its own group.
    """
    return aggregate_fact(fact_lines(reservation, detail, spot, spot_category))
