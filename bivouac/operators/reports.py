"""Operational and warehouse reports.

Every report takes its input tables as DataFrames, so the same code serves the live dump, the
tables normalised from legacy lines and stored warehouse tables.

Common plan choices:

* Reports group by names, not keys, so namesakes merge. Counts and sums are first taken per key
  on the large table (a partial aggregate before the shuffle, which also defuses a hot key such
  as one group-travel customer), and only the per-key results meet the name lookup.
* Lookups are plain equi-joins; a key present on several lookup rows joins once per row.
* Rollup and cube run on rows already summed to (year, site, category), so ``Expand`` multiplies
  a few hundred rows instead of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bivouac.functions import in_year, month_of_key, time_id_in_year, to_money, total_label
from bivouac.operators.occupancy import nights_by_month, split_by_month
from bivouac.operators.warehouse import price_lines


def _count_per(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def reservations_by_payment_method(reservation: DataFrame, payment_method: DataFrame) -> DataFrame:
    """Bookings per payment label; NULL or unknown payment codes drop."""
    per_code = _count_per(reservation.where(F.col("pay_code").isNotNull()), "pay_code")
    return (
        per_code.join(payment_method.select("pay_code", "pay_method"), "pay_code")
        .groupBy("pay_method")
        .agg(F.sum("_n").cast("bigint").alias("total_reservations"))
    )


def _bookings_per_name(reservation: DataFrame, employee: DataFrame) -> tuple[DataFrame, DataFrame]:
    per_staff = _count_per(reservation, "staff_no")
    per_name = (
        per_staff.join(employee.select("staff_no", "staff_name", "staff_surname"), "staff_no")
        .groupBy("staff_name", "staff_surname")
        .agg(F.sum("_n").cast("bigint").alias("total_reservations"))
    )
    return per_staff, per_name


def top_employees_with_ties(reservation: DataFrame, employee: DataFrame) -> DataFrame:
    """Every employee name whose booking count equals the top count per ``staff_no``.

    The two grains differ on purpose: names are counted after the join (namesakes add up),
    while the top is taken per ``staff_no`` over all bookings with no join, the NULL group
    included. The top is an uncorrelated scalar subquery, evaluated once.
    """
    per_staff, per_name = _bookings_per_name(reservation, employee)
    top = per_staff.agg(F.max("_n"))
    return per_name.where(F.col("total_reservations") == top.scalar())


def employee_ranking(reservation: DataFrame, employee: DataFrame) -> DataFrame:
    """All employee names by bookings taken, busiest first, ties by name."""
    _, per_name = _bookings_per_name(reservation, employee)
    return per_name.orderBy(F.desc("total_reservations"), "staff_name", "staff_surname")


def single_category_reservations(
    detail: DataFrame, spot: DataFrame, category: str = "A"
) -> DataFrame:
    """Number of bookings with a spot in ``category`` and none in another; always one row.

    One pass: per booking, whether some joined line is in the category and whether some line
    has a different non-NULL category. ``bool_or`` skips NULLs, so a NULL category neither
    qualifies nor disqualifies. ``count_if`` gives 0, not NULL, on empty input.
    """
    cat = F.col("cat_code")
    per_booking = (
        detail.select("book_code", "camp_code", "emp_no")
        .join(spot.select("camp_code", "emp_no", "cat_code"), ["camp_code", "emp_no"])
        .groupBy("book_code")
        .agg(
            F.bool_or(cat == F.lit(category)).alias("_hit"),
            F.bool_or(cat != F.lit(category)).alias("_miss"),
        )
    )
    qualifies = F.coalesce(F.col("_hit"), F.lit(False)) & ~F.coalesce(F.col("_miss"), F.lit(False))
    return per_booking.agg(F.count_if(qualifies).cast("bigint").alias("total_reservations"))


def customer_reservations_in_year(
    reservation: DataFrame, customer: DataFrame, year: int = 2000
) -> DataFrame:
    """Bookings made in ``year`` per customer name, by surname then name."""
    per_cust = _count_per(
        reservation.where(in_year("book_date", year) & F.col("cust_code").isNotNull()), "cust_code"
    )
    return (
        per_cust.join(customer.select("cust_code", "cust_name", "cust_surname"), "cust_code")
        .groupBy("cust_name", "cust_surname")
        .agg(F.sum("_n").cast("bigint").alias("total_reservations"))
        .orderBy("cust_surname", "cust_name")
    )


def revenue_by_campsite(
    detail: DataFrame, spot: DataFrame, spot_category: DataFrame, campsite: DataFrame
) -> DataFrame:
    """All-time revenue per site name, recomputed from stays and unit prices."""
    per_site = (
        price_lines(detail, spot, spot_category)
        .groupBy("camp_code")
        .agg(F.sum("revenue").alias("_rev"))
    )
    return (
        per_site.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name")
        .agg(to_money(F.sum("_rev")).alias("total_revenue"))
    )


def top_customers_by_value(
    fact: DataFrame, customer: DataFrame, n: int = 100, offset: int = 0
) -> DataFrame:
    """The ``n`` customer names with most revenue after skipping ``offset``; ties by name."""
    per_cust = (
        fact.where(F.col("cust_code").isNotNull())
        .groupBy("cust_code")
        .agg(F.sum("total_revenue").alias("_v"))
    )
    ranked = (
        per_cust.join(customer.select("cust_code", "cust_name", "cust_surname"), "cust_code")
        .groupBy("cust_name", "cust_surname")
        .agg(to_money(F.sum("_v")).alias("total_value"))
        .orderBy(F.desc("total_value"), "cust_name", "cust_surname")
    )
    if offset:
        ranked = ranked.offset(offset)
    return ranked.limit(n)


def revenue_by_campsite_category(
    fact: DataFrame, campsite: DataFrame, spot_category: DataFrame, year: int = 2000
) -> DataFrame:
    """One booking year's revenue per site name and category."""
    per_key = (
        fact.where(time_id_in_year("time_id", year))
        .groupBy("camp_code", "cat_code")
        .agg(F.sum("total_revenue").alias("_v"))
    )
    return (
        per_key.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .join(spot_category.select("cat_code"), "cat_code")
        .groupBy("camp_name", "cat_code")
        .agg(to_money(F.sum("_v")).alias("total_value"))
        .orderBy("camp_name", "cat_code")
    )


def monthly_revenue_by_campsite(fact: DataFrame, campsite: DataFrame, year: int = 2018) -> DataFrame:
    """One booking year's revenue per site name and booking month; empty months are absent."""
    per_key = (
        fact.where(time_id_in_year("time_id", year))
        .groupBy("camp_code", month_of_key("time_id").alias("month"))
        .agg(F.sum("total_revenue").alias("_v"))
    )
    return (
        per_key.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name", "month")
        .agg(to_money(F.sum("_v")).alias("total_value"))
        .orderBy("camp_name", "month")
    )


def _year_site_category(
    fact: DataFrame,
    dim_time: DataFrame,
    campsite: DataFrame,
    spot_category: DataFrame,
    measure: str,
) -> DataFrame:
    """``measure`` summed per (year, camp_name, cat_code) over the joined fact."""
    per_key = fact.groupBy("time_id", "camp_code", "cat_code").agg(F.sum(measure).alias("_m"))
    return (
        per_key.join(dim_time.select("time_id", "year"), "time_id")
        .join(campsite.select("camp_code", "camp_name"), "camp_code")
        .join(spot_category.select("cat_code"), "cat_code")
        .groupBy("year", "camp_name", "cat_code")
        .agg(F.sum("_m").alias("_m"))
    )


def _grouping_flags() -> list[Column]:
    return [
        F.grouping("year").alias("_gy"),
        F.grouping("camp_name").alias("_gc"),
        F.grouping("cat_code").alias("_gk"),
    ]


def _labelled(df: DataFrame, measure: Column) -> DataFrame:
    return df.select(
        total_label("_gy", "year", "Grand Total").alias("year_label"),
        total_label("_gc", "camp_name", "All Campsites").alias("camp_label"),
        total_label("_gk", "cat_code", "All Categories").alias("category_label"),
        measure,
    )


def persons_rollup(
    fact: DataFrame, dim_time: DataFrame, campsite: DataFrame, spot_category: DataFrame
) -> DataFrame:
    """Persons overall, per year, per year and site, per year, site and category.

    Sorted on raw values with each subtotal before its details.
    """
    base = _year_site_category(fact, dim_time, campsite, spot_category, "total_persons")
    rolled = base.rollup("year", "camp_name", "cat_code").agg(
        F.sum("_m").cast("bigint").alias("total_persons"), *_grouping_flags()
    )
    ordered = rolled.orderBy(
        F.desc("_gy"),
        F.asc_nulls_first("year"),
        F.desc("_gc"),
        F.asc_nulls_first("camp_name"),
        F.desc("_gk"),
        F.asc_nulls_first("cat_code"),
    )
    return _labelled(ordered, F.col("total_persons"))


def revenue_cube(
    fact: DataFrame, dim_time: DataFrame, campsite: DataFrame, spot_category: DataFrame
) -> DataFrame:
    """Revenue for all eight groupings of (year, site, category), with labelled totals.

    Order: all-years rows first, then years ascending; within a year, named sites before the
    all-sites rows; within a site, named categories before the all-categories row.
    """
    base = _year_site_category(fact, dim_time, campsite, spot_category, "total_revenue")
    cubed = base.cube("year", "camp_name", "cat_code").agg(
        to_money(F.sum("_m")).alias("total_revenue"), *_grouping_flags()
    )
    ordered = cubed.orderBy(
        F.desc("_gy"),
        F.asc_nulls_first("year"),
        F.asc("_gc"),
        F.asc_nulls_first("camp_name"),
        F.asc("_gk"),
        F.asc_nulls_first("cat_code"),
    )
    return _labelled(ordered, F.col("total_revenue"))


def revenue_reconciliation(
    reservation: DataFrame,
    detail: DataFrame,
    spot: DataFrame,
    spot_category: DataFrame,
    campsite: DataFrame,
) -> DataFrame:
    """Detail-level revenue against fact revenue per site name, and their difference.

    One pass over the priced lines: each line carries the number of booking headers it joins
    (0 when the header is missing), so the fact side is revenue times that number and the detail
    side is plain revenue. The header counts are aggregated on ``book_code``, which is also the
    join key, so that side needs no second shuffle.
    """
    headers = _count_per(reservation, "book_code").withColumnRenamed("_n", "_h")
    lines = price_lines(detail, spot, spot_category).join(headers, "book_code", "left")
    per_site = lines.groupBy("camp_code").agg(
        F.sum("revenue").alias("_d"),
        F.sum(F.col("revenue") * F.coalesce(F.col("_h"), F.lit(0)).cast("int")).alias("_f"),
    )
    per_name = (
        per_site.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name")
        .agg(to_money(F.sum("_d")).alias("detail_revenue"), to_money(F.sum("_f")).alias("fact_revenue"))
    )
    return per_name.select(
        "camp_name",
        "detail_revenue",
        "fact_revenue",
        to_money(F.col("detail_revenue") - F.col("fact_revenue")).alias("difference"),
    )


def nights_sold_by_campsite_month(detail: DataFrame, campsite: DataFrame) -> DataFrame:
    """Nights and person-nights sold per site name and calendar month of the night.

    Nights are summed per site code first, so only per-(site, month) rows meet the site names.
    """
    per_code = nights_by_month(detail, ["camp_code"])
    return (
        per_code.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name", "year", "month")
        .agg(
            F.sum("nights_sold").cast("bigint").alias("nights_sold"),
            F.sum("person_nights").cast("bigint").alias("person_nights"),
        )
        .orderBy("camp_name", "year", "month")
    )


def spot_nights_on_offer(per_name: DataFrame, spot: DataFrame, campsite: DataFrame) -> DataFrame:
    """``per_name(camp_name, year, month, ...)`` with ``spot_nights``, the name's offer that month.

    The offer is the number of spots of all site codes with that name times the days of the month,
    whichever of the codes sold anything. Names without spots have no offer and are left out.
    """
    spots = (
        spot.select("camp_code", "emp_no")
        .distinct()
        .join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name")
        .agg(F.count(F.lit(1)).alias("_spots"))
    )
    days = F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    return per_name.join(spots, "camp_name").withColumn("spot_nights", (F.col("_spots") * days).cast("bigint")).drop("_spots")


def site_utilisation_by_month(detail: DataFrame, spot: DataFrame, campsite: DataFrame) -> DataFrame:
    """Nights sold against spot-nights on offer per site name and calendar month.

    ``utilisation`` above 1 means the site sold more nights than it has (overbooking). Nights on
    spots that the site does not list are left out, as they are not on offer either.
    """
    listed = detail.join(spot.select("camp_code", "emp_no").distinct(), ["camp_code", "emp_no"], "left_semi")
    sold = nights_sold_by_campsite_month(listed, campsite).select("camp_name", "year", "month", "nights_sold")
    return (
        spot_nights_on_offer(sold, spot, campsite)
        .withColumn("utilisation", F.col("nights_sold") / F.col("spot_nights"))
        .orderBy("camp_name", "year", "month")
    )


def revenue_per_spot_night(
    detail: DataFrame, spot: DataFrame, spot_category: DataFrame, campsite: DataFrame
) -> DataFrame:
    """Revenue earned per spot-night on offer, per site name and calendar month.

    Each priced stay is split at month ends and every month's share is its nights at the
    category's unit price times persons, so the months of a stay add up to its revenue; stays
    without nights earn nothing here. Offer is the site's spots times the days of the month, as
    in ``site_utilisation_by_month``.
    """
    spots = spot.select("camp_code", "emp_no", "cat_code")
    prices = spot_category.select("cat_code", "unit_cost")
    priced = (
        detail.select("camp_code", "emp_no", "start_date", "end_date", "no_pers")
        .join(spots, ["camp_code", "emp_no"])
        .join(prices, "cat_code")
        .select("camp_code", "start_date", "end_date", "no_pers", "unit_cost")
    )
    m = F.col("month_start")
    earned = (
        split_by_month(priced)
        .groupBy("camp_code", F.year(m).cast("int").alias("year"), F.month(m).cast("int").alias("month"))
        .agg(F.sum(F.col("unit_cost") * F.col("nights") * F.col("no_pers")).alias("_revenue"))
    )
    per_name = (
        earned.join(campsite.select("camp_code", "camp_name"), "camp_code")
        .groupBy("camp_name", "year", "month")
        .agg(to_money(F.sum("_revenue")).alias("revenue"))
    )
    return (
        spot_nights_on_offer(per_name, spot, campsite)
        .withColumn("revenue_per_spot_night", F.col("revenue").cast("double") / F.col("spot_nights"))
        .orderBy("camp_name", "year", "month")
    )
