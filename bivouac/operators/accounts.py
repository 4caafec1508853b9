"""Money questions behind the reports: what was charged, what has no price, what customers are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bivouac.functions import line_revenue, to_money, year_of_key
from bivouac.operators.warehouse import price_lines, unpriced_detail_lines

#: Lines of a booking that agree in all of these are one line, delivered again.
LINE_IDENTITY = ["camp_code", "emp_no", "start_date", "end_date", "no_pers", "unit_cost", "cost_per_rental"]


def booking_charge_audit(staging: DataFrame) -> DataFrame:
    """Bookings whose list price, charged lines and charged total are not all equal.

    Repeated lines count once, NULL fields being equal to each other. A line without an amount counts
    0.00. The total repeats on a booking's lines, so its largest value is taken, never a sum; a
    booking without a total is listed.
    """
    lines = staging.where("book_code IS NOT NULL").groupBy("book_code", *LINE_IDENTITY).agg(F.max("total_cost").alias("total_cost"))
    nothing = F.lit(0).cast("decimal(19,2)")
    sums = lines.groupBy("book_code").agg(
        to_money(F.sum(F.coalesce(line_revenue(), nothing))).alias("list_value"),
        to_money(F.sum(F.coalesce("cost_per_rental", nothing))).alias("line_charges"),
        F.max("total_cost").alias("booking_total"),
        F.count_if(F.col("cost_per_rental").isNull()).alias("uncharged_lines"),
    )
    equal = (F.col("list_value") == F.col("line_charges")) & F.col("list_value").eqNullSafe(F.col("booking_total"))
    return sums.where(~equal)


def unpriced_revenue_estimate(detail: DataFrame, spot: DataFrame, spot_category: DataFrame) -> DataFrame:
    """Per site, the revenue that detail lines without a price would carry at a substitute price.

    That is the mean price of the site's spots with a known category, each spot counting once, to 2
    places with halves away from zero. A site without such a spot takes the mean over those of all
    sites; if there are none at all, price and estimate are NULL.
    """
    spots = spot.select("camp_code", "emp_no", "cat_code").distinct()
    priced = spots.join(spot_category.select("cat_code", "unit_cost"), "cat_code")
    cents = F.sum((F.col("unit_cost") * 100).cast("bigint"))
    per_site = priced.groupBy("camp_code").agg(cents.alias("_cents"), F.count("*").alias("_spots"))
    all_cents, all_spots = priced.agg(cents, F.count("*")).first()
    lines = unpriced_detail_lines(detail, spots, spot_category).groupBy("camp_code").agg(
        F.count("*").alias("unpriced_lines"), F.sum(F.col("nights") * F.col("no_pers").cast("bigint")).alias("_person_nights")
    )
    filled = lines.join(per_site, "camp_code", "left").select(
        "*",
        F.coalesce("_cents", F.lit(all_cents).cast("bigint")).alias("_total"),
        F.coalesce("_spots", F.lit(all_spots or None).cast("bigint")).alias("_count"),
    )
    mean = F.expr("sign(_total) * ((2 * abs(_total) + _count) div (2 * _count))").cast("decimal(8,0)") * F.lit("0.01").cast("decimal(2,2)")
    return filled.withColumn("substitute_price", mean.cast("decimal(4,2)")).select(
        "camp_code",
        "unpriced_lines",
        "substitute_price",
        to_money(F.col("substitute_price") * F.col("_person_nights")).alias("estimated_revenue"),
    )


def customer_retention_cohorts(reservation: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers by the year of their first booking: how many book again in each year, and for how much.

    Bookings and revenue are summed per customer and year first, so a customer with very many bookings
    is a few rows when the first year is looked up. ``fact`` may be at any grain.
    """
    known = reservation.where("cust_code IS NOT NULL")
    yearly = known.groupBy("cust_code", F.year("book_date").alias("booking_year")).agg(F.count("*").alias("reservations"))
    value = fact.groupBy("cust_code", year_of_key("time_id").alias("booking_year")).agg(F.sum("total_revenue").alias("value"))
    first = F.min("booking_year").over(Window.partitionBy("cust_code"))
    return (
        yearly.join(value, ["cust_code", "booking_year"], "left")
        .withColumn("cohort_year", first)
        .groupBy("cohort_year", "booking_year")
        .agg(
            F.count("*").alias("customers"),
            F.sum("reservations").alias("reservations"),
            to_money(F.coalesce(F.sum("value"), F.lit(0))).alias("total_value"),
        )
    )


def deferred_revenue_by_month(reservation: DataFrame, detail: DataFrame, spot: DataFrame, spot_category: DataFrame) -> DataFrame:
    """Per site and calendar month, revenue booked, earned, and still to be earned before and after it.

    A line's revenue is booked in the month of its booking and earned night by night, but never before
    it was booked; without nights it is earned at once. Every night of a line is worth the same whole
    number of cents, so nothing is left over. Lines without a price or a booking don't count. A line is
    a row per month, not per night, and the running total of a site has a row per month.
    """
    lines = price_lines(detail, spot, spot_category).join(reservation.select("book_code", "book_date"), "book_code")
    booked_in, nothing = F.trunc("book_date", "month"), F.lit(0).cast("decimal(19,2)")
    month_of = F.sequence(F.trunc("start_date", "month"), F.trunc(F.date_sub("end_date", 1), "month"), F.expr("INTERVAL 1 MONTH"))

    def earned_in(month):
        nights = F.datediff(F.least("end_date", F.add_months(month, 1)), F.greatest("start_date", month))
        share = to_money(F.col("revenue") / F.col("nights")) * nights
        return F.struct(F.greatest(month, booked_in).alias("month"), nothing.alias("booked"), to_money(share).alias("earned"))

    has_nights = F.col("nights") > 0
    at_once = F.when(has_nights, nothing).otherwise(to_money("revenue"))
    booking = F.array(F.struct(booked_in.alias("month"), to_money("revenue").alias("booked"), at_once.alias("earned")))
    entries = F.when(has_nights, F.concat(booking, F.transform(month_of, earned_in))).otherwise(booking)
    months = lines.select("camp_code", F.inline(entries)).groupBy("camp_code", "month").agg(
        to_money(F.sum("booked")).alias("booked"), to_money(F.sum("earned")).alias("earned")
    )
    by_month = Window.partitionBy("camp_code").orderBy("month")
    balances = months.select(
        "*",
        to_money(F.sum(F.col("booked") - F.col("earned")).over(by_month)).alias("closing"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "month").alias("until"),
    )
    # Months in which nothing happens carry the balance on.
    every = balances.withColumn("each", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")))
    booked, earned = (F.when(F.col("each") == F.col("month"), F.col(c)).otherwise(nothing) for c in ("booked", "earned"))
    return every.select(
        "camp_code",
        F.col("each").alias("month"),
        to_money(F.col("closing") - booked + earned).alias("opening"),
        booked.alias("booked"),
        earned.alias("earned"),
        "closing",
    )
