"""Planning and accounts over the stored tables: free nights, spot plans, forecasts, cohorts, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import to_money
from bivouac.operators import accounts, forecast, occupancy, spot_plan, warehouse
from bivouac.plans.live import FACT_RESERVATION_SQL
from bivouac.sources import read_table, read_tables

# DuckDB statements of the results that leave no choice.
SPOT_VACANCIES_SQL = """
WITH stays AS (SELECT camp_code, emp_no, start_date, end_date FROM reservation_detail WHERE end_date > start_date),
bounds AS (SELECT min(start_date) AS first_night, max(end_date) AS last_day FROM stays),
spots AS (SELECT DISTINCT camp_code, emp_no FROM spot),
edges AS (
    SELECT camp_code, emp_no, first_night AS start_date, first_night AS end_date FROM spots, bounds
    UNION ALL SELECT camp_code, emp_no, last_day, last_day FROM spots, bounds
    UNION ALL SELECT s.* FROM stays s SEMI JOIN spots USING (camp_code, emp_no)
),
gaps AS (
    SELECT camp_code, emp_no, start_date AS free_until, max(end_date) OVER (
        PARTITION BY camp_code, emp_no ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_from
    FROM edges
)
SELECT camp_code, emp_no, free_from, free_until, CAST(free_until - free_from AS INTEGER) AS nights FROM gaps WHERE free_until > free_from
"""

BOOKING_CHARGE_AUDIT_SQL = """
WITH lines AS (
    SELECT DISTINCT book_code, camp_code, emp_no, start_date, end_date, no_pers, unit_cost, cost_per_rental
    FROM rental_lines WHERE book_code IS NOT NULL
),
sums AS (
    SELECT book_code,
        CAST(sum(coalesce(unit_cost * (end_date - start_date) * no_pers, 0)) AS DECIMAL(19, 2)) AS list_value,
        CAST(sum(coalesce(cost_per_rental, 0)) AS DECIMAL(19, 2)) AS line_charges,
        count(*) FILTER (cost_per_rental IS NULL) AS uncharged_lines
    FROM lines GROUP BY book_code
),
totals AS (SELECT book_code, max(total_cost) AS booking_total FROM rental_lines GROUP BY book_code)
SELECT book_code, list_value, line_charges, booking_total, uncharged_lines FROM sums JOIN totals USING (book_code)
WHERE list_value <> line_charges OR booking_total IS DISTINCT FROM list_value
"""

UNPRICED_REVENUE_ESTIMATE_SQL = """
WITH priced AS (SELECT camp_code, emp_no, unit_cost FROM spot JOIN spot_category USING (cat_code)),
prices AS (SELECT camp_code, CAST(sum(unit_cost) * 100 AS BIGINT) AS cents, count(*) AS n FROM priced GROUP BY camp_code),
filled AS (
    SELECT d.*, coalesce(p.cents, (SELECT sum(cents) FROM prices)) AS cents, coalesce(p.n, (SELECT sum(n) FROM prices)) AS n
    FROM reservation_detail d ANTI JOIN priced USING (camp_code, emp_no) LEFT JOIN prices p USING (camp_code)
),
lines AS (SELECT *, CAST((2 * cents + n) // (2 * n) AS DECIMAL(6, 0)) * 0.01 AS price FROM filled)
SELECT camp_code, count(*) AS unpriced_lines, CAST(any_value(price) AS DECIMAL(4, 2)) AS substitute_price,
    CAST(sum(price * (end_date - start_date) * no_pers) AS DECIMAL(19, 2)) AS estimated_revenue
FROM lines GROUP BY camp_code
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH fact AS ({FACT_RESERVATION_SQL}),
cohorts AS (SELECT cust_code, year(min(book_date)) AS cohort_year FROM reservation WHERE cust_code IS NOT NULL GROUP BY cust_code),
booked AS (
    SELECT cohort_year, year(book_date) AS booking_year, count(DISTINCT cust_code) AS customers, count(*) AS reservations
    FROM reservation JOIN cohorts USING (cust_code) GROUP BY ALL
),
earned AS (
    SELECT cohort_year, time_id // 10000 AS booking_year, sum(total_revenue) AS total_value
    FROM fact JOIN cohorts USING (cust_code) GROUP BY ALL
)
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(booking_year AS INTEGER) AS booking_year, customers, reservations,
    CAST(coalesce(total_value, 0) AS DECIMAL(19, 2)) AS total_value
FROM booked LEFT JOIN earned USING (cohort_year, booking_year)
"""

DEFERRED_REVENUE_BY_MONTH_SQL = """
WITH lines AS (
    SELECT d.camp_code, book_date, start_date, end_date, unit_cost * no_pers AS a_night, unit_cost * no_pers * (end_date - start_date) AS revenue
    FROM reservation_detail d JOIN reservation USING (book_code) JOIN spot USING (camp_code, emp_no) JOIN spot_category USING (cat_code)
),
nights AS (
    SELECT camp_code, greatest(book_date, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE)) AS day, a_night
    FROM lines WHERE end_date > start_date
),
entries AS (
    SELECT camp_code, book_date AS day, revenue AS booked, CASE WHEN end_date > start_date THEN 0 ELSE revenue END AS earned FROM lines
    UNION ALL SELECT camp_code, day, 0, a_night FROM nights
),
sites AS (SELECT camp_code, date_trunc('month', min(day)) AS first_month, date_trunc('month', max(day)) AS last_month FROM entries GROUP BY ALL),
months AS (SELECT camp_code, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM sites),
sums AS (
    SELECT m.camp_code, month, coalesce(sum(booked), 0) AS booked, coalesce(sum(earned), 0) AS earned
    FROM months m LEFT JOIN entries e ON e.camp_code = m.camp_code AND date_trunc('month', day) = month GROUP BY ALL
),
running AS (SELECT *, sum(booked - earned) OVER (PARTITION BY camp_code ORDER BY month) AS closing FROM sums)
SELECT camp_code, month, CAST(closing - booked + earned AS DECIMAL(19, 2)) AS opening, CAST(booked AS DECIMAL(19, 2)) AS booked,
    CAST(earned AS DECIMAL(19, 2)) AS earned, CAST(closing AS DECIMAL(19, 2)) AS closing
FROM running
"""


def conflict_free_spot_plan(spark: SparkSession, base: str) -> DataFrame:
    """All stays of the live dump on spots of their site and category, none double-booked."""
    return spot_plan.conflict_free_spot_plan(*read_tables(spark, base, "reservation_detail", "spot"))


def spot_vacancies(spark: SparkSession, base: str) -> DataFrame:
    """Every stretch of free nights on each registered spot of the live dump."""
    return occupancy.spot_vacancies(*read_tables(spark, base, "reservation_detail", "spot"))


def forecast_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per site name for the last 12 booking months, as a test, and for the next 12."""
    reservation, detail, spot, category, campsite = read_tables(
        spark, base, "reservation", "reservation_detail", "spot", "spot_category", "campsite"
    )
    first, last = reservation.agg(F.min("book_date"), F.max("book_date")).first()
    lines = warehouse.fact_lines(reservation, detail, spot, category)
    month = F.make_date(F.floor(F.col("time_id") / 10000), F.floor(F.col("time_id") / 100) % 100, F.lit(1))
    per_site = lines.groupBy("camp_code", month.alias("month")).agg(F.sum("total_revenue").alias("value"))
    values = per_site.join(campsite, "camp_code").groupBy("camp_name", "month").agg(to_money(F.sum("value")).alias("value"))
    return forecast.yearly_forecast(values, campsite, "camp_name", "value", first, last)


def unpriced_revenue_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Per site of the live dump, the revenue missing because the booked spot has no known price."""
    return accounts.unpriced_revenue_estimate(*read_tables(spark, base, "reservation_detail", "spot", "spot_category"))


def booking_charge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Legacy bookings whose charged total, charged lines and list price disagree."""
    return accounts.booking_charge_audit(read_table(spark, base, "rental_lines"))


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many customers won in each year book again in later years, and what they are worth."""
    reservation, *lines = read_tables(spark, base, "reservation", "reservation_detail", "spot", "spot_category")
    return accounts.customer_retention_cohorts(reservation, warehouse.fact_lines(reservation, *lines))


def deferred_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per site and month of the live dump, booked revenue that stays to come have still to earn."""
    return accounts.deferred_revenue_by_month(*read_tables(spark, base, "reservation", "reservation_detail", "spot", "spot_category"))


def forecast_nights_from_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Nights that each site will sell in the next three months, and the same forecasts of the past year."""
    reservation, detail, campsite = read_tables(spark, base, "reservation", "reservation_detail", "campsite")
    first, last = reservation.agg(F.min("book_date"), F.max("book_date")).first()
    stays = detail.join(reservation.select("book_code", "book_date"), "book_code")
    return forecast.nights_from_bookings(stays, campsite, first, last)
