"""Jobs over the live booking database dump.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the dump's tables, reads
what it needs and returns the report as a DataFrame. The DuckDB SQL beside each job states the
same result over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bivouac.functions import in_year
from bivouac.operators import checks, estimates, identity, occupancy, reports, warehouse
from bivouac.sources import read_table

# ---------------------------------------------------------------------------------------------
# Shared SQL fragments (DuckDB dialect). ``{t}`` placeholders name the input tables so that the
# legacy chain can reuse the same statements over its normalised tables.

NIGHTS_SQL = "CAST(d.end_date - d.start_date AS INTEGER)"
LINE_REVENUE_SQL = f"k.unit_cost * {NIGHTS_SQL} * d.no_pers"
TIME_ID_SQL = "CAST(year(r.book_date) * 10000 + month(r.book_date) * 100 + day(r.book_date) AS INTEGER)"

FACT_CTE = f"""fact AS (
    SELECT {TIME_ID_SQL} AS time_id, r.cust_code, s.camp_code, s.cat_code,
           CAST(COUNT(*) AS INTEGER) AS total_reservations,
           CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(19,2)) AS total_revenue,
           CAST(SUM(d.no_pers) AS INTEGER) AS total_persons
    FROM {{reservation_detail}} d
    JOIN {{reservation}} r ON r.book_code = d.book_code
    JOIN {{spot}} s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
    JOIN {{spot_category}} k ON k.cat_code = s.cat_code
    GROUP BY 1, 2, 3, 4)"""

DIM_TIME_CTE = """dim_time AS (
    SELECT DISTINCT
        CAST(year(book_date) * 10000 + month(book_date) * 100 + day(book_date) AS INTEGER) AS time_id,
        book_date AS full_date,
        CAST(year(book_date) AS INTEGER) AS year,
        CAST(month(book_date) AS INTEGER) AS month,
        CAST(day(book_date) AS INTEGER) AS day,
        CAST(quarter(book_date) AS INTEGER) AS quarter
    FROM {reservation} WHERE book_date IS NOT NULL)"""

LIVE_NAMES = {
    "campsite": "campsite",
    "spot_category": "spot_category",
    "spot": "spot",
    "customer": "camp_customer",
    "employee": "employee",
    "payment_method": "payment_method",
    "reservation": "reservation",
    "reservation_detail": "reservation_detail",
}


def compose(ctes: list[str], body: str, names: dict[str, str]) -> str:
    """One statement from CTE templates and a body template, with table names filled in."""
    parts = [c.format(**names) for c in ctes]
    head = ("WITH " + ",\n".join(parts) + "\n") if parts else ""
    return head + body.format(**names)


RESERVATIONS_BY_PAYMENT_METHOD_BODY = """
SELECT p.pay_method, CAST(COUNT(*) AS BIGINT) AS total_reservations
FROM {reservation} r JOIN {payment_method} p ON p.pay_code = r.pay_code
GROUP BY p.pay_method"""

TOP_EMPLOYEES_WITH_TIES_BODY = """
SELECT e.staff_name, e.staff_surname, CAST(COUNT(*) AS BIGINT) AS total_reservations
FROM {reservation} r JOIN {employee} e ON e.staff_no = r.staff_no
GROUP BY e.staff_name, e.staff_surname
HAVING COUNT(*) = (SELECT MAX(c) FROM (SELECT staff_no, COUNT(*) AS c FROM {reservation} GROUP BY staff_no))"""

SINGLE_CATEGORY_RESERVATIONS_BODY = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_reservations FROM (
    SELECT d.book_code
    FROM {reservation_detail} d JOIN {spot} s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
    GROUP BY d.book_code
    HAVING coalesce(bool_or(s.cat_code = 'A'), false)
       AND NOT coalesce(bool_or(s.cat_code <> 'A'), false))"""

CUSTOMER_RESERVATIONS_IN_YEAR_BODY = """
SELECT c.cust_name, c.cust_surname, CAST(COUNT(*) AS BIGINT) AS total_reservations
FROM {reservation} r JOIN {customer} c ON c.cust_code = r.cust_code
WHERE r.book_date >= DATE '2000-01-01' AND r.book_date < DATE '2001-01-01'
GROUP BY c.cust_name, c.cust_surname
ORDER BY c.cust_surname NULLS FIRST, c.cust_name NULLS FIRST"""

REVENUE_BY_CAMPSITE_BODY = f"""
SELECT c.camp_name, CAST(SUM({LINE_REVENUE_SQL}) AS DECIMAL(19,2)) AS total_revenue
FROM {{reservation_detail}} d
JOIN {{spot}} s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
JOIN {{spot_category}} k ON k.cat_code = s.cat_code
JOIN {{campsite}} c ON c.camp_code = d.camp_code
GROUP BY c.camp_name"""

EMPLOYEE_RANKING_BODY = """
SELECT e.staff_name, e.staff_surname, CAST(COUNT(*) AS BIGINT) AS total_reservations
FROM {reservation} r JOIN {employee} e ON e.staff_no = r.staff_no
GROUP BY e.staff_name, e.staff_surname
ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST"""

FACT_RESERVATION_BODY = """
SELECT * FROM fact"""

DIM_TIME_BODY = """
SELECT * FROM dim_time"""

TOP_CUSTOMERS_BY_VALUE_BODY = """
SELECT c.cust_name, c.cust_surname, CAST(SUM(f.total_revenue) AS DECIMAL(19,2)) AS total_value
FROM fact f JOIN {customer} c ON c.cust_code = f.cust_code
GROUP BY c.cust_name, c.cust_surname
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 100"""

REVENUE_BY_CAMPSITE_CATEGORY_BODY = """
SELECT c.camp_name, k.cat_code, CAST(SUM(f.total_revenue) AS DECIMAL(19,2)) AS total_value
FROM fact f
JOIN {campsite} c ON c.camp_code = f.camp_code
JOIN {spot_category} k ON k.cat_code = f.cat_code
WHERE f.time_id >= 20000000 AND f.time_id < 20010000
GROUP BY c.camp_name, k.cat_code
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

MONTHLY_REVENUE_BY_CAMPSITE_BODY = """
SELECT c.camp_name, CAST((f.time_id // 100) % 100 AS INTEGER) AS month,
       CAST(SUM(f.total_revenue) AS DECIMAL(19,2)) AS total_value
FROM fact f JOIN {campsite} c ON c.camp_code = f.camp_code
WHERE f.time_id >= 20180000 AND f.time_id < 20190000
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2"""

_LABELS_SQL = """
    CASE WHEN GROUPING(t.year) = 1 THEN 'Grand Total' ELSE CAST(t.year AS VARCHAR) END AS year_label,
    CASE WHEN GROUPING(c.camp_name) = 1 THEN 'All Campsites' ELSE c.camp_name END AS camp_label,
    CASE WHEN GROUPING(k.cat_code) = 1 THEN 'All Categories' ELSE k.cat_code END AS category_label,"""

_STAR_JOIN_SQL = """
FROM fact f
JOIN dim_time t ON t.time_id = f.time_id
JOIN {campsite} c ON c.camp_code = f.camp_code
JOIN {spot_category} k ON k.cat_code = f.cat_code"""

PERSONS_ROLLUP_BODY = (
    "\nSELECT"
    + _LABELS_SQL
    + "\n    CAST(SUM(f.total_persons) AS BIGINT) AS total_persons"
    + _STAR_JOIN_SQL
    + """
GROUP BY ROLLUP (t.year, c.camp_name, k.cat_code)
ORDER BY GROUPING(t.year) DESC, t.year NULLS FIRST, GROUPING(c.camp_name) DESC,
         c.camp_name NULLS FIRST, GROUPING(k.cat_code) DESC, k.cat_code NULLS FIRST"""
)

REVENUE_CUBE_BODY = (
    "\nSELECT"
    + _LABELS_SQL
    + "\n    CAST(SUM(f.total_revenue) AS DECIMAL(19,2)) AS total_revenue"
    + _STAR_JOIN_SQL
    + """
GROUP BY CUBE (t.year, c.camp_name, k.cat_code)
ORDER BY GROUPING(t.year) DESC, t.year NULLS FIRST, GROUPING(c.camp_name),
         c.camp_name NULLS FIRST, GROUPING(k.cat_code), k.cat_code NULLS FIRST"""
)

PRICED_DETAIL_LINES_BODY = f"""
SELECT d.book_code, d.camp_code, d.emp_no, s.cat_code, {NIGHTS_SQL} AS nights,
       CAST({LINE_REVENUE_SQL} AS DECIMAL(19,2)) AS line_revenue
FROM {{reservation_detail}} d
JOIN {{spot}} s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
JOIN {{spot_category}} k ON k.cat_code = s.cat_code"""

REVENUE_RECONCILIATION_BODY = f"""
, detail_side AS (
    SELECT c.camp_name, SUM({LINE_REVENUE_SQL}) AS v
    FROM {{reservation_detail}} d
    JOIN {{spot}} s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
    JOIN {{spot_category}} k ON k.cat_code = s.cat_code
    JOIN {{campsite}} c ON c.camp_code = d.camp_code
    GROUP BY c.camp_name),
fact_side AS (
    SELECT c.camp_name, SUM(f.total_revenue) AS v
    FROM fact f JOIN {{campsite}} c ON c.camp_code = f.camp_code
    GROUP BY c.camp_name)
SELECT coalesce(a.camp_name, b.camp_name) AS camp_name,
       CAST(coalesce(a.v, 0) AS DECIMAL(19,2)) AS detail_revenue,
       CAST(coalesce(b.v, 0) AS DECIMAL(19,2)) AS fact_revenue,
       CAST(coalesce(a.v, 0) - coalesce(b.v, 0) AS DECIMAL(19,2)) AS difference
FROM detail_side a FULL OUTER JOIN fact_side b ON a.camp_name = b.camp_name"""

RESERVATIONS_BY_PAYMENT_METHOD_SQL = compose([], RESERVATIONS_BY_PAYMENT_METHOD_BODY, LIVE_NAMES)
TOP_EMPLOYEES_WITH_TIES_SQL = compose([], TOP_EMPLOYEES_WITH_TIES_BODY, LIVE_NAMES)
SINGLE_CATEGORY_RESERVATIONS_SQL = compose([], SINGLE_CATEGORY_RESERVATIONS_BODY, LIVE_NAMES)
CUSTOMER_RESERVATIONS_IN_YEAR_SQL = compose([], CUSTOMER_RESERVATIONS_IN_YEAR_BODY, LIVE_NAMES)
REVENUE_BY_CAMPSITE_SQL = compose([], REVENUE_BY_CAMPSITE_BODY, LIVE_NAMES)
EMPLOYEE_RANKING_SQL = compose([], EMPLOYEE_RANKING_BODY, LIVE_NAMES)
FACT_RESERVATION_SQL = compose([FACT_CTE], FACT_RESERVATION_BODY, LIVE_NAMES)
DIM_TIME_SQL = compose([DIM_TIME_CTE], DIM_TIME_BODY, LIVE_NAMES)
TOP_CUSTOMERS_BY_VALUE_SQL = compose([FACT_CTE], TOP_CUSTOMERS_BY_VALUE_BODY, LIVE_NAMES)
REVENUE_BY_CAMPSITE_CATEGORY_SQL = compose([FACT_CTE], REVENUE_BY_CAMPSITE_CATEGORY_BODY, LIVE_NAMES)
MONTHLY_REVENUE_BY_CAMPSITE_SQL = compose([FACT_CTE], MONTHLY_REVENUE_BY_CAMPSITE_BODY, LIVE_NAMES)
PERSONS_ROLLUP_SQL = compose([FACT_CTE, DIM_TIME_CTE], PERSONS_ROLLUP_BODY, LIVE_NAMES)
REVENUE_CUBE_SQL = compose([FACT_CTE, DIM_TIME_CTE], REVENUE_CUBE_BODY, LIVE_NAMES)
PRICED_DETAIL_LINES_SQL = compose([], PRICED_DETAIL_LINES_BODY, LIVE_NAMES)
REVENUE_RECONCILIATION_SQL = compose([FACT_CTE], REVENUE_RECONCILIATION_BODY, LIVE_NAMES)

NIGHTS_SOLD_BY_CAMPSITE_MONTH_SQL = """
WITH nights AS (
    SELECT camp_code, no_pers,
           CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP),
                                       CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS night
    FROM reservation_detail
    WHERE end_date > start_date)
SELECT c.camp_name, CAST(year(n.night) AS INTEGER) AS year, CAST(month(n.night) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS nights_sold, CAST(SUM(n.no_pers) AS BIGINT) AS person_nights
FROM nights n JOIN campsite c ON c.camp_code = n.camp_code
GROUP BY c.camp_name, year(n.night), month(n.night)
ORDER BY c.camp_name, year, month"""

SITE_UTILISATION_BY_MONTH_SQL = """
WITH listed AS (SELECT DISTINCT camp_code, emp_no FROM spot),
nights AS (
    SELECT d.camp_code,
           CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP),
                                       CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS night
    FROM reservation_detail d JOIN listed l ON l.camp_code = d.camp_code AND l.emp_no = d.emp_no
    WHERE end_date > start_date),
sold AS (
    SELECT camp_name, year(night) AS y, month(night) AS m, COUNT(*) AS n
    FROM nights JOIN campsite c ON c.camp_code = nights.camp_code
    GROUP BY camp_name, year(night), month(night)),
spots AS (
    SELECT camp_name, COUNT(*) AS k FROM listed JOIN campsite c ON c.camp_code = listed.camp_code
    GROUP BY camp_name)
SELECT s.camp_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(n AS BIGINT) AS nights_sold, CAST(k * day(last_day(make_date(y, m, 1))) AS BIGINT) AS spot_nights,
       CAST(n AS DOUBLE) / (k * day(last_day(make_date(y, m, 1)))) AS utilisation
FROM sold s JOIN spots p ON p.camp_name = s.camp_name
ORDER BY s.camp_name, year, month"""

REVENUE_PER_SPOT_NIGHT_SQL = """
WITH priced AS (
    SELECT d.camp_code, d.start_date, d.end_date, d.no_pers, k.unit_cost
    FROM reservation_detail d
    JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
    JOIN spot_category k ON k.cat_code = s.cat_code
    WHERE d.end_date > d.start_date),
nights AS (
    SELECT camp_code, no_pers, unit_cost,
           CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP),
                                       CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS night
    FROM priced),
earned AS (
    SELECT camp_code, year(night) AS y, month(night) AS m, SUM(unit_cost * no_pers) AS revenue
    FROM nights GROUP BY camp_code, year(night), month(night)),
named AS (
    SELECT camp_name, y, m, CAST(SUM(revenue) AS DECIMAL(19,2)) AS revenue
    FROM earned JOIN campsite c ON c.camp_code = earned.camp_code GROUP BY camp_name, y, m),
spots AS (
    SELECT camp_name, COUNT(*) AS k
    FROM (SELECT DISTINCT camp_code, emp_no FROM spot) l JOIN campsite c ON c.camp_code = l.camp_code
    GROUP BY camp_name)
SELECT n.camp_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, revenue,
       CAST(k * day(last_day(make_date(y, m, 1))) AS BIGINT) AS spot_nights,
       CAST(revenue AS DOUBLE) / (k * day(last_day(make_date(y, m, 1)))) AS revenue_per_spot_night
FROM named n JOIN spots p ON p.camp_name = n.camp_name
ORDER BY n.camp_name, year, month"""

UNPRICED_DETAIL_LINES_SQL = """
SELECT d.book_code, d.camp_code, d.emp_no, d.start_date, d.end_date, d.no_pers,
       CAST(d.end_date - d.start_date AS INTEGER) AS nights,
       CASE WHEN s.camp_code IS NULL THEN 'no_spot'
            WHEN s.cat_code IS NULL THEN 'no_category'
            ELSE 'unknown_category' END AS reason
FROM reservation_detail d
LEFT JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
LEFT JOIN spot_category k ON k.cat_code = s.cat_code
WHERE s.camp_code IS NULL OR s.cat_code IS NULL OR k.cat_code IS NULL"""

DIM_CUSTOMER_SQL = "SELECT cust_code, cust_name, cust_surname, cust_phone FROM camp_customer"
DIM_CAMPSITE_SQL = "SELECT camp_code, camp_name, num_of_emp FROM campsite"
DIM_SPOT_CATEGORY_SQL = "SELECT cat_code, area_m2, unit_cost FROM spot_category"

CUSTOMER_NAMESAKES_SQL = """
SELECT cust_name, cust_surname, CAST(COUNT(DISTINCT cust_code) AS BIGINT) AS codes
FROM camp_customer
WHERE cust_code IS NOT NULL
GROUP BY cust_name, cust_surname
HAVING COUNT(DISTINCT cust_code) > 1"""

_ORPHANS_SQL = """
SELECT '{name}' AS constraint_name, CAST(COUNT(*) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT {key_text}) AS BIGINT) AS orphan_keys
FROM {child} x
WHERE {not_null} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})"""


def _orphans_sql(name: str, child: str, parent: str, child_cols: list[str], parent_cols: list[str]) -> str:
    return _ORPHANS_SQL.format(
        name=name,
        child=child,
        parent=parent,
        key_text=" || '|' || ".join(f"CAST(x.{c} AS VARCHAR)" for c in child_cols),
        not_null=" AND ".join(f"x.{c} IS NOT NULL" for c in child_cols),
        match=" AND ".join(f"p.{p} = x.{c}" for c, p in zip(child_cols, parent_cols, strict=True)),
    )


# The foreign keys of the live dump: constraint name, child table and columns, parent table and
# columns.
LIVE_FOREIGN_KEYS = [
    ("spot_campsite", "spot", ["camp_code"], "campsite", ["camp_code"]),
    ("spot_category", "spot", ["cat_code"], "spot_category", ["cat_code"]),
    ("reservation_customer", "reservation", ["cust_code"], "camp_customer", ["cust_code"]),
    ("reservation_employee", "reservation", ["staff_no"], "employee", ["staff_no"]),
    ("reservation_payment", "reservation", ["pay_code"], "payment_method", ["pay_code"]),
    ("detail_reservation", "reservation_detail", ["book_code"], "reservation", ["book_code"]),
    ("detail_spot", "reservation_detail", ["camp_code", "emp_no"], "spot", ["camp_code", "emp_no"]),
]

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    _orphans_sql(name, child, parent, ccols, pcols)
    for name, child, ccols, parent, pcols in LIVE_FOREIGN_KEYS
)

OVERBOOKED_SPOTS_SQL = """
WITH nights AS (
    SELECT camp_code, emp_no,
           CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP),
                                       CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS night
    FROM reservation_detail
    WHERE end_date > start_date),
occupancy AS (
    SELECT camp_code, emp_no, night, COUNT(*) AS stays FROM nights GROUP BY 1, 2, 3)
SELECT camp_code, emp_no, CAST(MAX(stays) AS INTEGER) AS peak_stays,
       CAST(COUNT(*) FILTER (WHERE stays >= 2) AS INTEGER) AS overbooked_nights,
       MIN(night) FILTER (WHERE stays >= 2) AS first_overbooked
FROM occupancy
GROUP BY camp_code, emp_no
HAVING MAX(stays) >= 2"""


# ---------------------------------------------------------------------------------------------
# Jobs


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _fact_lines(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Fact-shaped detail lines of the live dump; with ``year``, only that year's bookings.

    The reports below sum the fact over coarser groups, so they read these rows and skip the
    aggregation to the fact grain (``warehouse.fact_lines``).
    """
    reservation = _t(spark, base, "reservation")
    if year is not None:
        reservation = reservation.where(in_year("book_date", year))
    return warehouse.fact_lines(
        reservation,
        _t(spark, base, "reservation_detail"),
        _t(spark, base, "spot"),
        _t(spark, base, "spot_category"),
    )


def _fact(spark: SparkSession, base: str) -> DataFrame:
    """The fact over the live dump."""
    return warehouse.aggregate_fact(_fact_lines(spark, base))


def reservations_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per payment method label."""
    return reports.reservations_by_payment_method(
        _t(spark, base, "reservation"), _t(spark, base, "payment_method")
    )


def top_employees_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """The employee name or names with the most bookings, all of them when tied."""
    return reports.top_employees_with_ties(_t(spark, base, "reservation"), _t(spark, base, "employee"))


def employee_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every employee name by bookings taken, busiest first."""
    return reports.employee_ranking(_t(spark, base, "reservation"), _t(spark, base, "employee"))


def single_category_reservations(spark: SparkSession, base: str, category: str = "A") -> DataFrame:
    """Number of bookings whose spots are all in one category."""
    return reports.single_category_reservations(
        _t(spark, base, "reservation_detail"), _t(spark, base, "spot"), category
    )


def customer_reservations_in_year(spark: SparkSession, base: str, year: int = 2000) -> DataFrame:
    """Bookings made in one year per customer name, by surname."""
    return reports.customer_reservations_in_year(
        _t(spark, base, "reservation"), _t(spark, base, "camp_customer"), year
    )


def revenue_by_campsite(spark: SparkSession, base: str) -> DataFrame:
    """All-time revenue per site name, recomputed from stays and unit prices."""
    return reports.revenue_by_campsite(
        _t(spark, base, "reservation_detail"),
        _t(spark, base, "spot"),
        _t(spark, base, "spot_category"),
        _t(spark, base, "campsite"),
    )


def fact_reservation(spark: SparkSession, base: str) -> DataFrame:
    """The reservation fact at (booking date, customer, site, category) grain."""
    return _fact(spark, base)


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """The time dimension: one row per booking date that occurs."""
    return warehouse.dim_time(_t(spark, base, "reservation"))


def nights_sold_by_campsite_month(spark: SparkSession, base: str) -> DataFrame:
    """Nights and person-nights sold per site name and calendar month, stays split at month ends."""
    return reports.nights_sold_by_campsite_month(
        _t(spark, base, "reservation_detail"), _t(spark, base, "campsite")
    )


def site_utilisation_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Nights sold against spot-nights on offer per site name and calendar month."""
    return reports.site_utilisation_by_month(
        _t(spark, base, "reservation_detail"), _t(spark, base, "spot"), _t(spark, base, "campsite")
    )


def revenue_per_spot_night(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per spot-night on offer per site name and calendar month."""
    return reports.revenue_per_spot_night(
        _t(spark, base, "reservation_detail"),
        _t(spark, base, "spot"),
        _t(spark, base, "spot_category"),
        _t(spark, base, "campsite"),
    )


def unpriced_detail_lines(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines left out of revenue because their spot or its category is missing."""
    return warehouse.unpriced_detail_lines(
        _t(spark, base, "reservation_detail"), _t(spark, base, "spot"), _t(spark, base, "spot_category")
    )


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    """The customer dimension, copied from the dump's customers."""
    return warehouse.dim_customer(_t(spark, base, "camp_customer"))


def dim_campsite(spark: SparkSession, base: str) -> DataFrame:
    """The site dimension, copied from the dump's sites."""
    return warehouse.dim_campsite(_t(spark, base, "campsite"))


def dim_spot_category(spark: SparkSession, base: str) -> DataFrame:
    """The category dimension, copied from the dump's spot categories."""
    return warehouse.dim_spot_category(_t(spark, base, "spot_category"))


def priced_detail_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every detail line with nights and revenue at its category's price."""
    return warehouse.priced_detail_lines(
        _t(spark, base, "reservation_detail"), _t(spark, base, "spot"), _t(spark, base, "spot_category")
    )


def top_customers_by_value(
    spark: SparkSession, base: str, n: int = 100, offset: int = 0
) -> DataFrame:
    """The customer names with the highest total booking value."""
    return reports.top_customers_by_value(_fact_lines(spark, base), _t(spark, base, "camp_customer"), n, offset)


def revenue_by_campsite_category(spark: SparkSession, base: str, year: int = 2000) -> DataFrame:
    """One booking year's revenue per site name and category."""
    return reports.revenue_by_campsite_category(
        _fact_lines(spark, base, year), _t(spark, base, "campsite"), _t(spark, base, "spot_category"), year
    )


def monthly_revenue_by_campsite(spark: SparkSession, base: str, year: int = 2018) -> DataFrame:
    """One booking year's revenue per site name and booking month."""
    return reports.monthly_revenue_by_campsite(_fact_lines(spark, base, year), _t(spark, base, "campsite"), year)


def persons_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Persons with year, site and category subtotals, totals before details."""
    return reports.persons_rollup(
        _fact_lines(spark, base),
        warehouse.dim_time(_t(spark, base, "reservation")),
        _t(spark, base, "campsite"),
        _t(spark, base, "spot_category"),
    )


def revenue_cube(spark: SparkSession, base: str) -> DataFrame:
    """Revenue for every combination of year, site and category with all subtotals."""
    return reports.revenue_cube(
        _fact_lines(spark, base),
        warehouse.dim_time(_t(spark, base, "reservation")),
        _t(spark, base, "campsite"),
        _t(spark, base, "spot_category"),
    )


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Detail-level against fact revenue per site name, exposing lines without a booking."""
    return reports.revenue_reconciliation(
        _t(spark, base, "reservation"),
        _t(spark, base, "reservation_detail"),
        _t(spark, base, "spot"),
        _t(spark, base, "spot_category"),
        _t(spark, base, "campsite"),
    )


def customer_namesakes(spark: SparkSession, base: str) -> DataFrame:
    """Full names shared by several customer codes."""
    return checks.customer_namesakes(_t(spark, base, "camp_customer"))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Orphan rows and keys for each of the seven references of the live dump."""
    frames = [
        checks.foreign_key_orphans(name, _t(spark, base, child), ccols, _t(spark, base, parent), pcols)
        for name, child, ccols, parent, pcols in LIVE_FOREIGN_KEYS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def overbooked_spots(spark: SparkSession, base: str) -> DataFrame:
    """Spots booked for the same night by more than one stay."""
    return occupancy.overbooked_spots(_t(spark, base, "reservation_detail"))


def approx_distinct_customers_per_campsite(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per site, within a stated relative error."""
    return estimates.distinct_customers_per_campsite(
        _t(spark, base, "reservation"), _t(spark, base, "reservation_detail")
    )


def approx_distinct_customers_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per booking month, within a stated relative error."""
    return estimates.distinct_customers_per_month(_t(spark, base, "reservation"))


def customer_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Customer codes linked through shared phone numbers, with their cluster."""
    pairs = [
        _t(spark, base, name).select("cust_code", "cust_phone")
        for name in ("rental_lines", "camp_customer")
    ]
    return identity.phone_clusters(pairs[0].unionByName(pairs[1]))

