"""Small queries over the live dump, one per relational building block of the reports.

Each shows one operator on its own (a projection, a filter, a join shape, an aggregate, an order,
a scalar expression) over the booking tables, with the DuckDB statement of the same result beside
it. The reports combine these same calls; running them alone makes each behaviour easy to check
and to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import date_key, in_year, line_revenue, nights, to_money, total_label
from bivouac.operators import warehouse
from bivouac.plans.live import DIM_TIME_CTE, FACT_CTE, LIVE_NAMES, compose
from bivouac.sources import read_table
from bivouac.sources.exports import distinct_deliveries, strip_carriage_return


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# --- projections, filters and predicates ------------------------------------------------------

PROJECT_ALIAS_SQL = """
SELECT book_code, book_date AS booked_on,
       CAST(year(book_date) * 10000 + month(book_date) * 100 + day(book_date) AS INTEGER) AS time_id
FROM reservation"""


def project_alias(spark: SparkSession, base: str) -> DataFrame:
    """Bookings with a renamed date and its computed day key."""
    r = _t(spark, base, "reservation")
    return r.select("book_code", F.col("book_date").alias("booked_on"), date_key("book_date").alias("time_id"))


FILTER_COMPARE_SQL = """
SELECT camp_code, emp_no, cat_code FROM spot WHERE emp_no = 1 AND cat_code <> 'A'"""


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    """Spot number 1 of each site when its category is not A; a NULL category drops out."""
    s = _t(spark, base, "spot")
    return s.where((F.col("emp_no") == 1) & (F.col("cat_code") != "A"))


FILTER_YEAR_SQL = """
SELECT * FROM reservation WHERE book_date >= DATE '2000-01-01' AND book_date < DATE '2001-01-01'"""


def filter_year(spark: SparkSession, base: str, year: int = 2000) -> DataFrame:
    """Bookings made in one year, as a date range the scan can use."""
    return _t(spark, base, "reservation").where(in_year("book_date", year))


HAVING_FILTER_SQL = """
SELECT cust_code, CAST(COUNT(*) AS BIGINT) AS bookings
FROM reservation WHERE cust_code IS NOT NULL
GROUP BY cust_code HAVING COUNT(*) > 1"""


def having_filter(spark: SparkSession, base: str) -> DataFrame:
    """Customers with more than one booking."""
    r = _t(spark, base, "reservation").where(F.col("cust_code").isNotNull())
    return r.groupBy("cust_code").agg(F.count(F.lit(1)).alias("bookings")).where(F.col("bookings") > 1)


SCALAR_SUBQUERY_FILTER_SQL = """
SELECT * FROM reservation_detail WHERE no_pers = (SELECT MAX(no_pers) FROM reservation_detail)"""


def scalar_subquery_filter(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines with the largest party, compared with an uncorrelated scalar subquery."""
    d = _t(spark, base, "reservation_detail")
    return d.where(F.col("no_pers") == d.agg(F.max("no_pers")).scalar())


# --- joins -----------------------------------------------------------------------------------

JOIN_INNER_SQL = """
SELECT r.book_code, c.cust_name, c.cust_surname
FROM reservation r JOIN camp_customer c ON c.cust_code = r.cust_code"""


def join_inner(spark: SparkSession, base: str) -> DataFrame:
    """Bookings with their customer's name; NULL or unknown customers drop."""
    r = _t(spark, base, "reservation").select("book_code", "cust_code")
    c = _t(spark, base, "camp_customer").select("cust_code", "cust_name", "cust_surname")
    return r.join(c, "cust_code").select("book_code", "cust_name", "cust_surname")


JOIN_COMPOSITE_KEY_SQL = """
SELECT d.book_code, d.camp_code, d.emp_no, s.cat_code
FROM reservation_detail d JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no"""


def join_composite_key(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines with their spot's category, joined on site and spot number together."""
    d = _t(spark, base, "reservation_detail").select("book_code", "camp_code", "emp_no")
    s = _t(spark, base, "spot").select("camp_code", "emp_no", "cat_code")
    return d.join(s, ["camp_code", "emp_no"]).select("book_code", "camp_code", "emp_no", "cat_code")


JOIN_CHAIN_SQL = """
SELECT d.book_code, c.camp_name, k.cat_code, k.unit_cost
FROM reservation_detail d
JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
JOIN spot_category k ON k.cat_code = s.cat_code
JOIN campsite c ON c.camp_code = d.camp_code"""


def join_chain(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines through spot and category to site: four tables along their keys."""
    d = _t(spark, base, "reservation_detail").select("book_code", "camp_code", "emp_no")
    s = _t(spark, base, "spot").select("camp_code", "emp_no", "cat_code")
    k = _t(spark, base, "spot_category").select("cat_code", "unit_cost")
    c = _t(spark, base, "campsite").select("camp_code", "camp_name")
    return (
        d.join(s, ["camp_code", "emp_no"]).join(k, "cat_code").join(c, "camp_code")
        .select("book_code", "camp_name", "cat_code", "unit_cost")
    )


JOIN_STAR_SQL_BODY = """
SELECT t.year, c.camp_name, k.cat_code, f.total_revenue
FROM fact f
JOIN dim_time t ON t.time_id = f.time_id
JOIN campsite c ON c.camp_code = f.camp_code
JOIN spot_category k ON k.cat_code = f.cat_code"""

JOIN_STAR_SQL = compose([FACT_CTE, DIM_TIME_CTE], JOIN_STAR_SQL_BODY, LIVE_NAMES)


def join_star(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows with booking year, site name and category from three dimensions."""
    r = _t(spark, base, "reservation")
    fact = warehouse.fact_reservation(
        r, _t(spark, base, "reservation_detail"), _t(spark, base, "spot"), _t(spark, base, "spot_category")
    )
    return (
        fact.join(warehouse.dim_time(r).select("time_id", "year"), "time_id")
        .join(_t(spark, base, "campsite").select("camp_code", "camp_name"), "camp_code")
        .join(_t(spark, base, "spot_category").select("cat_code"), "cat_code")
        .select("year", "camp_name", "cat_code", "total_revenue")
    )


JOIN_ANTI_SQL = """
SELECT d.* FROM reservation_detail d
WHERE NOT EXISTS (SELECT 1 FROM reservation r WHERE r.book_code = d.book_code)"""


def join_anti(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines whose booking header is missing."""
    d = _t(spark, base, "reservation_detail")
    r = _t(spark, base, "reservation").select("book_code")
    return d.join(r, "book_code", "left_anti")


# --- aggregations ----------------------------------------------------------------------------

DISTINCT_ROWS_SQL = "SELECT DISTINCT camp_code, cat_code FROM spot"


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """The distinct (site, category) pairs of the spots."""
    return _t(spark, base, "spot").select("camp_code", "cat_code").distinct()


GROUP_COUNT_SQL = """
SELECT pay_code, CAST(COUNT(*) AS BIGINT) AS bookings, CAST(COUNT(cust_code) AS BIGINT) AS with_customer
FROM reservation GROUP BY pay_code"""


def group_count(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per payment code: all rows and rows with a customer."""
    return _t(spark, base, "reservation").groupBy("pay_code").agg(
        F.count(F.lit(1)).alias("bookings"), F.count("cust_code").alias("with_customer")
    )


GROUP_SUM_SQL = """
SELECT camp_code, CAST(SUM(no_pers) AS BIGINT) AS persons FROM reservation_detail GROUP BY camp_code"""


def group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Persons per site."""
    return _t(spark, base, "reservation_detail").groupBy("camp_code").agg(
        F.sum("no_pers").cast("bigint").alias("persons")
    )


GROUP_MIN_MAX_SQL = """
SELECT book_code, MIN(start_date) AS first_arrival, MAX(end_date) AS last_departure
FROM reservation_detail GROUP BY book_code"""


def group_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Earliest arrival and latest departure per booking."""
    return _t(spark, base, "reservation_detail").groupBy("book_code").agg(
        F.min("start_date").alias("first_arrival"), F.max("end_date").alias("last_departure")
    )


COUNT_DISTINCT_SQL = "SELECT CAST(COUNT(DISTINCT cust_code) AS BIGINT) AS customers FROM reservation"


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct customers with a booking."""
    return _t(spark, base, "reservation").agg(F.count_distinct("cust_code").alias("customers"))


AGGREGATE_OF_AGGREGATE_SQL = """
SELECT CAST(MAX(n) AS BIGINT) AS most_bookings
FROM (SELECT cust_code, COUNT(*) AS n FROM reservation GROUP BY cust_code)"""


def aggregate_of_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """The largest number of bookings of one customer code (the NULL group included)."""
    per_cust = _t(spark, base, "reservation").groupBy("cust_code").agg(F.count(F.lit(1)).alias("n"))
    return per_cust.agg(F.max("n").alias("most_bookings"))


GROUP_BY_EXPRESSION_SQL = """
SELECT CAST(year(book_date) * 10000 + month(book_date) * 100 + day(book_date) AS INTEGER) AS time_id,
       CAST(COUNT(*) AS BIGINT) AS bookings
FROM reservation GROUP BY 1"""


def group_by_expression(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per computed day key."""
    return _t(spark, base, "reservation").groupBy(date_key("book_date").alias("time_id")).agg(
        F.count(F.lit(1)).alias("bookings")
    )


_SPOT_LINES_SQL = """
FROM reservation_detail d JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no"""

GROUP_ROLLUP_SQL = (
    "\nSELECT d.camp_code, s.cat_code, CAST(SUM(d.no_pers) AS BIGINT) AS persons"
    + _SPOT_LINES_SQL
    + "\nGROUP BY ROLLUP (d.camp_code, s.cat_code)"
)


def _spot_lines(spark: SparkSession, base: str) -> DataFrame:
    d = _t(spark, base, "reservation_detail").select("camp_code", "emp_no", "no_pers")
    s = _t(spark, base, "spot").select("camp_code", "emp_no", "cat_code")
    return d.join(s, ["camp_code", "emp_no"])


def group_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Persons per site and category with per-site and overall subtotals."""
    return _spot_lines(spark, base).rollup("camp_code", "cat_code").agg(
        F.sum("no_pers").cast("bigint").alias("persons")
    )


GROUP_CUBE_SQL = (
    "\nSELECT d.camp_code, s.cat_code, CAST(COUNT(*) AS BIGINT) AS lines"
    + _SPOT_LINES_SQL
    + "\nGROUP BY CUBE (d.camp_code, s.cat_code)"
)


def group_cube(spark: SparkSession, base: str) -> DataFrame:
    """Detail lines for every grouping of site and category."""
    return _spot_lines(spark, base).cube("camp_code", "cat_code").agg(F.count(F.lit(1)).alias("lines"))


# --- sorts, limits and top-k -----------------------------------------------------------------

SORT_ASCENDING_SQL = "SELECT * FROM campsite ORDER BY camp_name, camp_code"


def sort_ascending(spark: SparkSession, base: str) -> DataFrame:
    """Sites by name, then code."""
    return _t(spark, base, "campsite").orderBy("camp_name", "camp_code")


SORT_DESCENDING_SQL = "SELECT * FROM campsite ORDER BY num_of_emp DESC, camp_code"


def sort_descending(spark: SparkSession, base: str) -> DataFrame:
    """Sites with the most spots first."""
    return _t(spark, base, "campsite").orderBy(F.desc("num_of_emp"), "camp_code")


SORT_NULLS_LAST_SQL = "SELECT * FROM spot ORDER BY cat_code NULLS LAST, camp_code, emp_no"


def sort_nulls_last(spark: SparkSession, base: str) -> DataFrame:
    """Spots by category, spots without one last."""
    return _t(spark, base, "spot").orderBy(F.asc_nulls_last("cat_code"), "camp_code", "emp_no")


TOP_K_OFFSET_SQL = """
SELECT cust_code, CAST(COUNT(*) AS BIGINT) AS bookings FROM reservation
WHERE cust_code IS NOT NULL
GROUP BY cust_code ORDER BY bookings DESC, cust_code LIMIT 10 OFFSET 10"""


def top_k_offset(spark: SparkSession, base: str, offset: int = 10, n: int = 10) -> DataFrame:
    """Customers ranked 11 to 20 by bookings (ties by code)."""
    per_cust = (
        _t(spark, base, "reservation").where(F.col("cust_code").isNotNull())
        .groupBy("cust_code").agg(F.count(F.lit(1)).alias("bookings"))
    )
    return per_cust.orderBy(F.desc("bookings"), "cust_code").offset(offset).limit(n)


# --- scalar functions ------------------------------------------------------------------------

PARSE_DMY_DATE_SQL = """
SELECT export_file, line_no, f[2] AS raw_date,
       CASE WHEN regexp_full_match(f[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(f[2], '%d/%m/%Y') AS DATE) END AS book_date
FROM (SELECT DISTINCT export_file, line_no,
             string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                          ELSE line END, ',') AS f
      FROM export_lines WHERE line_no > 1)"""


def parse_dmy_date(spark: SparkSession, base: str) -> DataFrame:
    """The booking-date field of every delivered data line, read as day/month/year."""
    lines = distinct_deliveries(_t(spark, base, "export_lines")).where(F.col("line_no") > 1)
    raw = F.get(F.split(strip_carriage_return(F.col("line")), ",", -1), 1)
    parsed = F.when(raw.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(raw, "d/M/yyyy"))
    return lines.select("export_file", "line_no", raw.alias("raw_date"), parsed.alias("book_date"))


DATE_PARTS_SQL = """
SELECT book_code, CAST(year(book_date) AS INTEGER) AS year, CAST(month(book_date) AS INTEGER) AS month,
       CAST(day(book_date) AS INTEGER) AS day
FROM reservation"""


def date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, month and day of each booking date."""
    d = F.col("book_date")
    return _t(spark, base, "reservation").select(
        "book_code", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    )


DATE_QUARTER_SQL = "SELECT book_code, CAST(quarter(book_date) AS INTEGER) AS quarter FROM reservation"


def date_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Calendar quarter of each booking date."""
    return _t(spark, base, "reservation").select("book_code", F.quarter("book_date").alias("quarter"))


DATE_KEY_SQL = """
SELECT book_code,
       CAST(year(book_date) * 10000 + month(book_date) * 100 + day(book_date) AS INTEGER) AS time_id
FROM reservation"""


def date_key_of_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Integer ``yyyymmdd`` key of each booking date."""
    return _t(spark, base, "reservation").select("book_code", date_key("book_date").alias("time_id"))


DATE_DIFF_DAYS_SQL = """
SELECT book_code, camp_code, emp_no, CAST(end_date - start_date AS INTEGER) AS nights
FROM reservation_detail"""


def date_diff_days(spark: SparkSession, base: str) -> DataFrame:
    """Nights of each stay: departure minus arrival."""
    return _t(spark, base, "reservation_detail").select(
        "book_code", "camp_code", "emp_no", nights().alias("nights")
    )


LINE_REVENUE_SQL = """
SELECT d.book_code, d.camp_code, d.emp_no,
       CAST(k.unit_cost * CAST(d.end_date - d.start_date AS INTEGER) * d.no_pers AS DECIMAL(19,2)) AS line_revenue
FROM reservation_detail d
JOIN spot s ON s.camp_code = d.camp_code AND s.emp_no = d.emp_no
JOIN spot_category k ON k.cat_code = s.cat_code"""


def line_revenue_of_stays(spark: SparkSession, base: str) -> DataFrame:
    """Exact revenue of each stay at its category's price."""
    d = _t(spark, base, "reservation_detail")
    s = _t(spark, base, "spot").select("camp_code", "emp_no", "cat_code")
    k = _t(spark, base, "spot_category").select("cat_code", "unit_cost")
    return d.join(s, ["camp_code", "emp_no"]).join(k, "cat_code").select(
        "book_code", "camp_code", "emp_no", to_money(line_revenue()).alias("line_revenue")
    )


CAST_TO_STRING_SQL = """
SELECT DISTINCT CAST(year(book_date) AS VARCHAR) AS year_text FROM reservation WHERE book_date IS NOT NULL"""


def cast_to_string(spark: SparkSession, base: str) -> DataFrame:
    """Booking years as text."""
    r = _t(spark, base, "reservation").where(F.col("book_date").isNotNull())
    return r.select(F.year("book_date").cast("string").alias("year_text")).distinct()


COALESCE_LABEL_SQL = """
SELECT CASE WHEN GROUPING(c.camp_name) = 1 THEN 'All Campsites' ELSE c.camp_name END AS camp_label,
       CAST(SUM(d.no_pers) AS BIGINT) AS persons
FROM reservation_detail d JOIN campsite c ON c.camp_code = d.camp_code
GROUP BY ROLLUP (c.camp_name)"""


def coalesce_label(spark: SparkSession, base: str) -> DataFrame:
    """Persons per site name with the all-sites total labelled."""
    d = _t(spark, base, "reservation_detail").select("camp_code", "no_pers")
    c = _t(spark, base, "campsite").select("camp_code", "camp_name")
    rolled = d.join(c, "camp_code").rollup("camp_name").agg(
        F.sum("no_pers").cast("bigint").alias("persons"), F.grouping("camp_name").alias("_g")
    )
    return rolled.select(total_label("_g", "camp_name", "All Campsites").alias("camp_label"), "persons")


CASE_IS_NULL_SQL = """
SELECT camp_code, emp_no, CASE WHEN cat_code IS NULL THEN 1 ELSE 0 END AS no_category FROM spot"""


def case_is_null(spark: SparkSession, base: str) -> DataFrame:
    """Spots flagged 1 when they have no category."""
    return _t(spark, base, "spot").select(
        "camp_code", "emp_no", F.when(F.col("cat_code").isNull(), 1).otherwise(0).alias("no_category")
    )


# Name of each query and whether its order is part of the result.
ORDERED = {"sort_ascending", "sort_descending", "sort_nulls_last", "top_k_offset"}
