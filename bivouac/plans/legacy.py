"""Jobs over legacy rental lines: normalisation, diagnostics and the legacy report chain.

The legacy chain runs the reports of the live dump over tables normalised from rental lines,
without validation: a key seen on several normalised rows joins once per row, exactly as the
unvalidated tables would. Rental lines are stored as Parquet, so each extract reads only the
columns it projects; the stored staging table is read, never re-parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bivouac.model import NUMERIC_LIMITS, OPERATIONAL_SPECS, RENTAL_LINE_NAMES, TEXT_LIMITS
from bivouac.operators import checks, normalize, reports, warehouse
from bivouac.plans.live import (
    CUSTOMER_RESERVATIONS_IN_YEAR_BODY,
    DIM_TIME_CTE,
    EMPLOYEE_RANKING_BODY,
    FACT_CTE,
    FACT_RESERVATION_BODY,
    MONTHLY_REVENUE_BY_CAMPSITE_BODY,
    PERSONS_ROLLUP_BODY,
    RESERVATIONS_BY_PAYMENT_METHOD_BODY,
    REVENUE_BY_CAMPSITE_BODY,
    REVENUE_BY_CAMPSITE_CATEGORY_BODY,
    REVENUE_CUBE_BODY,
    SINGLE_CATEGORY_RESERVATIONS_BODY,
    TOP_CUSTOMERS_BY_VALUE_BODY,
    TOP_EMPLOYEES_WITH_TIES_BODY,
    compose,
)
from bivouac.session import stored
from bivouac.sources import read_table

# ---------------------------------------------------------------------------------------------
# DuckDB statements. The normalised tables are CTEs over ``rental_lines``.

def normalized_ctes(source: str) -> list[str]:
    """CTEs of the eight normalised tables over a relation of rental lines named ``source``."""
    return [
        f"n_campsite AS (SELECT DISTINCT camp_code, camp_name, num_of_emp FROM {source})",
        f"n_spot_category AS (SELECT DISTINCT cat_code, area_m2, unit_cost FROM {source})",
        f"n_spot AS (SELECT DISTINCT camp_code, emp_no, cat_code FROM {source})",
        "n_customer AS (SELECT DISTINCT cust_code, cust_name, cust_surname, cust_phone "
        f"FROM {source})",
        f"n_employee AS (SELECT DISTINCT staff_no, staff_name, staff_surname FROM {source})",
        f"n_payment_method AS (SELECT DISTINCT pay_code, pay_method FROM {source})",
        "n_reservation AS (SELECT DISTINCT book_code, book_date, cust_code, staff_no, pay_code "
        f"FROM {source})",
        "n_reservation_detail AS (SELECT book_code, camp_code, emp_no, MIN(start_date) AS start_date, "
        "MAX(end_date) AS end_date, CAST(SUM(no_pers) AS INTEGER) AS no_pers "
        f"FROM {source} GROUP BY book_code, camp_code, emp_no)",
    ]


NORMALIZED_CTES = normalized_ctes("rental_lines")

NORMALIZED_NAMES = {
    "campsite": "n_campsite",
    "spot_category": "n_spot_category",
    "spot": "n_spot",
    "customer": "n_customer",
    "employee": "n_employee",
    "payment_method": "n_payment_method",
    "reservation": "n_reservation",
    "reservation_detail": "n_reservation_detail",
}


def _legacy(ctes: list[str], body: str) -> str:
    return compose(NORMALIZED_CTES + ctes, body, NORMALIZED_NAMES)


NORMALIZE_CAMPSITE_SQL = _legacy([], "SELECT * FROM n_campsite")
NORMALIZE_SPOT_CATEGORY_SQL = _legacy([], "SELECT * FROM n_spot_category")
NORMALIZE_SPOT_SQL = _legacy([], "SELECT * FROM n_spot")
NORMALIZE_CUSTOMER_SQL = _legacy([], "SELECT * FROM n_customer")
NORMALIZE_EMPLOYEE_SQL = _legacy([], "SELECT * FROM n_employee")
NORMALIZE_PAYMENT_METHOD_SQL = _legacy([], "SELECT * FROM n_payment_method")
NORMALIZE_RESERVATION_SQL = _legacy([], "SELECT * FROM n_reservation")
NORMALIZE_RESERVATION_DETAIL_SQL = _legacy([], "SELECT * FROM n_reservation_detail")

LEGACY_RESERVATIONS_BY_PAYMENT_METHOD_SQL = _legacy([], RESERVATIONS_BY_PAYMENT_METHOD_BODY)
LEGACY_TOP_EMPLOYEES_WITH_TIES_SQL = _legacy([], TOP_EMPLOYEES_WITH_TIES_BODY)
LEGACY_SINGLE_CATEGORY_RESERVATIONS_SQL = _legacy([], SINGLE_CATEGORY_RESERVATIONS_BODY)
LEGACY_CUSTOMER_RESERVATIONS_IN_YEAR_SQL = _legacy([], CUSTOMER_RESERVATIONS_IN_YEAR_BODY)
LEGACY_REVENUE_BY_CAMPSITE_SQL = _legacy([], REVENUE_BY_CAMPSITE_BODY)
LEGACY_EMPLOYEE_RANKING_SQL = _legacy([], EMPLOYEE_RANKING_BODY)
LEGACY_FACT_RESERVATION_SQL = _legacy([FACT_CTE], FACT_RESERVATION_BODY)
LEGACY_TOP_CUSTOMERS_BY_VALUE_SQL = _legacy([FACT_CTE], TOP_CUSTOMERS_BY_VALUE_BODY)
LEGACY_REVENUE_BY_CAMPSITE_CATEGORY_SQL = _legacy([FACT_CTE], REVENUE_BY_CAMPSITE_CATEGORY_BODY)
LEGACY_MONTHLY_REVENUE_BY_CAMPSITE_SQL = _legacy([FACT_CTE], MONTHLY_REVENUE_BY_CAMPSITE_BODY)
LEGACY_PERSONS_ROLLUP_SQL = _legacy([FACT_CTE, DIM_TIME_CTE], PERSONS_ROLLUP_BODY)
LEGACY_REVENUE_CUBE_SQL = _legacy([FACT_CTE, DIM_TIME_CTE], REVENUE_CUBE_BODY)

FIND_DUPLICATE_KEYS_SQL = """
SELECT book_code, camp_code, emp_no, CAST(COUNT(*) AS BIGINT) AS duplicate_count
FROM rental_lines
GROUP BY book_code, camp_code, emp_no
HAVING COUNT(*) > 1"""

MERGE_DUPLICATES_SQL = """
SELECT book_code, camp_code, emp_no, MIN(start_date) AS start_date, MAX(end_date) AS end_date,
       CAST(SUM(no_pers) AS INTEGER) AS no_pers, CAST(COUNT(*) AS BIGINT) AS merged_lines
FROM rental_lines
GROUP BY book_code, camp_code, emp_no
HAVING COUNT(*) > 1"""

CONFLICTING_CUSTOMER_RECORDS_SQL = """
SELECT cust_code, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT cust_code, cust_name, cust_surname, cust_phone, COUNT(*) AS n
      FROM rental_lines WHERE cust_code IS NOT NULL
      GROUP BY cust_code, cust_name, cust_surname, cust_phone)
GROUP BY cust_code
HAVING COUNT(*) > 1"""

REPEATED_KEY_STAYS_SQL = """
WITH keyed AS (
    SELECT book_code, camp_code, emp_no, start_date, end_date FROM rental_lines
    WHERE book_code IS NOT NULL AND camp_code IS NOT NULL AND emp_no IS NOT NULL),
counts AS (
    SELECT book_code, camp_code, emp_no, COUNT(*) AS lines FROM keyed
    GROUP BY book_code, camp_code, emp_no HAVING COUNT(*) > 1),
stays AS (
    SELECT k.* FROM keyed k JOIN counts c USING (book_code, camp_code, emp_no)
    WHERE k.end_date > k.start_date),
nights AS (
    SELECT book_code, camp_code, emp_no,
           CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP),
                                       CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS night
    FROM stays),
per_night AS (
    SELECT book_code, camp_code, emp_no, night, COUNT(*) AS held FROM nights
    GROUP BY book_code, camp_code, emp_no, night),
per_key AS (
    SELECT book_code, camp_code, emp_no,
           COUNT(*) FILTER (WHERE held >= 2) AS overlap_nights, COUNT(*) AS covered_nights
    FROM per_night GROUP BY book_code, camp_code, emp_no),
spans AS (
    SELECT book_code, camp_code, emp_no, CAST(MAX(end_date) - MIN(start_date) AS INTEGER) AS span
    FROM stays GROUP BY book_code, camp_code, emp_no)
SELECT c.book_code, c.camp_code, c.emp_no, CAST(c.lines AS BIGINT) AS lines,
       CAST(coalesce(p.overlap_nights, 0) AS INTEGER) AS overlap_nights,
       CAST(coalesce(s.span - p.covered_nights, 0) AS INTEGER) AS gap_nights,
       CAST(coalesce(p.covered_nights, 0) AS INTEGER) AS covered_nights
FROM counts c
LEFT JOIN per_key p USING (book_code, camp_code, emp_no)
LEFT JOIN spans s USING (book_code, camp_code, emp_no)"""

CUSTOMER_PHONE_HISTORY_SQL = """
WITH legacy AS (
    SELECT cust_code, cust_phone, COUNT(*) AS n FROM rental_lines
    WHERE cust_code IS NOT NULL AND cust_phone IS NOT NULL GROUP BY cust_code, cust_phone),
held AS (
    SELECT cust_code, cust_phone FROM camp_customer
    WHERE cust_code IS NOT NULL AND cust_phone IS NOT NULL),
pairs AS (
    SELECT coalesce(l.cust_code, h.cust_code) AS cust_code,
           coalesce(l.cust_phone, h.cust_phone) AS cust_phone,
           CAST(coalesce(l.n, 0) AS BIGINT) AS legacy_lines,
           h.cust_code IS NOT NULL AS in_dump
    FROM legacy l FULL OUTER JOIN held h
      ON l.cust_code = h.cust_code AND l.cust_phone = h.cust_phone),
several AS (SELECT cust_code FROM pairs GROUP BY cust_code HAVING COUNT(*) > 1)
SELECT p.cust_code, p.cust_phone, p.legacy_lines, p.in_dump, c.cust_phone AS current_phone
FROM pairs p
JOIN several s ON s.cust_code = p.cust_code
LEFT JOIN camp_customer c ON c.cust_code = p.cust_code"""

STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
    f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count, CAST(COUNT(*) AS BIGINT) AS row_count "
    "FROM rental_lines"
    for c in RENTAL_LINE_NAMES
)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
        f"CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM rental_lines"
        for c, n in TEXT_LIMITS.items()
    ]
    + [
        f"SELECT '{c}' AS column_name, CAST(NULL AS INTEGER) AS max_length, "
        f"CAST(COUNT(*) FILTER (WHERE abs({c}) > {b}) AS BIGINT) AS violations FROM rental_lines"
        for c, b in NUMERIC_LIMITS.items()
    ]
)


def _key_text_sql(key: tuple[str, ...]) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in key) + ")"


CHECK_PRIMARY_KEY_SQL = _legacy(
    [],
    "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS table_name, {_key_text_sql(spec.key)} AS key_text, "
        f"CAST(COUNT(*) AS BIGINT) AS key_rows FROM n_{spec.name} "
        f"GROUP BY {', '.join(spec.key)} "
        f"HAVING COUNT(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in spec.key)}"
        for spec in OPERATIONAL_SPECS.values()
    ),
)

CHECK_NOT_NULL_SQL = _legacy(
    [],
    "\nUNION ALL\n".join(
        f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM n_{spec.name}"
        for spec in OPERATIONAL_SPECS.values()
        for c in spec.not_null
    ),
)


# ---------------------------------------------------------------------------------------------
# Jobs


def staging(spark: SparkSession, base: str) -> DataFrame:
    """The stored legacy staging table (rental lines), all 23 columns."""
    return read_table(spark, base, "rental_lines").select(*RENTAL_LINE_NAMES)


def normalized(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The eight unvalidated candidate tables normalised from rental lines."""
    return normalize.normalize_all(staging(spark, base))


def normalize_campsite(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sites of the rental lines."""
    return normalize.normalize_campsite(staging(spark, base))


def normalize_spot_category(spark: SparkSession, base: str) -> DataFrame:
    """Distinct spot categories with area and price."""
    return normalize.normalize_spot_category(staging(spark, base))


def normalize_spot(spark: SparkSession, base: str) -> DataFrame:
    """Distinct spots (site, spot number) with their category."""
    return normalize.normalize_spot(staging(spark, base))


def normalize_customer(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer records."""
    return normalize.normalize_customer(staging(spark, base))


def normalize_employee(spark: SparkSession, base: str) -> DataFrame:
    """Distinct employees, including the all-NULL one of bookings taken online."""
    return normalize.normalize_employee(staging(spark, base))


def normalize_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Distinct payment methods."""
    return normalize.normalize_payment_method(staging(spark, base))


def normalize_reservation(spark: SparkSession, base: str) -> DataFrame:
    """Distinct booking headers."""
    return normalize.normalize_reservation(staging(spark, base))


def normalize_reservation_detail(spark: SparkSession, base: str) -> DataFrame:
    """One detail line per booking and spot, repeated lines merged."""
    return normalize.normalize_reservation_detail(staging(spark, base))


def find_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Booking-spot keys on more than one rental line."""
    return checks.find_duplicate_keys(staging(spark, base))


def merge_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Preview of the merge of every repeated booking-spot key."""
    return checks.merge_preview(staging(spark, base))


def conflicting_customer_records(spark: SparkSession, base: str) -> DataFrame:
    """Customer codes whose lines disagree on name or phone."""
    return checks.conflicting_customer_records(staging(spark, base))


def repeated_key_stays(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping and gap nights of each booking-spot key on several rental lines."""
    return checks.repeated_key_stays(staging(spark, base))


def customer_phone_history(spark: SparkSession, base: str) -> DataFrame:
    """Phones of customer codes seen with several, in legacy lines against the dump's current one."""
    return checks.customer_phone_history(staging(spark, base), read_table(spark, base, "camp_customer"))


def staging_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL and distinct counts of every staging column."""
    return checks.column_profile(staging(spark, base))


def check_type_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Staging values over their declared text length or numeric bound."""
    return checks.check_type_bounds(staging(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated primary keys of the eight candidate tables."""
    tables = normalized(spark, base)
    # There are about as many detail lines as rental lines, and their keys are aggregated several times.
    lines = normalize.dealt_by_key(staging(spark, base).select(*normalize.DETAIL_COLUMNS))
    tables["reservation_detail"] = normalize.normalize_reservation_detail(lines)
    return checks.check_primary_key(tables, OPERATIONAL_SPECS)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in required columns of the eight candidate tables."""
    return checks.check_not_null(normalized(spark, base), OPERATIONAL_SPECS)


def legacy_fact_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact-shaped detail lines of normalised tables, for reports that sum the fact further."""
    return warehouse.fact_lines(
        tables["reservation"], tables["reservation_detail"], tables["spot"], tables["spot_category"]
    )


def legacy_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """The reservation fact of normalised tables."""
    return warehouse.aggregate_fact(legacy_fact_lines(tables))


def legacy_reservations_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per payment label, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.reservations_by_payment_method(t["reservation"], t["payment_method"])


def legacy_top_employees_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Busiest employee names with ties, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.top_employees_with_ties(t["reservation"], t["employee"])


def legacy_single_category_reservations(spark: SparkSession, base: str, category: str = "A") -> DataFrame:
    """Single-category bookings, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.single_category_reservations(t["reservation_detail"], t["spot"], category)


def legacy_customer_reservations_in_year(spark: SparkSession, base: str, year: int = 2000) -> DataFrame:
    """Bookings in one year per customer name, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.customer_reservations_in_year(t["reservation"], t["customer"], year)


def legacy_revenue_by_campsite(spark: SparkSession, base: str) -> DataFrame:
    """All-time revenue per site name, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.revenue_by_campsite(
        t["reservation_detail"], t["spot"], t["spot_category"], t["campsite"]
    )


def legacy_employee_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Employee names by bookings, from rental lines through normalisation."""
    t = normalized(spark, base)
    return reports.employee_ranking(t["reservation"], t["employee"])


def legacy_fact_reservation(spark: SparkSession, base: str) -> DataFrame:
    """The reservation fact computed from rental lines, staged once for all extracts."""
    return legacy_fact(normalize.normalize_all(stored(staging(spark, base), "staging")))


def legacy_top_customers_by_value(
    spark: SparkSession, base: str, n: int = 100, offset: int = 0
) -> DataFrame:
    """Customer names with the highest booking value, from rental lines."""
    t = normalized(spark, base)
    return reports.top_customers_by_value(legacy_fact_lines(t), t["customer"], n, offset)


def legacy_revenue_by_campsite_category(spark: SparkSession, base: str, year: int = 2000) -> DataFrame:
    """One year's revenue per site name and category, from rental lines."""
    t = normalized(spark, base)
    return reports.revenue_by_campsite_category(legacy_fact_lines(t), t["campsite"], t["spot_category"], year)


def legacy_monthly_revenue_by_campsite(spark: SparkSession, base: str, year: int = 2018) -> DataFrame:
    """One year's revenue per site name and month, from rental lines."""
    t = normalized(spark, base)
    return reports.monthly_revenue_by_campsite(legacy_fact_lines(t), t["campsite"], year)


def legacy_persons_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Persons rollup by year, site and category, from rental lines."""
    t = normalized(spark, base)
    return reports.persons_rollup(
        legacy_fact_lines(t), warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]
    )


def legacy_revenue_cube(spark: SparkSession, base: str) -> DataFrame:
    """Revenue cube by year, site and category, from rental lines."""
    t = normalized(spark, base)
    return reports.revenue_cube(
        legacy_fact_lines(t), warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]
    )
