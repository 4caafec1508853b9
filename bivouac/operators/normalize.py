"""Normalisation: extract entity tables from flat rental lines.

Seven of the eight extracts are one operator, "the distinct rows of a projection". It removes
identical rows only: a key seen with two sets of attributes survives twice, and the key checks
then report it. Nothing silently picks one version. ``distinct`` is planned as a partial
aggregate before the shuffle, so repeated lines and hot keys collapse map-side.

The detail extract is different: repeated booking-spot keys are merged into one line spanning
the earliest arrival to the latest departure with persons summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAMPSITE_COLUMNS = ["camp_code", "camp_name", "num_of_emp"]
SPOT_CATEGORY_COLUMNS = ["cat_code", "area_m2", "unit_cost"]
SPOT_COLUMNS = ["camp_code", "emp_no", "cat_code"]
CUSTOMER_COLUMNS = ["cust_code", "cust_name", "cust_surname", "cust_phone"]
EMPLOYEE_COLUMNS = ["staff_no", "staff_name", "staff_surname"]
PAYMENT_METHOD_COLUMNS = ["pay_code", "pay_method"]
RESERVATION_COLUMNS = ["book_code", "book_date", "cust_code", "staff_no", "pay_code"]
DETAIL_KEY = ["book_code", "camp_code", "emp_no"]
DETAIL_COLUMNS = DETAIL_KEY + ["start_date", "end_date", "no_pers"]
LINES_PER_TASK = 250_000


def extract_entity(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``columns``; NULLs compare equal, text compares exactly."""
    return staging.select(*columns).distinct()


def normalize_campsite(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, CAMPSITE_COLUMNS)


def normalize_spot_category(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, SPOT_CATEGORY_COLUMNS)


def normalize_spot(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, SPOT_COLUMNS)


def normalize_customer(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, CUSTOMER_COLUMNS)


def normalize_employee(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, EMPLOYEE_COLUMNS)


def normalize_payment_method(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, PAYMENT_METHOD_COLUMNS)


def normalize_reservation(staging: DataFrame) -> DataFrame:
    return extract_entity(staging, RESERVATION_COLUMNS)


def merge_stays(staging: DataFrame, key: Sequence[str] = DETAIL_KEY) -> DataFrame:
    """Merge raw lines per key: earliest start, latest end, summed persons, and the line count.

    Reads raw lines, so an exact repeat adds its persons again. NULL key parts group together.
    Each merged value is NULL only when all of its inputs are NULL.
    """
    return staging.groupBy(*key).agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("no_pers").cast("int").alias("no_pers"),
        F.count(F.lit(1)).alias("merged_lines"),
    )


def dealt_by_key(staging: DataFrame, key: Sequence[str] = DETAIL_KEY, lines: int = LINES_PER_TASK) -> DataFrame:
    """``staging`` with the lines of a key in one task, and about ``lines`` of them in each.

    Aggregates by ``key`` then hold a bounded number of groups in memory, however large the table is.
    It suits keys with few lines each; others are better combined before the shuffle.
    """
    tasks = -(-staging.count() // lines)
    return staging.repartition(max(tasks, staging.sparkSession.sparkContext.defaultParallelism), *key)


def normalize_reservation_detail(staging: DataFrame) -> DataFrame:
    """One detail line per booking and spot, repeated lines merged."""
    return merge_stays(staging).select(*DETAIL_COLUMNS)


NORMALIZERS = {
    "campsite": normalize_campsite,
    "spot_category": normalize_spot_category,
    "spot": normalize_spot,
    "customer": normalize_customer,
    "employee": normalize_employee,
    "payment_method": normalize_payment_method,
    "reservation": normalize_reservation,
    "reservation_detail": normalize_reservation_detail,
}


def normalize_all(staging: DataFrame) -> dict[str, DataFrame]:
    """The eight candidate operational tables, parents first."""
    return {name: fn(staging) for name, fn in NORMALIZERS.items()}
