"""Plan checks: filters reach the scan, no Python UDFs, no Cartesian products, lookups broadcast."""

from __future__ import annotations

import re

import pytest

from bivouac.plans import exports, legacy, live
from tests.compare import plan_text

JOBS = {
    **{n: getattr(live, n) for n in (
        "reservations_by_payment_method", "top_employees_with_ties", "single_category_reservations",
        "customer_reservations_in_year", "revenue_by_campsite", "employee_ranking",
        "top_customers_by_value", "revenue_by_campsite_category", "monthly_revenue_by_campsite",
        "persons_rollup", "revenue_cube", "fact_reservation", "dim_time", "priced_detail_lines",
        "revenue_reconciliation", "customer_namesakes", "check_foreign_key", "overbooked_spots",
        "approx_distinct_customers_per_campsite", "approx_distinct_customers_per_month",
        "unpriced_detail_lines", "nights_sold_by_campsite_month", "site_utilisation_by_month",
        "revenue_per_spot_night",
    )},
    **{n: getattr(legacy, n) for n in (
        "normalize_reservation_detail", "find_duplicate_keys", "merge_duplicates",
        "conflicting_customer_records", "staging_column_profile", "check_type_bounds",
        "check_primary_key", "check_not_null", "legacy_fact_reservation", "legacy_revenue_cube",
        "legacy_top_customers_by_value", "legacy_top_employees_with_ties",
        "repeated_key_stays", "customer_phone_history",
    )},
    "late_export_files": exports.late_export_files,
    "replayed_export_files": exports.replayed_export_files,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_cartesian_operators(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, f"{data_root}/sf0.01"))
    for operator in FORBIDDEN:
        assert operator not in plan


@pytest.mark.parametrize(
    "name", ["customer_reservations_in_year", "revenue_by_campsite_category", "monthly_revenue_by_campsite"]
)
def test_year_filter_reaches_the_scan(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, f"{data_root}/sf0.01"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(book_date,\d{4}-01-01\)", plan)
    assert re.search(r"LessThan\(book_date,\d{4}-01-01\)", plan)


def test_revenue_report_broadcasts_lookups(spark, data_root):
    tree = plan_text(live.revenue_by_campsite(spark, f"{data_root}/sf0.01")).split("\n\n", 1)[0]
    assert "SortMergeJoin" not in tree
    assert tree.count("BroadcastHashJoin") == 3


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(live.revenue_by_campsite(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    detail = [s for s in schemas if "start_date" in s][0]
    assert "book_code" not in detail
