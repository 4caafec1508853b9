"""Normalisation, diagnostics and the legacy report chain against their DuckDB statements."""

from __future__ import annotations

import pytest

from bivouac.operators import normalize
from bivouac.plans import legacy
from tests.compare import assert_same_rows, duck, plan_text, rows_of_spark, rows_of_sql

CASES = [
    ("normalize_campsite", False),
    ("normalize_spot_category", False),
    ("normalize_spot", False),
    ("normalize_customer", False),
    ("normalize_employee", False),
    ("normalize_payment_method", False),
    ("normalize_reservation", False),
    ("normalize_reservation_detail", False),
    ("find_duplicate_keys", False),
    ("merge_duplicates", False),
    ("conflicting_customer_records", False),
    ("customer_phone_history", False),
    ("repeated_key_stays", False),
    ("staging_column_profile", False),
    ("check_type_bounds", False),
    ("check_primary_key", False),
    ("check_not_null", False),
    ("legacy_reservations_by_payment_method", False),
    ("legacy_top_employees_with_ties", False),
    ("legacy_single_category_reservations", False),
    ("legacy_customer_reservations_in_year", True),
    ("legacy_revenue_by_campsite", False),
    ("legacy_employee_ranking", True),
    ("legacy_fact_reservation", False),
    ("legacy_top_customers_by_value", True),
    ("legacy_revenue_by_campsite_category", True),
    ("legacy_monthly_revenue_by_campsite", True),
    ("legacy_persons_rollup", True),
    ("legacy_revenue_cube", True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_legacy_query_matches_sql(spark, data_root, folder, name, ordered):
    base = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(legacy, name)(spark, base))
    expected = rows_of_sql(duck(base), getattr(legacy, f"{name.upper()}_SQL"))
    assert_same_rows(got, expected, ordered=ordered)


def test_phone_history_lists_every_phone_of_a_code_with_several(spark, data_root):
    from bivouac.operators import checks

    # Made-up customers: code 1 has two legacy phones and another in the dump; code 2 one phone.
    staging = spark.createDataFrame(
        [(1, "555-0101"), (1, "555-0101"), (1, "555-0102"), (2, "555-0200"), (None, "555-0300")],
        "cust_code bigint, cust_phone string",
    )
    customer = spark.createDataFrame(
        [(1, "555-0199"), (2, "555-0200")], "cust_code bigint, cust_phone string"
    )
    got = sorted(tuple(r) for r in checks.customer_phone_history(staging, customer).collect())
    assert got == [
        (1, "555-0101", 2, False, "555-0199"),
        (1, "555-0102", 1, False, "555-0199"),
        (1, "555-0199", 0, True, "555-0199"),
    ]
    assert legacy.customer_phone_history(spark, f"{data_root}/sf0.01").count() > 0


def test_repeated_key_stays_tells_double_entries_from_separate_stays(spark, data_root):
    import datetime as dt

    from bivouac.operators import checks

    d = dt.date
    # Made-up lines: key 1 entered twice for overlapping nights, key 2 two separate stays with a
    # three-night gap, key 3 back-to-back stays, key 4 on a single line.
    staging = spark.createDataFrame(
        [
            (1, "LAK", 1, d(2000, 7, 1), d(2000, 7, 5)),
            (1, "LAK", 1, d(2000, 7, 3), d(2000, 7, 6)),
            (2, "LAK", 1, d(2000, 7, 1), d(2000, 7, 3)),
            (2, "LAK", 1, d(2000, 7, 6), d(2000, 7, 8)),
            (3, "LAK", 2, d(2000, 8, 1), d(2000, 8, 2)),
            (3, "LAK", 2, d(2000, 8, 2), d(2000, 8, 4)),
            (4, "LAK", 2, d(2000, 8, 1), d(2000, 8, 9)),
        ],
        "book_code bigint, camp_code string, emp_no bigint, start_date date, end_date date",
    )
    got = sorted(tuple(r) for r in checks.repeated_key_stays(staging).collect())
    assert got == [
        (1, "LAK", 1, 2, 2, 0, 5),
        (2, "LAK", 1, 2, 0, 3, 4),
        (3, "LAK", 2, 2, 0, 0, 3),
    ]
    assert legacy.repeated_key_stays(spark, f"{data_root}/sf0.01").count() > 0


def test_key_check_bounds_the_detail_lines_of_a_task(spark, data_root):
    lines = spark.range(2000).selectExpr("id div 2 AS book_code", "'A' AS camp_code", "id % 2 AS emp_no")
    tasks = normalize.dealt_by_key(lines, lines=50).rdd.glom().map(len).collect()
    assert len(tasks) == 40 and sum(tasks) == 2000 and max(tasks) < 200
    assert "REPARTITION_BY_NUM" in plan_text(legacy.check_primary_key(spark, f"{data_root}/sf0.001"))
