"""Live-dump reports against their DuckDB statements, on generated and on odd data."""

from __future__ import annotations

import pytest

from bivouac.operators import reports
from bivouac.plans import live
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("reservations_by_payment_method", False),
    ("top_employees_with_ties", False),
    ("single_category_reservations", False),
    ("customer_reservations_in_year", True),
    ("revenue_by_campsite", False),
    ("employee_ranking", True),
    ("fact_reservation", False),
    ("dim_time", False),
    ("dim_customer", False),
    ("dim_campsite", False),
    ("dim_spot_category", False),
    ("top_customers_by_value", True),
    ("revenue_by_campsite_category", True),
    ("monthly_revenue_by_campsite", True),
    ("persons_rollup", True),
    ("revenue_cube", True),
    ("priced_detail_lines", False),
    ("unpriced_detail_lines", False),
    ("nights_sold_by_campsite_month", True),
    ("site_utilisation_by_month", True),
    ("revenue_per_spot_night", True),
    ("revenue_reconciliation", False),
    ("customer_namesakes", False),
    ("check_foreign_key", False),
    ("overbooked_spots", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_live_report_matches_sql(spark, data_root, folder, name, ordered):
    base = f"{data_root}/{folder}"
    con = duck(base)
    got = rows_of_spark(getattr(live, name)(spark, base))
    expected = rows_of_sql(con, getattr(live, f"{name.upper()}_SQL"))
    assert_same_rows(got, expected, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_priced_and_unpriced_lines_cover_every_detail_line(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    details = spark.read.parquet(f"{base}/reservation_detail.parquet").count()
    priced = live.priced_detail_lines(spark, base).count()
    unpriced = live.unpriced_detail_lines(spark, base).count()
    assert priced + unpriced == details


def test_nights_are_split_at_month_ends(spark):
    import datetime as dt

    from bivouac.operators import occupancy

    d = dt.date
    # Made-up stays: one across a year end, one across a leap-year February, one with no nights.
    detail = spark.createDataFrame(
        [
            ("LAK", d(1999, 12, 30), d(2000, 1, 2), 2),
            ("LAK", d(2000, 2, 27), d(2000, 3, 2), 1),
            ("LAK", d(2000, 5, 1), d(2000, 5, 1), 3),
        ],
        "camp_code string, start_date date, end_date date, no_pers int",
    )
    got = sorted(tuple(r) for r in occupancy.nights_by_month(detail).collect())
    assert got == [
        ("LAK", 1999, 12, 2, 4),
        ("LAK", 2000, 1, 1, 2),
        ("LAK", 2000, 2, 3, 3),
        ("LAK", 2000, 3, 1, 1),
    ]


def test_offer_counts_every_site_code_of_a_name(spark):
    # Two sites share a name; only one of them sells in May. Rows made up for the test.
    campsite = spark.createDataFrame([("AAA", "Lake"), ("BBB", "Lake")], "camp_code string, camp_name string")
    spot = spark.createDataFrame([("AAA", 1, "A"), ("BBB", 1, "A"), ("BBB", 2, "A")], "camp_code string, emp_no bigint, cat_code string")
    stays = [("AAA", 1, "2024-05-01", "2024-05-04", 2), ("AAA", 9, "2024-05-01", "2024-05-03", 2)]
    detail = spark.createDataFrame(stays, "camp_code string, emp_no bigint, s string, e string, no_pers int").selectExpr(
        "camp_code", "emp_no", "date(s) as start_date", "date(e) as end_date", "no_pers"
    )
    category = spark.sql("select 'A' as cat_code, cast(10 as decimal(4,2)) as unit_cost")
    (used,) = reports.site_utilisation_by_month(detail, spot, campsite).collect()
    assert (used.nights_sold, used.spot_nights) == (3, 93)
    (earned,) = reports.revenue_per_spot_night(detail, spot, category, campsite).collect()
    assert (float(earned.revenue), earned.spot_nights) == (60.0, 93)
