"""A ten-line rental file with hand-derived results for every report.

The file's values are made up for the test; each booking exercises one rule:
1 two stays on one spot merge to one span with summed persons; 2 mixed categories, a namesake
customer and a booking made in 2000 for 2001; 3 category A only across sites, a leap day and a
same-day stay; 4 an exact repeated line; 5 a stay across New Year, booked on 5 November.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from bivouac.model import OPERATIONAL_SPECS
from bivouac.operators import checks, normalize, reports, warehouse
from bivouac.sources.delimited import HEADER, load_delimited

LINES = [
    "1,3/4/2000,1,CC,1,Ana,Berg,555-0101,1,Lee,Moss,63.00,LAK,Lakeside,3,1,A,30,10.50,1/7/2000,3/7/2000,2,42.00",
    "1,3/4/2000,1,CC,1,Ana,Berg,555-0101,1,Lee,Moss,63.00,LAK,Lakeside,3,1,A,30,10.50,10/7/2000,12/7/2000,1,21.00",
    "2,31/12/2000,2,CA,2,Ana,Berg,555-0102,1,Lee,Moss,61.00,LAK,Lakeside,3,1,A,30,10.50,1/2/2001,3/2/2001,1,21.00",
    "2,31/12/2000,2,CA,2,Ana,Berg,555-0102,1,Lee,Moss,61.00,PIN,Pinewood,2,1,B,45,20.00,3/2/2001,4/2/2001,2,40.00",
    "3,01/01/2000,1,CC,3,Kim,Adler,555-0103,2,Sam,Reed,63.00,LAK,Lakeside,3,1,A,30,10.50,28/2/2000,1/3/2000,1,21.00",
    "3,01/01/2000,1,CC,3,Kim,Adler,555-0103,2,Sam,Reed,63.00,LAK,Lakeside,3,3,A,30,10.50,28/2/2000,1/3/2000,2,42.00",
    "3,01/01/2000,1,CC,3,Kim,Adler,555-0103,2,Sam,Reed,63.00,PIN,Pinewood,2,2,A,30,10.50,1/3/2000,1/3/2000,4,0.00",
    "4,15/6/2018,1,CC,3,Kim,Adler,555-0103,2,Sam,Reed,240.00,PIN,Pinewood,2,1,B,45,20.00,1/8/2018,4/8/2018,2,120.00",
    "4,15/6/2018,1,CC,3,Kim,Adler,555-0103,2,Sam,Reed,240.00,PIN,Pinewood,2,1,B,45,20.00,1/8/2018,4/8/2018,2,120.00",
    "5,5/11/2018,2,CA,1,Ana,Berg,555-0101,3,Jo,Park,60.00,LAK,Lakeside,3,2,B,45,20.00,30/12/2018,2/1/2019,1,60.00",
]


def D(x: str) -> decimal.Decimal:
    return decimal.Decimal(x)


def _load(spark, tmp_path, lines, newline="\n", name="golden.csv"):
    path = tmp_path / name
    path.write_bytes((newline.join([HEADER, *lines]) + newline).encode())
    staged, bad = load_delimited(spark, str(path))
    assert bad.count() == 0
    return staged


def _tables(staged):
    t = normalize.normalize_all(staged)
    fact = warehouse.fact_reservation(
        t["reservation"], t["reservation_detail"], t["spot"], t["spot_category"]
    )
    return t, fact


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def golden(spark, tmp_path):
    return _tables(_load(spark, tmp_path, LINES))


def test_row_counts(golden):
    t, fact = golden
    counts = {n: df.count() for n, df in t.items()}
    assert counts == {
        "campsite": 2, "spot_category": 2, "spot": 5, "customer": 3, "employee": 3,
        "payment_method": 2, "reservation": 5, "reservation_detail": 8,
    }
    assert warehouse.dim_time(t["reservation"]).count() == 5
    assert fact.count() == 7


def test_duplicates_and_merge(spark, tmp_path):
    staged = _load(spark, tmp_path, LINES)
    assert sorted(_rows(checks.find_duplicate_keys(staged))) == [(1, "LAK", 1, 2), (4, "PIN", 1, 2)]


def test_operational_reports(golden):
    t, _ = golden
    assert sorted(_rows(reports.reservations_by_payment_method(t["reservation"], t["payment_method"]))) == [
        ("CA", 2), ("CC", 3)
    ]
    assert sorted(_rows(reports.top_employees_with_ties(t["reservation"], t["employee"]))) == [
        ("Lee", "Moss", 2), ("Sam", "Reed", 2)
    ]
    assert _rows(reports.single_category_reservations(t["reservation_detail"], t["spot"])) == [(2,)]
    assert _rows(reports.customer_reservations_in_year(t["reservation"], t["customer"], 2000)) == [
        ("Kim", "Adler", 1), ("Ana", "Berg", 2)
    ]
    assert sorted(_rows(reports.revenue_by_campsite(
        t["reservation_detail"], t["spot"], t["spot_category"], t["campsite"]
    ))) == [("Lakeside", D("490.50")), ("Pinewood", D("280.00"))]
    assert _rows(reports.employee_ranking(t["reservation"], t["employee"])) == [
        ("Lee", "Moss", 2), ("Sam", "Reed", 2), ("Jo", "Park", 1)
    ]


def test_fact_rows(golden):
    _, fact = golden
    assert sorted(_rows(fact)) == [
        (20000101, 3, "LAK", "A", 2, D("63.00"), 3),
        (20000101, 3, "PIN", "A", 1, D("0.00"), 4),
        (20000403, 1, "LAK", "A", 1, D("346.50"), 3),
        (20001231, 2, "LAK", "A", 1, D("21.00"), 1),
        (20001231, 2, "PIN", "B", 1, D("40.00"), 2),
        (20180615, 3, "PIN", "B", 1, D("240.00"), 4),
        (20181105, 1, "LAK", "B", 1, D("60.00"), 1),
    ]


def test_warehouse_reports(golden):
    t, fact = golden
    assert _rows(reports.top_customers_by_value(fact, t["customer"])) == [
        ("Ana", "Berg", D("467.50")), ("Kim", "Adler", D("303.00"))
    ]
    assert _rows(reports.revenue_by_campsite_category(fact, t["campsite"], t["spot_category"], 2000)) == [
        ("Lakeside", "A", D("430.50")), ("Pinewood", "A", D("0.00")), ("Pinewood", "B", D("40.00"))
    ]
    assert _rows(reports.monthly_revenue_by_campsite(fact, t["campsite"], 2018)) == [
        ("Lakeside", 11, D("60.00")), ("Pinewood", 6, D("240.00"))
    ]


def test_persons_rollup_order(golden):
    t, fact = golden
    got = _rows(reports.persons_rollup(fact, warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]))
    assert got == [
        ("Grand Total", "All Campsites", "All Categories", 18),
        ("2000", "All Campsites", "All Categories", 13),
        ("2000", "Lakeside", "All Categories", 7),
        ("2000", "Lakeside", "A", 7),
        ("2000", "Pinewood", "All Categories", 6),
        ("2000", "Pinewood", "A", 4),
        ("2000", "Pinewood", "B", 2),
        ("2018", "All Campsites", "All Categories", 5),
        ("2018", "Lakeside", "All Categories", 1),
        ("2018", "Lakeside", "B", 1),
        ("2018", "Pinewood", "All Categories", 4),
        ("2018", "Pinewood", "B", 4),
    ]


def test_revenue_cube_order(golden):
    t, fact = golden
    got = _rows(reports.revenue_cube(fact, warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]))
    expected = [
        ("Grand Total", "Lakeside", "A", "430.50"),
        ("Grand Total", "Lakeside", "B", "60.00"),
        ("Grand Total", "Lakeside", "All Categories", "490.50"),
        ("Grand Total", "Pinewood", "A", "0.00"),
        ("Grand Total", "Pinewood", "B", "280.00"),
        ("Grand Total", "Pinewood", "All Categories", "280.00"),
        ("Grand Total", "All Campsites", "A", "430.50"),
        ("Grand Total", "All Campsites", "B", "340.00"),
        ("Grand Total", "All Campsites", "All Categories", "770.50"),
        ("2000", "Lakeside", "A", "430.50"),
        ("2000", "Lakeside", "All Categories", "430.50"),
        ("2000", "Pinewood", "A", "0.00"),
        ("2000", "Pinewood", "B", "40.00"),
        ("2000", "Pinewood", "All Categories", "40.00"),
        ("2000", "All Campsites", "A", "430.50"),
        ("2000", "All Campsites", "B", "40.00"),
        ("2000", "All Campsites", "All Categories", "470.50"),
        ("2018", "Lakeside", "B", "60.00"),
        ("2018", "Lakeside", "All Categories", "60.00"),
        ("2018", "Pinewood", "B", "240.00"),
        ("2018", "Pinewood", "All Categories", "240.00"),
        ("2018", "All Campsites", "B", "300.00"),
        ("2018", "All Campsites", "All Categories", "300.00"),
    ]
    assert got == [(a, b, c, D(d)) for a, b, c, d in expected]


def test_crlf_file_gives_same_tables(spark, tmp_path):
    plain = _load(spark, tmp_path, LINES)
    crlf = _load(spark, tmp_path, LINES, newline="\r\n", name="crlf.csv")
    assert sorted(_rows(plain), key=str) == sorted(_rows(crlf), key=str)


def test_header_only_file(spark, tmp_path):
    staged = _load(spark, tmp_path, [])
    t, fact = _tables(staged)
    assert _rows(reports.single_category_reservations(t["reservation_detail"], t["spot"])) == [(0,)]
    assert reports.revenue_cube(fact, warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]).count() == 0
    assert reports.persons_rollup(fact, warehouse.dim_time(t["reservation"]), t["campsite"], t["spot_category"]).count() == 0


def test_swapped_stay_earns_negative_revenue(spark, tmp_path):
    lines = LINES[:9] + [LINES[9].replace("30/12/2018,2/1/2019", "2/1/2019,30/12/2018")]
    t, _ = _tables(_load(spark, tmp_path, lines))
    got = dict(_rows(reports.revenue_by_campsite(t["reservation_detail"], t["spot"], t["spot_category"], t["campsite"])))
    assert got["Lakeside"] == D("370.50")


def test_namesake_employee_changes_the_top(spark, tmp_path):
    lines = LINES[:9] + [LINES[9].replace(",3,Jo,Park,", ",3,Lee,Moss,")]
    t, _ = _tables(_load(spark, tmp_path, lines))
    assert _rows(reports.top_employees_with_ties(t["reservation"], t["employee"])) == [("Sam", "Reed", 2)]
    assert _rows(reports.employee_ranking(t["reservation"], t["employee"]))[0] == ("Lee", "Moss", 3)


def test_unassigned_bookings_leave_no_top(golden):
    t, _ = golden
    reservation = t["reservation"].withColumn(
        "staff_no", F.when(F.col("book_code").isin(1, 2, 3), None).otherwise(F.col("staff_no"))
    )
    assert reports.top_employees_with_ties(reservation, t["employee"]).count() == 0


def test_null_category_neither_qualifies_nor_disqualifies(golden):
    t, _ = golden
    spot = t["spot"].withColumn(
        "cat_code",
        F.when((F.col("camp_code") == "PIN") & (F.col("emp_no") == 1), None).otherwise(F.col("cat_code")),
    )
    assert _rows(reports.single_category_reservations(t["reservation_detail"], spot)) == [(3,)]
    got = dict(_rows(reports.revenue_by_campsite(t["reservation_detail"], spot, t["spot_category"], t["campsite"])))
    assert got["Pinewood"] == D("0.00")


def test_malformed_lines_are_set_aside(spark, tmp_path):
    bad = [
        LINES[0].replace("3/4/2000", "31/2/2000", 1),
        LINES[0].replace("10.50", "100.00"),
        LINES[0] + ",extra",
    ]
    path = tmp_path / "bad.csv"
    path.write_text("\n".join([HEADER, *LINES, *bad]) + "\n")
    staged, malformed = load_delimited(spark, str(path))
    assert staged.count() == len(LINES)
    assert malformed.count() == 3


# Constraint checks on single changes to the file.


def _pk(t):
    return sorted((r.table_name, r.key_text, r.key_rows) for r in checks.check_primary_key(t, OPERATIONAL_SPECS).collect())


def _violations(t):
    return {r.table_name: r.violations for r in checks.layer_violations(t, OPERATIONAL_SPECS).collect()}


def test_plain_distinct_detail_load_breaks_the_key(spark, tmp_path):
    staged = _load(spark, tmp_path, LINES)
    t = normalize.normalize_all(staged)
    t["reservation_detail"] = staged.select(*normalize.DETAIL_COLUMNS).distinct()
    assert _pk(t) == [("reservation_detail", "1|LAK|1", 2)]
    assert _violations(t)["reservation_detail"] == 2


def test_second_phone_repeats_the_customer_key(spark, tmp_path):
    lines = LINES[:9] + [LINES[9].replace("555-0101", "555-0199")]
    t = normalize.normalize_all(_load(spark, tmp_path, lines))
    assert _pk(t) == [("customer", "1", 2)]
    assert _violations(t)["customer"] == 2


def test_null_customer_passes_references_but_refuses_the_fact(golden):
    t, _ = golden
    reservation = t["reservation"].withColumn(
        "cust_code", F.when(F.col("book_code") == 5, None).otherwise(F.col("cust_code"))
    )
    orphans = checks.foreign_key_orphans("c", reservation, ["cust_code"], t["customer"]).collect()[0]
    assert (orphans.orphan_rows, orphans.orphan_keys) == (0, 0)
    fact = warehouse.fact_reservation(reservation, t["reservation_detail"], t["spot"], t["spot_category"])
    from bivouac.model import WAREHOUSE_SPECS

    star = {
        "dim_time": warehouse.dim_time(reservation),
        "dim_customer": t["customer"],
        "dim_campsite": t["campsite"],
        "dim_spot_category": t["spot_category"],
        "fact_reservation": fact,
    }
    got = {r.table_name: r.violations for r in checks.layer_violations(star, WAREHOUSE_SPECS).collect()}
    assert got["fact_reservation"] == 1
    assert sum(got.values()) == 1


def test_missing_spot_leaves_an_orphan_detail(golden):
    t, _ = golden
    spot = t["spot"].where(~((F.col("camp_code") == "LAK") & (F.col("emp_no") == 2)))
    orphans = checks.foreign_key_orphans(
        "d", t["reservation_detail"], ["camp_code", "emp_no"], spot
    ).collect()[0]
    assert (orphans.orphan_rows, orphans.orphan_keys) == (1, 1)


def test_empty_persons(spark, tmp_path):
    last = LINES[9].split(",")
    last[21] = ""
    second = LINES[1].split(",")
    second[21] = ""
    t = normalize.normalize_all(_load(spark, tmp_path, [LINES[0], ",".join(second), *LINES[2:9], ",".join(last)]))
    nulls = {(r.table_name, r.column_name): r.violations for r in checks.check_not_null(t, OPERATIONAL_SPECS).collect()}
    assert nulls[("reservation_detail", "no_pers")] == 1
    merged = t["reservation_detail"].where("book_code = 1").collect()[0]
    assert merged.no_pers == 2


def test_long_staff_name_is_counted(spark, tmp_path):
    lines = LINES[:9] + [LINES[9].replace(",Jo,Park,", "," + "J" * 31 + ",Park,")]
    staged = _load(spark, tmp_path, lines)
    got = {r.column_name: r.violations for r in checks.check_type_bounds(staged).collect()}
    assert got["staff_name"] == 1
    assert sum(got.values()) == 1
