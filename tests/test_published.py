"""Named databases, rows set aside, reports over stored tables and repaired loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bivouac.model import OPERATIONAL_SPECS, RENTAL_LINE_NAMES, RENTAL_LINE_SCHEMA, TEXT_LIMITS
from bivouac.operators import checks
from bivouac.plans import published
from bivouac.sources.releases import Release
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_published_counts_and_reports_equal_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    found = rows_of_spark(published.publish_named_layers(spark, base))
    assert_same_rows(found, rows_of_sql(con, published.PUBLISH_NAMED_LAYERS_SQL))
    reports = published.warehouse_reports(spark)
    assert_same_rows(rows_of_spark(reports), rows_of_sql(con, published.STORED_WAREHOUSE_REPORTS_SQL))
    overall = reports.where("report = 'revenue_cube' AND label_1 = 'Grand Total' AND label_2 = 'All Campsites' AND label_3 = 'All Categories'")
    assert overall.first()["value"] == spark.sql("SELECT sum(total_revenue) FROM warehouse.fact_reservation").first()[0]
    customer = spark.table("operational.camp_customer")
    assert_same_rows(rows_of_spark(customer), rows_of_sql(con, "SELECT * FROM camp_customer"))
    assert spark.table("warehouse.fact_reservation").join(customer, "cust_code", "left_anti").isEmpty()


def test_bad_dimension_rows_take_their_facts_along(spark, tmp_path, monkeypatch):
    # Made-up bookings: site B is listed twice, customer 2 is unknown, one booking has no customer.
    day = dt.date(2020, 5, 1)
    monkeypatch.setattr(published, "OPERATIONAL", "ops_small")
    monkeypatch.setattr(published, "WAREHOUSE", "dw_small")
    rows = {
        "campsite": ([("A", "Alder", 2), ("B", "Birch", 1), ("B", "Beech", 1)], "camp_code string, camp_name string, num_of_emp int"),
        "spot_category": ([("A", 20, Decimal("5.00"))], "cat_code string, area_m2 int, unit_cost decimal(4,2)"),
        "spot": ([("A", 1, "A"), ("B", 1, "A")], "camp_code string, emp_no bigint, cat_code string"),
        "employee": ([(1, "Jo", "Low")], "staff_no bigint, staff_name string, staff_surname string"),
        "payment_method": ([(1, "CC")], "pay_code bigint, pay_method string"),
        "camp_customer": ([(1, "Ann", "Ash", "555-0100")], "cust_code bigint, cust_name string, cust_surname string, cust_phone string"),
        "reservation": ([(k, day, c, 1, 1) for k, c in enumerate([1, 2, None, 1], 1)], "book_code bigint, book_date date, cust_code bigint, staff_no bigint, pay_code bigint"),
        "reservation_detail": (
            [(k, "B" if k == 4 else "A", 1, day, dt.date(2020, 5, 3), 2) for k in range(1, 5)],
            "book_code bigint, camp_code string, emp_no bigint, start_date date, end_date date, no_pers int",
        ),
    }
    tables = {name: spark.createDataFrame(*of) for name, of in rows.items()}
    published.publish_layers(spark, tables, str(tmp_path))
    assert [r["camp_name"] for r in spark.table("dw_small.dim_campsite").collect()] == ["Alder"]
    fact = spark.table("dw_small.fact_reservation").collect()
    assert [(r["cust_code"], r["camp_code"], r["total_revenue"], r["book_year"]) for r in fact] == [(1, "A", Decimal("20.00"), 2020)]
    aside = spark.table("dw_small.fact_reservation_set_aside").collect()
    assert sorted((r["reason"], r["camp_code"]) for r in aside) == [("no cust_code", "A"), ("not in dim_campsite", "B"), ("not in dim_customer", "A")]

    # A run that fails midway leaves every name as it was.
    tables["campsite"] = tables["campsite"].where("camp_code = 'A'")
    tables["reservation_detail"] = tables["reservation_detail"].withColumn("no_pers", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        published.publish_layers(spark, tables, str(tmp_path))
    assert spark.table("ops_small.campsite").count() == 3 and spark.table("dw_small.fact_reservation").count() == 1


def test_a_release_switches_all_its_tables_and_keeps_the_others(spark, tmp_path):
    def publish(**tables):
        release = Release(spark, ["first_db", "second_db"], str(tmp_path))
        for name, n in tables.items():
            release.write(name.split("_")[0] + "_db", name, spark.range(n))
        return release

    def sizes():
        return [spark.table(f"{t.split('_')[0]}_db.{t}").count() for t in ("first_a", "second_b", "second_c")]

    publish(first_a=1, second_b=2, second_c=3).commit()
    later = publish(first_a=4, second_b=5)
    assert sizes() == [1, 2, 3]
    later.commit()
    assert sizes() == [4, 5, 3]
    # A session whose catalog forgot the tables goes on from what is stored.
    spark.sql("DROP TABLE first_db.releases")
    spark.sql("DROP TABLE second_db.second_c_releases")
    publish(second_c=6).commit()
    assert sizes() == [4, 5, 6] and spark.table("second_db.second_c_releases").count() == 9
    release = Release(spark, ["first_db", "second_db"], str(tmp_path))
    assert release.id.startswith("00000004") and set(release.tables) == {"first_db.first_a", "second_db.second_b", "second_db.second_c"}
    wider = spark.range(7).withColumn("more", F.lit("x"))
    release.write("second_db", "second_c", wider)
    release.commit()
    assert spark.table("second_db.second_c").columns == ["id", "more"] and spark.table("second_db.second_c").count() == 7


def plainly_repaired(lines: list[dict]) -> tuple[dict[str, list[tuple]], dict[str, tuple]]:
    """The repair's rules applied one row at a time."""
    kept: dict[str, list[tuple]] = {}
    reports = {}
    for name, spec in OPERATIONAL_SPECS.items():
        versions = Counter(tuple(r[c] for c in spec.columns) for r in lines)
        if name == "reservation_detail":
            merged = defaultdict(list)
            for r in lines:
                merged[r["book_code"], r["camp_code"], r["emp_no"]].append(r)

            def one(rows, column, how):
                return how(values) if (values := [r[column] for r in rows if r[column] is not None]) else None

            versions = {(*k, one(v, "start_date", min), one(v, "end_date", max), one(v, "no_pers", sum)): 1 for k, v in merged.items()}
        at = {c: k for k, c in enumerate(spec.columns)}
        sound, dropped, cleared = defaultdict(list), 0, 0
        for row, n in versions.items():
            long = any(row[at[c]] is not None and len(row[at[c]]) > TEXT_LIMITS[c] for c in spec.text_limits)
            if long or any(row[at[c]] is None for c in spec.not_null):
                dropped += 1
            else:
                sound[tuple(row[at[c]] for c in spec.key)].append((-n, [(x is None, x if x is not None else 0) for x in row], row))
        stays = []
        for rows in sound.values():
            row = list(min(rows)[2])
            gone = lost = False
            for fk in spec.foreign_keys:
                parent = OPERATIONAL_SPECS[fk.parent].columns
                place = [parent.index(c) for c in fk.columns]
                value = tuple(row[at[c]] for c in fk.columns)
                if None not in value and value not in {tuple(p[k] for k in place) for p in kept[fk.parent]}:
                    if set(fk.columns) & set(spec.key):
                        gone = True
                    else:
                        row[at[fk.columns[0]]], lost = None, True
            dropped, cleared = dropped + gone, cleared + (lost and not gone)
            if not gone:
                stays.append(tuple(row))
        kept[name] = stays
        reports[name] = (len(stays), dropped, sum(len(rows) - 1 for rows in sound.values()), cleared)
    return kept, reports


def small_lines() -> list[dict]:
    """Made-up lines: conflicts, ties, missing and over-long values, and references to refused rows."""
    good = dict(zip(RENTAL_LINE_NAMES, (
        1, dt.date(2000, 4, 3), 1, "CC", 1, "Ana", "Berg", "555-0101", 1, "Lee", "Moss", None, "LAK", "Lakeside", 3, 1, "A", 30,
        Decimal("10.50"), dt.date(2000, 7, 1), dt.date(2000, 7, 3), 2, None,
    )))
    changes = [
        {}, {}, {"cust_phone": "555-0100"}, {"book_code": 2, "cust_code": 2, "cust_name": "Zoë"}, {"book_code": 3, "cust_code": 2, "cust_name": "Zoe"},
        {"book_code": 4, "cust_code": 3, "cust_surname": "B" * 31}, {"book_code": 5, "camp_code": "PINE"}, {"book_code": 6, "emp_no": 2, "cat_code": "B", "area_m2": None},
        {"book_code": 7, "emp_no": 3, "cat_code": None}, {"book_code": 8, "emp_no": 3}, {"book_code": None}, {"book_code": 9, "start_date": None},
        {"book_code": 9, "emp_no": 4, "start_date": None}, {"book_code": 10, "staff_no": 2, "staff_name": None, "pay_code": 2, "pay_method": None},
        {"book_code": 11, "pay_code": None}, {"book_code": 11, "pay_code": 1}, {"book_code": 12, "book_date": None},
    ]
    return [good | c for c in changes]


@pytest.mark.parametrize("source", ["small", "stored"])
def test_repaired_load_follows_its_rules(spark, data_root, tmp_path, monkeypatch, source):
    monkeypatch.setattr(published, "LEGACY", f"legacy_{source}")
    if source == "small":
        lines = small_lines()
        staging = spark.createDataFrame([tuple(r.values()) for r in lines], RENTAL_LINE_SCHEMA)
    else:
        staging = spark.read.parquet(f"{data_root}/sf0.001/rental_lines.parquet")
        lines = [r.asDict() for r in staging.collect()]
    found = {r["table_name"]: tuple(r)[1:] for r in published.publish_repaired(spark, staging, str(tmp_path)).collect()}
    kept, reports = plainly_repaired(lines)
    assert found == reports
    tables = {name: spark.table(f"legacy_{source}.{name}") for name in OPERATIONAL_SPECS}
    for name, df in tables.items():
        assert_same_rows([tuple(r) for r in df.collect()], kept[name])
        aside = spark.table(f"legacy_{source}.{name}_set_aside")
        assert aside.count() == reports[name][1] + reports[name][2] and aside.where("reason IS NULL").isEmpty()
    assert {r["violations"] for r in checks.layer_violations(tables, OPERATIONAL_SPECS).collect()} == {0}
