"""Validated builds and physical layouts."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from bivouac.model import RENTAL_LINE_SCHEMA
from bivouac.operators import normalize, reports
from bivouac.plans import builds, star
from bivouac.sources import name_layer, read_layer, write_layer
from tests.compare import assert_same_rows, plan_text, rows_of_spark


def test_operational_build_refuses_dirty_lines(spark, data_root, tmp_path):
    staging = spark.read.parquet(f"{data_root}/sf0.01/rental_lines.parquet")
    out = builds.build_operational(spark, staging, str(tmp_path / "db"))
    rows = {r.table_name: r for r in out.collect()}
    assert len(rows) == 8
    assert not any(r.written for r in rows.values())
    assert rows["customer"].violations > 0
    assert not (tmp_path / "db" / "operational").exists()


def _line(book, spot, start, end, persons, cust=1, phone="555-0101"):
    return (
        book, dt.date(2000, 4, 3), 1, "CC", cust, "Ana", "Berg", phone, 1, "Lee", "Moss", None,
        "LAK", "Lakeside", 3, spot, "A", 30, None, start, end, persons, None,
    )


def _staging(spark, rows):
    import decimal

    fixed = [
        r[:18] + (decimal.Decimal("10.50"),) + r[19:] for r in rows
    ]
    return spark.createDataFrame(fixed, RENTAL_LINE_SCHEMA)


def test_operational_build_writes_clean_lines_and_reruns(spark, tmp_path):
    rows = [
        _line(1, 1, dt.date(2000, 7, 1), dt.date(2000, 7, 3), 2),
        _line(1, 1, dt.date(2000, 7, 10), dt.date(2000, 7, 12), 1),
        _line(2, 2, dt.date(2000, 7, 1), dt.date(2000, 7, 1), 4),
    ]
    root = str(tmp_path / "db")
    first = {r.table_name: r for r in builds.build_operational(spark, _staging(spark, rows), root).collect()}
    assert all(r.written and r.violations == 0 for r in first.values())
    assert first["reservation_detail"].row_count == 2
    detail = read_layer(spark, f"{root}/operational")["reservation_detail"]
    merged = detail.where("book_code = 1").collect()[0]
    assert (merged.start_date, merged.end_date, merged.no_pers) == (
        dt.date(2000, 7, 1), dt.date(2000, 7, 12), 3
    )
    builds.build_operational(spark, _staging(spark, rows), root)
    assert read_layer(spark, f"{root}/operational")["reservation_detail"].count() == 2


def test_refused_build_leaves_stored_tables(spark, tmp_path):
    root = str(tmp_path / "db")
    clean = [_line(1, 1, dt.date(2000, 7, 1), dt.date(2000, 7, 3), 2)]
    builds.build_operational(spark, _staging(spark, clean), root)
    # A second phone for customer 1 breaks the customer key.
    dirty = clean + [_line(2, 1, dt.date(2000, 8, 1), dt.date(2000, 8, 3), 2, phone="555-0199")]
    out = {r.table_name: r for r in builds.build_operational(spark, _staging(spark, dirty), root).collect()}
    assert out["customer"].violations == 2 and not out["customer"].written
    assert read_layer(spark, f"{root}/operational")["reservation"].count() == 1


def test_write_that_stops_midway_leaves_the_earlier_layer(spark, tmp_path):
    folder = str(tmp_path / "layer")
    write_layer({"a": spark.range(2), "b": spark.range(3)}, folder)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_layer({"a": spark.range(9), "b": broken}, folder)
    assert {n: df.count() for n, df in read_layer(spark, folder).items()} == {"a": 2, "b": 3}
    write_layer({"b": spark.range(4)}, folder)
    assert {n: df.count() for n, df in read_layer(spark, folder).items()} == {"a": 2, "b": 4}


def test_clean_warehouse_is_stored_and_reported_on(spark, tmp_path):
    # Made-up bookings: two customers, two sites.
    lines = _staging(spark, [
        _line(1, 1, dt.date(2000, 7, 1), dt.date(2000, 7, 3), 2),
        _line(2, 1, dt.date(2000, 8, 1), dt.date(2000, 8, 2), 3, cust=2),
    ])
    t = normalize.normalize_all(lines)
    candidates = builds.warehouse_candidates(
        t["campsite"], t["spot_category"], t["spot"], t["customer"], t["reservation"], t["reservation_detail"]
    )
    out = builds.build_star(spark, candidates, str(tmp_path)).collect()
    assert all(r.written and r.violations == 0 for r in out)
    stored = read_layer(spark, f"{tmp_path}/warehouse")
    assert {n: df.count() for n, df in stored.items()} == {r.table_name: r.row_count for r in out}
    for job in star.STAR_REPORTS.values():
        job(stored).collect()
    # Both customers bear one name: 2 nights for 2 persons and 1 night for 3, at 10.50.
    assert [str(r.total_value) for r in star.top_customers_by_value(stored).collect()] == ["73.50"]
    assert "star_fact_reservation" in name_layer(spark, f"{tmp_path}/warehouse", "star_")
    persons = spark.sql("SELECT sum(total_persons) FROM star_fact_reservation").first()[0]
    assert persons == 5


def test_bucket_count_follows_the_largest_table(spark):
    tables = {"a": spark.range(10), "b": spark.range(1000)}
    assert [builds.bucket_count(tables, rows) for rows in (1000, 100, 10)] == [8, 16, 128]


def test_warehouse_build_refuses_null_customer(spark, data_root):
    out = {r.table_name: r for r in builds.build_warehouse(spark, f"{data_root}/sf0.01").collect()}
    assert set(out) == {"dim_time", "dim_customer", "dim_campsite", "dim_spot_category", "fact_reservation"}
    assert out["fact_reservation"].violations > 0
    assert not any(r.written for r in out.values())
    assert out["dim_campsite"].violations == 0


def test_layout_by_date_round_trip_and_pruning(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    original = spark.read.parquet(f"{base}/reservation.parquet")
    back = builds.layout_by_date(spark, base)
    assert_same_rows(rows_of_spark(back), rows_of_spark(original))
    path = str(tmp_path / "by_year")
    builds.write_by_year(original, "book_date", path)
    one = builds.read_year(spark, path, 2000)
    plan = plan_text(one)
    assert re.search(r"PartitionFilters: \[isnotnull\(book_year#\d+\), \(book_year#\d+ = 2000\)\]", plan)
    assert one.count() == original.where(F.year("book_date") == 2000).count()


def test_layout_by_join_key_round_trip_without_shuffle(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    original = spark.read.parquet(f"{base}/reservation_detail.parquet")
    back = builds.layout_by_join_key(spark, base, buckets=8)
    assert_same_rows(rows_of_spark(back), rows_of_spark(original))
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in builds.JOIN_KEY_LAYOUT}
    db = builds.write_bucketed(spark, tables, builds.JOIN_KEY_LAYOUT, str(tmp_path / "b"), 8)
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.reservation_detail").join(
            spark.table(f"{db}.spot"), ["camp_code", "emp_no"]
        )
        customers = reports.customer_reservations_in_year(
            spark.table(f"{db}.reservation"), spark.table(f"{db}.camp_customer"), 2000
        )
        for df in (joined, customers):
            plan = plan_text(df)
            tree = plan.split("\n\n", 1)[0]
            assert "SortMergeJoin" in tree
            assert "Exchange" not in tree.split("SortMergeJoin", 1)[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def test_table_by_table_load_refuses_a_conflict_and_its_dependants(spark, tmp_path):
    # Made-up lines: one customer code with two phone numbers.
    rows = [
        _line(1, 1, dt.date(2000, 7, 1), dt.date(2000, 7, 3), 2, phone="555-0101"),
        _line(2, 2, dt.date(2000, 7, 5), dt.date(2000, 7, 6), 1, phone="555-0199"),
    ]
    root = str(tmp_path / "db")
    out = {r.table_name: r for r in builds.validated_loads(spark, _staging(spark, rows), root).collect()}
    assert out["customer"].violations == 2 and not out["customer"].written
    # Bookings then reference a customer table that stayed empty, and details those bookings.
    assert out["reservation"].violations == 2 and not out["reservation"].written
    assert not out["reservation_detail"].written
    for name in ("campsite", "spot_category", "spot", "employee", "payment_method"):
        assert out[name].written and out[name].violations == 0
    assert read_layer(spark, f"{root}/operational")["spot"].count() == 2
    assert "customer" not in read_layer(spark, f"{root}/operational")


def test_table_by_table_load_agrees_with_the_layer_on_parentless_tables(spark, data_root, tmp_path):
    staging = spark.read.parquet(f"{data_root}/sf0.01/rental_lines.parquet")
    layer = {r.table_name: r for r in builds.build_operational(spark, staging, str(tmp_path / "a")).collect()}
    single = {
        r.table_name: r for r in builds.validated_loads(spark, staging, str(tmp_path / "b")).collect()
    }
    assert set(layer) == set(single)
    for name in ("campsite", "spot_category", "customer", "employee", "payment_method"):
        assert (single[name].row_count, single[name].violations) == (
            layer[name].row_count, layer[name].violations
        )
        assert single[name].written == (layer[name].violations == 0)
    for name, r in single.items():
        if r.written:
            assert read_layer(spark, f"{tmp_path}/b/operational")[name].count() == r.row_count


def test_a_bucket_is_written_as_one_file(spark, tmp_path):
    rows = spark.range(4000).withColumn("cust_code", F.col("id") % 40).repartition(7)
    database = builds.write_bucketed(spark, {"bookings": rows}, {"bookings": ["cust_code"]}, str(tmp_path), 8)
    stored = spark.table(f"{database}.bookings")
    assert stored.count() == 4000 and len(stored.inputFiles()) <= 8
