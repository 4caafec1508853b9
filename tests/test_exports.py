"""Delivered export files: parsing, quarantine and delivery audits against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bivouac.plans import exports
from bivouac.sources.export_store import ExportStore, load, read_quarantine, read_staging
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    "load_rental_export",
    "quarantine_malformed_lines",
    "replayed_export_files",
    "late_export_files",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_export_query_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(exports, name)(spark, base))
    expected = rows_of_sql(duck(base), getattr(exports, f"{name.upper()}_SQL"))
    assert_same_rows(got, expected)


def test_every_data_line_lands_exactly_once(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{base}/export_lines.parquet")
    data_lines = lines.where("line_no > 1").select("export_file", "line_no").distinct().count()
    staged = exports.load_rental_export(spark, base).count()
    quarantined = exports.quarantine_malformed_lines(spark, base).count()
    assert staged + quarantined == data_lines


def test_rerun_loads_no_file_twice(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{base}/export_lines.parquet")
    store = ExportStore(str(tmp_path / "store"))
    first = load(spark, store, lines, "r1").count()
    assert first > 0
    before = sorted(rows_of_spark(read_staging(spark, store)), key=str)
    second = load(spark, store, lines, "r2").count()
    assert second == 0
    assert sorted(rows_of_spark(read_staging(spark, store)), key=str) == before


def test_repeating_a_load_id_replaces_its_output(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{base}/export_lines.parquet")
    store = ExportStore(str(tmp_path / "store"))
    load(spark, store, lines, "b1")
    once = read_staging(spark, store).count(), read_quarantine(spark, store).count()
    load(spark, store, lines, "b1")
    assert (read_staging(spark, store).count(), read_quarantine(spark, store).count()) == once


def test_file_split_over_two_loads_equals_one_load(spark, tmp_path):
    # Delivered lines made up for the test; the last one ends in two carriage returns.
    names = ["bookCode", "bookDate", *[f"f{k}" for k in range(3, 23)], "costPerRental"]
    good = "1,2/3/2025,1,CA,5,A,B,1,2,C,D,10.00,AAA,Site,9,1,A,10,9.50,3/3/2025,5/3/2025,2,19.00"
    bad = good.replace("2/3/2025", "31/2/2025", 1)
    text = [",".join(names), good, bad, good, good + "\r\r"]
    lines = spark.createDataFrame([("f.csv", k, t) for k, t in enumerate(text, 1)], "export_file string, line_no bigint, line string")
    lines = lines.withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    whole = ExportStore(str(tmp_path / "whole"))
    load(spark, whole, lines, "one")
    expected = rows_of_spark(read_staging(spark, whole)), rows_of_spark(read_quarantine(spark, whole))
    assert len(expected[0]) == 2
    assert sorted((r[1], r[4]) for r in expected[1]) == [(3, "bookDate"), (5, "costPerRental")]
    for cut in (2, 4):
        store = ExportStore(str(tmp_path / f"cut-{cut}"))
        load(spark, store, lines.where(F.col("line_no") < cut), "a")
        load(spark, store, lines.where(F.col("line_no") >= cut), "b")
        load(spark, store, lines, "again")
        assert_same_rows(rows_of_spark(read_staging(spark, store)), expected[0])
        assert_same_rows(rows_of_spark(read_quarantine(spark, store)), expected[1])
