"""Typed catalog tables in two namespaces: declare, insert, copy, scan, rerun."""

from __future__ import annotations

import uuid

from bivouac.model import OPERATIONAL_SPECS, WAREHOUSE_SPECS
import pytest

from bivouac.operators import normalize
from bivouac.plans import tables
from bivouac.sources import catalog
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_layers_in_two_namespaces(spark, data_root, tmp_path):
    suffix = uuid.uuid4().hex[:8]
    ops, dw = f"ops_{suffix}", f"dw_{suffix}"
    catalog.create_namespace(spark, ops, str(tmp_path / "ops"))
    catalog.create_namespace(spark, dw, str(tmp_path / "dw"))
    for spec in OPERATIONAL_SPECS.values():
        catalog.create_typed_table(spark, ops, spec)
    catalog.create_typed_table(spark, dw, WAREHOUSE_SPECS["dim_campsite"])
    staging = spark.read.parquet(f"{data_root}/sf0.001/rental_lines.parquet")
    tables = normalize.normalize_all(staging)
    for name, df in tables.items():
        # Columns in another order still land by name.
        catalog.insert_select(df.select(*reversed(df.columns)), f"{ops}.{name}")
    for name, df in tables.items():
        assert_same_rows(rows_of_spark(catalog.table_scan(spark, f"{ops}.{name}")), rows_of_spark(df))
    catalog.copy_table(spark, f"{ops}.campsite", f"{dw}.dim_campsite")
    catalog.copy_table(spark, f"{ops}.campsite", f"{dw}.dim_campsite")
    assert_same_rows(
        rows_of_spark(spark.table(f"{dw}.dim_campsite")), rows_of_spark(tables["campsite"])
    )


def test_partitioned_fact_table(spark, tmp_path):
    db = f"dwp_{uuid.uuid4().hex[:8]}"
    catalog.create_namespace(spark, db, str(tmp_path / "dw"))
    name = catalog.create_typed_table(spark, db, WAREHOUSE_SPECS["fact_reservation"], ["book_year"])
    schema = spark.table(name).schema
    assert schema["total_revenue"].dataType.simpleString() == "decimal(19,2)"
    assert schema.fieldNames()[-1] == "book_year"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["create_typed_table", "insert_select", "cross_namespace_copy", "table_scan"]
)
def test_round_trip_keeps_rows_and_types(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(tables, name)(spark, base)
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck(base), getattr(tables, f"{name.upper()}_SQL")))
