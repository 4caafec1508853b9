"""Catalog round trips: typed table declarations, inserts, copies between namespaces, scans.

Each job stores real input in catalog tables of a fresh namespace (located under the session's
shared folder) and returns what the catalog then holds, so the stored rows can be compared with
their source. The operational and warehouse layers use the same calls when they are kept as
catalog tables rather than plain folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bivouac.model import OPERATIONAL_SPECS, WAREHOUSE_SPECS
from bivouac.operators import normalize
from bivouac.plans.legacy import NORMALIZE_RESERVATION_DETAIL_SQL
from bivouac.session import run_dir
from bivouac.sources import catalog, read_table

# DuckDB statements of what each round trip stores.
CREATE_TYPED_TABLE_SQL = "SELECT book_code, book_date, cust_code, staff_no, pay_code FROM reservation"
INSERT_SELECT_SQL = NORMALIZE_RESERVATION_DETAIL_SQL
CROSS_NAMESPACE_COPY_SQL = "SELECT camp_code, camp_name, num_of_emp FROM campsite"
TABLE_SCAN_SQL = "SELECT cust_code, cust_name, cust_surname, cust_phone FROM camp_customer"


def _namespace(spark: SparkSession, layer: str) -> str:
    """A new database for one run, stored under the shared folder."""
    name = f"{layer}_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, name, run_dir(spark, name))
    return name


def create_typed_table(spark: SparkSession, base: str) -> DataFrame:
    """The dump's bookings stored in a declared table of fixed types, as the catalog holds them."""
    ops = _namespace(spark, "ops")
    table = catalog.create_typed_table(spark, ops, OPERATIONAL_SPECS["reservation"])
    catalog.insert_select(read_table(spark, base, "reservation"), table)
    return spark.table(table)


def insert_select(spark: SparkSession, base: str) -> DataFrame:
    """The merged legacy detail lines inserted into their declared table, columns matched by name.

    The extract is handed over with its columns in reverse order; the insert still places each
    column by name and converts it to the declared type.
    """
    ops = _namespace(spark, "ops")
    table = catalog.create_typed_table(spark, ops, OPERATIONAL_SPECS["reservation_detail"])
    detail = normalize.normalize_reservation_detail(read_table(spark, base, "rental_lines"))
    catalog.insert_select(detail.select(*reversed(detail.columns)), table)
    return spark.table(table)


def cross_namespace_copy(spark: SparkSession, base: str) -> DataFrame:
    """Sites stored in the operational namespace, then copied into the warehouse namespace."""
    ops, dw = _namespace(spark, "ops"), _namespace(spark, "dw")
    source = catalog.create_typed_table(spark, ops, OPERATIONAL_SPECS["campsite"])
    target = catalog.create_typed_table(spark, dw, WAREHOUSE_SPECS["dim_campsite"])
    catalog.insert_select(read_table(spark, base, "campsite"), source)
    catalog.copy_table(spark, source, target)
    return catalog.table_scan(spark, target)


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row and column of the stored customer table, read back from the catalog."""
    ops = _namespace(spark, "ops")
    table = catalog.create_typed_table(spark, ops, OPERATIONAL_SPECS["customer"])
    catalog.insert_select(read_table(spark, base, "camp_customer"), table)
    return catalog.table_scan(spark, table)
