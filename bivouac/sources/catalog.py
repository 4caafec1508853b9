"""Catalog tables: typed table declarations, inserts and copies between namespaces.

The operational and warehouse layers can also live as catalog tables in two databases. Tables are
declared once with a fixed schema (never inferred) and filled with ``insertInto``, which matches
columns by position after ``DataFrame.to`` has reordered and cast them to the declared schema by
name. Every declared column is nullable, because ``to`` refuses a nullable input column for a
non-nullable field; required columns are enforced by the check jobs instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bivouac.model import RENTAL_LINE_SCHEMA, TableSpec

# Types of every column that occurs in the operational and warehouse tables.
COLUMN_TYPES: dict[str, T.DataType] = {
    **{f.name: f.dataType for f in RENTAL_LINE_SCHEMA.fields},
    "time_id": T.IntegerType(),
    "full_date": T.DateType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "day": T.IntegerType(),
    "quarter": T.IntegerType(),
    "total_reservations": T.IntegerType(),
    "total_revenue": T.DecimalType(19, 2),
    "total_persons": T.IntegerType(),
    "book_year": T.IntegerType(),
}


def table_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, COLUMN_TYPES[c], True) for c in columns])


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def create_typed_table(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    partition_by: Sequence[str] = (),
) -> str:
    """Declare an empty Parquet table for ``spec`` (plus partition columns); return its name."""
    name = f"{database}.{spec.name}"
    schema = table_schema([*spec.columns, *[c for c in partition_by if c not in spec.columns]])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioned}")
    return name


def insert_select(df: DataFrame, table: str, overwrite: bool = True) -> None:
    """Insert a query result into ``table``, converting columns to its declared types.

    ``overwrite`` replaces the table's rows (a rerun replaces, never appends); on a partitioned
    table under dynamic partition overwrite only the partitions present are replaced.
    """
    target = df.sparkSession.table(table)
    df.to(target.schema).write.insertInto(table, overwrite=overwrite)


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Fill ``target`` with every row of ``source``, possibly in another database."""
    insert_select(spark.table(source), target)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a stored table."""
    return spark.table(table)
