"""Validated layer builds and physical layouts.

Both builds follow the same protocol: compute every candidate table of the layer, count the rows
that break a declared constraint, and write the whole layer only when every count is zero. Only
the per-table counts reach the driver. A layer's new tables come into use together, so a rerun
replaces the previous ones, and a build that is refused or stops midway leaves them in use.
``read_layer`` and ``name_layer`` in ``bivouac.sources`` read a built layer back.

The operational and warehouse layers live in separate namespaces (sibling folders of one root).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import year_of_key
from bivouac.model import OPERATIONAL_SPECS, RENTAL_LINE_NAMES, WAREHOUSE_SPECS, TableSpec
from bivouac.operators import checks, normalize, warehouse
from bivouac.session import run_dir
from bivouac.sources import read_layer, read_table, write_layer, write_table

BUILD_COLUMNS = ["table_name", "row_count", "violations", "written"]

# DuckDB statements of the layouts' read-back: the stored rows are exactly the input rows.
LAYOUT_BY_DATE_SQL = "SELECT book_code, book_date, cust_code, staff_no, pay_code FROM reservation"
LAYOUT_BY_JOIN_KEY_SQL = (
    "SELECT book_code, camp_code, emp_no, start_date, end_date, no_pers FROM reservation_detail"
)


def validated_write(
    spark: SparkSession,
    candidates: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    folder: str,
    partition_by: Mapping[str, list[str]] | None = None,
    parent_keys: Mapping[str, list[str]] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    are_stored: bool = False,
) -> DataFrame:
    """Validate a whole layer, write it only if clean, and report per table.

    Foreign keys are checked against ``parents`` when given, else within the layer. Candidates
    are cached while they are both validated and written, unless they ``are_stored`` tables; a lost
    cached block is recomputed from lineage, so the cache never changes a result.
    """
    cached = {n: df if are_stored else df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in candidates.items()}
    try:
        counts = checks.layer_violations(cached, specs, parent_keys, parents).collect()
        clean = all(r["violations"] == 0 for r in counts)
        if clean:
            write_layer(cached, folder, partition_by)
    finally:
        if not are_stored:
            for df in cached.values():
                df.unpersist()
    rows = [(r["table_name"], r["row_count"], r["violations"], clean) for r in counts]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, violations bigint, written boolean"
    )


def store_staging(spark: SparkSession, staging: DataFrame, folder: str) -> DataFrame:
    """Store staging once as Parquet and return the stored copy, which every extract reads."""
    path = f"{folder.rstrip('/')}/staging"
    write_table(staging.select(*RENTAL_LINE_NAMES), path)
    return spark.read.parquet(path)


def build_operational(
    spark: SparkSession, staging: DataFrame, root: str, staging_is_stored: bool = False
) -> DataFrame:
    """Normalise staging into the eight operational tables under ``root/operational``.

    Staging is first stored once as Parquet under ``root`` unless it already is a stored table
    (``staging_is_stored``); every extract then reads the stored copy.
    """
    stored = staging if staging_is_stored else store_staging(spark, staging, root)
    candidates = normalize.normalize_all(stored)
    return validated_write(spark, candidates, OPERATIONAL_SPECS, f"{root.rstrip('/')}/operational")


def build_operational_layer(spark: SparkSession, base: str) -> DataFrame:
    """Validated operational layer from the legacy rental lines, into a fresh folder."""
    return build_operational(spark, read_table(spark, base, "rental_lines"), run_dir(spark, "operational"))


def validated_loads(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Load each operational table on its own, parents first, writing only the clean ones.

    Unlike the all-or-nothing layer build, a table that breaks a constraint is refused alone and
    the others are still written. Foreign keys are checked against the parent rows actually
    stored, so a refused parent leaves its table empty and every non-NULL reference to it then
    fails: the children of a refused parent are refused too, as in a database that loads one
    table at a time.
    """
    stored = store_staging(spark, staging, root)
    candidates = normalize.normalize_all(stored)
    folder = f"{root.rstrip('/')}/operational"
    loaded: dict[str, DataFrame] = {}
    reports = []
    for name, spec in OPERATIONAL_SPECS.items():
        candidate = candidates[name]
        report = validated_write(
            spark, {name: candidate}, {name: spec}, folder, parents=loaded
        ).collect()[0]
        written = report["written"]
        loaded[name] = (
            read_layer(spark, folder)[name]
            if written
            else spark.createDataFrame([], candidate.schema)
        )
        reports.append(tuple(report))
    return spark.createDataFrame(
        reports, "table_name string, row_count bigint, violations bigint, written boolean"
    )


def validated_load(spark: SparkSession, base: str) -> DataFrame:
    """Table-by-table validated loads of the legacy extracts, into a fresh folder."""
    return validated_loads(spark, read_table(spark, base, "rental_lines"), run_dir(spark, "loads"))


def warehouse_candidates(
    campsite: DataFrame,
    spot_category: DataFrame,
    spot: DataFrame,
    customer: DataFrame,
    reservation: DataFrame,
    detail: DataFrame,
) -> dict[str, DataFrame]:
    """The four dimensions and the fact of the star schema."""
    return {
        "dim_time": warehouse.dim_time(reservation),
        "dim_customer": warehouse.dim_customer(customer),
        "dim_campsite": warehouse.dim_campsite(campsite),
        "dim_spot_category": warehouse.dim_spot_category(spot_category),
        "fact_reservation": warehouse.fact_reservation(reservation, detail, spot, spot_category),
    }


def build_star(spark: SparkSession, candidates: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Validate and write the star under ``root/warehouse``; the fact is partitioned by year."""
    tables = dict(candidates)
    tables["fact_reservation"] = tables["fact_reservation"].withColumn(
        "book_year", year_of_key("time_id")
    )
    return validated_write(
        spark,
        tables,
        WAREHOUSE_SPECS,
        f"{root.rstrip('/')}/warehouse",
        partition_by={"fact_reservation": ["book_year"]},
    )


def build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Validated star schema from the live dump, into a fresh folder."""
    t = {n: read_table(spark, base, n) for n in (
        "campsite", "spot_category", "spot", "camp_customer", "reservation", "reservation_detail"
    )}
    candidates = warehouse_candidates(
        t["campsite"], t["spot_category"], t["spot"], t["camp_customer"], t["reservation"],
        t["reservation_detail"],
    )
    return build_star(spark, candidates, run_dir(spark, "star"))


# ---------------------------------------------------------------------------------------------
# Physical layouts


def write_by_year(df: DataFrame, date_column: str, path: str) -> None:
    """Store ``df`` partitioned by the calendar year of ``date_column``.

    Range partitioning on the date gives each writer task a contiguous slice of dates, so a task
    writes into one or two year folders, a busy year is split across tasks rather than landing on
    one, and sorting within tasks keeps Parquet min/max statistics tight for date filters. Without
    a fixed count, adaptive execution merges small slices, so the data's size sets the task count.
    """
    (
        df.withColumn("book_year", F.year(F.col(date_column)))
        .repartitionByRange(F.col(date_column))
        .sortWithinPartitions(date_column)
        .write.mode("overwrite")
        .partitionBy("book_year")
        .parquet(path)
    )


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Rows of one booking year; the filter on the partition column prunes other years' files."""
    return spark.read.parquet(path).where(F.col("book_year") == year)


def layout_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Bookings rewritten partitioned by booking year, read back unchanged."""
    reservation = read_table(spark, base, "reservation")
    path = f"{run_dir(spark, 'by-date')}/reservation"
    write_by_year(reservation, "book_date", path)
    return spark.read.parquet(path).select(*reservation.columns)


# Join keys of the revenue and customer reports.
JOIN_KEY_LAYOUT = {
    "reservation_detail": ["camp_code", "emp_no"],
    "spot": ["camp_code", "emp_no"],
    "reservation": ["cust_code"],
    "camp_customer": ["cust_code"],
}


def write_bucketed(
    spark: SparkSession, tables: Mapping[str, DataFrame], layout: Mapping[str, list[str]],
    location: str, buckets: int,
) -> str:
    """Save tables bucketed and sorted on their join keys in a new catalog database.

    Tables bucketed on the same key with the same bucket count join with no shuffle. Rows are first
    gathered by bucket, so a bucket is one file; adaptive execution splits one that a frequent key has
    made large into several, each written by a task of its own. Returns the database name.
    """
    database = f"layout_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    for name, df in tables.items():
        key = layout[name]
        (
            df.hint("rebalance", buckets, *key)
            .write.mode("overwrite")
            .bucketBy(buckets, *key)
            .sortBy(*key)
            .format("parquet")
            .saveAsTable(f"{database}.{name}")
        )
    return database


#: Rows of the largest table in one bucket, about 100 MB of Parquet.
BUCKET_ROWS = 5_000_000


def bucket_count(tables: Mapping[str, DataFrame], rows: int = BUCKET_ROWS) -> int:
    """A power of two that gives the largest table about ``rows`` rows a bucket, at least 8."""
    most = max(df.count() for df in tables.values())
    return max(8, 1 << max(0, -(-most // rows) - 1).bit_length())


def layout_by_join_key(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Details, spots, bookings and customers stored on their join keys; details read back."""
    tables = {name: read_table(spark, base, name) for name in JOIN_KEY_LAYOUT}
    buckets = buckets or bucket_count(tables)
    database = write_bucketed(spark, tables, JOIN_KEY_LAYOUT, run_dir(spark, "by-key"), buckets)
    return spark.table(f"{database}.reservation_detail").select(*tables["reservation_detail"].columns)
