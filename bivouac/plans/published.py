"""The operational tables and the warehouse as named databases, loaded in spite of bad rows.

A validated build writes nothing when one row breaks a constraint. The jobs here load what can be
loaded: a bad row goes to a table beside its own, ``<table>_set_aside``, with the reason. All tables
of a run come into use together under their names (``bivouac.sources.releases``), so

    SELECT camp_code, sum(total_revenue) FROM warehouse.fact_reservation GROUP BY camp_code

reads the last complete run, whatever happens to the next one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import year_of_key
from bivouac.model import LIVE_TABLES, OPERATIONAL_SPECS, WAREHOUSE_SPECS
from bivouac.operators import normalize, repair
from bivouac.plans import star
from bivouac.plans.builds import warehouse_candidates
from bivouac.plans.live import (
    DIM_TIME_SQL,
    FACT_RESERVATION_SQL,
    MONTHLY_REVENUE_BY_CAMPSITE_SQL,
    PERSONS_ROLLUP_SQL,
    REVENUE_BY_CAMPSITE_CATEGORY_SQL,
    REVENUE_CUBE_SQL,
    TOP_CUSTOMERS_BY_VALUE_SQL,
)
from bivouac.session import shared_dir, stored
from bivouac.sources import read_table
from bivouac.sources.releases import Release

OPERATIONAL, WAREHOUSE, LEGACY = "operational", "warehouse", "legacy_operational"
SET_ASIDE = "set_aside"

# DuckDB statement of the published row counts.
PUBLISH_NAMED_LAYERS_SQL = f"""
WITH fact AS ({FACT_RESERVATION_SQL}),
judged AS (
    SELECT coalesce(
        cust_code IN (SELECT cust_code FROM camp_customer)
        AND camp_code IN (SELECT camp_code FROM campsite)
        AND cat_code IN (SELECT cat_code FROM spot_category), false) AS good
    FROM fact
)
{" UNION ALL ".join(f"SELECT 'operational' AS layer, '{t}' AS table_name, count(*) AS row_count, 0 AS set_aside FROM {t}" for t in LIVE_TABLES)}
UNION ALL SELECT 'warehouse', 'dim_time', count(*), 0 FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'warehouse', 'dim_customer', count(*), 0 FROM camp_customer
UNION ALL SELECT 'warehouse', 'dim_campsite', count(*), 0 FROM campsite
UNION ALL SELECT 'warehouse', 'dim_spot_category', count(*), 0 FROM spot_category
UNION ALL SELECT 'warehouse', 'fact_reservation', count(*) FILTER (good), count(*) FILTER (NOT good) FROM judged
"""


def publish_layers(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> None:
    """Publish the live dump's tables and the star schema built from them.

    The operational tables are stored as they are. The warehouse's rows are judged one by one; a fact
    row needs its row in every stored dimension.
    """
    release = Release(spark, [OPERATIONAL, WAREHOUSE], root)
    held = {name: release.write(OPERATIONAL, name, tables[name]) for name in LIVE_TABLES}
    candidates = warehouse_candidates(
        held["campsite"], held["spot_category"], held["spot"], held["camp_customer"], held["reservation"], held["reservation_detail"]
    )
    dimensions: dict[str, DataFrame] = {}
    for name, candidate in candidates.items():
        by_year = name == "fact_reservation"
        if by_year:  # its reasons are looked up one constraint at a time
            candidate = stored(candidate, name)
        judged = stored(repair.with_reason(candidate, WAREHOUSE_SPECS[name], dimensions), f"{name}-judged")
        good = judged.where("reason IS NULL").drop("reason")
        if by_year:
            good = good.withColumn("book_year", year_of_key("time_id"))
        dimensions[name] = release.write(WAREHOUSE, name, good, ["book_year"] if by_year else [])
        release.write(WAREHOUSE, f"{name}_{SET_ASIDE}", judged.where("reason IS NOT NULL"))
    release.commit()


def _publish_dump(spark: SparkSession, base: str) -> None:
    publish_layers(spark, {name: read_table(spark, base, name) for name in LIVE_TABLES}, f"{shared_dir(spark)}/databases")


def publish_named_layers(spark: SparkSession, base: str) -> DataFrame:
    """Publish the live dump and its warehouse; per table, the rows stored and those set aside."""
    _publish_dump(spark, base)
    counts = []
    for layer, names in ((OPERATIONAL, LIVE_TABLES), (WAREHOUSE, WAREHOUSE_SPECS)):
        for name in names:
            rows = [(name, 1)] + [(f"{name}_{SET_ASIDE}", 0)] * (layer == WAREHOUSE)
            for table, good in rows:
                counts.append(
                    spark.table(f"{layer}.{table}").agg(
                        F.lit(layer).alias("layer"),
                        F.lit(name).alias("table_name"),
                        (F.count("*") * good).alias("row_count"),
                        (F.count("*") * (1 - good)).alias("set_aside"),
                    )
                )
    found = counts[0]
    for df in counts[1:]:
        found = found.unionAll(df)
    return found.groupBy("layer", "table_name").agg(F.sum("row_count").alias("row_count"), F.sum("set_aside").alias("set_aside"))


# ---------------------------------------------------------------------------------------------
# Reports over the published warehouse

#: Each report's label columns and its measure.
REPORT_COLUMNS = {
    "top_customers_by_value": (["cust_name", "cust_surname"], "total_value"),
    "revenue_by_campsite_category": (["camp_name", "cat_code"], "total_value"),
    "monthly_revenue_by_campsite": (["camp_name", "month"], "total_value"),
    "persons_rollup": (["year_label", "camp_label", "category_label"], "total_persons"),
    "revenue_cube": (["year_label", "camp_label", "category_label"], "total_revenue"),
}


def _as_labels(report: str, of: str) -> str:
    labels, measure = REPORT_COLUMNS[report]
    texts = [f"CAST({c} AS VARCHAR)" for c in labels] + ["''"] * (3 - len(labels))
    return f"SELECT '{report}' AS report, {', '.join(f'{t} AS label_{k}' for k, t in enumerate(texts, 1))}, CAST({measure} AS DECIMAL(19, 2)) AS value FROM ({of})"


# DuckDB statement of the reports: as over the dump, without the bookings of customers it doesn't hold.
STORED_WAREHOUSE_REPORTS_SQL = " UNION ALL ".join(
    _as_labels(
        name,
        "WITH reservation AS (SELECT * FROM main.reservation WHERE cust_code IN (SELECT cust_code FROM camp_customer)) "
        f"SELECT * FROM ({sql})",
    )
    for name, sql in {
        "top_customers_by_value": TOP_CUSTOMERS_BY_VALUE_SQL,
        "revenue_by_campsite_category": REVENUE_BY_CAMPSITE_CATEGORY_SQL,
        "monthly_revenue_by_campsite": MONTHLY_REVENUE_BY_CAMPSITE_SQL,
        "persons_rollup": PERSONS_ROLLUP_SQL,
        "revenue_cube": REVENUE_CUBE_SQL,
    }.items()
)


def warehouse_reports(spark: SparkSession) -> DataFrame:
    """Every warehouse report over the published tables: ``(report, label_1, label_2, label_3, value)``."""
    tables = {name: spark.table(f"{WAREHOUSE}.{name}") for name in WAREHOUSE_SPECS}
    found = None
    for name, (labels, measure) in REPORT_COLUMNS.items():
        texts: list[Column] = [F.col(c).cast("string") for c in labels]
        texts += [F.lit("")] * (3 - len(labels))
        rows = star.STAR_REPORTS[name](tables).select(
            F.lit(name).alias("report"),
            *(t.alias(f"label_{k}") for k, t in enumerate(texts, 1)),
            F.col(measure).cast("decimal(19,2)").alias("value"),
        )
        found = rows if found is None else found.unionAll(rows)
    return found


def stored_warehouse_reports(spark: SparkSession, base: str) -> DataFrame:
    """Publish the live dump and its warehouse, then answer the reports from the published tables."""
    _publish_dump(spark, base)
    return warehouse_reports(spark)


# ---------------------------------------------------------------------------------------------
# Legacy lines, repaired


def publish_repaired(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Load legacy lines into the eight operational tables, repaired parents first.

    See ``bivouac.operators.repair.settled`` for the rules. Every table can be read by name in the
    database ``legacy_operational``, and so can the rows that it lost, in ``<table>_set_aside``.
    Returns per table the rows stored, those refused, those outvoted and the stored rows that lost a
    reference.
    """
    release = Release(spark, [LEGACY], root)
    kept: dict[str, DataFrame] = {}
    reports = []
    for name, spec in OPERATIONAL_SPECS.items():
        if name == "reservation_detail":
            versions = normalize.merge_stays(staging).withColumnRenamed("merged_lines", "lines")
        else:
            versions = staging.groupBy(*spec.columns).agg(F.count("*").alias("lines"))
        judged = stored(repair.settled(stored(versions, f"{name}-versions"), spec, kept), f"{name}-settled")
        kept[name] = release.write(LEGACY, name, judged.where("reason IS NULL").select(*spec.columns))
        release.write(LEGACY, f"{name}_{SET_ASIDE}", judged.where("reason IS NOT NULL").drop("cleared"))
        counts = judged.agg(
            F.count_if(F.col("reason").isNull()),
            F.count_if(F.col("reason") != repair.OUTVOTED),
            F.count_if(F.col("reason") == repair.OUTVOTED),
            F.count_if("cleared"),
        )
        reports.append((name, *counts.first()))
    release.commit()
    return spark.createDataFrame(reports, "table_name string, row_count bigint, dropped bigint, outvoted bigint, cleared bigint")


def load_repaired_operational_layer(spark: SparkSession, base: str) -> DataFrame:
    """The legacy rental lines, repaired and published."""
    return publish_repaired(spark, read_table(spark, base, "rental_lines"), f"{shared_dir(spark)}/databases")
