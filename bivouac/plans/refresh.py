"""End-to-end refresh and the upsert of legacy tables into the live ones.

``full_refresh`` runs the whole workload as named steps under one root folder: load delivered
files, store staging and the tables normalised from it, build the operational layer, store the live
fact, build the warehouse from it, store the legacy fact (each fact once, by booking year) and write
every report, the warehouse reports over the stored facts. Each finished step records a row in a step
log (a Parquet table under the root). Rerunning with the same root skips the steps already logged, so a
run stopped or failed part-way resumes at the first unfinished step; every step overwrites its own
output, so redoing an unlogged step never duplicates data.

``merge_into_live`` upserts the operational tables derived from legacy lines into the live dump
tables. The live dump holds current values, so on a key present in both the live row wins; a key
only in the legacy tables is inserted, taking the version from the most recent legacy line.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.model import OPERATIONAL_SPECS, RENTAL_LINE_NAMES
from bivouac.operators import normalize, reports
from bivouac.plans import builds, legacy, live, star
from bivouac.session import run_dir
from bivouac.sources import read_table, write_table
from bivouac.sources.export_store import ExportStore, load, read_staging
from bivouac.sources.tables import nothing_stored

STEP_LOG = "_steps"

# Reports over the live dump's operational tables written by a full refresh: name and job.
OPERATIONAL_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "reservations_by_payment_method": live.reservations_by_payment_method,
    "top_employees_with_ties": live.top_employees_with_ties,
    "single_category_reservations": live.single_category_reservations,
    "customer_reservations_in_year": live.customer_reservations_in_year,
    "revenue_by_campsite": live.revenue_by_campsite,
    "employee_ranking": live.employee_ranking,
    "revenue_reconciliation": live.revenue_reconciliation,
}


def _done_steps(spark: SparkSession, root: str) -> set[str]:
    try:
        rows = spark.read.parquet(f"{root}/{STEP_LOG}").select("step").distinct().collect()
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return set()
    return {r["step"] for r in rows}


def _log_step(spark: SparkSession, root: str, step: str, rows: int, seconds: float) -> None:
    record = spark.createDataFrame(
        [(step, rows, round(seconds, 3), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "step string, rows bigint, seconds double, finished_at timestamp",
    )
    record.write.mode("overwrite").parquet(f"{root}/{STEP_LOG}/name={step}")


def full_refresh(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Run (or resume) every step of the workload under ``root``; return the step log."""
    done = _done_steps(spark, root)
    store = ExportStore(f"{root}/landing")

    def count(path: str) -> int:
        return spark.read.parquet(path).count()

    def load_exports() -> int:
        return load(spark, store, read_table(spark, base, "export_lines"), "full").count()

    def stage() -> int:
        lines = read_table(spark, base, "rental_lines").select(*RENTAL_LINE_NAMES).unionByName(
            read_staging(spark, store).select(*RENTAL_LINE_NAMES)
        )
        write_table(lines, f"{root}/staging")
        # The build, the legacy fact and every legacy report read these tables.
        for name, table in normalize.normalize_all(spark.read.parquet(f"{root}/staging")).items():
            write_table(table, f"{root}/normalized/{name}")
        return count(f"{root}/staging")

    def staged_tables() -> dict[str, DataFrame]:
        return {name: spark.read.parquet(f"{root}/normalized/{name}") for name in normalize.NORMALIZERS}

    def operational() -> int:
        out = builds.validated_write(
            spark, staged_tables(), OPERATIONAL_SPECS, f"{root}/operational", are_stored=True
        )
        write_table(out, f"{root}/checks/operational_build")
        return count(f"{root}/checks/operational_build")

    def star_build() -> int:
        t = {n: read_table(spark, base, n) for n in (
            "campsite", "spot_category", "spot", "camp_customer", "reservation", "reservation_detail"
        )}
        candidates = builds.warehouse_candidates(
            t["campsite"], t["spot_category"], t["spot"], t["camp_customer"], t["reservation"],
            t["reservation_detail"],
        )
        candidates["fact_reservation"] = spark.read.parquet(f"{root}/fact")
        out = builds.build_star(spark, candidates, root)
        write_table(out, f"{root}/checks/warehouse_build")
        return count(f"{root}/checks/warehouse_build")

    def live_fact() -> int:
        fact = live.fact_reservation(spark, base)
        return star.store_fact(fact, f"{root}/fact").count()

    def legacy_fact() -> int:
        return star.store_fact(legacy.legacy_fact(staged_tables()), f"{root}/legacy_fact").count()

    def live_star() -> dict[str, DataFrame]:
        return star.live_star(spark, base, spark.read.parquet(f"{root}/fact"))

    def legacy_star() -> dict[str, DataFrame]:
        return star.normalized_star(staged_tables(), spark.read.parquet(f"{root}/legacy_fact"))

    def legacy_revenue_by_campsite() -> DataFrame:
        t = staged_tables()
        return reports.revenue_by_campsite(
            t["reservation_detail"], t["spot"], t["spot_category"], t["campsite"]
        )

    steps: list[tuple[str, Callable[[], int]]] = [
        ("load_exports", load_exports),
        ("stage", stage),
        ("operational", operational),
        ("fact", live_fact),
        ("warehouse", star_build),
        ("legacy_fact", legacy_fact),
    ]
    # Warehouse reports read the stored facts, so the fact joins run once per refresh rather
    # than once per report; the legacy ones cover every staged line, exports included.
    outputs: list[tuple[str, Callable[[], DataFrame]]] = [
        (name, lambda job=job: job(spark, base)) for name, job in OPERATIONAL_REPORTS.items()
    ]
    for name, job in star.STAR_REPORTS.items():
        outputs.append((name, lambda job=job: job(live_star())))
        outputs.append((f"legacy_{name}", lambda job=job: job(legacy_star())))
    outputs.append(("legacy_revenue_by_campsite", legacy_revenue_by_campsite))
    for name, build in outputs:
        def report(build=build, name=name) -> int:
            write_table(build(), f"{root}/reports/{name}")
            return count(f"{root}/reports/{name}")

        steps.append((f"report_{name}", report))

    for name, step in steps:
        if name in done:
            continue
        start = time.perf_counter()
        rows = step()
        _log_step(spark, root, name, rows, time.perf_counter() - start)
    return spark.read.parquet(f"{root}/{STEP_LOG}").select("step", "rows", "seconds", "finished_at")


def full_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """Run every step of the workload into a fresh folder; return the step log."""
    return full_refresh(spark, base, run_dir(spark, "full-refresh"))


# ---------------------------------------------------------------------------------------------
# Upsert of legacy-derived tables into the live dump

# Live table holding each operational table.
LIVE_TABLE_OF = {
    "campsite": "campsite",
    "spot_category": "spot_category",
    "spot": "spot",
    "customer": "camp_customer",
    "employee": "employee",
    "payment_method": "payment_method",
    "reservation": "reservation",
    "reservation_detail": "reservation_detail",
}


def latest_versions(staging: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """One version per key: the one on the most recent line (by booking date, then values).

    ``max_by`` is a partial aggregate, so a key on a large share of the lines costs one row per
    task before the shuffle.
    """
    values = [c for c in columns if c not in key]
    non_null_key = F.lit(True)
    for k in key:
        non_null_key = non_null_key & F.col(k).isNotNull()
    if not values:
        return staging.where(non_null_key).select(*key).distinct()
    order = F.struct(
        F.col("book_date").isNotNull(),
        F.coalesce(F.col("book_date"), F.lit(dt.date(1970, 1, 1))),
        *[F.col(v) for v in values],
    )
    picked = (
        staging.where(non_null_key)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*values), order).alias("_v"))
    )
    return picked.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def resolved_legacy(staging: DataFrame) -> dict[str, DataFrame]:
    """Legacy operational tables with one row per non-NULL key."""
    out = {}
    for name, spec in OPERATIONAL_SPECS.items():
        if name == "reservation_detail":
            out[name] = normalize.normalize_reservation_detail(staging).where(
                F.col("book_code").isNotNull()
                & F.col("camp_code").isNotNull()
                & F.col("emp_no").isNotNull()
            )
        else:
            out[name] = latest_versions(staging, list(spec.columns), list(spec.key))
    return out


def merge_into_live(
    spark: SparkSession, staging: DataFrame, live_tables: dict[str, DataFrame], folder: str
) -> DataFrame:
    """Write live rows plus legacy rows of new keys per table; report the counts."""
    resolved = resolved_legacy(staging)
    summaries = []
    for name, spec in OPERATIONAL_SPECS.items():
        key = list(spec.key)
        current = live_tables[name].select(*spec.columns)
        incoming = resolved[name].select(*spec.columns)
        new_rows = incoming.join(current.select(*key), key, "left_anti")
        write_table(current.unionByName(new_rows), f"{folder}/{name}")
        merged = spark.read.parquet(f"{folder}/{name}")
        collisions = incoming.join(current.select(*key).distinct(), key, "left_semi")
        summaries.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                F.lit(current.count()).cast("bigint").alias("live_rows"),
                F.lit(incoming.count()).cast("bigint").alias("legacy_keys"),
                F.lit(collisions.count()).cast("bigint").alias("collisions"),
                F.lit(merged.count()).cast("bigint").alias("merged_rows"),
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.withColumn("inserted", F.col("merged_rows") - F.col("live_rows"))


def merge_legacy_into_operational(spark: SparkSession, base: str) -> DataFrame:
    """Upsert legacy-derived operational tables into the live dump tables, in a fresh folder."""
    live_tables = {n: read_table(spark, base, t) for n, t in LIVE_TABLE_OF.items()}
    staging = read_table(spark, base, "rental_lines").select(*RENTAL_LINE_NAMES)
    return merge_into_live(spark, staging, live_tables, f"{run_dir(spark, 'merged')}/operational")

