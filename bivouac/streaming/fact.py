"""Incremental refresh of the legacy-format reservation fact as export files arrive.

The fact is stored partitioned by booking month (``book_month``, ``yyyymm``). Its inputs are the normalised tables of legacy
rental lines plus every loaded delivered line, kept as a *normalisation state* (see
``aggregates.normalization_state``): distinct header, spot and category versions, and mergeable
stay partials per detail key. The state of the legacy lines is computed once. Delivered lines go to
a landing store first, and each micro-batch receives the state of the lines that it added there.

A fact row's month is its booking header's month, so a month's fact rows depend only on that
month's headers, their details and the spots and categories those details use. Each micro-batch therefore

1. appends its state rows to a changelog partition named by the micro-batch id;
2. finds the affected bookings: changed detail keys and header versions, plus bookings with a
   detail on a spot, or a spot of a category, that gained a version not known before the batch;
3. finds the booking months of those bookings' headers (the only values that reach the driver,
   at most twelve per calendar year); and
4. recomputes the fact of exactly those months from the merged state and replaces only those
   month partitions (dynamic partition overwrite). Other months' files are not touched.

Every step is a pure function of the legacy state and the changelog up to the micro-batch, so a
micro-batch replayed after a failure rewrites the same partitions with the same rows, and the
streaming checkpoint makes a restart resume where it stopped. Lines of replayed files are in the
landing store already and are not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bivouac.model import RENTAL_LINE_NAMES
from bivouac.operators import warehouse
from bivouac.plans.exports import LOADED_CTES_SQL
from bivouac.plans.legacy import NORMALIZED_NAMES, normalized_ctes
from bivouac.plans.live import FACT_CTE
from bivouac.session import run_dir
from bivouac.sources import read_table
from bivouac.streaming.aggregates import STATE_KEY, merge_states, normalization_state, state_tables
from bivouac.streaming.ingest import start_ingest
from bivouac.streaming.source import (
    batch_partition,
    run_until_caught_up,
    table_glob,
)

PERIOD = "book_month"

# DuckDB statement of the final fact: a full rebuild over legacy and delivered lines together.
INCREMENTAL_FACT_REFRESH_SQL = (
    LOADED_CTES_SQL
    + ", all_lines AS (SELECT "
    + ", ".join(RENTAL_LINE_NAMES)
    + " FROM rental_lines UNION ALL SELECT "
    + ", ".join(RENTAL_LINE_NAMES)
    + " FROM loaded),\n"
    + ",\n".join(normalized_ctes("all_lines") + [FACT_CTE.format(**NORMALIZED_NAMES)])
    + "\nSELECT * FROM fact"
)


def _month(date: str = "book_date"):
    return (F.year(date) * 100 + F.month(date)).cast("int")


def _month_of_key(time_id: str = "time_id"):
    return F.floor(F.col(time_id) / 100).cast("int")


def fact_for_months(tables: dict[str, DataFrame], months: list[int | None]) -> DataFrame:
    """The fact rows of the given booking months (``None`` for headers without a date)."""
    known = [m for m in months if m is not None]
    keep = _month().isin(known) if known else F.lit(False)
    if None in months:
        keep = keep | F.col("book_date").isNull()
    headers = tables["reservation"].where(keep)
    fact = warehouse.fact_reservation(
        headers, tables["reservation_detail"], tables["spot"], tables["spot_category"]
    )
    return fact.withColumn(PERIOD, _month_of_key())


def write_months(fact: DataFrame, path: str) -> None:
    """Replace only the month partitions present in ``fact``."""
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD)
        .parquet(path)
    )


def affected_months(changed: DataFrame, tables: dict[str, DataFrame]) -> list[int | None]:
    """Booking months whose fact rows can differ after ``changed`` state rows were applied."""
    kind = F.col("kind")
    direct = changed.where(kind.isin("detail", "reservation")).select("book_code")
    spots = changed.where(kind == "spot").select("camp_code", "emp_no")
    cats = changed.where(kind == "category").select("cat_code")
    spots = spots.unionByName(
        tables["spot"].join(cats, "cat_code", "left_semi").select("camp_code", "emp_no")
    )
    via_spots = (
        tables["reservation_detail"].join(spots, ["camp_code", "emp_no"], "left_semi")
        .select("book_code")
    )
    bookings = direct.unionByName(via_spots).distinct()
    months = (
        tables["reservation"]
        .join(bookings, "book_code", "left_semi")
        .select(_month().alias("m"))
        .distinct()
    )
    return [r["m"] for r in months.collect()]


def new_versions(changed: DataFrame, known: DataFrame) -> DataFrame:
    """``changed`` without the spot and category versions that ``known`` already holds.

    A delivered line touches its spot and category whether or not it says anything new about them.
    """
    versions = F.col("kind").isin("spot", "category")
    before = known.where(versions).select(*[F.col(c).alias(f"_{c}") for c in STATE_KEY])
    same = F.lit(True)
    for c in STATE_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return changed.where(~versions).unionByName(changed.where(versions).join(before, same, "left_anti"))


class FactRefresher:
    """``foreachBatch`` handler that keeps the stored fact equal to a full rebuild."""

    def __init__(self, base_state: DataFrame, changelog: str, fact_path: str, schema: T.StructType):
        self.base_state = base_state
        self.changelog = changelog
        self.fact_path = fact_path
        self.schema = schema

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(batch_partition(self.changelog, batch_id))
        delivered = spark.read.schema(self.schema).parquet(self.changelog).select(*self.schema.names)
        logged = spark.read.parquet(batch_partition(self.changelog, batch_id))
        tables = state_tables(merge_states(self.base_state, delivered))
        earlier = (
            spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())]))
            .parquet(self.changelog)
            .where(F.col("batch") < batch_partition("", batch_id).partition("=")[2])
        )
        known = self.base_state.select(*STATE_KEY).unionByName(earlier.select(*STATE_KEY))
        months = affected_months(new_versions(logged, known), tables)
        if months:
            write_months(fact_for_months(tables, months), self.fact_path)


def initial_build(spark: SparkSession, staging: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """Store the legacy lines' normalisation state and the full fact; return both locations."""
    state_path = f"{folder}/legacy_state"
    fact_path = f"{folder}/fact"
    normalization_state(staging.select(*RENTAL_LINE_NAMES)).write.mode("overwrite").parquet(
        state_path
    )
    base_state = spark.read.parquet(state_path)
    tables = state_tables(base_state)
    fact = warehouse.fact_reservation(
        tables["reservation"], tables["reservation_detail"], tables["spot"], tables["spot_category"]
    ).withColumn(PERIOD, _month_of_key())
    fact.write.mode("overwrite").partitionBy(PERIOD).parquet(fact_path)
    return base_state, fact_path


def start_fact_refresh(
    spark: SparkSession,
    base_state: DataFrame,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream that merges delivered lines into the fact stored under ``folder``."""
    refresh = FactRefresher(base_state, f"{folder}/changelog", f"{folder}/fact", base_state.schema)
    return start_ingest(
        spark, source, f"{folder}/store", f"{folder}/checkpoint", max_files_per_trigger, available_now, processing_time,
        then=lambda rows, batch_id: refresh(normalization_state(rows), batch_id),
    )


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/fact").drop(PERIOD)


def incremental_fact_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Legacy fact over rental lines plus delivered lines, kept current by a stream."""
    folder = run_dir(spark, "fact-refresh")
    base_state, _ = initial_build(spark, read_table(spark, base, "rental_lines"), folder)
    run_until_caught_up(
        start_fact_refresh(spark, base_state, table_glob(base, "export_lines"), folder)
    )
    return read_fact(spark, folder)
