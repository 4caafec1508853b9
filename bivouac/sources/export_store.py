"""The export landing store: typed staging rows, quarantined lines and the loaded-file register.

A load is identified by a ``load_id``. Everything a load writes goes to its own ``load_id=...``
partition of three tables, and the register of loaded files is written last. The register is
the commit record: readers keep only partitions whose ``load_id`` appears in it, so a load that
stopped half-way leaves nothing visible, and re-running a load with the same id overwrites its own
partitions instead of appending twice. Streaming loads use the micro-batch id as ``load_id``,
which makes a replayed micro-batch idempotent.

A file may arrive in parts and more than once. A line is skipped only if another load already has
that line of that file, so the parts of a file add up and a second delivery adds nothing. The
register keeps each file's header, which names the bad fields of lines that came in any load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from bivouac.model import RENTAL_LINE_SCHEMA
from bivouac.sources.exports import bad_lines, distinct_deliveries, parse_lines, well_formed, with_reasons
from bivouac.sources.tables import nothing_stored

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *RENTAL_LINE_SCHEMA.fields,
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("bad_position", T.IntegerType()),
    ]
)
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("header", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ExportStore:
    """Folder layout of one landing store."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def register(self) -> str:
        return f"{self.root.rstrip('/')}/loaded_files"


def _partition(path: str, load_id: str) -> str:
    return f"{path}/load_id={load_id}"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        # Nothing has been loaded into this store yet.
        return spark.createDataFrame([], full)


def committed_register(spark: SparkSession, store: ExportStore) -> DataFrame:
    return _read(spark, store.register, REGISTER_SCHEMA)


def _committed(spark: SparkSession, store: ExportStore, path: str, schema: T.StructType) -> DataFrame:
    loads = committed_register(spark, store).select("load_id").distinct()
    rows = _read(spark, path, schema)
    return rows.join(loads, "load_id", "left_semi").select(*schema.fieldNames())


def read_staging(spark: SparkSession, store: ExportStore) -> DataFrame:
    """Committed typed rows: ``export_file, line_no`` and the 23 rental-line columns."""
    return _committed(spark, store, store.staging, STAGING_SCHEMA)


def read_load(spark: SparkSession, store: ExportStore, load_id: str) -> DataFrame:
    """The typed rows that one load added, in the columns of ``read_staging``."""
    return _read(spark, store.staging, STAGING_SCHEMA).where(F.col("load_id") == load_id).drop("load_id")


def read_quarantine(spark: SparkSession, store: ExportStore) -> DataFrame:
    """Committed quarantined lines with reason and bad field."""
    headers = committed_register(spark, store).where("header is not null").select("export_file", "header").distinct()
    return with_reasons(_committed(spark, store, store.quarantine, QUARANTINE_SCHEMA), headers)


def new_deliveries(
    spark: SparkSession, store: ExportStore, export_lines: DataFrame, load_id: str
) -> DataFrame:
    """Distinct delivery rows that no other load has committed.

    The stored lines are looked at only for files that are in the register already.
    """
    lines = distinct_deliveries(export_lines)
    register = committed_register(spark, store).where(F.col("load_id") != F.lit(load_id))
    loads = register.select("load_id").distinct()
    again = lines.select("export_file").distinct().join(register, "export_file", "left_semi")
    known = register.where("header is not null").select("export_file", F.lit(1).cast("bigint").alias("line_no"))
    for path, schema in ((store.staging, STAGING_SCHEMA), (store.quarantine, QUARANTINE_SCHEMA)):
        held = _read(spark, path, schema).join(loads, "load_id", "left_semi")
        known = known.unionByName(held.select("export_file", "line_no").join(again, "export_file", "left_semi"))
    return lines.join(known, ["export_file", "line_no"], "left_anti")


def load(spark: SparkSession, store: ExportStore, export_lines: DataFrame, load_id: str) -> DataFrame:
    """Load delivered lines once: stage the well-formed, quarantine the rest, then register.

    Returns the register rows written by this load (one per file with new lines).
    """
    # The new lines feed three writes. Caching them is only an optimisation: a lost block is
    # recomputed from lineage, and the recomputation excludes only other loads' lines, so it
    # gives the same rows even after this load's own partitions exist.
    lines = new_deliveries(spark, store, export_lines, load_id).persist()
    try:
        parsed = parse_lines(lines)
        well_formed(parsed).write.mode("overwrite").parquet(_partition(store.staging, load_id))
        bad_lines(parsed).write.mode("overwrite").parquet(
            _partition(store.quarantine, load_id)
        )
        register = lines.groupBy("export_file").agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        )
        register.write.mode("overwrite").parquet(_partition(store.register, load_id))
    finally:
        lines.unpersist()
    return spark.read.parquet(_partition(store.register, load_id))
