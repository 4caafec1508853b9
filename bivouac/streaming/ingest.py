"""Continuous, exactly-once loading of delivered export files.

Each micro-batch runs the same load as the batch loader, with the micro-batch id as its load id.
Spark's checkpoint records which landed files belong to which micro-batch; the load writes its
partitions with ``overwrite`` and commits through the loaded-file register. Together:

* a restart resumes at the first uncommitted micro-batch and replays it with the same id and the
  same input, so its partitions are replaced, never doubled;
* a file delivered again later is found in the register and skipped;
* malformed lines go to the quarantine table in the same load, so they are also set aside once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bivouac.plans.exports import LOAD_RENTAL_EXPORT_SQL
from bivouac.session import run_dir
from bivouac.sources.export_store import ExportStore, load, read_load, read_staging
from bivouac.streaming.source import read_export_stream, run_until_caught_up, table_glob

# DuckDB statement of the final staged rows: exactly those of a one-off load of every file.
STREAM_EXPORT_INGEST_SQL = LOAD_RENTAL_EXPORT_SQL


def batch_load_id(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def start_ingest(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start loading files landing under ``source`` into the store at ``store_root``.

    With ``available_now`` the query processes what has landed and stops; otherwise it keeps
    running on a ``processing_time`` trigger. After each load, ``then`` gets the typed rows that it
    added and the micro-batch's number. A micro-batch that is run again passes the same rows.
    """
    store = ExportStore(store_root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load(spark, store, batch, batch_load_id(batch_id))
        if then:
            then(read_load(spark, store, batch_load_id(batch_id)), batch_id)

    writer = (
        read_export_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def stream_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the delivered lines into a fresh landing store and read back the staged rows."""
    run = run_dir(spark, "ingest-stream")
    run_until_caught_up(
        start_ingest(spark, table_glob(base, "export_lines"), f"{run}/store", f"{run}/checkpoint")
    )
    return read_staging(spark, ExportStore(f"{run}/store"))
