"""Writing tables and whole layers.

A layer is a folder of tables that change together. Its tables are written to new folders, and one
small record file then names them all, so readers see either every new table or none: a write that
stops midway leaves the earlier tables in use. One job at a time may write a layer.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.sources.tables import nothing_stored

#: Folder of a layer's records: which folder holds each table since which version.
RECORDS = "_tables"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write one table. Rows of a partition folder meet in tasks of a good file's size first."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _records(spark: SparkSession, folder: str) -> list:
    """The latest record of each table in a layer; none if nothing was committed yet."""
    try:
        records = spark.read.parquet(f"{folder.rstrip('/')}/{RECORDS}")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return []
    latest = records.groupBy("table_name").agg(
        F.max("version").alias("version"), F.max_by("stored_in", "version").alias("stored_in")
    )
    return latest.collect()


def write_layer(
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write already validated tables under ``folder`` and put them into use together.

    Other tables of the layer stay as they are.
    """
    folder, partition_by = folder.rstrip("/"), partition_by or {}
    spark = next(iter(tables.values())).sparkSession
    version = 1 + max((r["version"] for r in _records(spark, folder)), default=0)
    new = f"version-{version}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_table(df, f"{folder}/{new}/{name}", partition_by.get(name, ()))
    rows = [(name, version, f"{new}/{name}") for name in tables]
    records = spark.createDataFrame(rows, "table_name string, version bigint, stored_in string")
    records.coalesce(1).write.mode("append").parquet(f"{folder}/{RECORDS}")


def read_layer(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables in use in a layer, by name."""
    return {
        r["table_name"]: spark.read.parquet(f"{folder.rstrip('/')}/{r['stored_in']}")
        for r in _records(spark, folder)
    }


def name_layer(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Make a layer's tables views of this session, so that SQL can name them; return the names."""
    tables = read_layer(spark, folder)
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
    return sorted(prefix + name for name in tables)
