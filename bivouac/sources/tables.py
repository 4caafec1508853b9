"""Reading stored tables.

Tables are Parquet, one folder or file per table under a base folder. Reads are lazy: column
pruning and filter pushdown happen when a job selects and filters what it needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed only because its path does not exist yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
