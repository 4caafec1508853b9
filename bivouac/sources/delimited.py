"""Loading comma-separated rental-line files into typed staging rows.

Files are read line by line with Spark's text source, so every file is split across tasks like
any other input. The header line of each file is recognised by its content and skipped; every
other line goes through the same parser as delivered export lines, so a file load and a delivery
load agree on what is well formed. The schema is declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.model import RENTAL_LINE_COLUMNS, RENTAL_LINE_NAMES
from bivouac.sources.exports import parse_lines, strip_carriage_return

# The header line of a rental-line file.
HEADER = ",".join(header for _, header, _ in RENTAL_LINE_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of the files under ``path`` with their file name, headers removed."""
    text = strip_carriage_return(F.col("value"))
    return (
        spark.read.text(path)
        .where(text != F.lit(HEADER))
        .select(
            F.input_file_name().alias("export_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.col("value").alias("line"),
        )
    )


def load_delimited(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed staging rows, malformed lines with the position of the first bad field)."""
    parsed = parse_lines(read_lines(spark, path), skip_first_line=False)
    staged = parsed.where(F.col("bad_position") == 0).select(*RENTAL_LINE_NAMES)
    bad = parsed.where(F.col("bad_position") != 0).select(
        "export_file", "line", "field_count", "bad_position"
    )
    return staged, bad
