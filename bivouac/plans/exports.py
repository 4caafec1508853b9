"""Jobs over delivered export files: loading, quarantine and delivery audits.

``load_rental_export`` and ``quarantine_malformed_lines`` run the real load into a fresh landing
store under the session's shared folder and read back what it committed, so they exercise the
register that keeps a rerun from loading a file twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.functions import utc_date
from bivouac.model import RENTAL_LINE_COLUMNS
from bivouac.session import run_dir
from bivouac.sources import parse_lines, read_table
from bivouac.sources.export_store import ExportStore, load, read_quarantine, read_staging

# ---------------------------------------------------------------------------------------------
# DuckDB statements of the parsing rules.


def _convert_sql(i: int, name: str, dtype) -> str:
    f = f"f[{i + 1}]"
    kind = dtype.typeName()
    if kind in ("long", "integer"):
        target = "BIGINT" if kind == "long" else "INTEGER"
        conv = f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {target}) END"
    elif kind == "decimal":
        conv = (
            f"CASE WHEN regexp_full_match({f}, '-?[0-9]+([.][0-9]{{1,2}})?') "
            f"THEN TRY_CAST({f} AS DECIMAL({dtype.precision},{dtype.scale})) END"
        )
    elif kind == "date":
        conv = (
            f"CASE WHEN regexp_full_match({f}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({f}, '%d/%m/%Y') AS DATE) END"
        )
    else:
        conv = f
    return f"CASE WHEN {f} = '' THEN NULL ELSE {conv} END AS {name}"


_STRIP_CR_SQL = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

_PARSED_CTES = f"""WITH lines AS (
    SELECT DISTINCT export_file, line_no, received_at, line FROM export_lines),
split AS (
    SELECT export_file, line_no, received_at, line, string_split({_STRIP_CR_SQL}, ',') AS f
    FROM lines WHERE line_no > 1),
typed AS (
    SELECT export_file, line_no, received_at, line, f, len(f) AS n,
           {", ".join(_convert_sql(i, n, t) for i, (n, _, t) in enumerate(RENTAL_LINE_COLUMNS))}
    FROM split),
checked AS (
    SELECT *, CASE WHEN n <> {len(RENTAL_LINE_COLUMNS)} THEN -1 ELSE coalesce(list_position([
           {", ".join(f"(f[{i + 1}] <> '' AND {n} IS NULL)" for i, (n, _, _) in enumerate(RENTAL_LINE_COLUMNS))}
           ], true), 0) END AS bad_position
    FROM typed)
"""

_LOADED_COLUMNS_SQL = "export_file, line_no, " + ", ".join(n for n, _, _ in RENTAL_LINE_COLUMNS)

LOAD_RENTAL_EXPORT_SQL = _PARSED_CTES + f"SELECT {_LOADED_COLUMNS_SQL} FROM checked WHERE bad_position = 0"

# The parsing CTEs followed by ``loaded``, the typed rows that a load stages; statements over
# loaded rows continue it with further CTEs (starting with a comma) and a body.
LOADED_CTES_SQL = (
    _PARSED_CTES + f", loaded AS (SELECT {_LOADED_COLUMNS_SQL} FROM checked WHERE bad_position = 0)\n"
)

QUARANTINE_MALFORMED_LINES_SQL = (
    _PARSED_CTES
    + f""", headers AS (
    SELECT export_file, string_split({_STRIP_CR_SQL}, ',') AS h FROM lines WHERE line_no = 1)
SELECT c.export_file, c.line_no, c.line,
       CASE WHEN c.bad_position < 0 THEN 'field_count' ELSE 'bad_value' END AS reason,
       CASE WHEN c.bad_position > 0 THEN h.h[c.bad_position] END AS bad_field
FROM checked c LEFT JOIN headers h ON h.export_file = c.export_file
WHERE c.bad_position <> 0"""
)

LATE_EXPORT_FILES_SQL = (
    _PARSED_CTES
    + """, per_file AS (
    SELECT export_file, max(received_at) AS received_at, max(book_date) AS last_book_date
    FROM checked WHERE bad_position = 0 GROUP BY export_file)
SELECT export_file, received_at, last_book_date,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - last_book_date AS INTEGER) AS delay_days
FROM per_file
WHERE last_book_date IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) - last_book_date > 2"""
)

REPLAYED_EXPORT_FILES_SQL = """
SELECT export_file, CAST(MAX(c) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS lines
FROM (SELECT export_file, line_no, COUNT(*) AS c FROM export_lines GROUP BY export_file, line_no)
GROUP BY export_file
HAVING MAX(c) > 1"""


# ---------------------------------------------------------------------------------------------
# Jobs


def ingest_exports(spark: SparkSession, export_lines: DataFrame, store_root: str) -> ExportStore:
    """Load every not-yet-loaded delivered file into the landing store at ``store_root``."""
    store = ExportStore(store_root)
    load(spark, store, export_lines, f"r{uuid.uuid4().hex}")
    return store


def _fresh_load(spark: SparkSession, base: str) -> ExportStore:
    return ingest_exports(spark, read_table(spark, base, "export_lines"), run_dir(spark, "exports"))


def load_rental_export(spark: SparkSession, base: str) -> DataFrame:
    """Every well-formed delivered line as a typed rental line, each file loaded once."""
    return read_staging(spark, _fresh_load(spark, base))


def quarantine_malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered data line that cannot be read, with its reason and bad field."""
    return read_quarantine(spark, _fresh_load(spark, base))


def replayed_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Files delivered more than once: the most copies of a line and the file's line count."""
    per_line = (
        read_table(spark, base, "export_lines")
        .groupBy("export_file", "line_no")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return (
        per_line.groupBy("export_file")
        .agg(
            F.max("_c").cast("bigint").alias("copies"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .where(F.col("copies") > 1)
    )


def late_export_files(spark: SparkSession, base: str, max_delay_days: int = 2) -> DataFrame:
    """Files that arrived more than ``max_delay_days`` after the latest booking they carry.

    Only maxima are taken per file, and a copy of a line repeats its values, so copies cannot
    change the result: the lines are parsed as delivered, with no de-duplicating shuffle.
    """
    parsed = parse_lines(read_table(spark, base, "export_lines"))
    per_file = (
        parsed.where(F.col("bad_position") == 0)
        .groupBy("export_file")
        .agg(
            F.max("received_at").alias("received_at"),
            F.max("book_date").alias("last_book_date"),
        )
        .where(F.col("last_book_date").isNotNull())
    )
    delay = F.datediff(utc_date("received_at"), F.col("last_book_date"))
    return per_file.select(
        "export_file", "received_at", "last_book_date", delay.cast("int").alias("delay_days")
    ).where(F.col("delay_days") > max_delay_days)
