"""Data-quality checks and diagnostics.

Parquet tables cannot enforce keys or NOT NULL, so each declared constraint is a Spark job that
returns its violations as a DataFrame. Only counts ever reach the driver.

Every check is built to be skew-safe: counts are first combined per key map-side (partial
aggregation), so a key that holds a large share of the rows costs one small row per task, and
anti-joins meet pre-aggregated keys rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bivouac.functions import key_text
from bivouac.model import NUMERIC_LIMITS, TEXT_LIMITS, TableSpec
from bivouac.operators.normalize import CUSTOMER_COLUMNS, DETAIL_KEY, merge_stays
from bivouac.operators.occupancy import occupancy_intervals


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def find_duplicate_keys(staging: DataFrame, key: Sequence[str] = DETAIL_KEY) -> DataFrame:
    """Keys that occur on more than one raw line, with the number of lines."""
    return (
        staging.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def merge_preview(staging: DataFrame, key: Sequence[str] = DETAIL_KEY) -> DataFrame:
    """The merged stay and persons of every key with more than one raw line."""
    return merge_stays(staging, key).where(F.col("merged_lines") > 1)


def repeated_key_stays(staging: DataFrame, key: Sequence[str] = DETAIL_KEY) -> DataFrame:
    """For every fully non-NULL booking-spot key on more than one line, how its stays relate.

    ``overlap_nights``: nights held by two or more of the key's lines, the mark of a double
    entry. ``gap_nights``: nights between its first arrival and last departure that no line
    holds; the stay merge (earliest arrival, latest departure) counts those as stayed, so
    separate stays are overstated by that much. ``covered_nights``: nights held by at least one
    line. Stays with no nights (departure not after arrival) count as lines only.

    The nights come from the occupancy sweep over the key's lines (+1/-1 events summed per key
    and date, then a running sum), so no pairs of lines are formed and a key with very many lines
    is bounded by the calendar, not by its line count.
    """
    key = list(key)
    full_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    keyed = staging.where(full_key).select(*key, "start_date", "end_date")
    counts = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    intervals = occupancy_intervals(keyed.join(counts.select(*key), key, "left_semi"), key)
    length = F.datediff("next_night", "night")
    per_key = (
        intervals.where(F.col("next_night").isNotNull())
        .groupBy(*key)
        .agg(
            F.sum(F.when(F.col("stays") >= 2, length).otherwise(0)).alias("_overlap"),
            F.sum(F.when(F.col("stays") == 0, length).otherwise(0)).alias("_gap"),
            F.sum(F.when(F.col("stays") >= 1, length).otherwise(0)).alias("_covered"),
        )
    )
    return counts.join(per_key, key, "left").select(
        *key,
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("_overlap"), F.lit(0)).cast("int").alias("overlap_nights"),
        F.coalesce(F.col("_gap"), F.lit(0)).cast("int").alias("gap_nights"),
        F.coalesce(F.col("_covered"), F.lit(0)).cast("int").alias("covered_nights"),
    )


def conflicting_customer_records(staging: DataFrame) -> DataFrame:
    """Customer codes whose lines carry more than one (name, surname, phone) version.

    Two aggregations: versions per code and line counts are taken from the distinct
    (code, version) rows, whose partial aggregate collapses repeated lines before the shuffle.
    """
    versions = (
        staging.where(F.col("cust_code").isNotNull())
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        versions.groupBy("cust_code")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_lines").cast("bigint").alias("lines"),
        )
        .where(F.col("versions") > 1)
    )


def customer_phone_history(staging: DataFrame, customer: DataFrame) -> DataFrame:
    """Every phone of each customer code that has more than one across legacy lines and the dump.

    Per (code, phone): the legacy lines carrying it, whether the dump holds it for that code, and
    the dump's phone of the code. Legacy lines are counted per (code, phone) with a partial
    aggregate first, so a customer on a large share of the lines becomes one row per phone and
    task; the dump adds one pair per code. Only these pairs meet in the outer join, and the phones
    per code are counted over the pairs, never collected.
    """
    pair = ["cust_code", "cust_phone"]
    known = F.col("cust_code").isNotNull() & F.col("cust_phone").isNotNull()
    legacy = staging.where(known).groupBy(*pair).agg(F.count(F.lit(1)).alias("_lines"))
    held = customer.where(known).select(*pair, F.lit(True).alias("_held"))
    pairs = legacy.join(held, pair, "full").select(
        *pair,
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("legacy_lines"),
        F.coalesce(F.col("_held"), F.lit(False)).alias("in_dump"),
    )
    several = (
        pairs.groupBy("cust_code")
        .agg(F.count(F.lit(1)).alias("_phones"))
        .where(F.col("_phones") > 1)
        .select("cust_code")
    )
    current = customer.where(F.col("cust_code").isNotNull()).select(
        "cust_code", F.col("cust_phone").alias("current_phone")
    )
    return pairs.join(several, "cust_code", "left_semi").join(current, "cust_code", "left").select(
        *pair, "legacy_lines", "in_dump", "current_phone"
    )


def customer_namesakes(customer: DataFrame) -> DataFrame:
    """Full names held by more than one customer code, compared exactly."""
    return (
        customer.where(F.col("cust_code").isNotNull())
        .groupBy("cust_name", "cust_surname")
        .agg(F.count_distinct("cust_code").alias("codes"))
        .where(F.col("codes") > 1)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, exact distinct non-NULL count and the table's row count.

    Every column is unpivoted to ``(column_name, value as text)``; the text form is exact for
    these types, so distinct texts are distinct values. One aggregate on (column, value) with a
    partial aggregate before the shuffle, then a tiny one per column.
    """
    columns = df.columns
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.sum("_n").cast("bigint").alias("row_count"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return profile.orderBy(order).select("column_name", "null_count", "distinct_count", "row_count")


def check_type_bounds(
    staging: DataFrame,
    text_limits: Mapping[str, int] = TEXT_LIMITS,
    numeric_limits: Mapping[str, str] = NUMERIC_LIMITS,
) -> DataFrame:
    """Per listed column, the number of non-NULL values over its declared limit.

    Length counts characters, spaces included. One pass over the table for all columns.
    """
    checks: list[tuple[str, int | None, Column]] = []
    for name, limit in text_limits.items():
        checks.append((name, limit, F.length(F.col(name)) > limit))
    for name, bound in numeric_limits.items():
        checks.append((name, None, F.abs(F.col(name)) > F.lit(bound).cast("decimal(38,2)")))
    counts = staging.agg(
        *[F.count_if(cond).cast("bigint").alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(limit).cast("int").alias("max_length"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, (name, limit, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


def primary_key_violations(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values of one table that have a NULL part or occur on more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("key_rows"))
        .where((F.col("key_rows") > 1) | any_null)
        .select(
            F.lit(table_name).alias("table_name"),
            key_text(key).alias("key_text"),
            F.col("key_rows").cast("bigint"),
        )
    )


def check_primary_key(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Null or repeated primary keys over several tables."""
    return _union([primary_key_violations(n, df, specs[n].key) for n, df in tables.items()])


def not_null_violations(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per required column with the number of NULLs, zero counts included."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("violations"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def check_not_null(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return _union([not_null_violations(n, df, specs[n].not_null) for n, df in tables.items()])


def foreign_key_orphans(
    constraint_name: str,
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Child rows whose fully non-NULL key matches no parent key, as one summary row.

    The child is first reduced to (key, rows), so a hot key costs one row, and only the distinct
    keys meet the parent in the anti-join.
    """
    parent_columns = list(parent_columns or child_columns)
    key = list(child_columns)
    non_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    per_key = child.where(non_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(
        *[F.col(p).alias(c) for p, c in zip(parent_columns, key, strict=True)]
    ).distinct()
    orphans = per_key.join(parents, key, "left_anti")
    return orphans.agg(
        F.lit(constraint_name).alias("constraint_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
    )


def table_violations(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    parent_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Row count and the number of rows breaking at least one constraint of ``spec``.

    Constraints: NULL or repeated primary key, NULL required column, non-NULL foreign key with no
    parent row, text over its declared length. Repetition is counted per fully non-NULL key with
    a partial aggregate before the shuffle, and only the repeated keys are joined back, so a hot
    key costs one row per task and the join side is as small as the problem; a key with a NULL
    part is caught by the NOT NULL check, so the many rows of a NULL key never meet in one group.
    Foreign keys are checked on counted combinations of the keys still to check, never on raw rows,
    so a parent key that very many rows name reaches its join as a few counts.
    """
    parent_keys = parent_keys or {}
    key = list(spec.key)
    full_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = (
        df.where(full_key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .where(F.col("_key_rows") > 1)
        .select(*key, F.lit(True).alias("_repeated"))
    )
    flagged = df.join(repeated, key, "left")
    bad: list[Column] = [F.col("_repeated").isNotNull()]
    bad += [F.col(c).isNull() for c in spec.not_null]
    bad += [F.length(F.col(c)) > n for c, n in spec.text_limits.items()]
    any_bad = reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in bad])
    counted = flagged.select("*", any_bad.alias("_bad"), F.lit(1).cast("bigint").alias("_rows"))
    for i, fk in enumerate(spec.foreign_keys):
        cols = list(fk.columns)
        pcols = list(parent_keys.get(fk.parent, fk.columns))
        left = dict.fromkeys(c for later in spec.foreign_keys[i:] for c in later.columns)
        counted = counted.groupBy("_bad", *left).agg(F.sum("_rows").alias("_rows"))
        held = (
            parents[fk.parent]
            .select(*[F.col(p).alias(c) for p, c in zip(pcols, cols, strict=True)])
            .distinct()
            .withColumn("_held", F.lit(True))
        )
        non_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = (
            counted.join(held, cols, "left")
            .withColumn("_bad", F.col("_bad") | (non_null & F.col("_held").isNull()))
            .drop("_held")
        )
    return counted.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("violations"),
    )


def layer_violations(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    parent_keys: Mapping[str, Sequence[str]] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """``table_name, row_count, violations`` for every table of a layer.

    Foreign keys are checked against ``parents`` when given, else against the layer's own tables.
    """
    return _union(
        [
            table_violations(
                df, specs[name], tables if parents is None else parents, parent_keys
            ).select(
                F.lit(name).alias("table_name"), "row_count", "violations"
            )
            for name, df in tables.items()
        ]
    )
