"""Sorting out rows that break a table's constraints, one by one, each with its reason.

A check job counts violations; these operators say which rows they are, so that the others can be
loaded. Repeated keys and references are looked up by key: only keys with a problem meet the rows, so
a key that very many rows share costs its join no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bivouac.model import TableSpec

OUTVOTED = "outvoted"


def broken_value(spec: TableSpec) -> Column:
    """The first required column that is NULL or text over its limit, as a reason; NULL if there is none."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in spec.not_null]
    long = [F.when(F.length(c) > n, F.lit(f"{c} too long")) for c, n in spec.text_limits.items()]
    return F.coalesce(*missing, *long)


def _mark(df: DataFrame, keys: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """``df`` with a boolean ``mark``: whether the row's ``columns`` are in ``keys``, which holds each once."""
    found = df.join(keys.select(*columns, F.lit(True).alias(mark)), list(columns), "left")
    return found.withColumn(mark, F.col(mark).isNotNull())


def unknown_references(df: DataFrame, columns: Sequence[str], parent: DataFrame) -> DataFrame:
    """The distinct references in ``df`` without a NULL part that ``parent`` has no row for."""
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(full).select(*columns).distinct().join(parent.select(*columns), list(columns), "left_anti")


def with_reason(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with ``reason``: why a row can't be loaded, NULL if it can.

    All rows of a repeated key are refused, as are references to a row that ``parents`` lack.
    """
    repeated = df.groupBy(*spec.key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    marked = _mark(df, repeated, spec.key, "_repeated")
    reasons = [broken_value(spec), F.when(F.col("_repeated"), F.lit("repeated key"))]
    for k, fk in enumerate(spec.foreign_keys):
        marked = _mark(marked, unknown_references(df, fk.columns, parents[fk.parent]), fk.columns, f"_unknown{k}")
        reasons.append(F.when(F.col(f"_unknown{k}"), F.lit(f"not in {fk.parent}")))
    return marked.select(*df.columns, F.coalesce(*reasons).alias("reason"))


def settled(versions: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Repair a table from its distinct rows, each with ``lines``, the number of lines that carry it.

    Rows with a broken value are refused. Of the others that share a key, the one on most lines stays;
    on a tie the smallest, column by column, NULL last. A reference to a row that ``parents`` lack is
    cleared, unless it belongs to the key: then the row is refused. Returns the table's columns with
    ``reason``, NULL for a row that stays, and ``cleared``, whether it lost a reference.
    """
    others = [c for c in spec.columns if c not in spec.key]
    order = [(-F.col("lines")).alias("_votes")]
    for c in others:
        order += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    place = F.struct(*order)
    contested = (
        versions.where(broken_value(spec).isNull())
        .groupBy(*spec.key)
        .agg(F.min(place).alias("_best"), F.count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )
    marked = versions.join(contested, list(spec.key), "left").withColumn(
        "reason",
        F.coalesce(broken_value(spec), F.when(F.col("_best").isNotNull() & ~place.eqNullSafe(F.col("_best")), F.lit(OUTVOTED))),
    )
    cleared: dict[str, Column] = {}
    for k, fk in enumerate(spec.foreign_keys):
        lost = F.col(f"_unknown{k}")
        marked = _mark(marked, unknown_references(versions, fk.columns, parents[fk.parent]), fk.columns, f"_unknown{k}")
        if set(fk.columns) & set(spec.key):
            marked = marked.withColumn("reason", F.coalesce("reason", F.when(lost, F.lit(f"not in {fk.parent}"))))
        else:
            cleared |= {c: lost for c in fk.columns}
    stays = F.col("reason").isNull()
    return marked.select(
        *(F.when(~(cleared[c] & stays), F.col(c)).alias(c) if c in cleared else c for c in spec.columns),
        "reason",
        (stays & reduce(lambda a, b: a | b, cleared.values(), F.lit(False))).alias("cleared"),
    )
