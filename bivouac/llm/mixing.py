"""Mixing sources to target weights by Pfair scheduling of blocks.

Each source is a queue of documents, cut into blocks at running totals of characters. A source with
weight w should have sent w*t blocks after t slots, so its block number i (from 0) is released at slot
floor(i/w) and due by ceil((i+1)/w). Serving, in every slot, the released block that is due first
meets all deadlines, and keeps every source within one block of its target at every moment.

One period is scheduled with whole numbers of slots, a table whose size depends on the number of
sources and not on the data. Each source then runs through it at a pace of its own that turns its whole
number into its exact weight, so nothing adds up over many periods and small weights keep their size.

A queue's order is that of a hash. It is cut into cells, whose sizes are summed first, so a document's
place follows from its cell's start and the running total within the cell, and no task has to see a
whole source, however large it is.

All documents are kept. A source that runs out leaves its later slots empty, and the others go on
in the proportions of their own weights.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bivouac.sources import read_table

BLOCK_CHARS = 250_000
PERIOD = 1024
#: Cells hold about this many blocks, unless a source would have too many cells to number in one task.
CELL_BLOCKS = 4
MOST_CELLS = 1 << 20
#: Without given weights, a source weighs its size to this power, which raises small sources.
TEMPERATURE = 0.5
ADDED = ("mix_block", "mix_slot", "mix_release", "mix_deadline", "mix_weight")


def whole_slots(weights: list[float], period: int) -> list[int]:
    """Slots of each source in a period: proportional, at least one, and ``period`` in all."""
    total = sum(weights)
    exact = [w / total * period for w in weights]
    slots = [max(1, int(x)) for x in exact]
    by_rest = sorted(range(len(slots)), key=lambda k: (slots[k] - exact[k], k))
    for k in range(period - sum(slots)):
        slots[by_rest[k % len(slots)]] += 1
    while sum(slots) > period:
        slots[max(range(len(slots)), key=lambda k: (slots[k] - exact[k] if slots[k] > 1 else -period, k))] -= 1
    return slots


def one_period(slots: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(source, turn, slot, release, deadline)`` of every block of a period."""
    period = sum(slots)
    coming = sorted((turn * period // n, -(-(turn + 1) * period // n), source, turn) for source, n in enumerate(slots) for turn in range(n))
    ready: list[tuple[int, int, int, int]] = []
    out, k = [], 0
    for slot in range(period):
        while k < len(coming) and coming[k][0] <= slot:
            release, due, source, turn = coming[k]
            heapq.heappush(ready, (due, source, turn, release))
            k += 1
        due, source, turn, release = heapq.heappop(ready)
        out.append((source, turn, slot, release, due))
    return out


def source_sizes(docs: DataFrame) -> list[tuple[str | None, int]]:
    """Each source and its number of characters, in a fixed order."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("bigint").alias("chars")).collect()
    return sorted(((r["source"], r["chars"] or 0) for r in sizes), key=lambda s: (s[0] is None, s[0] or ""))


def target_weights(
    sizes: list[tuple[str | None, int]], weights: Mapping[str | None, float] | None = None
) -> dict[str | None, float]:
    """The weight of every source: the given one, or else one that raises small sources."""
    return {s: max(1, chars) ** TEMPERATURE if weights is None else weights.get(s, min(weights.values())) for s, chars in sizes}


def scheduled(
    docs: DataFrame, weights: Mapping[str | None, float] | None, block_chars: int, period: int
) -> DataFrame:
    """``docs`` as ``mix`` returns them, and ``mix_weight``, the share of the row's source."""
    sizes = source_sizes(docs)
    wanted = list(target_weights(sizes, weights).values())
    period = max(period, 4 * len(sizes))
    slots = whole_slots(wanted, period) if sizes else []
    sources = [
        {
            "name": name,
            "number": k,
            "turns": turns,
            "weight": wanted[k] / sum(wanted),
            "cells": min(MOST_CELLS, 1 + chars // (CELL_BLOCKS * block_chars)),
        }
        for k, ((name, chars), turns) in enumerate(zip(sizes, slots))
    ]
    turns = [{"number": source, "turn": turn, "slot": slot} for source, turn, slot, *_ in (one_period(slots) if slots else [])]

    def table(rows: list[dict], kind: str) -> DataFrame:
        one = docs.sparkSession.range(1)
        return one.select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")))

    of_source = table(sources, "name:string,number:int,turns:bigint,weight:double,cells:bigint")
    schedule = table(turns, "number:int,turn:bigint,slot:bigint")
    columns = [c for c in docs.columns if c not in ADDED]
    # The broadcast tables have a size set by the number of sources, not by the data.
    queued = (
        docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
        .join(F.broadcast(of_source), F.col("doc.source").eqNullSafe(F.col("name")))
        .withColumn("cell", F.pmod("key", "cells"))
    )
    earlier = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.groupBy("number", "cell").agg(F.sum("chars").alias("sum"))
    starts = starts.select("number", "cell", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("number", "cell").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    block, weight = F.col("mix_block"), F.col("weight")
    release, due = F.floor(block / weight), F.ceil((block + 1) / weight)
    slot = F.floor((F.floor(block / F.col("turns")) * period + F.col("slot")) * F.col("turns") / (weight * period))
    return (
        queued.withColumn("before", F.coalesce(F.sum("chars").over(before), F.lit(0)))
        .join(starts, ["number", "cell"])
        .withColumn("mix_block", F.floor((F.col("start") + F.col("before")) / block_chars))
        .withColumn("turn", block % F.col("turns"))
        .join(F.broadcast(schedule), ["number", "turn"])
        .select(
            "doc.*",
            "mix_block",
            # At its own pace a whole slot may begin just before the release or after the deadline.
            F.greatest(release, F.least(slot, due - 1)).alias("mix_slot"),
            release.alias("mix_release"),
            due.alias("mix_deadline"),
            weight.alias("mix_weight"),
        )
    )


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    period: int = PERIOD,
) -> DataFrame:
    """``docs`` with ``mix_block``, ``mix_slot``, ``mix_release`` and ``mix_deadline``.

    Reading the rows by ``mix_slot`` gives the mixture; the order within a slot is free. The table
    of sources, one row each, passes through the driver. ``weights`` needs positive numbers;
    sources it leaves out get the smallest of them. A NULL source is a source of its own. NULL and
    empty texts have no length but keep their slot; a very long text makes its block longer;
    repeated rows share a slot; an empty table gives no rows. Columns of ``docs`` with the added
    names are replaced.
    """
    return scheduled(docs, weights, block_chars, period).drop("mix_weight")


def in_mixed_order(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` laid out in the mixture's order, with ``mix_slot`` and ``mix_weight``.

    Stored files are not read back in the order of their rows, so the two columns carry the mixture
    on: the slot that a document is served in, and the share of its source.
    """
    mixed = scheduled(docs, weights, block_chars, PERIOD)
    laid_out = mixed.repartitionByRange("mix_slot", F.xxhash64("doc_id")).sortWithinPartitions("mix_slot")
    return laid_out.drop("mix_block", "mix_release", "mix_deadline")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their slots in a mixture that raises small sources."""
    return mix(read_table(spark, sf_dir, "documents"))
