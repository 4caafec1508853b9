"""Near-duplicate documents by bottom-k sketches, confirmed on the full shingle sets.

Documents are sets of runs of five words. One hash function orders all shingles, and a set's
*sketch* is its k smallest values. Two sets with Jaccard similarity t share, among the k smallest
values of their union, about t*k values, whatever the sizes of the sets.

1. Documents with the same set form one class; from here on there is one row per class.
2. Inverted lists of the retained values generate candidates. A class enters only the lists of
   its rarest values, as many as a partner at the threshold cannot all miss. A passage that many
   otherwise different documents quote stands last in that order, so its lists stay short.
3. Each list first proposes its most typical member to all others: one pair per member, not all
   pairs. Pairs whose sketches cannot belong to similar sets are dropped, the rest are compared on
   their full sets.
4. Lists whose members those links have joined are done. Members of the other lists are compared
   in blocks, those outside their neighbourhood's largest component against all of similar size; a
   block reports a spanning forest of its links, never all pairs.
5. Components of the confirmed links give every document its group.

A list that is missed by chance needs a pair whose sketches share far fewer values than expected;
``MISS`` bounds that chance per pair. A confirmed link is always right.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.llm.words import shingle_sets
from bivouac.operators.components import connected_components
from bivouac.session import stored
from bivouac.sources import read_table

WIDTH = 5
RETAINED = 64
#: Chance that two sets at the threshold share fewer sketch values than is asked of candidates.
MISS = 1e-5
#: Bits of the filter that picks the texts to compare in full.
FILTER_BITS = 1 << 24
#: Sets on either side of one comparison and their shingles, on average; larger groups are compared
#: block by block.
BLOCK = 500
BLOCK_SHINGLES = 2_000_000


def least_shared(retained: int, percent: int) -> int:
    """The number of shared values that sets at ``percent`` per cent similarity have all but surely."""
    p, below = percent / 100, 0.0
    for n in range(retained + 1):
        below += math.comb(retained, n) * p**n * (1 - p) ** (retained - n)
        if below > MISS:
            return n
    return retained


def sketches(docs: DataFrame, retained: int = RETAINED, width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_shingles, set_id, text_key, sketch)``, one row per document."""
    schema = "doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, sketch array<bigint>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, kept = [], [], []
            for values in shingle_sets(batch.column("text"), width):
                sizes.append(len(values))
                ids.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                kept.append((values[:retained] >> np.uint64(1)).astype(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(k) for k in kept], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_id", "sketch"],
            )

    slim = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return slim.mapInArrow(sketch, schema)


def _postings(sets: DataFrame, percent: int, retained: int) -> DataFrame:
    """``(value, set_no, n, weight)``: each class under those rarest values that others hold too."""
    values = sets.select("set_no", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    size = F.least("n", F.lit(retained))
    asked = F.when(F.col("n") * 100 <= retained * percent, F.ceil(F.col("n") * percent / 100)).otherwise(
        F.least("n", F.lit(least_shared(retained, percent)))
    )
    # A sketch has at most ``retained`` values, so the collected lists are bounded.
    return (
        values.join(common, "value")
        .groupBy("set_no", "n")
        .agg(F.array_sort(F.collect_list(F.struct("held", "value"))).alias("shared"), F.sum("held").alias("weight"))
        .withColumn("take", (size - asked + 1) - (size - F.size("shared")))
        .where("take > 0")
        .select("set_no", "n", "weight", F.explode(F.slice("shared", 1, F.col("take").cast("int"))).alias("one"))
        .select(F.col("one.value").alias("value"), "set_no", "n", "weight")
    )


def _sizes_fit(percent: int):
    return (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)


def _hub_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each list's members with the member whose values the most others hold."""
    hubs = postings.groupBy("value").agg(F.max(F.struct("weight", "set_no", "n")).alias("hub"))
    return (
        postings.join(hubs, "value")
        .select("set_no", "n", F.col("hub.set_no").alias("hub"), F.col("hub.n").alias("m"))
        .where((F.col("set_no") != F.col("hub")) & _sizes_fit(percent))
        .select("set_no", "hub")
        .distinct()
    )


def _similar_sketches(pairs: DataFrame, sets: DataFrame, percent: int, retained: int) -> DataFrame:
    """Pairs whose share of common values among the union's smallest allows for similar sets."""
    union = F.slice(F.array_sort(F.array_union("a", "b")), 1, retained)
    common = F.size(F.array_intersect(F.array_intersect("a", "b"), "union"))
    return (
        pairs.join(sets.select("set_no", "n", F.col("sketch").alias("a")), "set_no")
        .join(sets.select(F.col("set_no").alias("hub"), F.col("sketch").alias("b")), "hub")
        .withColumn("union", union)
        .where(
            F.when(F.size("union") < retained, common * 100 >= F.size("union") * percent).otherwise(
                common >= least_shared(retained, percent)
            )
        )
        .select("set_no", "hub", "n")
    )


def _may_hold(keys: DataFrame):
    """A test on ``key`` that holds for every key of ``keys`` and for few others.

    It is a bitmap of ``FILTER_BITS`` bits, whatever the number of keys.
    """
    slot = F.pmod(F.col("text_key"), F.lit(FILTER_BITS)) + 1  # these bitmaps count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros(FILTER_BITS, bool)
    for r in parts.collect():
        bits = np.unpackbits(np.frombuffer(bytes(r["bits"]), np.uint8), bitorder="little")
        marked[(r["part"] - 1) << 15 : r["part"] << 15] = bits
    packed = np.packbits(marked)

    @F.pandas_udf("boolean")
    def test(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series(packed[at >> 3] >> (7 - (at & 7)) & 1 == 1)

    return test(F.pmod(F.col("key"), F.lit(FILTER_BITS)))


def _full_sets(docs: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """``(set_no, task, shingles)``, a row per wanted class, from the text of its first document."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), set()
        for batch in batches:
            fresh = [k for k, no in enumerate(batch.column("set_no").to_pylist()) if not (no in seen or seen.add(no))]
            batch = batch.take(pa.array(fresh, pa.int64()))
            values = [v.tobytes() for v in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_no"), pa.array([task] * len(values), pa.int64()), pa.array(values, pa.binary())],
                names=["set_no", "task", "shingles"],
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("key"), F.col("text").cast("string")
    ).where(_may_hold(keys))  # spares most other texts the shuffle
    found = texts.join(keys, (texts.key == keys.text_key) & texts.id.eqNullSafe(keys.doc_id))
    sets = stored(found.select("set_no", "text").mapInArrow(full, "set_no bigint, task bigint, shingles binary"), "full-sets")
    # Where that document's row is repeated, several tasks may have met it.
    tasks = sets.groupBy("set_no").agg(F.array_sort(F.collect_list("task")).alias("tasks")).where("size(tasks) > 1")
    again = tasks.select("set_no", F.explode(F.slice("tasks", F.lit(2), F.size("tasks"))).alias("task"))
    return sets.join(stored(again, "repeated-sets"), ["set_no", "task"], "left_anti").drop("task")


def common_counts(rows: list[np.ndarray], cols: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every row set with every column set."""

    def placed(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        return values[order], owner[order]

    (a, of_a), (b, of_b) = placed(rows), placed(cols)
    shared = np.intersect1d(a, b)
    out = np.zeros((len(rows), len(cols)), np.float32)
    for k in range(0, len(shared), 4096):
        part = shared[k : k + 4096]
        sides = []
        for values, owner, n in ((a, of_a, len(rows)), (b, of_b, len(cols))):
            lo, hi = np.searchsorted(values, part[0]), np.searchsorted(values, part[-1], "right")
            at = np.searchsorted(part, values[lo:hi])
            hit = part[at] == values[lo:hi]
            side = np.zeros((n, len(part)), np.float32)
            side[owner[lo:hi][hit], at[hit]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a row-by-column matrix that connect what all its links connect."""
    row_seen, col_seen = np.zeros(linked.shape[0], bool), np.zeros(linked.shape[1], bool)
    for start in np.flatnonzero(linked.any(axis=1)).tolist():
        if row_seen[start]:
            continue
        row_seen[start] = True
        waiting = [start]
        while waiting:
            row = waiting.pop()
            for col in np.flatnonzero(linked[row] & ~col_seen).tolist():
                col_seen[col] = True
                yield row, col
                for other in np.flatnonzero(linked[:, col] & ~row_seen).tolist():
                    row_seen[other] = True
                    waiting.append(other)
                    yield other, col


def _confirmed(tasks: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``(src, dst)`` between the two sides of each task in ``(task, left, set_no)``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["left"]], group[~group["left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        rows, cols = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, right))
        both = common_counts(rows, cols)
        union = np.array([len(x) for x in rows])[:, None] + np.array([len(x) for x in cols])[None, :] - both
        a, b = left["set_no"].to_numpy(), right["set_no"].to_numpy()
        links = [(a[i], b[j]) for i, j in spanning_links(both * 100 >= union * percent)]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return tasks.join(full, "set_no").groupBy("task").applyInPandas(compare, "src bigint, dst bigint")


def _blocks(among=True):
    """The number of blocks that a group's sets are dealt to, those ``among`` which it counts."""
    sets, shingles = F.count_if(F.lit(among)), F.sum(F.when(F.lit(among), F.col("n")))
    return F.greatest(F.ceil(sets / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))


def _block(blocks: str):
    return F.pmod(F.xxhash64("set_no"), F.col(blocks))


def _hub_tasks(pairs: DataFrame) -> DataFrame:
    """Every hub against its proposed members, many members in several tasks."""
    sizes = pairs.groupBy("hub").agg(_blocks().alias("blocks"))
    members = pairs.join(sizes, "hub").select(
        F.struct("hub", _block("blocks").alias("part")).alias("task"), F.lit(True).alias("left"), "set_no"
    )
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    hubs = sizes.select("hub", parts.alias("part")).select(
        F.struct("hub", "part").alias("task"), F.lit(False).alias("left"), F.col("hub").alias("set_no")
    )
    return members.unionByName(hubs)


def _open_tasks(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Block comparisons for members of one list that no chain of links joins yet."""
    labelled = postings.join(groups, postings.set_no == groups.node, "left").select(
        "value", "set_no", "n", F.coalesce("label", "set_no").alias("label")
    )
    split = (
        labelled.groupBy("value")
        .agg(F.min("label").alias("a"), F.max("label").alias("b"), F.min("set_no").alias("one"))
        .where("a < b")
        .select("value", "one")
    )
    mixed = stored(labelled.join(split, "value"), "open-lists")
    around = connected_components(mixed.select(F.col("set_no").alias("src"), F.col("one").alias("dst")))
    # Similar sets lie in the same step of a geometric scale of sizes or in neighbouring ones.
    step = F.floor(F.log("n") / -math.log(percent / 100)).cast("int")
    members = (
        mixed.select("set_no", "n", "label")
        .distinct()
        .join(around.select(F.col("node").alias("set_no"), F.col("label").alias("area")), "set_no")
        .withColumn("step", step)
    )
    largest = (
        members.groupBy("area", "label")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("area")
        .agg(F.max(F.struct("size", "label")).getField("label").alias("main"))
    )
    members = stored(members.join(largest, "area").withColumn("loose", F.col("label") != F.col("main")), "open-sets")
    counts = members.groupBy("area", "step").agg(_blocks().alias("all"), _blocks(F.col("loose")).alias("some"))
    placed = members.join(counts, ["area", "step"])
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    rows = counts.where("some > 0").select("area", F.col("step").alias("row_step"), upto("some").alias("row_part"))
    cols = counts.select("area", F.col("step").alias("col_step"), upto("all").alias("col_part"))
    near = rows.join(cols, "area").where("abs(row_step - col_step) <= 1")
    blocks = stored(near.withColumn("task", F.struct("area", "row_step", "row_part", "col_step", "col_part")), "blocks")
    left = placed.where("loose").select("area", F.col("step").alias("row_step"), _block("some").alias("row_part"), "set_no")
    right = placed.select("area", F.col("step").alias("col_step"), _block("all").alias("col_part"), "set_no")
    return (
        left.join(blocks, ["area", "row_step", "row_part"])
        .select("task", F.lit(True).alias("left"), "set_no")
        .unionByName(
            right.join(blocks, ["area", "col_step", "col_part"]).select("task", F.lit(False).alias("left"), "set_no")
        )
    )


def _with_firsts(docs: DataFrame, percent: int, retained: int = RETAINED, width: int = WIDTH) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, first_key)``, one row per row of ``docs``.

    A group's first document has the doc_id ``component_id`` and the text key ``first_key``. It
    takes both to tell documents apart, as different texts may share a doc_id or have none.
    """
    rows = stored(sketches(docs, retained, width), "sketches")
    sets = (
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"),
        )
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    sets = stored(sets, "sets")  # fixes the numbers
    postings = stored(_postings(sets, percent, retained), "postings")
    listed = stored(sets.join(postings.select("set_no").distinct(), "set_no", "left_semi"), "listed-sets")
    full = _full_sets(docs, listed.select("set_no", "first.doc_id", "first.text_key"), width)
    pairs = stored(_similar_sketches(_hub_pairs(postings, percent), listed, percent, retained), "hub-pairs")
    links = stored(_confirmed(_hub_tasks(pairs), full, percent), "hub-links")
    groups = stored(connected_components(links), "hub-groups")
    more = _confirmed(_open_tasks(postings, groups, percent), full, percent)
    joined = groups.select(F.col("node").alias("src"), F.col("label").alias("dst")).unionByName(more)
    labels = connected_components(joined)
    of_set = sets.join(labels, sets.set_no == labels.node, "left").select(
        "set_id", "first", F.coalesce("label", "set_no").alias("label")
    )
    smallest = of_set.groupBy("label").agg(F.min("first").alias("least"))
    smallest = smallest.select("label", F.col("least.doc_id").alias("component_id"), F.col("least.text_key").alias("first_key"))
    # Stored, so that adaptive execution can split the rows of a set with very many copies.
    of_set = stored(of_set.join(smallest, "label").select("set_id", "component_id", "first_key"), "set-groups")
    grouped = F.col("n_shingles") > 0
    return (
        rows.select("doc_id", "text_key", "n_shingles", F.when(grouped, F.col("set_id")).alias("set_id"))
        .join(of_set, "set_id", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(grouped, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            F.when(grouped, F.col("first_key")).otherwise(F.col("text_key")).alias("first_key"),
        )
    )


def near_copy_groups(
    docs: DataFrame, percent: int = 80, retained: int = RETAINED, width: int = WIDTH
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs(doc_id, text, ...)``.

    Documents are linked when their shingle sets' intersection is at least ``percent`` per cent of
    the union; ``component_id`` is the smallest doc_id that links reach and ``kept`` marks the
    document that has it. Documents without words (NULL and empty texts among them) have an empty
    set and are linked with nothing. Shorter texts than ``width`` words are linked only with equal
    ones. Repeated rows each get their row. A NULL doc_id counts as larger than any other. An
    empty table gives no rows; further columns are ignored.
    """
    return _with_firsts(docs, percent, retained, width).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-copy group; of repeated rows of that one, one stays.

    Columns of any name are kept. Only rows that may have to go are shuffled; the others pass as they are.
    """
    groups = stored(_with_firsts(docs, percent), "near-copies")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key"))
    counts = groups.where("n_shingles > 0").groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), F.first(kept).alias("kept"))
    # A mark for each document that goes and for each that stays once of several times.
    marks = stored(counts.where("NOT kept OR rows > 1"), "near-copy-marks")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"))
    suspect = _may_hold(marks)
    same = (F.col("key") == F.col("text_key")) & F.col("doc.doc_id").eqNullSafe(marks.doc_id)
    looked_up = rows.where(suspect).join(marks, same, "left")
    once = looked_up.where("kept").groupBy("doc.doc_id", "key").agg(F.first("doc").alias("doc"))
    return rows.where(~suspect).select("doc.*").unionByName(looked_up.where("kept IS NULL").select("doc.*")).unionByName(once.select("doc.*"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents at 85 per cent similarity."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"), percent=85)
