"""SimHash fingerprints of documents and the search for all fingerprints within a Hamming radius.

Every distinct run of words votes with its weight on each bit of the fingerprint: for the bit if
its hash has it, against it otherwise. The share of differing bits then tells the angle between
two documents' weighted terms.

Fingerprints that differ in at most r bits agree entirely on k of r+k blocks of bits. There is one
table for each choice of k blocks, sorted by their bits, and only fingerprints that meet in a table
are compared. That finds every pair within the radius; k grows with the number of fingerprints, so
that few unrelated ones meet. Tables can serve a radius of 8 bits. In a measurement on 3,000 texts,
83% of the copies with one word in 200 changed were within it, 62% with one in 100, 23% with one in
50 and 1% with one in 20. Use ``near_copies`` to find copies that were edited more.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.llm.words import mix, shingles, word_groups
from bivouac.session import stored
from bivouac.sources import read_table

BITS = 128
TERM_WORDS = 2
LEAST = -(1 << 63)
RADIUS = 8
#: Comparisons that cost as much as one more row in a table.
ROW_COST = 500
#: Rows of one table with the same bits that are compared in one place.
CROWD = 10_000


def _votes(terms: np.ndarray) -> np.ndarray:
    if not len(terms):
        return np.zeros(BITS, bool)
    values, counts = np.unique(terms, return_counts=True)
    both = np.column_stack([values, mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))]).astype(">u8")
    bits = np.unpackbits(both.view(np.uint8).reshape(len(values), BITS // 8), axis=1).astype(np.float32)
    weights = (1 + np.log(counts)).astype(np.float32)
    return weights @ bits * 2 > weights.sum()


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of ``BITS`` booleans per text. NULL and texts without words have no bit set."""
    rows = [np.zeros((0, BITS), bool)]
    for _, words, at in word_groups(texts):
        runs = shingles(words, TERM_WORDS)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            rows.append(_votes(runs[a : b - TERM_WORDS + 1] if b - a >= TERM_WORDS else words[a:b])[None])
    return np.concatenate(rows)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the documents' weighted terms, from 0 to 1."""
    return np.clip(np.cos(np.pi * (a != b).mean(axis=1)), 0, 1)


def _hex(bits: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in np.packbits(bits, axis=1)]


def with_next(docs: DataFrame) -> DataFrame:
    """``(part, guest, doc_id, text)`` dealt so that each row's successor is in its own part.

    Parts are ranges of doc_id, and of texts' hashes where many rows share a doc_id. Each part's first row also goes to the part before it, and the
    very first to the last part, as a guest behind that part's own rows. Only the ranges' limits
    and first rows pass through the driver.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
    known = F.coalesce("doc_id", F.lit(LEAST))
    found = slim.select(F.percentile_approx(known, [k / parts for k in range(1, parts)], 10_000)).first()[0] if parts > 1 else None
    # A doc_id found several times holds as many parts' rows, which are told apart by their text.
    limits = [(x, LEAST + k * (1 << 64) // n) for x, n in sorted(Counter(found or []).items()) for k in range(n)]
    cuts = F.array(*[F.struct(F.lit(x).cast("bigint"), F.lit(tie).cast("bigint")) for x, tie in limits])
    part = F.size(F.filter(cuts, lambda x: x <= F.struct(known, "tie"))) if limits else F.lit(0)
    placed = slim.withColumn("part", part)
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "tie")
    firsts = sorted(placed.groupBy("part").agg(F.min(order).alias("first")).collect())
    # The part before each part that has rows; one row per part.
    hosts = {r["part"]: firsts[k - 1]["part"] for k, r in enumerate(firsts)}
    first = F.lit(False)
    if firsts:
        keys = spark.createDataFrame(
            [(r["part"], hosts[r["part"]], r["first"]["doc_id"], r["first"]["tie"]) for r in firsts],
            "_part int, host int, _id bigint, _tie bigint",
        )
        placed = placed.join(F.broadcast(keys), F.col("part") == F.col("_part"))
        first = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie"))
    else:
        placed = placed.withColumn("host", F.lit(0))
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    return (
        placed.withColumn("at", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
        .select("at.part", "at.guest", "doc_id", "tie", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_first(), "tie")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters of the start of another."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def edit_probes(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of its edited text, and how alike they are.

    A probe of how well fingerprints keep near copies together and other documents apart: the
    edited text has its last quarter replaced by the start of the next document, by doc_id.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. NULL texts count as empty; a NULL doc_id stands first; repeated rows follow each
    other; a single document is its own successor; an empty table gives no rows.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            ids, texts, changed, following = (list(x) for x in zip(*rows))
            own, new, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, changed, following))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                    pa.array(_hex(own)),
                    pa.array(_hex(new)),
                    pa.array(likeness(own, new)),
                    pa.array(likeness(own, after)),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        for batch in batches:
            for part, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))):
                text = text or ""
                if waiting and waiting[0] == part:
                    rows.append((waiting[1], waiting[2], edited(waiting[2], text), text))
                waiting = None if guest else (part, doc_id, text)
                if len(rows) >= 500:
                    yield out()
        if rows:
            yield out()

    return with_next(docs).select("part", "guest", "doc_id", "text").mapInArrow(
        probe,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def block_tables(radius: int, prints: int) -> list[int]:
    """For each table the bits that must agree, as a mask. Any pair within the radius meets in one.

    Agreement on more blocks takes more tables, but fewer of ``prints`` fingerprints meet by chance.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be from 0 to {BITS // 4 - 1}")

    def masks(k: int) -> list[int]:
        cuts = [BITS * i // (radius + k) for i in range(radius + k + 1)]
        blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        return [sum(some) for some in combinations(blocks, k)]

    return min((masks(k) for k in (1, 2, 3)), key=lambda m: len(m) * (ROW_COST + prints / 2 ** min(x.bit_count() for x in m)))


def _counted(at: np.ndarray, side: np.ndarray, high: np.ndarray, low: np.ndarray, n: np.ndarray, masks: list[int], radius: int) -> np.ndarray:
    """For each row the sum of ``n`` over those rows of the same ``at`` that are within the radius.

    Rows are sorted by ``at``, whose last 12 bits are the table's number. A pair may meet in several
    tables; only the first one counts it. Rows of one side, unless it is -1, are not compared.
    """
    high_masks, low_masks = np.array([m >> 64 for m in masks], np.uint64), np.array([m % (1 << 64) for m in masks], np.uint64)
    near, rows = np.zeros(len(at), np.int64), np.arange(len(at))
    for step in range(1, len(at)):
        rows = rows[: np.searchsorted(rows, len(at) - step)]
        rows = rows[at[rows] == at[rows + step]]
        if not len(rows):
            break
        x, y = high[rows] ^ high[rows + step], low[rows] ^ low[rows + step]
        close = np.bitwise_count(x) + np.bitwise_count(y) <= radius
        close = np.flatnonzero(close & ((side[rows] < 0) | (side[rows] != side[rows + step])))
        agree = (x[close, None] & high_masks == 0) & (y[close, None] & low_masks == 0)
        one = rows[close[agree.argmax(axis=1) == at[rows[close]] & 4095]]
        near[one] += n[one + step]
        near[one + step] += n[one]
    return near


def near_counts(held: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, near)``: the sum of ``n`` over the other fingerprints within the radius.

    ``held(fingerprint, n)`` has distinct fingerprints. Those without others nearby are left out.
    Pairs are counted where they meet and never become rows.
    """
    masks = block_tables(radius, held.count())
    word = lambda at: F.conv(F.substring("fingerprint", at, 16), 16, -10).cast("bigint")
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("bigint")
    # A key's last 12 bits are the number of its table.
    key = lambda t, mask: (
        F.xxhash64(F.lit(t), F.col("high").bitwiseAND(signed(mask >> 64)), F.col("low").bitwiseAND(signed(mask % (1 << 64))))
        .bitwiseAND(F.lit(-4096))
        .bitwiseOR(F.lit(t))
    )
    tables = held.select(word(1).alias("high"), word(17).alias("low"), "n").select(
        F.explode(F.array(*[key(t, mask) for t, mask in enumerate(masks)])).alias("key"), "high", "low", "n"
    )
    # Where very many share a key, they are dealt into parts, and any two parts meet in a place of their own.
    crowds = tables.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("parts")).where("parts > 1")
    own, parts = F.coalesce(F.pmod(F.xxhash64("high", "low"), "parts"), F.lit(0)), F.coalesce("parts", F.lit(1))
    dealt = tables.join(stored(crowds, "crowds"), "key", "left").select(
        "key", "high", "low", "n", own.alias("own"), parts.alias("parts"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other")
    )
    place = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    placed = dealt.select(
        F.col("key").bitwiseXOR(place * 4096).alias("at"), F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"), "high", "low", "n"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            at, side, high, low, n = (rows[c].to_numpy() for c in ("at", "side", "high", "low", "n"))
            counts = _counted(at, side, high.view(np.uint64), low.view(np.uint64), n, masks, radius)
            some = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (high, low, counts)], names=["high", "low", "near"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= 5 * CROWD:
                rows = pa.Table.from_batches(waiting)
                at = rows["at"].to_numpy()
                whole = int(np.searchsorted(at, at[-1]))  # the last key's rows may go on
                yield from near(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
        if waiting:
            yield from near(pa.Table.from_batches(waiting))

    counts = placed.repartition("at").sortWithinPartitions("at").mapInArrow(count, "high bigint, low bigint, near bigint")
    fingerprint = F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in ("high", "low")]))
    return counts.groupBy("high", "low").agg(F.sum("near").alias("near")).select(fingerprint.alias("fingerprint"), "near")


def with_twins(probes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``probes`` with ``twins``: other rows whose fingerprint is within the radius of the row's own."""
    rows = stored(probes, "probes")
    held = stored(rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")), "held")
    counts = held.join(stored(near_counts(held, radius), "near"), "fingerprint", "left").select(
        "fingerprint", (F.col("n") - 1 + F.coalesce("near", F.lit(0))).alias("twins")
    )
    return rows.join(stored(counts, "twins"), "fingerprint").select(*rows.columns, "twins")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints and edit probes of all documents, with the number of near copies."""
    return with_twins(edit_probes(read_table(spark, sf_dir, "documents")))
