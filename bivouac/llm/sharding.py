"""Dealing records over weighted shards by rendezvous hashing.

Every shard draws a number from a record's key, scaled by the shard's weight, and the lowest draw
takes the record. A draw depends on nothing but the key and its own shard, so a new shard takes
records only into itself, and each of the others keeps what it doesn't lose to the new one.

Shards are stored as folders of files of a good size. A record's slot is its place in its shard: its
place in its file plus the rows of the shard's earlier files, so no task numbers a whole shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bivouac.session import run_dir, stored
from bivouac.sources import read_table, write_table

SHARDS = 24


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0; a shard's share of the keys is its share of the weights.

    A shard of weight 0 takes nothing. Keys are compared as text, so 7 and '7' are the same.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            draw = -F.log((bits + 0.5) / 2.0**53) / float(weight)
            draws.append(F.struct(draw.alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def sharded(docs: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Write all records to ``folder``, a subfolder per shard, and read them back with ``shard`` and ``slot``.

    Records of one key lie in one shard. A record without a key is placed by its text. Columns that
    are named ``shard`` or ``slot`` are replaced. An empty table gives no rows. Slots run from 0
    without gaps and stay the same as long as the files do.
    """
    spark = docs.sparkSession
    placed = docs.drop("slot").withColumn("shard", shard_of(F.coalesce(F.col(key).cast("string"), "text", F.lit("")), weights))
    write_table(placed, folder, ["shard"])
    files = spark.read.schema(placed.schema).parquet(folder)
    rows = files.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = rows.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # Stored first: the planner then knows how few files there are, and need not shuffle the texts.
    return rows.join(stored(starts, "shard-files"), "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 equal shards, with where each would lie if there were one more."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharded(docs, run_dir(spark, "shards"), [1] * SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.coalesce(F.col("doc_id").cast("string"), text), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
