"""Centroid clustering with a progressive search in the Walsh-Hadamard domain.

The Walsh-Hadamard transform of whole numbers is exact and multiplies all squared distances by the
vectors' length. Differences are summed from coarse coefficients to fine ones, so a partial sum never
exceeds the whole: a centroid whose partial sum is above another one's whole distance is strictly
worse and is dropped. Those that remain are summed to the last coefficient, so results are exact.

Vectors are transformed and stored once. A round sends each task the centroids and takes back one sum
per cluster, so its shuffle does not grow with the number of vectors in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.llm.nearest import whole_vectors
from bivouac.session import stored
from bivouac.sources import read_table

LENGTH = 64
CENTROIDS = 40
ROUNDS = 5
#: Vectors compared at once, which bounds the working memory.
BLOCK = 4096
#: Components below this size keep every sum of squares within 64 bits, for vectors of 64 components.
LARGEST = 1 << 21


def _butterflies(x: np.ndarray) -> np.ndarray:
    """The transform of every row in the natural order of its coefficients."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def coarse_first(n: int) -> np.ndarray:
    """The coefficients' natural places, ordered by how often their basis changes sign."""
    basis = _butterflies(np.eye(n, dtype=np.int64))
    return np.argsort((np.diff(basis, axis=1) != 0).sum(axis=1), kind="stable")


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of every row, coarse ones first; rows need a power of two as length."""
    return _butterflies(x)[:, coarse_first(x.shape[1])]


def restored(coefficients: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` made these coefficients from."""
    natural = np.empty_like(coefficients)
    natural[:, coarse_first(coefficients.shape[1])] = coefficients
    return _butterflies(natural) // coefficients.shape[1]


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid and its squared distance, all as coefficients; ties: the smaller number."""
    n, end = rows.shape[1], max(1, rows.shape[1] // 16)
    partial = np.zeros((len(rows), len(centroids)), np.int64)
    for k in range(end):
        partial += (rows[:, k, None] - centroids[None, :, k]) ** 2
    # The whole distance to the centroid that leads so far bounds the best one.
    bound = ((rows - centroids[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(partial <= bound[:, None])
    total = partial[row, number]
    while end < n:
        start, end = end, min(n, 2 * end)
        total = total + ((rows[row, start:end] - centroids[number, start:end]) ** 2).sum(axis=1)
        left = total <= bound[row]
        row, number, total = row[left], number[left], total[left]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.minimum.reduceat(total, first) if len(first) else total
    hits = np.flatnonzero(total == best[row])
    return number[hits[np.diff(row[hits], prepend=-1) != 0]], best


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, rows.reshape(-1))


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part.column(0), _matrix(part.column(1), length)


def transformed(vectors: DataFrame, length: int) -> DataFrame:
    """``(vec_id, coefficients)`` of ``(vec_id, v)`` with vectors of one length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _blocks(batches, length):
            if np.abs(rows).max() >= LARGEST:
                raise ValueError(f"scaled components must be below {LARGEST} in size")
            yield pa.RecordBatch.from_arrays([ids, _lists(transform(rows))], ["vec_id", "coefficients"])

    return vectors.mapInArrow(work, "vec_id bigint, coefficients array<bigint>")


def cluster_sums(rows: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster that has vectors, the sums of their coefficients and, last, their number."""
    length = centroids.shape[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), length + 1), np.int64)
        for _, block in _blocks(batches, length):
            number, _ = nearest_centroids(block, centroids)
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            sums[found, :-1] += np.add.reduceat(block[order], first, axis=0)
            sums[:, -1] += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), _lists(sums[used])], ["cluster", "sums"])

    parts = rows.mapInArrow(work, "cluster bigint, sums array<bigint>").select("cluster", F.posexplode("sums"))
    out: dict[int, list[int]] = {}
    for r in parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():
        out.setdefault(r["cluster"], [0] * (length + 1))[r["pos"]] = int(r["total"])
    return out


def assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` of transformed vectors."""
    length = centroids.shape[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, length):
            number, distance = nearest_centroids(block, centroids)
            columns = [ids, pa.array(number, pa.int32()), pa.array(distance // length)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(work, "vec_id bigint, cluster int, distance bigint")


def clusters(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Cluster ``(vec_id, v)``: whole-number vectors of one length, a power of two.

    The first centroids are the vectors whose ids hash lowest with ``seed``. A round assigns every
    vector to its nearest centroid and moves each centroid to its vectors' mean, rounded down; a
    centroid without vectors stays. Returns ``(vec_id, cluster, distance, cluster_inertia, inertia,
    centroid)``: the squared distance, its sums over the cluster and over all, and the final centroid.

    With fewer vectors than centroids, each vector starts one; an empty table gives no rows. A
    repeated vec_id counts each time. Further columns are ignored.
    """
    spark = vectors.sparkSession
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vec_id", "v"]
    first = [r["v"] for r in vectors.orderBy(*order).limit(centroids).select("v").collect()]
    if not first:
        return spark.createDataFrame(
            [], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        )
    rows = stored(transformed(vectors.select("vec_id", "v"), len(first[0])), "transformed-vectors")
    points = np.array(first, np.int64)
    for _ in range(rounds):
        for number, (*sums, n) in cluster_sums(rows, transform(points)).items():
            points[number] = [int(x) // n for x in restored(np.array([sums], dtype=object))[0]]

    found = stored(assigned(rows, transform(points)), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = [(k, own, sum(inertia.values()), points[k].tolist()) for k, own in inertia.items()]
    # One row per centroid at most.
    per_cluster = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable embeddings in 40 clusters, with a digest of each cluster's final centroid.

    Vectors of another length, and those with a NULL or non-finite component or no id, take no part.
    """
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"), 256).where(F.size("v") == LENGTH)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters(vectors, seed=2).withColumn("centroid_sha256", digest).drop("centroid")
