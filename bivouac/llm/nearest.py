"""Exact top-k search by inner product with a table of distances to pivots.

Every vector's distances to a set of pivots are computed once. By the triangle inequality, the
largest difference between two vectors' distances to the same pivot is a lower bound of their own
distance, and with their norms an upper bound of their inner product. Candidates near the same pivot
form groups that share a bound. A query's most promising group is scored first, then every group
whose bound reaches the k-th best score found, for all its queries in one matrix product.

Queries and candidates meet in blocks: each task holds one block of queries and one of candidates
and reports at most k candidates per query, which a second step merges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bivouac.session import stored
from bivouac.sources import read_table

TOP = 20
PIVOTS = 24
#: Vectors that the pivots are chosen from, at most.
PIVOT_SAMPLE = 2000
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
#: Candidates that share a bound and are scored together.
GROUP = 256
#: Whole numbers up to this size are exact in floating point.
EXACT = 2.0**53
#: Stands for a missing score, below all real ones.
NO_SCORE = -(2**63) + 1


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, v)`` with the components floor(scale * x); vectors with unusable components go."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where("embedding is not null and vec_id is not null")
        .where(~bad)
        .select(F.col("vec_id").cast("bigint"), F.transform(doubles, lambda x: F.floor(scale * x)).alias("v"))
    )


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Sample vectors far from each other, the next always the farthest from those chosen."""
    if not len(sample):
        return sample
    chosen, apart = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def scores(queries: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers, a row per query; ``largest`` bounds their size."""
    if largest < EXACT:
        return queries @ rows.T
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """``(query_id, vec_id, score)``: the best rows of a block for each query."""
    q, x = (np.stack(side["v"].to_numpy()).astype(np.float64) for side in (queries, rows))
    q_far, x_far = (np.stack(side["far"].to_numpy()) for side in (queries, rows))
    ids, q_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    # Rows near the same pivot, and equally far from it, come to stand in the same group.
    pivot = x_far.argmin(axis=1)
    order = np.lexsort((x_far.min(axis=1), pivot))
    x, x_far, ids = x[order], x_far[order], ids[order]
    q_size, x_size = (q**2).sum(axis=1), (x**2).sum(axis=1)
    largest = float(np.sqrt(q_size.max() * x_size.max()))

    starts = np.arange(0, len(x), GROUP)
    low, high, size = np.minimum.reduceat(x_far, starts), np.maximum.reduceat(x_far, starts), np.maximum.reduceat(x_size, starts)
    apart = np.zeros((len(q), len(starts)))
    for p in range(x_far.shape[1]):
        far = q_far[:, p, None]
        np.maximum(apart, np.maximum(low[:, p] - far, far - high[:, p]), out=apart)
    # The distances are rounded, so the bound gets a little room.
    both = q_size[:, None] + size
    bound = (both - apart**2) / 2 + 1e-9 * both + 1e-6

    value = np.full((len(q), top), NO_SCORE)
    found = np.full((len(q), top), np.iinfo(np.int64).max)

    def search(group: int, asked: np.ndarray) -> None:
        """Merge a group's rows into the best ones of the queries ``asked``."""
        here = slice(starts[group], starts[group] + GROUP)
        score = scores(q[asked], x[here], largest)
        score[q_ids[asked, None] == ids[here]] = NO_SCORE
        worst = value[asked, -1]
        least = np.maximum(worst, NO_SCORE + 1)
        if score.shape[1] > top and (worst == NO_SCORE).any():
            least = np.maximum(least, np.partition(score, -top, axis=1)[:, -top].astype(np.int64))
        a, b = np.nonzero((score >= least[:, None]) & (score != NO_SCORE))
        new, new_ids = score[a, b].astype(np.int64), ids[here][b]
        better = (new > worst[a]) | (new_ids < found[asked[a], -1])
        a, new, new_ids = asked[a[better]], new[better], new_ids[better]
        changed = np.unique(a)
        whose = np.concatenate([np.repeat(changed, top), a])
        all_ids, all_scores = np.concatenate([found[changed].ravel(), new_ids]), np.concatenate([value[changed].ravel(), new])
        order = np.lexsort((all_ids, -all_scores, whose))
        first = np.searchsorted(whose[order], changed)
        kept = order[first[:, None] + np.arange(top)]
        found[changed], value[changed] = all_ids[kept], all_scores[kept]

    # The most promising group of each query comes first, so that its scores rule out many others.
    best = bound.argmax(axis=1)
    for group in np.unique(best):
        search(group, np.flatnonzero(best == group))
    for group in range(len(starts)):
        open_ = (bound[:, group] >= value[:, -1]) | (value[:, -1] == NO_SCORE)
        asked = np.flatnonzero(open_ & (best != group))
        if len(asked):
            search(group, asked)
    k, n = np.nonzero(value != NO_SCORE)
    return pd.DataFrame({"query_id": q_ids[k], "vec_id": found[k, n], "score": value[k, n]})


def top_k(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` best rows for each query, its own id left out.

    Both tables are ``(vec_id, v)`` with whole numbers in ``v``. Equal scores rank by vec_id.
    Vectors of different lengths are not compared. A query without any candidate has no row; a
    vec_id that repeats is a candidate each time; an empty table gives no rows.
    """
    some = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).toPandas()["v"]
    pivots = {n: choose_pivots(np.stack([v for v in some if len(v) == n]).astype(float)) for n in {len(v) for v in some}}

    @F.pandas_udf("array<double>")
    def distances(v: pd.Series) -> pd.Series:
        def one(x: np.ndarray) -> np.ndarray:
            points = pivots.get(len(x))
            return np.linalg.norm(points - x, axis=1) if points is not None else np.zeros(1)

        return pd.Series([one(x) for x in v], dtype=object)

    rows = stored(vectors.where("size(v) > 0").withColumn("far", distances("v")), "pivot-table")
    asked = stored(queries.select("vec_id").distinct().join(rows, "vec_id"), "queries")
    row_blocks, query_blocks = -(-rows.count() // CANDIDATE_BLOCK), -(-asked.count() // QUERY_BLOCK)
    if not query_blocks:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
        ).withColumn("size", F.size("v"))

    left = dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_block(queries.drop_duplicates("vec_id"), rows, top)

    keys = ["query_block", "row_block", "size"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
