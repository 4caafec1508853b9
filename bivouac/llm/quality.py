"""Quality scores of documents from their statistics, by an approximate kernel ridge regression.

Each document is described by shares of characters and words (capitals, symbols, separators,
repeated words and so on). Random Fourier features turn these statistics into coordinates whose
inner products approximate a Gaussian kernel, so a linear fit on them is a kernel fit. Tasks sum
the normal equations of their own labelled rows; only the summed matrix, of a fixed size, reaches
the driver, whatever the number of labels. Scores become probabilities by isotonic regression on
labelled rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.llm.words import GROUP_BYTES, hash_words, text_buffer
from bivouac.session import stored
from bivouac.sources import read_table

KEEP_FROM = 0.7
FOURIER = 256
#: Width of the Gaussian kernel in standard deviations of the statistics.
WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:",
    "shouts": b"!?",
    "symbols": b"#$%&*@^~+=<>_",
    "separators": b"|\\/",
    "quotes": b"\"'()[]{}-",
    "lines": b"\n",
}
STATISTICS = [*_CLASSES, "accented", "words", "long_words", "distinct", "repeated", "length"]


def _group_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    kind = np.zeros(256, np.int64)
    kind[128:] = len(_CLASSES) + 1
    for k, letters in enumerate(_CLASSES.values()):
        kind[list(letters)] = k + 1
    width = len(_CLASSES) + 2
    counts = np.bincount(owner * width + kind[data], minlength=texts * width).reshape(texts, width)[:, 1:]
    size = np.maximum(1, np.diff(bounds))[:, None]
    words, at = hash_words(data, bounds)
    n = np.diff(at)
    of_word = np.repeat(np.arange(texts), n)
    order = np.lexsort((words, of_word))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    distinct = np.bincount(of_word[order][new], minlength=texts)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    repeated = np.bincount(of_word[again], minlength=texts)
    some = np.maximum(1, n)
    return np.column_stack(
        [
            np.sqrt(counts / size),
            n / size[:, 0],
            np.log1p(size[:, 0] / some),
            distinct / some**0.8,
            np.sqrt(repeated / some),
            np.log1p(np.diff(bounds)),
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text; NULL counts as the empty text."""
    data, bounds = text_buffer(texts)
    found, row, rows = [np.zeros((0, len(STATISTICS)))], 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + GROUP_BYTES, "right")) - 1)
        found.append(_group_statistics(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]))
        row = end
    return np.concatenate(found)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Calibration: scores at the bins' centres and the probabilities there.
    scores: np.ndarray
    chances: np.ndarray
    #: Whether there were labels both to learn from and to calibrate with.
    calibrated: bool = False

    def coordinates(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of the statistics, and a constant."""
        draws = np.random.default_rng(1)
        waves = draws.normal(0, 1 / WIDTH, (len(STATISTICS), FOURIER))
        phases = draws.uniform(0, 2 * np.pi, FOURIER)
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        out = np.sqrt(2 / FOURIER) * np.cos(scaled @ waves + phases)
        return np.column_stack([out, np.ones(len(out))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.coordinates(statistics) @ self.weights

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return np.clip(np.interp(self.raw(statistics), self.scores, self.chances), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            total = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for each row of ``docs``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column("text"))
            bounds = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            listed = pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed], names=["doc_id", "statistics"])

    slim = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return slim.mapInArrow(describe, "doc_id bigint, statistics array<double>")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(STATISTICS)))


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Summed products of all coordinates and the label, over all rows."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER + 2, FOURIER + 2))
        for frame in frames:
            for k in range(0, len(frame), 5000):
                part = frame.iloc[k : k + 5000]
                both = np.column_stack([model.coordinates(_matrix(part["statistics"])), part["label"]])
                total += both.T @ both
        yield pd.DataFrame({"line": np.arange(len(total)), "products": list(total)})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for line, values in zip(frame["line"], frame["products"]):
                total[line] = total.get(line, 0) + values
        if total:  # there may be more partitions than lines
            yield pd.DataFrame({"line": list(total), "products": list(total.values())})

    kind = "line int, products array<double>"
    summed = rows.mapInPandas(products, kind).repartition("line").mapInPandas(added, kind).collect()
    return np.array([r["products"] for r in sorted(summed, key=lambda r: r["line"])])


def fit(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``labels(doc_id, label)`` that ``statistics`` has too.

    A quarter of the labels, chosen by their doc_id, is kept for the calibration. NULL labels and
    unknown documents are left out. Without labels every document scores one half.
    """
    known = stored(
        statistics.join(labels.where("label is not null"), "doc_id").select(
            "statistics", F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("later")
        ),
        "labelled",
    )
    middle = known.agg(
        *[f(F.col("statistics")[k]).alias(f"{name}{k}") for k in range(len(STATISTICS)) for name, f in (("m", F.avg), ("s", F.stddev_pop))]
    ).first()
    width = range(len(STATISTICS))
    model = QualityModel(
        np.array([middle[f"m{k}"] or 0.0 for k in width]),
        np.array([middle[f"s{k}"] or 1.0 for k in width]),
        np.zeros(FOURIER + 1),
        np.zeros(1),
        np.full(1, 0.5),
    )
    sums = _normal_equations(known.where("not later").select("statistics", "label"), model)
    left, right = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(left + RIDGE * max(1.0, left[-1, -1]) * np.eye(len(left)) / FOURIER, right)

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.clip(model.raw(_matrix(frame["statistics"])) * BINS, -BINS, 2 * BINS).astype(int)
            yield pd.DataFrame({"bin": at, "label": frame["label"]})

    bins = (
        known.where("later").select("statistics", "label").mapInPandas(binned, "bin int, label double")
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).orderBy("bin").toPandas()
    )
    if len(bins):
        model.scores = (bins["bin"].to_numpy() + 0.5) / BINS
        model.chances = isotonic(bins["share"].to_numpy(), bins["n"].to_numpy())
        model.calibrated = bool(left[-1, -1])  # the constant's square, summed over the rows learned from
    return model


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for each row."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.chance(_matrix(frame["statistics"]))})

    return statistics.mapInPandas(score, "doc_id bigint, score double")


def is_held_out():
    """The quarter of documents whose labels are never learned from; false where doc_id is NULL."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, quality)`` teaches what good quality is, but for held-out documents. NULL and
    empty texts are scored as empty texts; whole texts are read; repeated rows each get their row;
    an empty table gives no rows; further columns are ignored.
    """
    statistics = stored(with_statistics(docs), "statistics")
    taught = labels.where(~is_held_out() & F.col("doc_id").isNotNull())
    model = fit(statistics, taught.select("doc_id", F.col("quality").alias("label")))
    return scored(statistics, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``, with all their columns.

    All rows stay if ``labels`` has too few usable labels to learn from and to calibrate with, as
    the scores then tell nothing about the documents.
    """
    statistics = stored(with_statistics(docs), "statistics")
    taught = labels.where(~is_held_out() & F.col("doc_id").isNotNull())
    model = fit(statistics, taught.select("doc_id", F.col("quality").alias("label")))

    if not model.calibrated:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.chance(text_statistics(pa.array(texts, pa.string()))))

    return docs.where(score(F.col("text").cast("string")) >= keep_from)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
