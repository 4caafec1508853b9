"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

A text's subwords are the runs of three and four bytes of its lower-case letters, word ends
included. Each has an embedding in a table of fixed size; the text's embedding is their average
and a linear softmax over it gives the languages' probabilities. Both tables are trained by
stochastic gradient descent in numpy on a bounded sample of labelled documents. For prediction
the two linear steps fold into one table of scores per subword.

A temperature fitted on sample rows held back from training calibrates the probabilities, and the
least probability at which nearly all of those rows are right decides which predictions to accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.llm.words import GROUP_BYTES, mix, text_buffer
from bivouac.sources import read_table

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
#: Labelled documents that the model is fitted on, at most, shared evenly among the languages.
LABELLED = 3000
EPOCHS = 8
RATE = 2.0
#: Share of accepted predictions that must be right on the rows held back.
PRECISION = 0.99

_LETTER = np.zeros(256, np.uint64)
_LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(buckets, bounds)`` for groups of neighbouring texts: the hashed subwords of each."""
    data, bounds = text_buffer(texts)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + GROUP_BYTES, "right")) - 1)
        part = np.concatenate([np.zeros(1, np.uint64), _LETTER[data[bounds[row] : bounds[end]]], np.zeros(3, np.uint64)])
        three = part[:-3] | part[1:-2] << np.uint64(8) | part[2:-1] << np.uint64(16)
        four = three | part[3:] << np.uint64(24) | np.uint64(1 << 40)
        # Only runs with a letter in the middle say anything.
        inside = part[1:-2] > 0
        both = np.column_stack([three, four])[inside]
        at = np.searchsorted(np.flatnonzero(inside), bounds[row : end + 1] - bounds[row])
        yield (mix(both) % np.uint64(BUCKETS)).astype(np.int64).ravel(), 2 * at
        row = end


@dataclass
class LanguageModel:
    languages: list[str]
    #: Scores of each subword for each language: embeddings times softmax weights.
    table: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.5

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text; a text without letters has no subwords and gets equal shares."""
        rows = [np.zeros((0, len(self.languages)))]
        for buckets, at in subwords(texts):
            n = np.diff(at)
            some = np.flatnonzero(n)
            scores = np.zeros((len(n), len(self.languages)), np.float64)
            if len(some):
                scores[some] = np.add.reduceat(self.table[buckets], at[:-1][some], axis=0, dtype=np.float64)
            rows.append(_softmax(scores / np.maximum(1, n)[:, None] / self.temperature))
        return np.concatenate(rows)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on texts given as ``(buckets, shares)`` of their subwords."""
    draws = np.random.default_rng(7)
    embeddings = draws.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = draws.normal(0, 0.1, (DIMENSIONS, len(languages)))
    order = draws.permutation(len(bags))
    later, now = order[: len(bags) // 5], order[len(bags) // 5 :]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in draws.permutation(now):
            buckets, shares = bags[k]
            mean = shares @ embeddings[buckets]
            error = _softmax((mean @ weights)[None])[0]
            error[labels[k]] -= 1
            back = weights @ error
            weights -= rate * 0.1 * np.outer(mean, error)
            embeddings[buckets] -= rate * len(buckets) ** 0.5 * shares[:, None] * back
    model = LanguageModel(languages, embeddings @ weights)
    if len(later):
        scores = np.stack([shares @ model.table[buckets] for buckets, shares in (bags[k] for k in later)])
        truth = labels[later]

        def loss(t: float) -> float:
            return -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        sure = _softmax(scores / model.temperature)
        right = (sure.argmax(axis=1) == truth)[np.argsort(-sure.max(axis=1))]
        good = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
        model.accept_from = float(np.sort(sure.max(axis=1))[::-1][good[-1]]) if len(good) else 1.0
    model.table = model.table.astype(np.float32)
    return model


def fit(labelled: DataFrame) -> LanguageModel | None:
    """A model from ``labelled(doc_id, text, lang)``; None if it has no labelled text with letters."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    each = max(1, LABELLED // len(sizes))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.2 * each / n))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)

    def bag(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for buckets, at in subwords(pa.array(frame["text"], pa.string())):
                rows += [np.unique(buckets[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
            yield pd.DataFrame({"lang": frame["lang"], "buckets": [b for b, _ in rows], "counts": [c for _, c in rows]})

    sample = labelled.where(drawn).select("lang", "text").mapInPandas(bag, "lang string, buckets array<int>, counts array<int>")
    rows = [r for r in sample.limit(2 * LABELLED).toPandas().itertuples() if len(r.buckets)]
    if not rows:
        return None
    languages = sorted(sizes)
    bags = [(np.asarray(r.buckets), np.asarray(r.counts) / np.sum(r.counts)) for r in rows]
    return train(bags, np.array([languages.index(r.lang) for r in rows]), languages)


def is_held_out():
    """The third of documents that are never learned from; false where doc_id is NULL."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, accepted)`` for each row of ``docs(doc_id, text, lang)``.

    NULL texts and texts without a letter are ``und`` with score 0; so is everything if nothing is
    labelled. ``accepted`` is false for predictions that are too unsure to use. Whole texts are
    read; repeated rows each get their row; an empty table gives no rows; further columns are
    ignored.
    """
    slim = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), "lang")
    model = fit(slim.where(~is_held_out() & F.col("doc_id").isNotNull()))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        chances = model.probabilities(pa.array(texts, pa.string()))
        best, score = chances.argmax(axis=1), chances.max(axis=1)
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[best], "score": score, "accepted": score >= model.accept_from})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = slim.select("doc_id", is_held_out().alias("held_out"), lettered.alias("lettered"), predict("text").alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("lettered") & F.col("found.accepted")).alias("accepted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted languages of all documents."""
    return languages(read_table(spark, sf_dir, "documents"))
