"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before kept. Its result is written as Parquet to
the session's shared folder and read back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bivouac.llm import mixing, near_copies, packing, quality, surrogates
from bivouac.session import stored
from bivouac.sources import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data. ``SURROGATE_KEY`` may set the key."""
    return surrogates.with_surrogates(docs, os.environ.get("SURROGATE_KEY", "corpus"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order that mixes their sources, with their slots and their sources' weights."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents' tokens in training sequences, a row per piece.

    Every sequence holds the sources in the proportions that they were mixed to, and each source's
    documents follow each other as in the mixture.
    """
    shares = {r["source"]: r["mix_weight"] for r in docs.select("source", "mix_weight").distinct().collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, path, shares, order="mix_slot")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-copy removal", drop_near_copies),
    ("surrogates for personal data", replace_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last stage's stored result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
