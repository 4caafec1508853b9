"""How quality filters interact: what each removes in every order that they can be applied in.

A document's outcome depends only on the set of filters that it fails, so documents are first counted
by that set, kept as a bit mask. A recursive query then extends every sequence of applied filters by
each filter not used yet and states for every mask what happens at that step. Its work depends on the
number of filters alone; the counts are joined to it at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bivouac.session import stored
from bivouac.sources import read_table

#: What the letters of ``failures`` stand for.
FILTERS = {"A": "too short", "B": "repetitive words", "C": "many capitals", "D": "symbols", "E": "repeated text"}

STEPS_SQL = """
WITH RECURSIVE steps (sequence, letter, step, applied, mask, kept, removed, redundant, only_this) AS (
    SELECT '', '', 0, 0, mask, true, false, false, false FROM {masks}
    UNION ALL
    SELECT
        concat(s.sequence, f.letter),
        f.letter,
        s.step + 1,
        s.applied | f.bit,
        s.mask,
        s.mask & (s.applied | f.bit) = 0,
        s.kept AND s.mask & f.bit <> 0,
        NOT s.kept AND s.mask & f.bit <> 0,
        s.mask = f.bit
    FROM steps s JOIN {unused} f ON f.applied = s.applied
)
SELECT * FROM steps WHERE step > 0
"""


def failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, mask)``: the filters that each document fails, A as bit 1, B as 2 and so on.

    A: under 100 words. B: under 80 distinct words in 100. C: capitals A-Z are over a tenth of all
    characters. D: one of ``#$%&*|`` occurs. E: a document with a smaller doc_id has the same text.
    Words are what lies between blanks. NULL counts as an empty text. A document without an id never
    fails E, nor does a repeated row of the smallest id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    letters = F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    measured = docs.select(
        "doc_id",
        "lang",
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("distinct_words"),
        F.length(text).alias("characters"),
        letters.alias("others"),
        text.rlike(r"[#$%&*|]").alias("symbols"),
    )
    conditions = [
        F.col("words") < 100,
        100 * F.col("distinct_words") < 80 * F.col("words"),
        100 * (F.col("characters") - F.col("others")) > 10 * F.col("characters"),
        F.col("symbols"),
    ]
    own = stored(measured.select("doc_id", "lang", "digest", bit_mask(conditions).alias("mask")), "filter-failures")
    # The join's key holds the id too, so many copies of one text are spread over the tasks.
    first = own.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    found = own.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return found.select("doc_id", "lang", (F.col("mask") + F.when(repeated, 16).otherwise(0)).alias("mask"))


def bit_mask(conditions: Sequence[Column]) -> Column:
    """An integer whose bits say which conditions hold, the first as bit 1."""
    return sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions)), F.lit(0))


def filter_steps(counts: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, from documents counted by mask.

    ``counts`` is ``(part, mask, documents, good, toxic)``: per part of the documents, how many fail
    just the filters in ``mask``, whose bits stand for ``letters`` in turn. Returns ``(part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``, a
    row for every part, order and step; without counts there are no rows. Orders grow factorially, so
    this is meant for up to six filters.
    """
    spark = counts.sparkSession
    # The filters that each set of applied ones leaves to apply.
    left = [(a, x, 1 << k) for a in range(1 << len(letters)) for k, x in enumerate(letters) if not a >> k & 1]
    unused = spark.createDataFrame(left, "applied int, letter string, bit int")
    steps = stored(spark.sql(STEPS_SQL, masks=counts.select("mask").distinct(), unused=unused), "filter-steps")

    def total(what: str, of: str = "documents") -> Column:
        return F.sum(F.col(what).cast("int") * F.col(of))

    outcomes = steps.join(counts, "mask").groupBy("part", "sequence", "letter").agg(
        total("kept").alias("kept"),
        total("removed").alias("removed"),
        total("redundant").alias("redundant"),
        total("only_this").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    orders = steps.where(F.col("step") == len(letters)).select(F.col("sequence").alias("filter_order")).distinct()
    every_step = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    rows = every_step.withColumn("sequence", F.expr("left(filter_order, step)")).join(outcomes, "sequence")
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return rows.withColumn("shapley", shapley).drop("sequence", "letter").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def count_by_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, documents, good, toxic)`` of all documents; ``part`` is the language, empty if NULL.

    ``labels`` says which documents are of good quality and which are toxic. Documents without a label
    count as neither; of several labels of one document, one that says so is enough.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return (
        failures(docs)
        .join(marks, "doc_id", "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "mask")
        .agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order of the five filters over all documents, per language."""
    counts = count_by_failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return filter_steps(stored(counts, "filter-counts"), "".join(FILTERS))
