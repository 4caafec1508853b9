"""Classifiers on held-out rows and odd texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bivouac.llm import language, quality, toxicity


def _text(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Two made-up languages; every fifth text is shouted and every seventh has an insult."""
    draw = random.Random(1)
    rows, labels = [(-1, None, None, 0), (-2, "", "aa", 0), (-3, "12 !?", "bb", 0), (None, "ba be", "aa", 0)], []
    for k in range(600):
        lang, parts = ("aa", ["ba", "be", "do"]) if k % 2 else ("bb", ["kru", "zik", "mol"])
        text = _text(draw, parts, draw.randint(15, 60))
        if k % 7 == 0:
            text += " glorpish " + _text(draw, parts, 4)
        if k % 5 == 0:
            text = text.upper().replace(" ", "!! ")
        rows.append((k, text, lang, 1))
        labels.append((k, int(k % 5 != 0), int(k % 7 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")
    return docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def _accuracy(scored, labels, column):
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    return sum(r["predicted"] == r[column] for r in rows) / len(rows)


def test_quality(corpus):
    docs, labels = corpus
    scored = quality.quality_scores(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
    assert _accuracy(scored, labels, "quality") > 0.95
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.quality_scores(docs.limit(0), labels).isEmpty()


def test_more_partitions_than_lines_to_sum(spark, corpus):
    known = quality.with_statistics(corpus[0].where("doc_id >= 0")).selectExpr("statistics", "1.0D as label").coalesce(2)
    wide = len(quality.STATISTICS)
    model = quality.QualityModel(np.zeros(wide), np.ones(wide), np.zeros(quality.FOURIER + 1), np.zeros(1), np.zeros(1))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert quality._normal_equations(known, model)[-1, -1] == 600
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_all_documents_stay_without_usable_labels(corpus):
    docs, labels = corpus
    learned = labels.where(~quality.is_held_out())
    later = "pmod(xxhash64(doc_id), 4) = 0"
    for few in (labels.limit(0), labels.selectExpr("doc_id", "int(null) as quality"), labels.where(quality.is_held_out())):
        assert quality.keep_good(docs, few).count() == docs.count()
    for few in (learned.where(f"not {later}"), learned.where(f"{later} and quality = 0")):
        assert quality.keep_good(docs, few).count() == docs.count()


def test_toxicity(corpus):
    docs, labels = corpus
    scored = toxicity.toxicity_scores(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
    assert _accuracy(scored, labels, "toxic") > 0.95
    assert toxicity.toxicity_scores(docs.limit(0), labels.limit(0)).isEmpty()


def test_clauses_change_what_a_word_weighs():
    weigh = toxicity.ToxicityGrammar().evidence
    assert weigh("You are an idiot.") > weigh("The idiot left.") > weigh("They said: he is an idiot.") > 0
    assert weigh("You are not an idiot.") < weigh("You are an idiot.")
    assert weigh("I will kill you.") > 0 == weigh("Kill the process. You may go.")


# The threats and insults below are made up for the test.
THREATS = """I am killing you. You will be killed. We're going to shoot all of you. You'll be strangled. They should be hurt.
Ich töte dich. Ich werde dich morgen erwürgen. Du wirst getötet. Sie sollen erschossen werden.
Je te tuerai. Je vais vous tuer. Je t'étranglerai. Tu seras tué. Elle va être poignardée.
Te voy a matar. Voy a matarte. Te mataré. Serás asesinado. Vamos a golpearlos."""
HARMLESS = """He was killed in 1917. They should have killed the process. You will kill the process. I told him to kill the job.
Er wurde getötet. Ich tue dir einen Gefallen. Der Virus tötet Zellen. Il a été tué. Elle tue le temps.
Fue asesinado en 1936. Hay que matar el proceso. The mat is on the floor. You may burn a candle. Il va frapper à la porte."""
INSULTS = "two idiots|such dumbasses|die Idioten|idiotischer Plan|diese Versagerin|quelle idiote|les crétins|unas estúpidas|qué payaso|los imbéciles"


def test_inflected_threats_and_insults():
    weigh = toxicity.ToxicityGrammar().evidence
    clauses = lambda text: [c.strip() for c in text.replace("\n", " ").split(".") if c.strip()]
    assert [c for c in clauses(THREATS) if not weigh(c)] == []
    assert [c for c in clauses(HARMLESS) if weigh(c)] == []
    assert [c for c in INSULTS.split("|") if not weigh(c)] == []
    assert weigh("I will not kill you") < weigh("I will kill you") > weigh("He said: I will kill you")


def test_languages(corpus):
    docs, _ = corpus
    rows = language.languages(docs).collect()
    truth = {r.doc_id: r.lang for r in docs.collect()}
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert len(rows) == docs.count()
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.98
    assert {r.lang_pred for r in rows if r.doc_id in (-1, -2, -3)} == {"und"}
    assert language.languages(docs.limit(0)).isEmpty()
