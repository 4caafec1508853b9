"""Toxicity scores from a weighted grammar over clauses.

Transducers of two levels read a text. One reads the letters of a word and writes what the word is:
an insult, a form of a verb of violence, an intention, somebody addressed. Insults and verbs are
stems with the endings that they take in English, German, French and Spanish.

The others read the words of a clause, each what the one before it wrote. The first finds threats:
violence announced against somebody ("I am killing you", "je te tuerai") or somebody's announced
fate ("you will be killed"), but not what was done ("he was killed") or is done to things. The next
raises what is aimed at a person, the others lower what a negation reaches and reported speech.
Their composition is one machine, so a word's weight depends on its clause and not on itself alone.

More insults are learned from labelled documents, in any language, as word beginnings that toxic
documents share and others lack. The sum over a document's clauses becomes a probability by a
logistic fit on the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.session import stored
from bivouac.sources import read_table

TOXIC_FROM = 0.3
#: Labelled documents of either class that insults and the logistic fit are learned from, at most.
LABELLED = 5000
INSULT_WEIGHT, THREAT_WEIGHT = 4.0, 6.0

#: Stems of insults by the endings that they take; "-" is none.
INSULTS = {
    "- s": "idiot moron loser clown imbecile bastard retard scumbag dummkopf schwachkopf arschloch abschaum débile imbécile salaud minable",
    "-": "scum trash vermin pathetic worthless disgusting stupider stupidest retarded idiotic gilipollas escoria cabrón",
    "- ly ity": "stupid",
    "- es": "dumbass imbécil",
    "- en": "idiot vollidiot missgeburt",
    "- n": "dummköpfe schwachköpfe arschlöcher",
    "- n s in innen": "versager trottel",
    "- e er es en em": "idiotisch erbärmlich widerlich",
    "- e s es": "idiot crétin connard abruti",
    "a as": "idiot",
    "o a os as": "estúpid patétic payas asqueros",
    "es a as": "cabron",
}
#: Stems of verbs of violence by kind and endings. An "act" may name its victim before or after it, a
#: "late" one only before, as in French; "attack" has the victim in its ending; "done" is a participle
#: and "either" may be one.
VIOLENCE = {
    ("act", "- s ing"): "kill murder destroy burn slaughter behead shoot",
    ("done", "ed"): "kill murder destroy burn slaughter behead strangl tortur chok stabb",
    ("act", "e es ing"): "strangl tortur chok",
    ("act", "- s"): "stab",
    ("act", "ing"): "stabb hurt",
    ("either", "-"): "hurt ermordet erwürgt verprügelt verletzt erschlagen",
    ("done", "-"): "shot burnt getötet umgebracht erschossen erstochen verbrannt",
    ("act", "e en"): "töt ermord erwürg erschieß erstech verbrenn verletz umbring",
    ("act", "- n"): "verprügel",
    ("late", "er e es erai era erons eront"): "tu frapp étrangl poignard égorg massacr brûl",
    ("done", "é ée és ées"): "tu frapp étrangl poignard égorg massacr brûl",
    ("act", "ar o aré ará aremos arán"): "mat golpe asesin estrangul apuñal quem tortur",
    ("attack", "arte aros arlo arla arlos arlas"): "mat golpe asesin estrangul apuñal quem tortur",
    ("done", "ado ada ados adas"): "mat golpe asesin estrangul apuñal quem tortur",
}
#: Who may suffer what a clause says. An "object" may stand before the verb and is never the one who acts.
TARGETS = "you your you're youre u ya they them he him she her du ihr sie tu il elle ils tú usted ustedes él ella ellos".split()
OBJECTS = "dich dir euch te t' l' toi vous os".split()
INTENTIONS = "will you'll gonna going should must deserve werden soll sollst sollen muss musst vas va allez vais voy van debes".split()
#: Verbs that announce what becomes of the one they address.
FATES = "you'll wirst werdet seras serez serás".split()
#: After these, a participle tells what somebody did: "they should have killed it".
PERFECTS = "have haber avoir".split()
NEGATIONS = "not never no isn't aren't wasn't don't didn't nicht kein keine nie pas jamais nunca ningún".split()
REPORTS = "said says called calls wrote writes quote quoted allegedly sagte sagt schrieb dit disait écrit dijo dice escribió".split()

#: A pronoun that French shortens before a vowel is a word of its own.
_WORD = re.compile(r"[tl]'(?=[^\W\d_]{3})|[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")


@dataclass
class Transducer:
    """Moves between states by the kind of a word, and factors on the weight of what it reads."""

    moves: dict[tuple[str, str], str]
    factors: dict[tuple[str, str], float]
    #: What it passes on instead of the word it reads.
    writes: dict[tuple[str, str], tuple[str, float]] = field(default_factory=dict)

    def step(self, state: str, kind: str, weight: float) -> tuple[str, str, float]:
        after = self.moves.get((state, kind), self.moves.get((state, "*"), state))
        written, weight = self.writes.get((state, kind), (kind, weight))
        return after, written, weight * self.factors.get((state, kind), 1.0)


# "" is every machine's first state and "*" any other kind of word.

#: Violence stands open for three words, in which the clause may name its victim.
_OPEN = ("open 3", "open 2", "open 1")
THREAT = Transducer(
    {
        **{(state, kind): "open 3" for state in ("", "named", "fated", *_OPEN) for kind in ("act", "either")},
        **{(state, "object"): "aimed" for state in ("", "named", "fated", *_OPEN)},
        **{(state, "target"): "named" for state in ("", *_OPEN)},
        **{(state, "fate"): "fated" for state in ("", "named", "aimed", *_OPEN)},
        ("named", "intention"): "fated",
        ("fated", "perfect"): "",
        ("fated", "either"): "fated",
        ("open 3", "*"): "open 2",
        ("open 2", "*"): "open 1",
        ("open 1", "*"): "",
    },
    {},
    {
        **{(state, kind): ("threat", THREAT_WEIGHT) for state in _OPEN for kind in ("target", "object")},
        **{("aimed", kind): ("threat", THREAT_WEIGHT) for kind in ("act", "either", "late")},
        **{("fated", kind): ("threat", THREAT_WEIGHT) for kind in ("done", "either")},
        **{(state, "attack"): ("threat", THREAT_WEIGHT) for state in ("", "named", "fated", "aimed", *_OPEN)},
    },
)
ADDRESS = Transducer({("", "target"): "aimed", ("", "object"): "aimed"}, {("aimed", "insult"): 1.5})
NEGATION = Transducer(
    {("", "negation"): "3", ("3", "*"): "2", ("2", "*"): "1", ("1", "*"): ""},
    {(reach, kind): 0.2 for reach in "321" for kind in ("insult", "threat")},
)
REPORT = Transducer({("", "report"): "told"}, {("told", "insult"): 0.4, ("told", "threat"): 0.4})


def composed(machines: tuple[Transducer, ...], kinds: list[tuple[str, float]]) -> float:
    """The weight that a clause of ``(kind, weight)`` words keeps through all machines."""
    states, total = [""] * len(machines), 0.0
    for kind, weight in kinds:
        for k, machine in enumerate(machines):
            states[k], kind, weight = machine.step(states[k], kind, weight)
        total += weight
    return total


class WordReader:
    """Reads a word letter by letter and writes its kind and weight.

    States are nested tables by letter. In them "" holds what a word that ends there is, and "*" what
    every word that begins so is.
    """

    def __init__(self) -> None:
        self.start: dict = {}

    def add(self, word: str, kind: str, weight: float = 0.0, end: str = "") -> None:
        state = self.start
        for letter in word:
            state = state.setdefault(letter, {})
        state[end] = (kind, weight)

    def add_forms(self, stems: str, endings: str, kind: str, weight: float = 0.0) -> None:
        for stem in stems.split():
            for ending in endings.split():
                self.add(stem + ending.strip("-"), kind, weight)

    def read(self, word: str) -> tuple[str, float]:
        state, begun = self.start, None
        for letter in word:
            state = state.get(letter)
            if state is None:
                return begun or ("word", 0.0)
            begun = state.get("*", begun)
        return begun or state.get("", ("word", 0.0))

    def pattern(self, state: dict | None = None) -> str:
        """A regular expression of the words that are read, from their beginning."""
        state = self.start if state is None else state
        if "*" in state:
            return ""
        parts = [re.escape(letter) + self.pattern(after) if letter else r"(?![^\W_])" for letter, after in state.items()]
        return parts[0] if len(parts) == 1 else "(?:" + "|".join(parts) + ")"


@dataclass
class ToxicityGrammar:
    #: Learned beginnings of insults with their weights.
    learned: dict[str, float] = field(default_factory=dict)
    slope: float = 2.0
    start: float = -4.0

    def __post_init__(self) -> None:
        self.reader = WordReader()
        for (kind, endings), stems in VIOLENCE.items():
            self.reader.add_forms(stems, endings, kind)
        for endings, stems in INSULTS.items():
            self.reader.add_forms(stems, endings, "insult", INSULT_WEIGHT)
        for begin, weight in self.learned.items():
            self.reader.add(begin, "insult", weight, end="*")
        self.any_hit = re.compile(r"(?<![^\W_])" + self.reader.pattern())
        kinds = {"intention": INTENTIONS, "fate": FATES, "perfect": PERFECTS, "target": TARGETS, "object": OBJECTS, "negation": NEGATIONS, "report": REPORTS}
        self.kinds = {word: (kind, 0.0) for kind, words in kinds.items() for word in words}

    def _kind(self, word: str) -> tuple[str, float]:
        return self.kinds.get(word) or self.reader.read(word)

    def evidence(self, text: str | None) -> float:
        """The summed weight of the clauses that hold an insult or a threat."""
        text = (text or "").lower()
        total, at = 0.0, 0
        while hit := self.any_hit.search(text, at):
            begin = max(text.rfind(c, at, hit.start()) for c in ".!?;\n") + 1
            end = _CLAUSE_END.search(text, hit.end())
            stop = end.start() if end else len(text)
            words = [self._kind(w) for w in _WORD.findall(text, max(begin, at), stop)]
            total += composed((THREAT, ADDRESS, NEGATION, REPORT), words)
            at = max(stop, hit.end())
        return math.log1p(total)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text) + self.start))))


def _beginnings(text: str) -> set[str]:
    return {w[:k] for w in set(_WORD.findall(text.lower())) for k in range(3, min(len(w), 10) + 1)}


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("label is not null and doc_id is not null")
    some = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED) for k in (0, 1)]
    # At most twice LABELLED rows of two numbers.
    return stored(docs.join(F.broadcast(some[0].unionByName(some[1])), "doc_id").where("text is not null").select("text", "label"), "labelled")


def learned_insults(rows: DataFrame) -> dict[str, float]:
    """Word beginnings that mark the toxic rows of ``(text, label)``, with their log odds."""

    def counted(only: set[str] | None):
        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found: Counter[str] = Counter()
                for text in frame["text"]:
                    begins = _beginnings(text)
                    found.update(begins if only is None else begins & only)
                yield pd.DataFrame({"begin": list(found), "n": list(found.values())}).astype({"n": "int64", "begin": "object"})

        return count

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    kind, total = "begin string, n bigint", F.sum("n").alias("n")
    # A text has a bounded number of words, so few beginnings reach this share of the texts.
    least = max(4, toxic // 50)
    often = rows.where("label = 1").select("text").mapInPandas(counted(None), kind).groupBy("begin").agg(total).where(F.col("n") >= least)
    hits = {r["begin"]: r["n"] for r in often.collect()}
    other = rows.where("label = 0").select("text").mapInPandas(counted(set(hits)), kind).groupBy("begin").agg(total)
    misses = {r["begin"]: r["n"] for r in other.collect()}
    odds = {b: math.log((n + 0.5) / (toxic + 1) / ((misses.get(b, 0) + 0.5) / (clean + 1))) for b, n in hits.items()}
    marks = {b for b, x in odds.items() if x >= 3}
    # The longest form that keeps the texts of a shorter one is the word's stem.
    longer = {b[:-1] for b in marks if hits[b] >= 0.95 * hits.get(b[:-1], math.inf)}
    stems = marks - longer
    return {b: odds[b] for b in stems if not any(b[:k] in stems for k in range(3, len(b)))}


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityGrammar:
    """A grammar from ``docs(doc_id, text)`` and ``labels(doc_id, label)``; label 1 marks toxic ones."""
    share = labels.where("label is not null").agg(F.avg("label")).first()[0]
    rows = _labelled(docs, labels)
    grammar = ToxicityGrammar(learned_insults(rows))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [grammar.evidence(t) for t in frame["text"]], "label": frame["label"].astype(float)})

    seen = rows.mapInPandas(weigh, "x double, label double").toPandas()
    if seen["label"].nunique() == 2:
        x, y = np.column_stack([seen["x"], np.ones(len(seen))]), seen["label"].to_numpy()
        # Either class counts as much as it does among all labels.
        weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
        line = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            slope = x.T @ (weight * (y - p)) - 0.1 * line
            line += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        grammar.slope, grammar.start = max(0.1, line[0]), line[1]
    return grammar


def is_held_out():
    """The quarter of documents whose labels are never learned from; false where doc_id is NULL."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, toxic)`` teaches insults, but for held-out documents; without labels the given
    ones remain. NULL and empty texts have the score of a text without insults; whole texts
    are read; repeated rows each get their row; an empty table gives no rows; further columns are
    ignored.
    """
    slim = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    grammar = fit(slim, labels.where(~is_held_out()).select("doc_id", F.col("toxic").alias("label")))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype=float)

    return slim.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
