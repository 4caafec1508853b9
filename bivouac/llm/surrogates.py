"""Replacing personal data by keyed surrogates of the same kind and format.

Mail addresses, phone and card numbers, network addresses, secrets and titled names are replaced
by made-up ones: digits stay digits in the mention's own layout, names keep gender, script and
capitals. A surrogate depends on the key and the entity alone, so an entity has the same surrogate
in every document and spelling, and nothing is stored from which it could be undone. A given name's
gender is the one that titles tell anywhere in the corpus; if they tell both or none, it is neutral.

Two entities can draw the same surrogate, or one that is another's real value. All distinct
entities are therefore checked against each other before a text is changed, given names and surnames
together, and those in conflict draw again until none is left. Later draws are longer, so there are
always enough to choose from. Only entities that drew again, or whose gender a text does not tell, are
joined back to their texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.session import stored
from bivouac.sources import read_table

#: A title and the gender it tells; "n" tells none.
TITLES = {
    "Mr": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "Señor": "m", "Sr.": "m", "Don": "m", "г-н": "m", "господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Mlle": "f", "Señora": "f", "Sra.": "f",
    "Doña": "f", "г-жа": "f", "госпожа": "f",
    "Dr": "n", "Prof": "n", "my name is": "n", "My name is": "n", "je m'appelle": "n", "ich heiße": "n", "me llamo": "n",
}
#: Syllables of made-up names and their endings by gender.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe fi ga ka ke ki la le li lo ma me mi mo na ne ni no ra re ri ro sa se so ta te ti to va ve vi".split(),
    "cyrillic": "ба бе бо да де до ка ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се со та те ти то ва ве ви".split(),
}
ENDINGS = {
    "latin": {"m": ["rn", "ld", "rik", "n"], "f": ["na", "lia", "ra", "ssa"], "n": ["l", "ren", "x"]},
    "cyrillic": {"m": ["н", "слав", "р"], "f": ["на", "лия", "ра"], "n": ["н", "ль"]},
}

#: Draws of a number or secret in its own length, before each further one adds a character.
SAME_LENGTH = 8

#: What may stand between two digits of a phone number.
_GAP = r"(?:\.|[ \t\xa0\u202f]?(?:[()/\u2010-\u2013-]{1,3}[ \t\xa0\u202f]?)?)"
#: The first eight digits of a national number with a leading 0.
_NATIONAL = rf"\(?0\d(?:{_GAP}\d){{6}}"
#: Up to seven more digits, unless they start another number, a network address or a card number.
_MORE = rf"(?:(?!{_GAP}(?<!\d)(?:{_NATIONAL}|(?:\d{{1,3}}\.){{3}}\d|(?:\d{{4}}[ -]){{3}}\d)){_GAP}\d){{0,7}}(?!\w)"
#: Ten digits in pairs, as in France.
_PAIRS = r"0\d(?:[ .\xa0\u202f-]\d\d){4}(?!\w)"
#: Dates, card numbers, and the later parts of dates and long numbers also start with a 0.
_NO_PHONE = r"""(?<![\w+])(?<!\d[.,:-])
    (?!\d\d(?P<dash>[./-])\d\d(?P=dash)\d\d(?:\d\d)?(?!(?P=dash)?\d))(?!(?<=\d/)\d\d/\d\d)
    (?!\d{4}(?P<space>[ -])\d{4}(?P=space)\d{4}(?P=space)\d)(?!(?<=\d[ \xa0\u202f])\d{3}(?:[ \xa0\u202f]\d{3})*(?![ \xa0\u202f]?\d))"""
#: Spanish numbers have nine digits and no 0 before them.
_SPANISH = r"""(?<![\w+])(?<!\d[ .,:/\xa0\u202f-])[6-9]\d
    (?:\d(?P<a>[ .-])\d\d(?P=a)\d\d(?P=a)\d\d|(?P<b>[ .-])\d{3}(?P=b)\d\d(?P=b)\d\d|\d(?P<c>[ -])\d{3}(?P=c)\d{3})(?![ .,-]?\d|\w)"""

_NUMBERS = re.compile(
    rf"""(?P<mail>[\w.+'-]+@[\w-]+(?:\.[\w-]+)+)
    |(?P<secret>(?<![\w-])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{{20,}}(?![\w-]))
    |(?P<address>(?<![\w.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\w]|\.\d))
    |(?P<phone>\+\(?\d(?:{_GAP}\d){{7}}{_MORE}
        |\+\d{{1,3}}[^\w\n+]{{0,6}}\d{{2,4}}(?:[^\w\n+]{{1,6}}\d{{2,4}}){{1,4}}(?!\w)
        |{_NO_PHONE}(?:{_PAIRS}|{_NATIONAL}{_MORE})|{_SPANISH}|(?<!\w)\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?!\w))
    |(?P<number>(?<![\w.,])(?:\d{{4}}(?P<gap>[ -])\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{1,7}}|\d{{9,}}|\d{{3}}-\d{{2}}-\d{{4}})(?!\w))""",
    re.VERBOSE,
)
_PASSWORD = re.compile(r"(?i)\b(?:password|passwd|secret|token|api[_ -]?key)\b[^\w\n]{1,8}(?P<secret>[\w!#%+/.-]{6,})")
_HINTS = re.compile(r"[\d@]")
_NAME = r"[^\W\d_a-zа-яß-öø-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"
_TITLED = re.compile(
    r"(?<!\w)(" + "|".join(re.escape(t) for t in sorted(TITLES, key=len, reverse=True)) + rf")\.?[ ]({_NAME}(?:[ ]{_NAME}){{0,2}})"
)


def is_secret(found: str) -> bool:
    """Whether a long run of letters, digits and hyphens is a key rather than hyphenated words and numbers."""
    parts = re.split("[_-]+", found)
    return len(parts) == 1 or sum(len(p) for p in parts if re.search(r"\d[A-Za-z]", p)) >= 8


def _numbers(text: str) -> Iterator[tuple[int, int, str, str]]:
    for m in _NUMBERS.finditer(text):
        kind, found = m.lastgroup, m.group()
        if kind == "address" and any(int(x) > 255 for x in found.split(".")) or kind == "secret" and not is_secret(found):
            continue
        if kind == "mail":
            value = found.rstrip("-").casefold()
        elif kind in ("phone", "number"):
            value = re.sub(r"\D", "", found)
        else:
            value = found
        yield m.start(), m.start() + len(found), kind, value


def _names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Titled names, and the same names wherever else they stand in the text."""
    parts: dict[str, str] = {}
    for m in _TITLED.finditer(text):
        words = m.group(2).split(" ")
        for word in words[:-1]:
            parts.setdefault(word, "given-" + TITLES[m.group(1)])
        parts.setdefault(words[-1], "surname")
    parts |= {word.upper(): kind for word, kind in parts.items()}
    if parts:
        for m in re.finditer(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(parts, key=len, reverse=True))) + r")(?!\w)", text):
            yield m.start(), m.end(), parts[m.group()], m.group().casefold()


def mentions(text: str | None) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, entity)`` of the personal data in a text, in order, without overlaps."""
    if not text:
        return []
    found: list[tuple[int, int, str, str]] = []
    if _HINTS.search(text):
        found += _numbers(text)
    if re.search("(?i)passw|secret|token|key", text):
        found += [(*m.span("secret"), "secret", m["secret"]) for m in _PASSWORD.finditer(text) if re.search(r"\d", m["secret"])]
    if any(title in text for title in TITLES):
        found += _names(text)
    out, end = [], 0
    for one in sorted(found, key=lambda m: (m[0], -m[1])):
        if one[0] >= end:
            out.append(one)
            end = one[1]
    return out


class _Draws:
    """An endless supply of keyed choices for one entity."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int) -> None:
        seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode("utf-8", "replace"), key=key, digest_size=16).digest()
        self.left, self.seed, self.turn = 0, seed, 0

    def pick(self, n: int) -> int:
        if self.left < 1 << 32:
            self.turn += 1
            self.left = int.from_bytes(hashlib.blake2b(self.seed + self.turn.to_bytes(8, "big"), digest_size=64).digest(), "big")
        self.left, out = divmod(self.left, n)
        return out


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _characters(value: str, draws: _Draws) -> str:
    """Digits for digits and letters for letters; hexadecimal text stays so."""
    letters = "abcdef" if re.fullmatch(r"[\da-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(draws.pick(10)))
        elif c.isalpha():
            new = letters[draws.pick(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The made-up entity that stands for a real one."""
    draws = _Draws(key, kind, value, attempt)
    more = "0" * max(0, attempt + 1 - SAME_LENGTH)
    if kind == "mail":
        name = "".join(SYLLABLES["latin"][draws.pick(36)] for _ in range(4))
        return f"{name}{draws.pick(10**6)}@{SYLLABLES['latin'][draws.pick(36)]}{draws.pick(1000)}.example"
    if kind == "address":
        return ".".join(str(1 + draws.pick(254)) for _ in range(4))
    if kind in ("phone", "number"):
        out = value[0] + "".join(str(draws.pick(10)) for _ in value[1:] + more)
        if kind == "number" and _luhn(value) == 0:
            out = next(out[:-1] + str(d) for d in range(10) if _luhn(out[:-1] + str(d)) == 0)
        return out
    if kind == "secret":
        return _characters(value + more, draws)
    script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
    stem = "".join(SYLLABLES[script][draws.pick(len(SYLLABLES[script]))] for _ in range(3 + attempt))
    ends = ENDINGS[script][kind[-1] if kind.startswith("given") else "n"]
    return stem + ends[draws.pick(len(ends))]


def _in_format(mention: str, kind: str, new: str) -> str:
    if kind in ("phone", "number"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), mention) + "".join(digits)
    if kind == "secret" or kind == "address":
        return new
    if mention.isupper():
        return new.upper()
    return new.capitalize() if kind != "mail" else new


def replaced(text: str | None, key: bytes, again: dict[str, dict]) -> str | None:
    """The text with every mention replaced; ``again`` has the kind and attempt of entities that need others."""
    out, end = [], 0
    for start, stop, kind, value in mentions(text):
        other = again.get(f"{kind} {value}", {"drawn_as": kind, "attempt": 0})
        new = surrogate(other["drawn_as"], value, other["attempt"], key)
        out += [text[end:start], _in_format(text[start:stop], kind, new)]
        end = stop
    return "".join([*out, text[end:]]) if out else text


def _without_conflicts(values: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value)`` and the first ``attempt`` by which all surrogates differ, those of names together."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, a, key) for k, v, a in zip(kind, value, attempt)], dtype=object)

    pool = F.when(F.col("kind").startswith("given") | (F.col("kind") == "surname"), F.lit("name")).otherwise(F.col("kind")).alias("pool")
    entity = ["kind", "value"]
    real = values.select(pool, F.col("value").alias("new")).distinct()
    drawn = stored(values.select(*entity, pool, F.lit(0).alias("attempt")).withColumn("new", draw("kind", "value", "attempt")), "draws")
    while True:
        first = drawn.groupBy("pool", "new").agg(F.min(F.struct("attempt", *entity)).alias("owner"), F.count(F.lit(1)).alias("n"))
        others = drawn.join(first.where("n > 1"), ["pool", "new"]).where("kind != owner.kind OR value != owner.value")
        lost = stored(others.select(*entity).unionByName(drawn.join(real, ["pool", "new"], "left_semi").select(*entity)).distinct(), "conflicts")
        if lost.isEmpty():
            return drawn
        moved = drawn.join(lost, entity, "left_semi").withColumn("attempt", F.col("attempt") + 1)
        moved = moved.withColumn("new", draw("kind", "value", "attempt"))
        drawn = stored(drawn.join(lost, entity, "left_anti").unionByName(moved), "draws")


def _with_one_gender(entities: DataFrame) -> DataFrame:
    """``(kind, value, drawn_as)``: every entity with the kind that its surrogate is drawn as."""
    kinds = entities.select("kind", "value").distinct()
    given = kinds.where("kind LIKE 'given-%'").groupBy("value").agg(F.count_if(F.col("kind") == "given-m").alias("m"), F.count_if(F.col("kind") == "given-f").alias("f"))
    gender = F.when(F.col("m") > F.col("f"), "given-m").when(F.col("f") > F.col("m"), "given-f").otherwise("given-n")
    told = kinds.join(given.select("value", gender.alias("gender")), "value", "left")
    return told.select("kind", "value", F.when(F.col("kind").startswith("given-"), F.col("gender")).otherwise(F.col("kind")).alias("drawn_as"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows and other columns, of any name, stay.

    Texts without personal data, empty texts and NULL stay as they are. Repeated rows are replaced
    alike. An empty table gives no rows.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {
                (text_key, kind, value)
                for text_key, text in zip(frame["text_key"], frame["text"])
                for _, _, kind, value in mentions(text)
            }
            yield pd.DataFrame(list(found), columns=["text_key", "kind", "value"])

    text_key = F.xxhash64("text")
    entities = stored(
        docs.select(text_key.alias("text_key"), F.col("text").cast("string"))
        .where("text is not null")
        .mapInPandas(find, "text_key bigint, kind string, value string"),
        "entities",
    )
    kinds = stored(_with_one_gender(entities), "kinds")
    drawn = _without_conflicts(kinds.select(F.col("drawn_as").alias("kind"), "value").distinct(), secret)
    attempts = drawn.select(F.col("kind").alias("drawn_as"), "value", "attempt")
    other = kinds.join(attempts, ["drawn_as", "value"]).where("attempt > 0 OR drawn_as != kind")
    again = entities.join(other, ["kind", "value"]).distinct()
    # One row per text, with no more entries than the text has entities.
    by_text = again.groupBy("text_key").agg(
        F.to_json(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "value"), F.struct("drawn_as", "attempt"))))
        ).alias("again")
    )
    by_text = stored(by_text, "drawn-again")

    @F.pandas_udf("string")
    def replace(texts: pd.Series, again: pd.Series) -> pd.Series:
        return pd.Series([replaced(t, secret, json.loads(a) if a else {}) for t, a in zip(texts, again)], dtype=object)

    joined = docs.select(F.struct("*").alias("doc"), text_key.alias("text_key")).join(by_text, "text_key", "left")
    columns = [replace("doc.text", "again").alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return joined.select(*columns)


def documents_with_surrogates(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data; production runs pass a key of their own."""
    return with_surrogates(read_table(spark, sf_dir, "documents"), key)
