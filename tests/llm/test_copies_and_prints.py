"""Near-copy groups and fingerprints against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from bivouac.llm import fingerprints, near_copies, surrogates

DOCS = "doc_id bigint, text string, source string, task string, value string"


def _sets(text):
    words = (text or "").lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def _groups(rows, percent):
    sets = [_sets(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = {}
    for k, (i, _) in enumerate(rows):
        ids.setdefault(find(k), []).append(i)
    return sorted((i, len(sets[k]), min(ids[find(k)])) for k, (i, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    out = [None, "", "  \n ", "one two", "ONE two", "x", "one two three", " ".join(["same"] * 40), " ".join(draw.choices(words, k=30_000))]
    passage = " ".join(draw.choices(words, k=60))
    for _ in range(25):  # a passage quoted by otherwise different texts
        out.append(" ".join([*draw.choices(words, k=draw.randint(5, 80)), passage]))
    for size in (30, 120):  # groups of edited copies, some only linked through others
        base = draw.choices(words, k=size)
        for _ in range(30):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(size)] = draw.choice(words)
            out.append(" ".join(copy))
    return [(k, t) for k, t in enumerate(out)]


@pytest.mark.parametrize("percent, sets, shingles", [(80, 7, 2_000_000), (85, 7, 2_000_000), (85, 500, 300)])
def test_groups_match_brute_force(spark, rows, percent, sets, shingles, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", sets)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", shingles)
    docs = spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], DOCS)
    got = near_copies.near_copy_groups(docs, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_repeated_row_is_compared_once(spark):
    words = [f"w{k}" for k in range(60)]
    rows = [(1, " ".join(words))] * 400 + [(2, " ".join([*words, "more"]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    keys = docs.selectExpr("doc_id * 10 as set_no", "doc_id", "xxhash64(text) as text_key").distinct()
    assert sorted(r.set_no for r in near_copies._full_sets(docs, keys, 5).collect()) == [10, 20]
    assert {r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {1}


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(2, text), (1, text), (1, text), (3, None), (4, "z")], "doc_id bigint, text string")
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_other_texts_under_a_copys_id_stay(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(1, a), (None, a), (None, b), (None, None), (2, c), (3, c), (3, d), (None, b + " more"), (4, d + " more"), (4, d + " less")]
    left = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(left) == 5 and {(1, a), (None, None), (2, c), (3, d)} < {tuple(r) for r in left}
    assert sum(r.doc_id is None and (r.text or "").startswith(b) for r in left) == 1


@pytest.mark.parametrize("radius, row_cost, crowd", [(3, 500, 10_000), (8, 500, 10_000), (8, 0, 10_000), (8, 500, 3)])
def test_fingerprint_search_is_exact(spark, monkeypatch, radius, row_cost, crowd):
    monkeypatch.setattr(fingerprints, "ROW_COST", row_cost)
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    draw = random.Random(5)
    prints = [0, (1 << 128) - 1, *(draw.getrandbits(128) for _ in range(50))]
    for p in prints[:40]:
        prints.append(p ^ sum(1 << k for k in draw.sample(range(128), draw.randint(1, 11))))
    prints += [prints[0] ^ 1 << k for k in range(20)]  # these crowd every table
    # Weights without order, so that a sum tells which fingerprints were found.
    held = {p: draw.getrandbits(50) for p in prints}
    table = spark.createDataFrame([(f"{p:032x}", n) for p, n in held.items()], "fingerprint string, n bigint")
    got = {int(r.fingerprint, 16): r.near for r in fingerprints.near_counts(table, radius).collect()}
    want = {a: sum(n for b, n in held.items() if 0 < (a ^ b).bit_count() <= radius) for a in held}
    assert got == {a: n for a, n in want.items() if n}
    assert fingerprints.near_counts(table.limit(0), radius).isEmpty()


def test_more_fingerprints_ask_for_more_equal_blocks():
    tables = [fingerprints.block_tables(8, n) for n in (10**5, 10**9)]
    assert [len(t) for t in tables] == [9, 45]
    for masks in tables:
        for k in range(200):
            apart = sum(1 << i for i in random.Random(k).sample(range(128), 8))
            assert any(mask & apart == 0 for mask in masks)


def test_edited_copies_are_twins(spark):
    draw = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    texts = []
    for _ in range(20):
        base = draw.choices(words, k=400)
        texts.append(base)
        for changed in (1, 2, 40):  # cosines of about 0.995, 0.99 and 0.8
            copy = list(base)
            for k in draw.sample(range(400), changed):
                copy[k] = draw.choice(words)
            texts.append(copy)
    texts.append(texts[0])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.twins) for r in fingerprints.with_twins(fingerprints.edit_probes(docs)).collect()}
    for k, (a, twins) in got.items():
        assert twins == sum((a ^ b).bit_count() <= fingerprints.RADIUS for i, (b, _) in got.items() if i != k)
    assert sum(got[k][1] >= 2 for k in range(0, 80, 4)) >= 18


def test_a_repeated_id_is_spread_over_parts(spark):
    rows = [(7 if k % 3 == 0 else None if k % 3 == 1 else k, f"text {k}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sizes = [r["count"] for r in fingerprints.with_next(docs).where("not guest").groupBy("part").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 300
    assert fingerprints.edit_probes(docs).count() == 3000


def test_edit_probes(spark):
    import hashlib

    texts = {5: "abcdefgh", 1: "12345678", 9: None, 7: "ééé é"}
    docs = spark.createDataFrame([(i, t, "s", "p", "q") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r for r in fingerprints.with_twins(fingerprints.edit_probes(docs)).collect()}
    edited = {1: "123456ab", 5: "abcdeféé", 7: "ééé ", 9: ""}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert fingerprints.edit_probes(docs.limit(0)).count() == 0


def test_other_columns_of_any_name_are_kept(spark):
    # Made-up texts: near copies, a repeated row, rows without an id, an e-mail address.
    long = " ".join(f"word{k}" for k in range(60))
    texts = [long, long + " more", "mail me at ann@example.com", "short", None, ""]
    rows = [(k if k < 6 else None, t, 1, 2, 3, 4, 5) for k, t in enumerate([*texts, "no id", "no id either"])] + [(0, long, 1, 2, 3, 4, 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _text_key int, _again int, doc int, kept int")
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.distinct().collect() if r.doc_id != 1)
    changed = surrogates.with_surrogates(docs, "key")
    assert changed.columns == docs.columns and changed.count() == len(rows)
    assert {r.text for r in changed.collect()} & set(texts) == set(texts) - {texts[2]}
