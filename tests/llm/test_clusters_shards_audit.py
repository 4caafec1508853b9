"""Clustering, sharding and the filter audit against plain versions on small made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bivouac.llm import clustering, filter_audit, sharding


def test_transform_keeps_distances_and_can_be_undone():
    rows = np.random.default_rng(1).integers(-300, 300, (50, 64))
    found = clustering.transform(rows)
    assert (clustering.restored(found) == rows).all()
    assert (((found[0] - found[1:]) ** 2).sum(axis=1) == 64 * ((rows[0] - rows[1:]) ** 2).sum(axis=1)).all()
    assert (found[:, 0] == rows.sum(axis=1)).all()


@pytest.mark.parametrize("spread", [2, 400, clustering.LARGEST - 1])
def test_nearest_centroids_are_exact_with_ties_to_the_smaller_number(spread):
    random = np.random.default_rng(spread)
    rows, points = random.integers(-spread, spread, (300, 64)), random.integers(-spread, spread, (9, 64))
    points[7] = points[2]
    rows[5] = points[7]
    number, distance = clustering.nearest_centroids(clustering.transform(rows), clustering.transform(points))
    every = ((rows[:, None] - points[None]) ** 2).sum(axis=2)
    assert number.tolist() == every.argmin(axis=1).tolist()
    assert (distance // 64).tolist() == every.min(axis=1).tolist()


def plain_clusters(vectors, centroids, rounds, seed):
    order = sorted(vectors, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r))
    points = [v for _, v in order[:centroids]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), k) for k, p in enumerate(points))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        for k, own in members.items():
            points[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in vectors]
    own = Counter()
    for _, k, d in found:
        own[k] += d
    return sorted((i, k, d, own[k], sum(own.values()), points[k]) for i, k, d in found)


def test_clusters_equal_the_plain_version(spark):
    random = np.random.default_rng(3)
    vectors = [(i, [int(x) for x in random.integers(-9, 9, 8)]) for i in range(120)]
    vectors += [vectors[4], (500, vectors[4][1])]
    df = spark.createDataFrame([(*r, "x") for r in vectors], "vec_id bigint, v array<bigint>, cluster string").repartition(5)
    found = clustering.clusters(df, centroids=7, rounds=4, seed=2)
    assert sorted(tuple(r) for r in found.collect()) == plain_clusters(vectors, 7, 4, 2)
    few = clustering.clusters(df.where("vec_id < 3"), centroids=7, rounds=2)
    assert [(r["distance"], r["inertia"]) for r in few.collect()] == [(0, 0)] * 3
    assert clustering.clusters(df.where("false")).count() == 0


def test_unusable_embeddings_take_no_part(spark, tmp_path):
    good = [(i, [float((i * k) % 7) / 7 for k in range(64)]) for i in range(50)]
    odd = [(90, None), (91, []), (92, [1.0] * 63), (93, [None] + [1.0] * 63), (94, [float("nan")] * 64), (None, [0.5] * 64)]
    spark.createDataFrame(good + odd, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v in good]
    digest = [(*r[:5], sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in plain_clusters(whole, 40, 5, 2)]
    assert sorted(tuple(r) for r in found) == digest


# Made-up documents: copies, an empty text, NULLs and a repeated row.
DOCS = [(i, f"text {i % 90} é", "en") for i in range(600)] + [(7, "text 7 é", "en"), (601, "", None), (602, None, "de"), (None, "no id", "en")]


def test_shards_hold_every_document_in_gapless_slots(spark, tmp_path):
    df = spark.createDataFrame(DOCS, "doc_id bigint, text string, SLOT string").repartition(6)
    rows = sharding.sharded(df, f"{tmp_path}/out", [1, 2, 0, 1]).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(d[:2] for d in DOCS)
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        of_key[r["doc_id"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 3} and all(len(s) == 1 for s in of_key.values())
    assert 0.4 < len(slots[1]) / len(DOCS) < 0.6
    assert sharding.sharded(df.where("false"), f"{tmp_path}/none", [1, 1]).count() == 0


def test_another_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select(*(sharding.shard_of(F.col("id"), [1.0] * n).alias(f"of_{n}") for n in (10, 11)))
    moved = [r for r in keys.collect() if r["of_10"] != r["of_11"]]
    assert {r["of_11"] for r in moved} == {10}
    assert abs(len(moved) - 20_000 / 11) < 250
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0, 0])


def test_shard_digests(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.sharded_documents(spark, str(tmp_path)).collect()
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in DOCS)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)


def plain_failures(docs):
    out = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        out.append(fails + "E" * any(i is not None and j is not None and j < i and (t or "") == text for j, t, _ in docs))
    return out


def test_filter_audit_equals_applying_every_order(spark, tmp_path):
    # Made-up texts around each filter's limit.
    long = " ".join(f"w{k}" for k in range(100))
    texts = [long, long + " 100%", long.upper() + "|", " ".join(["one two"] * 60), "SHOUT", "", None, "a b " * 99, "\U0001f600" * 9 + "A", "A" + "é" * 9]
    docs = [(k, texts[k % len(texts)], ["en", None, "de", ""][k // 3 % 4]) for k in range(60)]
    docs += [(0, texts[0], "en"), (None, long, "en")]
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 60, 3)] + [(3, 1, 0), (None, 1, 1), (6, None, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.filter_interactions(spark, str(tmp_path)).collect()}

    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    fails, expected, shapley = plain_failures(docs), {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("en", "de", ""):
            left = [(i, f) for (i, _, lang), f in zip(docs, fails) if (lang or "") == part]
            every, gone = list(left), []
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in gone)
                left, gone = [x for x in left if letter not in x[1]], gone + removed
                shapley[part, letter] += len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), redundant, sum(f == letter for _, f in every),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed),
                )
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_filter_audit_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counts = filter_audit.count_by_failures(docs, labels)
    assert [tuple(r) for r in counts.collect()] == [("en", 1, 1, 0, 0)]
    assert filter_audit.filter_steps(counts.where("false"), "ABCDE").count() == 0
    assert filter_audit.filter_steps(counts, "AB").count() == 4
