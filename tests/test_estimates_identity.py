"""Approximate distinct counts against exact counts; identity clusters against union-find."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bivouac.operators import components, identity
from bivouac.plans import live


def _within(got: dict, exact: dict) -> None:
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] if exact[k] else abs(got[k]) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_campsite(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.camp_code: r.approx_customers for r in live.approx_distinct_customers_per_campsite(spark, base).collect()}
    r = spark.read.parquet(f"{base}/reservation.parquet")
    d = spark.read.parquet(f"{base}/reservation_detail.parquet")
    exact = {
        row.camp_code: row.n
        for row in d.join(r, "book_code").groupBy("camp_code").agg(F.count_distinct("cust_code").alias("n")).collect()
    }
    _within(got, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_month(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r.year, r.month): r.approx_customers for r in live.approx_distinct_customers_per_month(spark, base).collect()}
    r = spark.read.parquet(f"{base}/reservation.parquet").where("book_date is not null")
    exact = {
        (row.y, row.m): row.n
        for row in r.groupBy(F.year("book_date").alias("y"), F.month("book_date").alias("m"))
        .agg(F.count_distinct("cust_code").alias("n"))
        .collect()
    }
    _within(got, exact)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for code, phone in pairs:
        if code is None or phone is None:
            continue
        by_phone.setdefault(phone, set()).add(code)
    linked = set()
    for codes in by_phone.values():
        codes = sorted(codes)
        if len(codes) < 2:
            continue
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            parent[max(a, b)] = min(a, b)
        linked.update(codes)
    groups = {}
    for c in linked:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_identity_clusters_match_union_find(spark, data_root):
    base = f"{data_root}/odd"
    got = {r.cust_code: (r.cluster_id, r.cluster_size) for r in live.customer_identity_clusters(spark, base).collect()}
    pairs = []
    for name in ("rental_lines", "camp_customer"):
        pairs += [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select("cust_code", "cust_phone").collect()]
    assert got == _union_find(pairs)


def test_identity_clusters_follow_long_chains(spark):
    # A chain 1-2-3-...-40 through distinct phones, plus a separate pair; values made up for the test.
    pairs = [(i, f"p{i}") for i in range(1, 41)] + [(i + 1, f"p{i}") for i in range(1, 40)]
    pairs += [(100, "shared"), (101, "shared"), (102, None), (None, "shared")]
    df = spark.createDataFrame(pairs, "cust_code bigint, cust_phone string")
    got = {r.cust_code: (r.cluster_id, r.cluster_size) for r in identity.phone_clusters(df).collect()}
    assert got == _union_find(pairs)


def test_components_of_a_long_chain_settle_in_few_rounds(spark, monkeypatch):
    # A chain of 1,000 nodes whose smallest node is at the far end.
    rounds = []
    step = components._link_larger_neighbours
    monkeypatch.setattr(components, "_link_larger_neighbours", lambda links: rounds.append(1) or step(links))
    order = [*range(2, 1001), 1]
    links = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    got = components.connected_components(links).collect()
    assert len(got) == 1000 and {r.label for r in got} == {1}
    assert len(rounds) <= 20
