"""Properties that hold for any input: totals agree across layers, subtotals add up, the stay
merge keeps persons and is idempotent, and results do not depend on partitioning.

Rental lines are generated by Hypothesis (made-up values for the test), with one header version
per booking and one name per site so that the layers are comparable.
"""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bivouac.model import RENTAL_LINE_SCHEMA
from bivouac.operators import normalize, reports, warehouse

SITES = {"LAK": ("Lakeside", 3), "PIN": ("Pinewood", 2)}
PRICES = {"A": (30, decimal.Decimal("10.50")), "B": (45, decimal.Decimal("20.00"))}

line = st.tuples(
    st.integers(1, 6),  # booking
    st.sampled_from(sorted(SITES)),
    st.integers(1, 3),  # spot number
    st.integers(0, 700),  # arrival, days after 1999-12-01
    st.integers(-2, 9),  # nights, negative included
    st.one_of(st.none(), st.integers(0, 5)),  # persons
)


def _rows(lines):
    base = dt.date(1999, 12, 1)
    rows = []
    for book, site, spot, start, length, persons in lines:
        cat = "A" if (spot + len(site)) % 2 else "B"
        area, price = PRICES[cat]
        name, spots = SITES[site]
        booked = base + dt.timedelta(days=book * 53)
        arrive = base + dt.timedelta(days=start)
        rows.append((
            book, booked, book % 2 + 1, "CC" if book % 2 else "CA", book % 3 + 1, "Ana", f"S{book % 3}",
            f"555-{book % 3}", book % 2 + 1, "Lee", "Moss", None, site, name, spots, spot, cat, area,
            price, arrive, arrive + dt.timedelta(days=length), persons, None,
        ))
    return rows


def _tables(spark, lines, partitions=3):
    staging = spark.createDataFrame(_rows(lines), RENTAL_LINE_SCHEMA).repartition(partitions)
    t = normalize.normalize_all(staging)
    fact = warehouse.fact_reservation(t["reservation"], t["reservation_detail"], t["spot"], t["spot_category"])
    return staging, t, fact


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _total(df, column):
    return df.agg(F.sum(column)).collect()[0][0] or 0


@SETTINGS
@given(st.lists(line, min_size=1, max_size=14))
def test_layers_agree_and_subtotals_add_up(spark, lines):
    staging, t, fact = _tables(spark, lines)
    fact_total = _total(fact, "total_revenue")

    # The detail-level report, the fact and the cube's overall row carry the same revenue.
    by_site = reports.revenue_by_campsite(t["reservation_detail"], t["spot"], t["spot_category"], t["campsite"])
    assert _total(by_site, "total_revenue") == fact_total
    dim_time = warehouse.dim_time(t["reservation"])
    cube = reports.revenue_cube(fact, dim_time, t["campsite"], t["spot_category"])
    overall = cube.where(
        "year_label = 'Grand Total' AND camp_label = 'All Campsites' AND category_label = 'All Categories'"
    ).collect()
    assert ((overall[0].total_revenue or 0) if overall else 0) == fact_total

    # Every rollup subtotal is the sum of the detail rows it covers.
    rows = reports.persons_rollup(fact, dim_time, t["campsite"], t["spot_category"]).collect()
    detail = [r for r in rows if "All" not in r.category_label and r.year_label != "Grand Total"]
    for r in rows:
        if r.year_label == "Grand Total":
            children = detail
        elif r.camp_label == "All Campsites":
            children = [x for x in detail if x.year_label == r.year_label]
        elif r.category_label == "All Categories":
            children = [x for x in detail if (x.year_label, x.camp_label) == (r.year_label, r.camp_label)]
        else:
            continue
        assert (r.total_persons or 0) == sum(x.total_persons or 0 for x in children)

    # The stay merge keeps the persons of the raw lines and is idempotent.
    merged = t["reservation_detail"]
    assert _total(merged, "no_pers") == _total(staging, "no_pers")
    assert _sorted(normalize.normalize_reservation_detail(merged)) == _sorted(merged)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=14))
def test_results_do_not_depend_on_partitioning(spark, lines):
    _, _, one = _tables(spark, lines, partitions=1)
    _, _, many = _tables(spark, lines, partitions=7)
    assert _sorted(one) == _sorted(many)
