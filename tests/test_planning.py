"""Spot plans, vacancies, forecasts, cohorts and charge audits."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from bivouac.model import RENTAL_LINE_NAMES, RENTAL_LINE_SCHEMA
from bivouac.operators import accounts, forecast, occupancy, spot_plan
from bivouac.plans import planning
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

STATEMENTS = {
    planning.spot_vacancies: planning.SPOT_VACANCIES_SQL,
    planning.booking_charge_audit: planning.BOOKING_CHARGE_AUDIT_SQL,
    planning.unpriced_revenue_estimate: planning.UNPRICED_REVENUE_ESTIMATE_SQL,
    planning.customer_retention_cohorts: planning.CUSTOMER_RETENTION_COHORTS_SQL,
    planning.deferred_revenue_by_month: planning.DEFERRED_REVENUE_BY_MONTH_SQL,
}
DAY = dt.date(2020, 1, 1)
DETAIL = "book_code bigint, camp_code string, emp_no bigint, start_date date, end_date date, no_pers int"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_jobs_equal_sql(spark, data_root, job):
    base = f"{data_root}/sf0.01"
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), STATEMENTS[job]))


def most_placed(stays: list[tuple[int, int]], places: int) -> int:
    """The most stays with no night on which more than ``places`` of them are here, by trying all sets."""
    for n in range(len(stays), 0, -1):
        for some in combinations(stays, n):
            if max(Counter(night for a, b in some for night in range(a, b)).values()) <= places:
                return n
    return 0


def test_most_stays_are_placed():
    draw = random.Random(5)
    for _ in range(150):
        stays = sorted((a, a + draw.randint(1, 6)) for a in (draw.randint(0, 9) for _ in range(draw.randint(1, 9))))
        places = draw.randint(1, 3)
        got = spot_plan.place_stays(*np.array(stays).T, places)
        assert (got >= 0).sum() == most_placed(stays, places)
        taken = [(p, night) for p, (a, b) in zip(got, stays) if p >= 0 for night in range(a, b)]
        assert len(taken) == len(set(taken)) and got.max() < places


def test_spot_plan_of_small_sites(spark, monkeypatch):
    monkeypatch.setattr(spot_plan, "BLOCK", 3)
    draw = random.Random(8)
    spots = [("A", 1, "X"), ("A", 2, "X"), ("A", 3, "Y"), ("B", 1, "X"), ("B", 2, None), ("A", 1, "X")]
    rows = [(k, *draw.choice(spots)[:2], day(a := draw.randint(0, 40)), day(a + draw.randint(-1, 5)), 2) for k in range(60)]
    rows += [rows[3], (90, "C", 1, day(0), day(2), 1)]
    found = spot_plan.conflict_free_spot_plan(
        spark.createDataFrame(rows, DETAIL).repartition(3), spark.createDataFrame(spots, "camp_code string, emp_no bigint, cat_code string")
    ).collect()
    category = {s[:2]: s[2] for s in spots if s[2]}
    stays = {r[:3]: r for r in rows if r[4] > r[3] and r[1:3] in category}
    assert sorted(tuple(r)[:6] for r in found) == sorted((*k, category[k[1:]], r[3], r[4]) for k, r in stays.items())
    taken = [(r.camp_code, r.planned_emp_no, n) for r in found if r.planned_emp_no for n in range((r.end_date - r.start_date).days) for n in [r.start_date + dt.timedelta(n)]]
    assert len(taken) == len(set(taken))
    for group in {(r.camp_code, r.cat_code) for r in found}:
        own = [r for r in found if (r.camp_code, r.cat_code) == group]
        places = len({s for s, c in category.items() if (s[0], c) == group})
        assert all(category[r.camp_code, r.planned_emp_no] == r.cat_code for r in own if r.planned_emp_no)
        # Placed stays equal the best plan, spell by spell between empty nights.
        best, spell, until = 0, [], 0
        for a, b in sorted(((r.start_date - DAY).days, (r.end_date - DAY).days) for r in own):
            if a >= until:
                best, spell = best + most_placed(spell, places), []
            spell, until = [*spell, (a, b)], max(until, b)
        assert sum(r.planned_emp_no is not None for r in own) == best + most_placed(spell, places)


def test_spot_plan_of_stored_stays(spark, data_root):
    plan = planning.conflict_free_spot_plan(spark, f"{data_root}/sf0.01").toPandas()
    con = duck(f"{data_root}/sf0.01")
    stays = con.execute("SELECT count(*) FROM reservation_detail JOIN spot USING (camp_code, emp_no) WHERE cat_code IS NOT NULL AND end_date > start_date").fetchone()[0]
    assert len(plan) == stays == len(plan.drop_duplicates(["book_code", "camp_code", "emp_no"]))
    placed = con.execute("SELECT row_number() OVER () AS id, * FROM plan WHERE planned_emp_no IS NOT NULL").df()
    clash = "a.camp_code = b.camp_code AND a.planned_emp_no = b.planned_emp_no AND a.id < b.id AND a.start_date < b.end_date AND b.start_date < a.end_date"
    assert len(placed) > 0 and con.execute(f"SELECT count(*) FROM placed a JOIN placed b ON {clash}").fetchone()[0] == 0


def test_vacancies_equal_a_count_night_by_night(spark):
    draw = random.Random(3)
    spots = [("A", n) for n in range(1, 8)]
    rows = [(k, "A", draw.randint(1, 6), day(a := draw.randint(0, 60)), day(a + draw.randint(-2, 9)), 1) for k in range(50)] + [(99, "Z", 1, day(-5), day(80), 1)]
    detail = spark.createDataFrame(rows, DETAIL)
    listed = spark.createDataFrame([*spots, spots[0]], "camp_code string, emp_no bigint")
    for bounds in ((None, None), (day(10), day(30)), (day(-9), day(99))):
        first, last = bounds[0] or day(-5), bounds[1] or day(80)
        expected = []
        for spot in spots:
            busy = {r[3] + dt.timedelta(n) for r in rows if r[1:3] == spot for n in range((r[4] - r[3]).days)}
            free = [first + dt.timedelta(n) for n in range((last - first).days) if first + dt.timedelta(n) not in busy]
            for night in free:
                if night - dt.timedelta(1) not in free:
                    end = night
                    while end in free:
                        end += dt.timedelta(1)
                    expected.append((*spot, night, end, (end - night).days))
        assert sorted(tuple(r) for r in occupancy.spot_vacancies(detail, listed, *bounds).collect()) == sorted(expected)
    assert occupancy.spot_vacancies(detail.where("false"), listed).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_revenue_forecast_beats_last_year(spark, data_root, scale):
    rows = planning.forecast_monthly_revenue(spark, f"{data_root}/{scale}").collect()
    con = duck(f"{data_root}/{scale}")
    actual = Counter()
    for name, month, value in con.execute("""
        SELECT camp_name, date_trunc('month', book_date)::DATE, sum(unit_cost * (end_date - start_date) * no_pers)
        FROM reservation_detail JOIN reservation USING (book_code) JOIN spot USING (camp_code, emp_no)
        JOIN spot_category USING (cat_code) JOIN campsite USING (camp_code) GROUP BY ALL""").fetchall():
        actual[name, month] = value
    last = con.execute("SELECT date_trunc('month', max(book_date))::DATE FROM reservation").fetchone()[0]
    names = {r[0] for r in con.execute("SELECT camp_name FROM campsite").fetchall()}
    assert len(rows) == len({(r.camp_name, r.month) for r in rows}) == 24 * len(names)
    assert all((r.actual_value is None) == (r.month > last) and np.isfinite(r.predicted_value) for r in rows)
    tested = [r for r in rows if r.actual_value is not None]
    assert all(r.actual_value == actual[r.camp_name, r.month] for r in tested)
    error = sum((r.predicted_value - float(r.actual_value)) ** 2 for r in tested)
    repeat = sum(float(actual[r.camp_name, r.month.replace(year=r.month.year - 1)] - r.actual_value) ** 2 for r in tested)
    assert error <= repeat


def test_forecast_learns_seasons_and_ignores_the_tested_year(spark):
    # Made-up values: one site with a summer peak, one without any value.
    months = [dt.date(2010 + k // 12, k % 12 + 1, 1) for k in range(90)]
    names = spark.createDataFrame([("Peak",), ("Idle",)], "name string")

    def predicted(rows):
        values = spark.createDataFrame(rows, "name string, month date, value decimal(19,2)")
        found = forecast.yearly_forecast(values, names, "name", "value", months[0], months[-1]).collect()
        return {(r["name"], r["month"]): r["predicted_value"] for r in found}

    rows = [("Peak", m, Decimal(900 if m.month == 7 else 100)) for m in months]
    first = predicted(rows)
    assert {first["Peak", dt.date(2016, 7, 1)], first["Peak", dt.date(2017, 7, 1)]} == {900.0}
    assert {v for (name, _), v in first.items() if name == "Idle"} == {0.0}
    second = predicted([(n, m, v * 7 if m > dt.date(2016, 6, 1) else v) for n, m, v in rows])
    tested = [k for k in first if k[1] <= months[-1]]
    assert len(tested) == 24 and all(first[k] == second[k] for k in tested)


def test_charges_count_repeats_once(spark):
    # Made-up lines of 10.00 a night for one person and one night.
    blank = dict.fromkeys(RENTAL_LINE_NAMES) | {"unit_cost": Decimal("10.00"), "start_date": day(0), "end_date": day(1), "no_pers": 1}

    def lines(book, *changes):
        return [tuple((blank | {"book_code": book} | c).values()) for c in changes]

    ten, twenty = Decimal("10.00"), Decimal("20.00")
    rows = lines(1, {"cost_per_rental": ten, "total_cost": ten}, {"cost_per_rental": ten, "total_cost": ten})
    rows += lines(2, {"total_cost": ten}, {"total_cost": None}, {"emp_no": 1, "cost_per_rental": ten})
    rows += lines(3, {"cost_per_rental": ten}) + lines(None, {"cost_per_rental": ten})
    found = accounts.booking_charge_audit(spark.createDataFrame(rows, RENTAL_LINE_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == [(2, twenty, ten, ten, 1), (3, ten, ten, None, 0)]


def test_substitute_price_rounds_halves_away_from_zero(spark):
    categories = spark.createDataFrame([("A", 1, Decimal("1.00")), ("B", 1, Decimal("1.01"))], "cat_code string, area_m2 int, unit_cost decimal(4,2)")
    spots = spark.createDataFrame([("S", 1, "A"), ("S", 2, "B"), ("S", 3, None), ("T", 1, "?"), ("S", 2, "B")], "camp_code string, emp_no bigint, cat_code string")
    detail = spark.createDataFrame([(1, "S", 3, day(0), day(2), 3), (2, "T", 1, day(0), day(-1), 1), (3, "S", 1, day(0), day(2), 3)], DETAIL)
    found = accounts.unpriced_revenue_estimate(detail, spots, categories).collect()
    assert sorted(tuple(r) for r in found) == [("S", 1, Decimal("1.01"), Decimal("6.06")), ("T", 1, Decimal("1.01"), Decimal("-1.01"))]
    without = accounts.unpriced_revenue_estimate(detail, spots, categories.where("false")).collect()
    assert sorted(tuple(r) for r in without) == [("S", 2, None, None), ("T", 1, None, None)]


def test_revenue_is_earned_night_by_night_but_not_before_it_is_booked(spark):
    # 10.00 a night and person. Booked in January: two nights in January and one in February, one night
    # in May, a line without nights. Booked in February: a night in January.
    categories = spark.createDataFrame([("A", 1, Decimal("10.00"))], "cat_code string, area_m2 int, unit_cost decimal(4,2)")
    spots = spark.createDataFrame([("S", 1, "A")], "camp_code string, emp_no bigint, cat_code string")
    rows = [(1, "S", 1, day(29), day(32), 2), (1, "S", 1, day(121), day(122), 1), (1, "S", 1, day(9), day(9), 1), (2, "S", 1, day(3), day(4), 1)]
    rows += [(3, "S", 1, day(0), day(1), 1), (1, "S", 2, day(0), day(1), 1)]  # no booking, no price
    bookings = spark.createDataFrame([(1, day(4)), (2, day(40))], "book_code bigint, book_date date")
    found = accounts.deferred_revenue_by_month(bookings, spark.createDataFrame(rows, DETAIL), spots, categories).collect()
    assert sorted((r.month.month, *(int(x) for x in r[2:])) for r in found) == [
        (1, 0, 70, 40, 30), (2, 30, 10, 30, 10), (3, 10, 0, 0, 10), (4, 10, 0, 0, 10), (5, 10, 0, 10, 0)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_of_nights_beats_last_year(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = planning.forecast_nights_from_bookings(spark, base).collect()
    con = duck(base)
    nights: dict = {}
    for site, month, booked, n in con.execute("""
        SELECT camp_code, date_trunc('month', night)::DATE, date_trunc('month', book_date)::DATE, count(*) FROM (
            SELECT camp_code, book_date, unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS night
            FROM reservation_detail JOIN reservation USING (book_code)) GROUP BY ALL""").fetchall():
        nights.setdefault((site, month), {})[booked] = n
    latest = con.execute("SELECT date_trunc('month', max(book_date))::DATE FROM reservation").fetchone()[0]
    assert len(rows) == len({r[:3] for r in rows}) == 39 * con.execute("SELECT count(*) FROM campsite").fetchone()[0]
    error = repeat = 0
    for r in rows:
        held = nights.get((r.camp_code, r.month), {})
        assert r.known_nights == sum(n for booked, n in held.items() if booked < r.forecast_day) <= r.predicted_nights < np.inf
        assert r.actual_nights == (sum(held.values()) if r.month <= latest else None)
        if r.actual_nights is not None:
            error += (r.predicted_nights - r.actual_nights) ** 2
            year_before = nights.get((r.camp_code, r.month.replace(year=r.month.year - 1)), {})
            repeat += (sum(year_before.values()) - r.actual_nights) ** 2
    assert error <= repeat


def test_forecast_of_nights_ignores_later_bookings(spark):
    # Made-up stays of one night on the 10th of each month: one booked long before, two in the month before.
    months = [dt.date(2019 + k // 12, k % 12 + 1, 1) for k in range(30)]
    sites = spark.createDataFrame([("S",), ("Idle",)], "camp_code string")

    def predicted(more):
        rows = [("S", m + dt.timedelta(9), m + dt.timedelta(10), m - dt.timedelta(back)) for m in months for back in (100, 5, 9)]
        stays = spark.createDataFrame(rows + more, "camp_code string, start_date date, end_date date, book_date date")
        return {r[:3]: r.predicted_nights for r in forecast.nights_from_bookings(stays, sites, dt.date(2018, 9, 23), dt.date(2021, 5, 27)).collect()}

    first = predicted([])
    assert {v for k, v in first.items() if k[0] == "Idle"} == {0.0}
    # All nights of a month are known on its first day, and a third of them a month earlier.
    assert first["S", dt.date(2021, 1, 1), dt.date(2021, 1, 1)] == 3 and 2.5 < first["S", dt.date(2021, 1, 1), dt.date(2021, 2, 1)] <= 3
    second = predicted([("S", dt.date(2020, 12, 1), dt.date(2020, 12, 30), dt.date(2021, 1, 1))])
    assert all(first[k] == second[k] for k in first if k[1] <= dt.date(2021, 1, 1))
