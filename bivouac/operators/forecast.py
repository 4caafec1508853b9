"""Forecasts of monthly values, and of nights from the bookings already made.

A year of monthly values is forecast from the years before it. Months are counted in whole years back from the latest one, so every year of the series is followed by
one to predict, and the last is the coming year. A prediction mixes the mean of the same calendar month
with the mean of all months, over some of the years before. Which mix and how many years to use is
chosen for each predicted year by the errors it would have made on the years before that one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bivouac.operators.occupancy import split_by_month

#: Years a mean may look back, and shares of the calendar month's own mean.
YEARS = (1, 2, 3, 5, 8)
SHARES = (0.0, 0.25, 0.5, 1.0)
#: Years that a choice is tested on.
TRIALS = 5
#: Past months that show how many nights are still booked after a forecast day.
PICK_UP_MONTHS = 36


def yearly_forecast(values: DataFrame, names: DataFrame, key: str, value: str, first: dt.date, last: dt.date) -> DataFrame:
    """``(key, month, actual_value, predicted_value)`` for the last 12 months and the 12 after.

    ``values`` has a row for every ``key`` and ``month`` (a first day) with a value; absent months count
    0. ``names`` lists the keys; ``first`` and ``last`` bound the series. Values of a predicted month and
    of those after the year it belongs to are never looked at.
    """
    span = (last.year - first.year) * 12 + last.month - first.month + 1
    years = max(1, -(-span // 12))
    end = F.lit(last.replace(day=1))
    months = names.select(key).distinct().withColumn("back", F.explode(F.sequence(F.lit(-12), F.lit(12 * years - 1))))
    months = months.select(
        key,
        F.add_months(end, -F.col("back")).alias("month"),
        (F.floor(F.col("back") / 12) + 1).cast("int").alias("year"),
        F.pmod("back", F.lit(12)).alias("place"),
    )
    amount = F.when(F.col("year") > 0, F.coalesce(F.col(value), F.lit(0)).cast("decimal(19,2)"))
    series = months.join(values.select(key, "month", value), [key, "month"], "left").withColumn("actual_value", amount)
    series = series.withColumn("level", F.avg(F.col("actual_value").cast("double")).over(Window.partitionBy(key, "year")))

    def mean(of: str, back: int):
        before = Window.partitionBy(key, "place").orderBy("year").rowsBetween(1, back)
        return F.avg(F.col(of).cast("double")).over(before)

    guesses = [
        F.struct(F.lit(n * len(SHARES) + k).alias("way"), (share * mean("actual_value", n) + (1 - share) * mean("level", n)).alias("guess"))
        for n, k, share in ((n, k, s) for n in YEARS for k, s in enumerate(SHARES))
    ]
    tried = series.withColumn("guesses", F.array(*guesses)).select(key, "month", "year", "actual_value", F.inline("guesses"))
    errors = tried.groupBy("year", "way").agg(F.sum((F.col("guess") - F.col("actual_value").cast("double")) ** 2).alias("error"))
    trials = errors.where(f"error IS NOT NULL AND year BETWEEN 1 AND {TRIALS + 1}").select(
        "way", "error", F.explode(F.sequence(F.lit(0), F.lit(1))).alias("target"), "year"
    )
    total = trials.where(f"year > target AND year <= target + {TRIALS}").groupBy("target", "way").agg(F.sum("error").alias("error"))
    best = total.groupBy(F.col("target").alias("year")).agg(F.min_by("way", F.struct("error", "way")).alias("best"))
    return (
        tried.where("year <= 1")
        .join(best, "year", "left")
        .where(F.col("way") == F.coalesce("best", F.lit(0)))
        .select(key, "month", "actual_value", F.coalesce("guess", F.lit(0.0)).alias("predicted_value"))
    )


def nights_from_bookings(stays: DataFrame, campsite: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(camp_code, forecast_day, month, known_nights, actual_nights, predicted_nights)``.

    ``stays`` has ``camp_code``, ``start_date``, ``end_date`` and ``book_date``; ``first`` and ``last``
    bound the booking dates. Forecast days are the first days of the 13 months up to the one after
    ``last``, each for the three months that start there. A prediction adds to the nights known on that
    day the mean of what the site's latest months gained from as long before they began; bookings made
    later are never looked at. Months not yet over have no actual nights.
    """

    def number(day) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    def date(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))

    end = last.year * 12 + last.month
    begin = first.year * 12 + first.month - 1
    recent = stays.where(F.col("end_date") > date(F.lit(end - 12 - PICK_UP_MONTHS)))
    nights = split_by_month(recent).groupBy("camp_code", number("month_start").alias("held"), number("book_date").alias("booked"))
    days, ahead = (F.explode(F.sequence(F.lit(a), F.lit(b))) for a, b in ((end - 12, end), (0, 2)))
    # From here on a site has a row per month and month of booking, whatever the number of its stays.
    seen = nights.agg(F.sum("nights").alias("n")).withColumn("day", days).withColumn("ahead", ahead)
    own = F.col("held") == F.col("day") + F.col("ahead")
    known = F.col("booked") < F.col("day")
    over = (F.col("held") < F.col("day")) & (F.col("held") >= F.col("day") - PICK_UP_MONTHS)
    gained = over & known & (F.col("booked") >= F.col("held") - F.col("ahead"))
    sums = seen.where(own | gained).groupBy("camp_code", "day", "ahead").agg(
        *(F.sum(F.when(which, F.col("n"))).alias(name) for name, which in (("known", own & known), ("all", own), ("gained", gained)))
    )
    wanted = campsite.select("camp_code", days.alias("day")).withColumn("ahead", ahead)
    month = F.col("day") + F.col("ahead")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    months = F.greatest(F.lit(1), F.least(F.lit(PICK_UP_MONTHS), F.col("day") - begin))
    return wanted.join(sums, ["camp_code", "day", "ahead"], "left").select(
        "camp_code",
        date(F.col("day")).alias("forecast_day"),
        date(month).alias("month"),
        count("known").alias("known_nights"),
        F.when(month < end, count("all")).alias("actual_nights"),
        (count("known") + count("gained") / months).alias("predicted_nights"),
    )
