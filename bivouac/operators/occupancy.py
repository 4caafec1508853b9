"""Spot occupancy: nights on which a spot is held by more than one stay.

A stay occupies its spot on every night from arrival up to, not including, departure. Rather than
expanding stays into nights (which multiplies rows by stay length), each stay becomes two events,
+1 on its arrival and -1 on its departure. Events are summed per (spot, date) with a partial
aggregate, so however many stays a popular spot has, it keeps at most one row per calendar date.
A running sum over those dates, partitioned by spot, gives the occupancy of each interval between
consecutive event dates. Each window partition is therefore bounded by the calendar span of the
data, not by the number of stays, which keeps a hot spot from becoming one huge task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPOT_KEY = ["camp_code", "emp_no"]


def occupancy_intervals(detail: DataFrame, key: list[str] = SPOT_KEY) -> DataFrame:
    """Per spot, maximal date intervals ``[night, next_night)`` of constant occupancy ``stays``."""
    stays = detail.where(F.col("end_date") > F.col("start_date"))
    events = stays.select(
        *key,
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("night"), F.lit(1).alias("delta")),
                F.struct(F.col("end_date").alias("night"), F.lit(-1).alias("delta")),
            )
        ).alias("_e"),
    ).select(*key, "_e.night", "_e.delta")
    per_date = events.groupBy(*key, "night").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*key).orderBy("night")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select(
        *key,
        "night",
        F.lead("night").over(w).alias("next_night"),
        F.sum("delta").over(running).alias("stays"),
    )


def overbooked_spots(detail: DataFrame, key: list[str] = SPOT_KEY) -> DataFrame:
    """Spots with some night of occupancy 2 or more: peak, overbooked nights, first such night."""
    over = occupancy_intervals(detail, key).where(F.col("stays") >= 2)
    return over.groupBy(*key).agg(
        F.max("stays").cast("int").alias("peak_stays"),
        F.sum(F.datediff("next_night", "night")).cast("int").alias("overbooked_nights"),
        F.min("night").alias("first_overbooked"),
    )


def split_by_month(stays: DataFrame) -> DataFrame:
    """Stays with nights, one row per calendar month they touch, with ``month_start`` and ``nights``.

    A stay becomes one row per month (not per night), each carrying the nights of the stay that
    fall in that month; stays whose departure is not after their arrival have no nights and drop.
    """
    with_nights = stays.where(F.col("end_date") > F.col("start_date"))
    months = F.sequence(
        F.trunc("start_date", "month"),
        F.trunc(F.date_sub("end_date", 1), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    per_month = with_nights.select("*", F.explode(months).alias("month_start"))
    nights = F.datediff(
        F.least(F.col("end_date"), F.add_months("month_start", 1)),
        F.greatest(F.col("start_date"), F.col("month_start")),
    )
    return per_month.withColumn("nights", nights)


def nights_by_month(detail: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Nights and person-nights held per ``key`` and calendar month of the night.

    Stays are split at month ends (``split_by_month``), so a stay costs a row per month however
    long it is, and the rows are summed with a partial aggregate before the shuffle.
    """
    key = key or ["camp_code"]
    split = split_by_month(detail.select(*key, "start_date", "end_date", "no_pers"))
    m = F.col("month_start")
    return split.groupBy(
        *key, F.year(m).cast("int").alias("year"), F.month(m).cast("int").alias("month")
    ).agg(
        F.sum("nights").cast("bigint").alias("nights_sold"),
        F.sum(F.col("nights") * F.col("no_pers")).cast("bigint").alias("person_nights"),
    )


def spot_vacancies(
    detail: DataFrame, spot: DataFrame, from_date: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Every unbroken run of free nights of each listed spot from ``from_date`` up to ``until``.

    By default the nights run from the first arrival to the last departure of all stays. Stays are
    first reduced to the latest departure per spot and arrival day, so a spot's rows are bounded by
    the calendar. Without any stay and without bounds there are no rows.
    """
    stays = detail.where("end_date > start_date").groupBy(*SPOT_KEY, "start_date").agg(F.max("end_date").alias("end_date"))
    if from_date is None or until is None:
        bounds = stays.agg(F.min("start_date"), F.max("end_date")).first()
        from_date, until = from_date or bounds[0], until or bounds[1]
    first, last = F.lit(from_date).cast("date"), F.lit(until).cast("date")
    spots = spot.select(*SPOT_KEY).distinct()
    # A stay that begins where the nights end closes the last gap of every spot.
    closing = spots.select(*SPOT_KEY, last.alias("start_date"), last.alias("end_date"))
    rows = stays.join(spots, SPOT_KEY, "left_semi").unionAll(closing)
    earlier = Window.partitionBy(*SPOT_KEY).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    gaps = rows.select(
        *SPOT_KEY,
        F.greatest(F.max("end_date").over(earlier), first).alias("free_from"),
        F.least("start_date", last).alias("free_until"),
    )
    return gaps.where("free_until > free_from").withColumn("nights", F.datediff("free_until", "free_from"))
