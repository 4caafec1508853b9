"""Planning stays on spots so that no spot is double-booked and as many stays as possible fit.

The spots of a category at one site are interchangeable, so a plan is made per site and category. Taken
in order of arrival, a stay gets a free spot; if there is none, the stay that leaves last gives way.
That places the most stays possible.

Of the stays that arrive on one day, only as many as there are spots can ever be placed, and those that
leave first are as good as any. The others are left out before planning, so a plan's input is bounded
by spots times days, however many stays there are. It is also cut at nights when nobody stays.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAY_KEY = ["book_code", "camp_code", "emp_no"]
GROUP = ["camp_code", "cat_code"]
#: Stays planned in one go, unless a spell without an empty night is longer.
BLOCK = 20_000


def place_stays(start: np.ndarray, end: np.ndarray, places: int) -> np.ndarray:
    """The place of each stay, from 0, or -1 for those that go without; ``start`` ascends."""
    got = np.full(len(start), -1)
    free, leaving, latest = list(range(places))[::-1], [], []
    here = np.zeros(len(start), bool)
    for k, (arrives, leaves) in enumerate(zip(start.tolist(), end.tolist())):
        while leaving and leaving[0][0] <= arrives:
            gone = heappop(leaving)[1]
            if here[gone]:
                here[gone] = False
                free.append(int(got[gone]))
        if not free:
            while latest and not here[latest[0][1]]:
                heappop(latest)
            if not latest or -latest[0][0] <= leaves:
                continue
            last = heappop(latest)[1]
            free.append(int(got[last]))
            got[last], here[last] = -1, False
        got[k], here[k] = free.pop(), True
        heappush(leaving, (leaves, k))
        heappush(latest, (-leaves, k))
    return got


def conflict_free_spot_plan(detail: DataFrame, spot: DataFrame) -> DataFrame:
    """Every stay with ``planned_emp_no``, the spot of its site and category that it gets, or NULL.

    A stay is a detail row of at least one night on a listed spot with a category; copies of a row are
    one stay. The number of stays without a spot is the smallest possible.
    """
    listed = spot.where("cat_code IS NOT NULL").select("camp_code", "emp_no", "cat_code").distinct()
    numbered = listed.select(
        *GROUP,
        F.col("emp_no").alias("planned_emp_no"),
        F.row_number().over(Window.partitionBy(*GROUP).orderBy("emp_no")).alias("place"),
    )
    offer = numbered.groupBy(*GROUP).agg(F.max("place").alias("places"))
    most = offer.agg(F.max("places")).first()[0] or 0
    columns = [*STAY_KEY, "start_date", "end_date"]
    stays = detail.where("end_date > start_date").select(*columns).dropDuplicates(STAY_KEY).join(listed, ["camp_code", "emp_no"])

    arrival = Window.partitionBy(*GROUP, "start_date").orderBy("end_date", "book_code", "emp_no")
    # The constant bound lets each task drop hopeless stays before the shuffle.
    hopeful = stays.withColumn("rank", F.row_number().over(arrival)).where(F.col("rank") <= most)
    hopeful = hopeful.join(offer, GROUP).where("rank <= places")
    order = Window.partitionBy(*GROUP).orderBy("start_date", "end_date", "book_code", "emp_no")
    earlier, sofar = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    cut = F.coalesce(F.max("end_date").over(earlier) <= F.col("start_date"), F.lit(True))
    blocks = (
        hopeful.select("*", cut.alias("cut"), F.row_number().over(order).alias("number"))
        .withColumn("block", F.floor(F.max(F.when(F.col("cut"), F.col("number"))).over(sofar) / BLOCK))
        .select(*STAY_KEY, "cat_code", F.unix_date("start_date").alias("start"), F.unix_date("end_date").alias("end"), "places", "block")
    )

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["start", "end", "book_code", "emp_no"])
        place = place_stays(rows["start"].to_numpy(), rows["end"].to_numpy(), int(rows["places"].iloc[0]))
        return rows.assign(place=place + 1)[place >= 0][[*STAY_KEY, "cat_code", "place"]]

    schema = "book_code bigint, camp_code string, emp_no bigint, cat_code string, place int"
    planned = blocks.groupBy(*GROUP, "block").applyInPandas(plan, schema).join(numbered, [*GROUP, "place"])
    return stays.join(planned.select(*STAY_KEY, "planned_emp_no"), STAY_KEY, "left").select(
        *STAY_KEY, "cat_code", "start_date", "end_date", "planned_emp_no"
    )
