"""Labels for subtotal rows of rollups and cubes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_label(grouped_flag: Column | str, value: Column | str, label: str) -> Column:
    """``label`` where the column was rolled up, else the value as text.

    ``grouped_flag`` is the output of ``F.grouping(c)`` kept from the aggregation, so a NULL
    value in the data is never mistaken for a subtotal.
    """
    flag = F.col(grouped_flag) if isinstance(grouped_flag, str) else grouped_flag
    v = F.col(value) if isinstance(value, str) else value
    return F.when(flag == 1, F.lit(label)).otherwise(v.cast("string"))
