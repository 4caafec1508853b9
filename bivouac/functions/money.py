"""Money expressions. Money stays decimal end to end; nothing passes through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored money type: 19 digits, 2 after the point.
MONEY = "decimal(19,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nights(start: Column | str = "start_date", end: Column | str = "end_date") -> Column:
    """Nights of a stay: departure minus arrival in days. Zero or negative values stay as they are."""
    return F.datediff(_col(end), _col(start))


def line_revenue(
    unit_cost: Column | str = "unit_cost",
    start: Column | str = "start_date",
    end: Column | str = "end_date",
    persons: Column | str = "no_pers",
) -> Column:
    """Exact revenue of one stay: price per person per night times nights times persons."""
    return _col(unit_cost) * nights(start, end) * _col(persons)


def to_money(c: Column | str) -> Column:
    """Cast to the stored money type; an overflow raises under ANSI mode rather than wrapping."""
    return _col(c).cast(MONEY)
