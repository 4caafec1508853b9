"""Shared column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from bivouac.functions.dates import date_key, in_year, month_of_key, time_id_in_year, utc_date, year_of_key
from bivouac.functions.labels import total_label
from bivouac.functions.money import MONEY, line_revenue, nights, to_money
from bivouac.functions.text import key_text

__all__ = [
    "MONEY",
    "date_key",
    "in_year",
    "key_text",
    "line_revenue",
    "month_of_key",
    "nights",
    "time_id_in_year",
    "to_money",
    "total_label",
    "utc_date",
    "year_of_key",
]
