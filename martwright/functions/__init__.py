"""Column expressions shared by the operators."""

from martwright.functions.timestamps import (
    DAY_NAMES,
    day_name,
    iso_weekday,
    lit_wallclock,
    parse_wallclock_text,
    sunday_based_weekday,
    wallclock_hour,
    year_month_text,
)
from martwright.functions.text import html_unescape
from martwright.functions.money import money_sum

__all__ = [
    "DAY_NAMES",
    "day_name",
    "html_unescape",
    "iso_weekday",
    "lit_wallclock",
    "money_sum",
    "parse_wallclock_text",
    "sunday_based_weekday",
    "wallclock_hour",
    "year_month_text",
]
