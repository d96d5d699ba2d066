"""Column expressions used across the jobs."""

from shopcast.functions.dates import date_parts, daily_calendar, in_period, month_index, sale_day
from shopcast.functions.values import clip, fill_zero, nan_to_null

__all__ = [
    "clip",
    "daily_calendar",
    "date_parts",
    "fill_zero",
    "in_period",
    "month_index",
    "nan_to_null",
    "sale_day",
]
