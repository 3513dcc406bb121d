"""Column expressions shared by the jobs: parsing, calendar, measures, IDs."""

from ordermart.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    iso_week,
    month_name,
    quarter_label,
    whole_days_between,
    year_month,
)
from ordermart.functions.ids import display_id
from ordermart.functions.measures import guarded_percent, late_flag, round_cents, sum_or_zero
from ordermart.functions.parsing import parse_number, parse_timestamp, parse_whole_number

__all__ = [
    "date_key",
    "day_name",
    "display_id",
    "guarded_percent",
    "is_weekend",
    "iso_week",
    "late_flag",
    "month_name",
    "parse_number",
    "parse_timestamp",
    "parse_whole_number",
    "quarter_label",
    "round_cents",
    "sum_or_zero",
    "whole_days_between",
    "year_month",
]
