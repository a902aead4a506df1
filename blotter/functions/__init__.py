"""Column expressions shared by the cleaning jobs and the analyses."""

from blotter.functions.columns import (
    blank_to_null,
    date_part,
    hour_of_day,
    month_label,
    parse_report_date,
    pearson,
    split_date_parts,
    to_number,
    truncate_prediction,
)

__all__ = [
    "blank_to_null",
    "date_part",
    "hour_of_day",
    "month_label",
    "parse_report_date",
    "pearson",
    "split_date_parts",
    "to_number",
    "truncate_prediction",
]
