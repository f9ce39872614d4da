"""Column expressions shared by the operators: rounding, percent change,
date parsing and formatting, and object-key helpers."""

from daybook.functions.dates import (
    add_years,
    date_text,
    format_run_stamp,
    key_date,
    parse_iso_date,
    parse_ledger_time,
    strftime_column,
)
from daybook.functions.numeric import nan_to_null, percent_change, round_half_even

__all__ = [
    "add_years",
    "date_text",
    "format_run_stamp",
    "key_date",
    "nan_to_null",
    "parse_iso_date",
    "parse_ledger_time",
    "percent_change",
    "round_half_even",
    "strftime_column",
]
