"""Column expressions used throughout the package."""

from meterline.functions.dates import (
    DATE_FORMATS,
    month_name,
    parse_mixed_date,
    quarter_label,
    weekday_name,
    year_quarter_label,
)
from meterline.functions.numbers import (
    CURRENCY_MARKS,
    FAULT_TOKENS,
    MEASURE_TYPE,
    format_locale_number,
    has_fault_token,
    normalize_number_text,
    null_fault_token,
    parse_locale_number,
)
from meterline.functions.text import csv_field, csv_line, is_blank, strip_ws, whole_number

__all__ = [
    "CURRENCY_MARKS", "DATE_FORMATS", "FAULT_TOKENS", "MEASURE_TYPE",
    "csv_field", "csv_line", "format_locale_number", "has_fault_token", "is_blank",
    "month_name", "normalize_number_text", "null_fault_token", "parse_locale_number",
    "parse_mixed_date", "quarter_label", "strip_ws", "weekday_name", "whole_number",
    "year_quarter_label",
]
