"""Bill dates: parsing mixed formats and the labels of the date dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.text import strip_ws

# Accepted date forms, tried in order: ISO first, then day-first, then
# month-first as a fallback.  Each pairs a whole-text shape with a pattern.
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)


def parse_mixed_date(col: Column | str,
                     formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """Parse a date cell by the first form that matches and names a real day.

    Times of day, impossible dates (``31/06/2024``) and other text give NULL.
    """
    s = strip_ws(col)
    parsed = [F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in formats]
    return F.coalesce(*parsed)


def month_name(col: Column | str) -> Column:
    """English month name, e.g. ``March``."""
    return F.date_format(col, "MMMM")


def weekday_name(col: Column | str) -> Column:
    """English weekday name, e.g. ``Monday``."""
    return F.date_format(col, "EEEE")


def quarter_label(col: Column | str) -> Column:
    """``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(col).cast("string"))


def year_quarter_label(col: Column | str) -> Column:
    """Year, hyphen, quarter: ``2024-Q1``."""
    return F.concat(F.year(col).cast("string"), F.lit("-"), quarter_label(col))
