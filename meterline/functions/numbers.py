"""Meter readings and rupiah amounts written as text.

The bill exports mix Indonesian number formatting (``12.345,67``), plain
decimals (``12345.67``), dot-grouped thousands without decimals (``12.346``),
rupiah prefixes and free-text fault notes.  The expressions here turn such
cells into exact decimals, and turn decimals back into Indonesian text for
export.  All of them are native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.text import strip_ws

# Upper-case fragments that mark a cell as a meter fault note, not a reading.
FAULT_TOKENS: tuple[str, ...] = ("RUSAK", "MATI", "N/A", "CATATAN")

# Currency prefixes removed before parsing, in this order (case-sensitive).
CURRENCY_MARKS: tuple[str, ...] = ("Rp.", "Rp", "RP")

# Precision used for measures while they are in flight.
MEASURE_TYPE = "decimal(18,4)"

# A decimal numeral: optional sign, digits with at most one point, optional
# exponent.  ``inf``, ``nan``, underscores and a second point do not match.
_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# English grouping that cannot be an Indonesian number: several comma groups,
# or one with a decimal point after it.
_ENGLISH = r"^-?[0-9]{1,3}((,[0-9]{3}){2,}(\.[0-9]+)?|,[0-9]{3}\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_fault_token(col: Column | str, tokens: Sequence[str] = FAULT_TOKENS) -> Column:
    """True when the upper-cased text contains any fault token."""
    pattern = "|".join(re.escape(t) for t in tokens)
    return F.upper(_col(col)).rlike(pattern)


def null_fault_token(col: Column | str, tokens: Sequence[str] = FAULT_TOKENS) -> Column:
    """NULL when the cell reports a meter fault; otherwise the text unchanged."""
    c = _col(col)
    return F.when(~has_fault_token(c, tokens), c)


def strip_currency(col: Column | str, marks: Sequence[str] = CURRENCY_MARKS) -> Column:
    """Strip white space, delete the currency marks in order, strip again."""
    s = strip_ws(col)
    for m in marks:
        s = F.replace(s, F.lit(m), F.lit(""))
    return strip_ws(s)


def separators_to_numeral(s: Column) -> Column:
    """Resolve thousands and decimal separators of stripped number text.

    1. with a comma: delete every dot, the comma is the decimal point;
    2. else, exactly 3 characters after the last dot: the dots group thousands;
    3. else, 1 or 2 characters after the last dot: only the last dot stays;
    4. else, several dots: delete them all;
    5. otherwise unchanged.
    """
    tail_len = F.length(F.substring_index(s, ".", -1))
    dots = F.length(s) - F.length(F.replace(s, F.lit("."), F.lit("")))
    no_dots = F.replace(s, F.lit("."), F.lit(""))
    return (
        F.when(F.instr(s, ",") > 0, F.translate(s, ",.", "."))
        .when(dots == 0, s)
        .when(tail_len == 3, no_dots)
        .when(tail_len.between(1, 2), F.regexp_replace(s, r"\.(?=.*\.)", ""))
        .when(dots > 1, no_dots)
        .otherwise(s)
    )


def numeral_to_decimal(s: Column, target_type: str = MEASURE_TYPE) -> Column:
    """A decimal numeral (trimmed) as ``target_type``, rounding half up; else NULL."""
    t = strip_ws(s)
    return F.when(t.rlike(_NUMERAL), t.try_cast(target_type))


def normalize_number_text(col: Column | str,
                          marks: Sequence[str] = CURRENCY_MARKS) -> Column:
    """Rewrite mixed-locale number text into a plain decimal numeral."""
    return separators_to_numeral(strip_currency(col, marks))


def parse_locale_number(col: Column | str, target_type: str = MEASURE_TYPE,
                        marks: Sequence[str] = CURRENCY_MARKS) -> Column:
    """Parse one measure cell into an exact decimal, rounding half up.

    NULL stays NULL; text that does not end up as a decimal numeral gives
    NULL, and so does a value too large for ``target_type``.  For whole
    columns prefer ``parse_number_columns``, which evaluates each stage once.
    """
    return numeral_to_decimal(normalize_number_text(col, marks), target_type)


def english_numeral(col: Column | str) -> Column:
    """The numeral that English number text stands for (``Rp 12,345.67`` gives ``12345.67``).

    Text that is not English for certain, such as ``12,345``, gives NULL.
    """
    s = strip_ws(F.regexp_replace(strip_ws(col), r"^(Rp|RP)\.?", ""))
    return F.when(s.rlike(_ENGLISH), F.replace(s, F.lit(","), F.lit("")))


def parse_number_columns(df: DataFrame, cols: Sequence[str], target_type: str = MEASURE_TYPE,
                         marks: Sequence[str] = CURRENCY_MARKS) -> DataFrame:
    """Parse several measure columns of ``df`` in place.

    Each stage (currency stripping, separator resolution, conversion) is its
    own projection, so the intermediate text is computed once per cell
    rather than once per branch of the separator rules.
    """
    tmp = [f"_num_{c}" for c in cols]
    staged = df.withColumns({t: strip_currency(c, marks) for t, c in zip(tmp, cols)})
    staged = staged.withColumns({t: separators_to_numeral(F.col(t)) for t in tmp})
    staged = staged.withColumns({c: numeral_to_decimal(F.col(t), target_type)
                                 for t, c in zip(tmp, cols)})
    return staged.drop(*tmp)


def format_locale_number(col: Column | str, symbol: str | None = None) -> Column:
    """Render a number as Indonesian text with two decimals.

    The value is rounded half away from zero to 2 places, thousands are
    grouped with ``.``, the decimal separator is ``,`` and a negative value
    starts with ``-``.  ``symbol`` (for example ``'Rp. '``) is prepended.
    NULL stays NULL.
    """
    rounded = F.round(_col(col).cast("decimal(38,4)"), 2)
    text = F.translate(F.format_number(rounded, 2), ",.", ".,")
    if symbol:
        text = F.concat(F.lit(symbol), text)
    return text
