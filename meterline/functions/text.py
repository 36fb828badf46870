"""Text rules shared by the readers and the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed at the edges of values: ASCII controls and space,
# next line, no-break space, ogham space, the en/em space family, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# Whole numbers: optional minus, ASCII digits only.
_WHOLE_NUMBER = r"^-?[0-9]+$"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL.

    ``trim`` alone removes only ASCII spaces; ``btrim`` with an explicit
    character set handles non-breaking and other Unicode spaces without a
    regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def whole_number(col: Column | str) -> Column:
    """Parse a trimmed whole number into a bigint, else NULL.

    Accepts an optional minus and ASCII digits only; fractions
    (``'12.5'``), plus signs, exponents, footer text and values outside the
    bigint range give NULL.
    """
    s = strip_ws(col)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("bigint"))


def is_blank(col: Column | str) -> Column:
    """True when the value is empty after removing edge white space."""
    return strip_ws(col) == F.lit("")


def csv_field(col: Column | str) -> Column:
    """Render one value as a CSV field.

    NULL becomes an empty field.  A value holding a comma, a double quote, a
    line break or leading or trailing spaces is wrapped in double quotes, with
    inner quotes doubled; anything else is written as is.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    needs_quotes = s.rlike(r'[,"\r\n]') | s.rlike(r"(?U)^\s|\s$")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(s)


def csv_line(*cols: Column | str) -> Column:
    """Join several values into one CSV line with ``csv_field`` quoting."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
