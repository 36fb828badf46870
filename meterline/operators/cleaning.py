"""Bill and tenant cleaning steps.

Each step is a DataFrame-to-DataFrame function; ``clean_bills`` chains the
bill steps in the order that matters: numbers are parsed before
deduplication, medians are taken after deduplication and absolute value and
before the outlier cap, and dates are parsed only for surviving rows.

File order is given by ordering columns, ``(export_id, line_no)`` for bill
exports; every step that depends on order takes them as ``order``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.dates import DATE_FORMATS, parse_mixed_date
from meterline.functions.numbers import (
    CURRENCY_MARKS,
    FAULT_TOKENS,
    MEASURE_TYPE,
    null_fault_token,
    parse_number_columns,
)
from meterline.functions.text import strip_ws
from meterline.operators.medians import exact_medians
from meterline.operators.serial import in_order
from meterline.sources.reports import BILL_MEASURES
from meterline.sources.storage import materialize as store_stage

FILE_ORDER: tuple[str, ...] = ("export_id", "line_no")

# Upper limit for an electricity reading, in kWh.
ELECTRICITY_CAP = Decimal(50000)

# Known sector typos and their repairs (whole values, case-sensitive).
SECTOR_ALIASES: dict[str, str] = {
    "mnfktur": "Manufaktur",
    "LOGISTIK": "Logistik",
    "elektronika": "Elektronik",
}

# Company name given to tenants exported without one.
UNKNOWN_TENANT = "Tenant Tidak Diketahui"


def null_fault_tokens(df: DataFrame, cols: Sequence[str] = BILL_MEASURES,
                      tokens: Sequence[str] = FAULT_TOKENS) -> DataFrame:
    """NULL every measure cell whose text reports a meter fault."""
    return df.withColumns({c: null_fault_token(c, tokens) for c in cols})


def parse_locale_numbers(df: DataFrame, cols: Sequence[str] = BILL_MEASURES,
                         marks: Sequence[str] = CURRENCY_MARKS) -> DataFrame:
    """Turn measure texts in mixed rupiah/Indonesian/plain formats into decimal(18,4)."""
    return parse_number_columns(df, cols, MEASURE_TYPE, marks)


def dedup_keep_last(df: DataFrame, key: str = "trx_id",
                    order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep, per ``key``, the row that comes last in ``order``.

    Written as a grouped maximum rather than a window: the partial
    aggregate keeps one row per key in every map task before the shuffle, so
    a key repeated across a large share of the input never lands in one task
    as a whole.  The order columns lead the compared row, so they are sent once.
    """
    others = [c for c in df.columns if c != key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in (*order, *others)]))
    return (df.groupBy(key).agg(latest.alias("_last"))
              .select(*[F.col("_last." + c).alias(c) if c != key else F.col(key) for c in df.columns]))


def repair_negatives(df: DataFrame, cols: Sequence[str] = ("pemakaian_listrik",)) -> DataFrame:
    """Absolute value of the given measures (electricity by default)."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols})


def fill_with(df: DataFrame, values: Mapping[str, Decimal | None],
              value_type: str = MEASURE_TYPE) -> DataFrame:
    """Fill NULLs of each column with a constant; ``None`` leaves it as is."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(value_type))
        for c, v in values.items() if v is not None
    })


def impute_median(df: DataFrame, cols: Sequence[str] = BILL_MEASURES,
                  medians: Mapping[str, Decimal | None] | None = None) -> DataFrame:
    """Fill NULLs with the exact whole-column median of each measure.

    The medians come from ``exact_medians`` (distributed, exact) unless
    given.  The input is read by every median pass, so materialize it first.
    """
    if medians is None:
        medians = exact_medians(df, cols)
    return fill_with(df, {c: medians.get(c) for c in cols})


def cap_outliers(df: DataFrame, col: str = "pemakaian_listrik",
                 upper: Decimal = ELECTRICITY_CAP) -> DataFrame:
    """Clip values above ``upper`` to ``upper``; NULL stays NULL, rows stay."""
    c = F.col(col)
    return df.withColumn(col, F.when(c > F.lit(upper), F.lit(upper).cast(MEASURE_TYPE)).otherwise(c))


def parse_mixed_dates(df: DataFrame, col: str = "tanggal",
                      formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> DataFrame:
    """Parse the date column (ISO, day-first, month-first fallback) into a date."""
    return df.withColumn(col, parse_mixed_date(col, formats))


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once (Parquet in the checkpoint folder) and read it back.

    Used where a result is read more than once, such as the median passes.
    """
    return store_stage(df, "bills")


def repaired_bills(records: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Bill records up to ``repair_negatives``: parsed, deduplicated, absolute."""
    parsed = parse_locale_numbers(null_fault_tokens(records))
    return repair_negatives(dedup_keep_last(parsed, "trx_id", order))


def clean_bills(records: DataFrame, order: Sequence[str] = FILE_ORDER,
                medians: Mapping[str, Decimal | None] | None = None, placed: bool = False) -> DataFrame:
    """Whole bill cleaning, from bill records to one clean bill per ``trx_id``.

    ``records`` are the output of ``read_bill_export`` (or any table with the
    same columns and its own ``order`` columns).  The deduplicated bills are
    materialized once, because the medians and the final rows both read them.
    With ``placed`` they are stored in ``order`` and keep their places, from
    which ``serial.numbered`` numbers them.
    """
    repaired = repaired_bills(records, order)
    repaired = materialize(in_order(repaired, order) if placed else repaired)
    if medians is None:
        medians = exact_medians(repaired, BILL_MEASURES)
    filled = impute_median(repaired, BILL_MEASURES, medians)
    return parse_mixed_dates(cap_outliers(filled))


def standardize_labels(df: DataFrame, col: str = "sektor_industri",
                       aliases: Mapping[str, str] = SECTOR_ALIASES,
                       changed_col: str | None = "changed") -> DataFrame:
    """Trim Unicode white space, then replace known typos by whole value.

    With ``changed_col``, adds a flag telling whether the value changed.
    """
    raw = F.col(col)
    s = strip_ws(raw)
    fixed = s
    for bad, good in aliases.items():
        fixed = F.when(s == F.lit(bad), F.lit(good)).otherwise(fixed)
    out = df.withColumn(col, fixed)
    if changed_col:
        out = df.select(*[fixed.alias(c) if c == col else F.col(c) for c in df.columns],
                        (~fixed.eqNullSafe(raw)).alias(changed_col))
    return out


def fill_missing_label(df: DataFrame, col: str = "nama_perusahaan",
                       value: str = UNKNOWN_TENANT) -> DataFrame:
    """Give rows without a value in ``col`` the placeholder ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
