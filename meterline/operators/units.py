"""Property units: the unit dimension and the estate's block codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.text import strip_ws

# Unit types as written in the warehouse: three factory classes, two shop classes.
FACTORY_TYPES: tuple[str, ...] = ("Pabrik Besar", "Pabrik Sedang", "Gudang Logistik")
SHOP_TYPES: tuple[str, ...] = ("Ruko Komersial", "Kios Bisnis")
UNIT_TYPES: tuple[str, ...] = FACTORY_TYPES + SHOP_TYPES

# Block codes by unit id range: (first id, last id, prefix, id offset, letter block).
# Ids 1-250 are 'Blok <letter>-<id>' with the letter chosen by id % 10 (A for 0);
# then 'Bizpark-<n>', 'Blok K-<n>' and 'Blok L-<n>' count from 1 within their range.
BLOCK_CODE_RANGES: tuple[tuple[int, int, str, int, bool], ...] = (
    (1, 250, "Blok ", 0, True),
    (251, 300, "Bizpark-", 250, False),
    (301, 316, "Blok K-", 300, False),
    (317, 332, "Blok L-", 316, False),
)


def block_code(unit_id: Column | str,
               ranges: Sequence[tuple[int, int, str, int, bool]] = BLOCK_CODE_RANGES) -> Column:
    """Block code of a unit id; ids outside every range give NULL."""
    i = F.col(unit_id) if isinstance(unit_id, str) else unit_id
    code = F.lit(None).cast("string")
    for first, last, prefix, offset, lettered in reversed(ranges):
        n = (i - F.lit(offset)).cast("string")
        if lettered:
            text = F.concat(F.lit(prefix), F.char(F.lit(65) + F.pmod(i, F.lit(10))), F.lit("-"), n)
        else:
            text = F.concat(F.lit(prefix), n)
        code = F.when(i.between(first, last), text).otherwise(code)
    return code


def canonical_unit_type(col: Column | str, types: Sequence[str] = UNIT_TYPES) -> Column:
    """Trimmed type, written canonically when it names a known type in any case."""
    s = strip_ws(col)
    out = s
    for t in types:
        out = F.when(F.lower(s) == F.lit(t.lower()), F.lit(t)).otherwise(out)
    return out


def unit_class(tipe_unit: Column | str) -> Column:
    """'shop', 'factory' or NULL from a canonical unit type."""
    t = F.col(tipe_unit) if isinstance(tipe_unit, str) else tipe_unit
    return (F.when(t.isin(*SHOP_TYPES), F.lit("shop"))
             .when(t.isin(*FACTORY_TYPES), F.lit("factory")))


def build_unit_dim(register: DataFrame) -> DataFrame:
    """Unit dimension from the unit register, one row per registered unit.

    Codes and types are trimmed (types written canonically); areas are rounded
    half away from zero to 2 places; capacity is copied.  Vacant units stay.
    """
    return register.select(
        F.col("unit_id").cast("bigint").alias("id_properti"),
        strip_ws("kode_blok").alias("kode_blok"),
        canonical_unit_type("tipe_unit").alias("tipe_unit"),
        F.col("luas_tanah").cast("decimal(10,2)").alias("luas_tanah"),
        F.col("luas_bangunan").cast("decimal(10,2)").alias("luas_bangunan"),
        F.col("kapasitas_listrik").cast("int").alias("kapasitas_listrik"),
    )
