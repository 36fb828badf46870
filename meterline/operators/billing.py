"""Pricing of clean bills and rounding for storage.

All money is exact decimal arithmetic on the unrounded 4-place usages;
rounding to cents happens once, per stored measure, in ``round_for_storage``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Flat tariffs: rupiah per kWh of electricity and per m3 of water.
TARIFF_PER_KWH = Decimal(1500)
TARIFF_PER_M3 = Decimal(5000)
# Street-lighting tax (pajak PJU), charged on the electricity charge only.
PJU_RATE = Decimal("0.10")

CHARGE_TYPE = "decimal(24,4)"
TAX_TYPE = "decimal(24,5)"
TOTAL_TYPE = "decimal(26,5)"

# Storage precision of each measure: (precision, scale).
STORAGE_TYPES: dict[str, tuple[int, int]] = {
    "pemakaian_listrik": (12, 2),
    "tagihan_listrik": (15, 2),
    "pemakaian_air": (12, 2),
    "tagihan_air": (15, 2),
    "service_charge": (15, 2),
    "pajak_pju": (15, 2),
    "biaya_akhir": (15, 2),
}
FACT_MEASURES: tuple[str, ...] = tuple(STORAGE_TYPES)


def usage_charges(df: DataFrame, per_kwh: Decimal = TARIFF_PER_KWH,
                  per_m3: Decimal = TARIFF_PER_M3) -> DataFrame:
    """Electricity and water charges at flat tariffs, exact and unrounded."""
    return df.withColumns({
        "tagihan_listrik": (F.col("pemakaian_listrik") * F.lit(per_kwh)).cast(CHARGE_TYPE),
        "tagihan_air": (F.col("pemakaian_air") * F.lit(per_m3)).cast(CHARGE_TYPE),
    })


def service_and_tax(df: DataFrame, tax_rate: Decimal = PJU_RATE) -> DataFrame:
    """Carry the service charge; tax the electricity charge only."""
    return df.withColumns({
        "service_charge": F.col("service_charge_base"),
        "pajak_pju": (F.col("tagihan_listrik") * F.lit(tax_rate)).cast(TAX_TYPE),
    })


def bill_total(df: DataFrame) -> DataFrame:
    """Final cost from the unrounded parts; any NULL part gives NULL."""
    total = (F.col("tagihan_listrik") + F.col("tagihan_air")
             + F.col("service_charge") + F.col("pajak_pju"))
    return df.withColumn("biaya_akhir", total.cast(TOTAL_TYPE))


def price_bills(clean: DataFrame) -> DataFrame:
    """Clean bills with all five money measures, unrounded."""
    return bill_total(service_and_tax(usage_charges(clean)))


def round_for_storage(df: DataFrame,
                      types: dict[str, tuple[int, int]] = STORAGE_TYPES) -> DataFrame:
    """Round each measure on its own, half away from zero, to its stored type.

    A value that does not fit its stored type fails the job with an error;
    it is never nulled or clipped.
    """
    cols = {}
    for c, (p, s) in types.items():
        rounded = F.round(F.col(c), s)
        limit = F.lit(Decimal(10) ** (p - s))
        cols[c] = F.when(F.abs(rounded) >= limit,
                         F.raise_error(F.concat(F.lit(f"{c} does not fit decimal({p},{s}): "),
                                                rounded.cast("string")))
                         ).otherwise(rounded).cast(f"decimal({p},{s})")
    return df.withColumns(cols)
