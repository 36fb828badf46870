"""Leases from tenants and units, and the expected monthly bills of each lease.

Tenants are matched to units of the class their sector needs.  Ranks inside
a class come from the distributed serial numbering (``with_serial_id``), so
no class, however large, is gathered into one task; tenants then meet units
by an equi-join on ``(class, rank modulo the class's unit count)``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.serial import with_serial_id
from meterline.operators.units import unit_class

SHOP_SECTOR = "Jasa & Ritel"
MIXED_SECTOR = "Logistik"
MIXED_SHOP_SHARE = 0.2
SECOND_LEASE_SHARE = 0.1
FIRST_MONTH = date(2023, 6, 1)
LAST_MONTH = date(2026, 5, 1)
BILL_DAYS = (20, 25)


def _rank_within(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """0-based rank of each row inside its ``group``, in ``order`` (unique per group)."""
    numbered = with_serial_id(df, [group, order], "_serial")
    starts = numbered.groupBy(group).agg(F.min("_serial").alias("_start"))
    # One row per group (a handful of unit classes): safe to broadcast.
    return (numbered.join(F.broadcast(starts), group)
                    .withColumn(name, F.col("_serial") - F.col("_start"))
                    .drop("_serial", "_start"))


def _class_sizes(df: DataFrame, cls: str = "unit_class") -> DataFrame:
    return df.groupBy(cls).agg(F.count(F.lit(1)).alias("_size"))


def unit_pools(unit_dim: DataFrame) -> DataFrame:
    """Units of the two lease classes with their rank and pool size per class."""
    units = (unit_dim.select("id_properti", unit_class("tipe_unit").alias("unit_class"))
                     .where(F.col("unit_class").isNotNull()))
    ranked = _rank_within(units, "unit_class", "id_properti", "unit_rank")
    return ranked.join(F.broadcast(_class_sizes(units)).withColumnRenamed("_size", "pool_size"),
                       "unit_class")


def _tenant_classes(tenant_dim: DataFrame) -> DataFrame:
    """Class each tenant's first unit must have; a share of mixed-sector tenants take shops."""
    sector = F.col("sektor_industri")
    base = tenant_dim.select("id_tenant", "sektor_industri")
    mixed_rows = base.where(sector == MIXED_SECTOR).withColumn("_g", F.lit(1))
    shops = round(mixed_rows.count() * MIXED_SHOP_SHARE)
    mixed = (_rank_within(mixed_rows, "_g", "id_tenant", "_r")
             .withColumn("unit_class",
                         F.when(F.col("_r") < F.lit(shops), F.lit("shop")).otherwise(F.lit("factory")))
             .select("id_tenant", "unit_class"))
    others = base.where(~sector.eqNullSafe(F.lit(MIXED_SECTOR))).select(
        "id_tenant",
        F.when(sector.eqNullSafe(F.lit(SHOP_SECTOR)), F.lit("shop")).otherwise(F.lit("factory"))
        .alias("unit_class"))
    return mixed.unionByName(others)


def _assign(tenants: DataFrame, pools: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Give each ranked tenant the unit at (start + rank) modulo its class's pool."""
    idx = F.col("tenant_rank")
    if start is not None:
        tenants = tenants.join(F.broadcast(start), "unit_class", "left")
        idx = idx + F.coalesce(F.col("_start"), F.lit(0))
    sizes = F.broadcast(pools.select("unit_class", "pool_size").distinct())
    slotted = (tenants.join(sizes, "unit_class", "left")
                      .withColumn("unit_rank", F.pmod(idx, F.col("pool_size"))))
    return slotted.join(pools.select("unit_class", "unit_rank", "id_properti"),
                        ["unit_class", "unit_rank"], "left")


def allocate_units(tenant_dim: DataFrame, unit_dim: DataFrame) -> DataFrame:
    """One unit per tenant, of the class its sector needs.

    Within a class no unit is given twice until every unit of the class is
    given; then units repeat in the same order.
    """
    pools = unit_pools(unit_dim)
    ranked = _rank_within(_tenant_classes(tenant_dim), "unit_class", "id_tenant", "tenant_rank")
    return _assign(ranked, pools).select(
        "id_tenant", F.col("id_properti").cast("bigint"), "unit_class")


def add_second_leases(first: DataFrame, unit_dim: DataFrame,
                      share: float = SECOND_LEASE_SHARE) -> DataFrame:
    """First leases plus a second lease for exactly floor(share x tenants) tenants.

    The tenants are those first in a key-derived order (a hash of the id,
    then the id); each gets a unit of its first lease's class, continuing the
    class's allocation order, so unused units go first and reuse comes after.
    """
    pools = unit_pools(unit_dim)
    ordered = first.select("id_tenant", "unit_class", F.xxhash64("id_tenant").alias("_h"))
    picked = with_serial_id(ordered, ["_h", "id_tenant"], "_pick")
    quota = int(first.count() * share)
    chosen = picked.where(F.col("_pick") <= F.lit(quota)).select("id_tenant", "unit_class")
    ranked = _rank_within(chosen, "unit_class", "id_tenant", "tenant_rank")
    start = _class_sizes(first).withColumnRenamed("_size", "_start")
    second = _assign(ranked, pools, start).select(
        "id_tenant", F.lit(2).alias("lease_no"), F.col("id_properti").cast("bigint"), "unit_class")
    firsts = first.select("id_tenant", F.lit(1).alias("lease_no"),
                          F.col("id_properti").cast("bigint"), "unit_class")
    return firsts.unionByName(second)


def billing_schedule(leases: DataFrame, first_month: date = FIRST_MONTH,
                     last_month: date = LAST_MONTH) -> DataFrame:
    """One expected bill per lease per month, both ends included.

    Bills fall on a day from 20 to 25 chosen from the lease and month.
    ``trx_id`` numbers bills month by month and within a month by
    ``(id_tenant, lease_no)``: each lease's rank plus the month's offset, so
    the expansion itself needs no sort.
    """
    ranked = with_serial_id(leases.select("id_tenant", "lease_no", "id_properti"),
                            ["id_tenant", "lease_no"], "_lease_no1")
    n_leases = leases.count()
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    expanded = ranked.select("*", F.posexplode(months).alias("_m", "_month"))
    span = BILL_DAYS[1] - BILL_DAYS[0] + 1
    day = F.lit(BILL_DAYS[0]) + F.pmod(F.xxhash64("id_tenant", "lease_no", "_m"), F.lit(span))
    return expanded.select(
        (F.col("_m") * F.lit(n_leases) + F.col("_lease_no1")).cast("bigint").alias("trx_id"),
        "id_tenant", "id_properti",
        F.make_date(F.year("_month"), F.month("_month"), day.cast("int")).alias("tanggal"))
