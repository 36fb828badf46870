"""Star schema: date dimension, fact rows, serial ids and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.dates import month_name, quarter_label, weekday_name, year_quarter_label
from meterline.operators.billing import FACT_MEASURES, price_bills, round_for_storage
from meterline.operators.cleaning import FILE_ORDER
from meterline.operators.serial import with_serial_id
from meterline.sources.reports import BILL_MEASURES
from meterline.sources.storage import materialize

DATE_ATTRIBUTES: tuple[str, ...] = (
    "tanggal_tagihan", "bulan", "bulan_angka", "kuartal", "tahun_kuartal", "hari", "tahun")
TENANT_ATTRIBUTES: tuple[str, ...] = ("nama_perusahaan", "sektor_industri", "asal_negara")
UNIT_ATTRIBUTES: tuple[str, ...] = (
    "kode_blok", "tipe_unit", "luas_tanah", "luas_bangunan", "kapasitas_listrik")
FACT_KEYS: tuple[str, ...] = ("id_waktu", "id_tenant", "id_properti")

# Largest dimension broadcast to the fact side after a row-count check.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows.  Larger tables are joined by
    shuffle, where adaptive execution splits skewed keys.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


# A key holding more than this share of the fact rows is joined separately.
HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding more than ``share`` of the rows; at most ``1 / share`` of them.

    Counting per key uses map-side partial aggregation, so the hot keys
    themselves cost nothing extra to count.
    """
    total = df.count()
    if total == 0:
        return []
    limit = int(1 / share) + 1
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > F.lit(share * total)).limit(limit))
    return [r[key] for r in counts.collect()]


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Join fact rows to a dimension with unique ``key`` values, safe under key skew.

    A dimension of at most ``max_rows`` rows is broadcast.  A larger one is
    joined by shuffle, except for hot keys (more than ``share`` of the fact
    rows, so at most ``1 / share`` keys): their dimension rows are broadcast
    to the fact rows that carry them, so no single task receives a hot key's
    rows whether or not adaptive skew handling is on.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return fact.join(F.broadcast(dim), key, how)
    hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(*hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = fact.where(F.coalesce(~is_hot, F.lit(True))).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def join_leases(fact: DataFrame, tenant_dim: DataFrame, unit_dim: DataFrame,
                max_rows: int = BROADCAST_MAX_ROWS, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Join fact rows to tenants and units.

    When both are too large to broadcast, they are joined to the leases (pairs
    of tenant and unit) first, which are far fewer than their bills.  The bills
    are then shuffled once, without names and labels.  Leases with more than
    ``share`` of the bills are broadcast.
    """
    if min(dim.limit(max_rows + 1).count() for dim in (tenant_dim, unit_dim)) <= max_rows:
        return join_dimension(join_dimension(fact, tenant_dim, "id_tenant", max_rows=max_rows),
                              unit_dim, "id_properti", max_rows=max_rows)
    lease = ["id_tenant", "id_properti"]
    billed = materialize(fact.groupBy(*lease).agg(F.count(F.lit(1)).alias("_bills")), "billed-leases")
    total = billed.agg(F.sum("_bills")).first()[0] or 0
    leases = join_dimension(join_dimension(billed, tenant_dim, "id_tenant", max_rows=max_rows),
                            unit_dim, "id_properti", max_rows=max_rows)
    is_hot = F.col("_bills") > F.lit(share * total)
    hot = billed.where(is_hot).select(*lease)
    if hot.isEmpty():
        return fact.join(leases.drop("_bills"), lease)
    hot_part = fact.join(F.broadcast(leases.where(is_hot).drop("_bills")), lease)
    cold_part = fact.join(F.broadcast(hot), lease, "left_anti").join(leases.where(~is_hot).drop("_bills"), lease)
    return hot_part.unionByName(cold_part)


def build_date_dim(clean: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per bill date that occurs, keyed 1..n by first appearance.

    The key follows the smallest ``order`` value among the bills of each
    date, not the date itself.  The numbering window runs over distinct dates
    only, a set bounded by the calendar (at most 366 a year), never by bills.
    """
    firsts = (clean.where(F.col("tanggal").isNotNull())
                   .groupBy("tanggal")
                   .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first")))
    keyed = firsts.withColumn("id_waktu", F.row_number().over(Window.orderBy("_first")).cast("bigint"))
    d = F.col("tanggal")
    return keyed.select(
        "id_waktu",
        d.alias("tanggal_tagihan"),
        month_name(d).alias("bulan"),
        F.month(d).cast("int").alias("bulan_angka"),
        quarter_label(d).alias("kuartal"),
        year_quarter_label(d).alias("tahun_kuartal"),
        weekday_name(d).alias("hari"),
        F.year(d).cast("int").alias("tahun"),
    )


def lookup_date_key(bills: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Attach ``id_waktu`` to every bill by its date; a NULL date gets NULL.

    The date dimension holds one row per calendar day that occurs, so its
    size is bounded by the time span and it is always broadcast.
    """
    keys = F.broadcast(date_dim.select(F.col("tanggal_tagihan").alias("_d"), "id_waktu"))
    return (bills.join(keys, bills["tanggal"] == keys["_d"], "left").drop("_d"))


def keyed_bills(clean: DataFrame, date_dim: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Clean bills with their three fact keys, not yet priced: much narrower than fact rows."""
    return lookup_date_key(clean, date_dim).select(
        "trx_id", *order, "id_waktu",
        F.col("tenant_id").alias("id_tenant"),
        F.col("properti_id").alias("id_properti"),
        *BILL_MEASURES)


def priced_fact(keyed: DataFrame, keep: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Fact rows of ``keyed_bills``: three keys and seven rounded measures."""
    return round_for_storage(price_bills(keyed)).select("trx_id", *keep, *FACT_KEYS, *FACT_MEASURES)


def build_fact(clean: DataFrame, date_dim: DataFrame,
               order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Fact rows of clean bills: three keys and seven rounded measures.

    Keeps ``trx_id`` and the ``order`` columns of each bill beside them, for
    stamping and tracing.
    """
    return priced_fact(keyed_bills(clean, date_dim, order), order)


def stamp_fact(fact: DataFrame, loaded_at: datetime, order: Sequence[str] = FILE_ORDER,
               keep: Sequence[str] = ()) -> DataFrame:
    """Serial ``id_fakta_tagihan`` in ``order`` from 1, and one load timestamp.

    ``keep`` names extra columns to carry along (for example ``trx_id``).
    """
    return with_load_time(with_serial_id(fact, list(order), "id_fakta_tagihan"), loaded_at, keep)


def with_load_time(numbered: DataFrame, loaded_at: datetime, keep: Sequence[str] = ()) -> DataFrame:
    """The stored columns of fact rows that have their ids."""
    return numbered.select(
        "id_fakta_tagihan", *FACT_KEYS, *FACT_MEASURES,
        F.lit(loaded_at).cast("timestamp_ntz").alias("etl_loaded_at"),
        *keep)


def join_dimensions(fact: DataFrame, date_dim: DataFrame | None = None,
                    tenant_dim: DataFrame | None = None,
                    unit_dim: DataFrame | None = None) -> DataFrame:
    """Inner-join fact rows to only the dimensions given.

    A fact row without a match in any given dimension drops out.  The date
    dimension is broadcast (bounded by the calendar); the others go through
    ``join_dimension`` (broadcast after a size check, else a skew-safe shuffle).
    Dates come last, so that their labels are not shuffled with the facts.
    """
    out = fact
    if tenant_dim is not None and unit_dim is not None:
        out = join_leases(out, tenant_dim, unit_dim)
    elif tenant_dim is not None:
        out = join_dimension(out, tenant_dim, "id_tenant")
    elif unit_dim is not None:
        out = join_dimension(out, unit_dim, "id_properti")
    return out if date_dim is None else out.join(F.broadcast(date_dim), "id_waktu")


def dashboard(fact: DataFrame, date_dim: DataFrame, tenant_dim: DataFrame,
              unit_dim: DataFrame) -> DataFrame:
    """The pre-joined dashboard rows: all attributes and measures, no keys."""
    joined = join_dimensions(fact, date_dim, tenant_dim, unit_dim)
    return joined.select(*DATE_ATTRIBUTES, *TENANT_ATTRIBUTES, *UNIT_ATTRIBUTES,
                         *FACT_MEASURES, "etl_loaded_at")


def sector_rows(fact: DataFrame, date_dim: DataFrame, tenant_dim: DataFrame) -> DataFrame:
    """Fact rows joined to the date and tenant dimensions (the sector report's join)."""
    joined = join_dimensions(fact, date_dim, tenant_dim)
    return joined.select(
        "id_fakta_tagihan", "id_tenant",
        *[c for c in DATE_ATTRIBUTES if c != "hari"],
        *TENANT_ATTRIBUTES, *FACT_MEASURES)
