"""Reporting summaries over the fact table.

Fact rows are first reduced to one row per (period, tenant) with map-side
partial aggregation, and only then joined to the tenant dimension; the date
dimension, bounded by the calendar, is joined map-side by broadcast.  A tenant
holding a large share of all bills therefore reaches the join as a handful of
pre-summed rows, and the joins run on summary-sized inputs.  Revenue is the
sum of ``biaya_akhir`` (tax included); means are per bill, as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.star import broadcast_if_small, join_dimension

SUM_TYPE = "decimal(25,2)"

QUARTER_KEYS: tuple[str, ...] = ("tahun", "kuartal", "tahun_kuartal")
MONTH_SECTOR_KEYS: tuple[str, ...] = (
    "tahun", "bulan", "bulan_angka", "kuartal", "tahun_kuartal", "sektor_industri")
TENANT_GROUP_KEYS: tuple[str, ...] = ("nama_perusahaan", "sektor_industri", "asal_negara")


def _sums(cols: Sequence[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in cols]


def _mean(total: str, count: str) -> Column:
    return (F.col(total).cast("double") / F.col(count)).alias("rata_rata_tagihan")


def _per_key(fact: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Bills and measure sums per key combination (partial aggregation first)."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *_sums(measures))


def quarterly_summary(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Bills, active tenants, usage, charges, revenue and mean bill per quarter.

    Fact rows without a date drop (inner join); the tenant dimension is not
    consulted, so tenants are counted by id.
    """
    measures = ["pemakaian_listrik", "pemakaian_air", "tagihan_listrik", "tagihan_air", "biaya_akhir"]
    # The date dimension is bounded by the calendar: joined map-side, no shuffle.
    dated = fact.join(F.broadcast(date_dim.select("id_waktu", *QUARTER_KEYS)), "id_waktu")
    per_tenant = _per_key(dated, [*QUARTER_KEYS, "id_tenant"], measures)
    out = per_tenant.groupBy(*QUARTER_KEYS).agg(
        F.sum("n").alias("jumlah_transaksi"),
        F.count("id_tenant").alias("jumlah_tenant_aktif"),
        *[F.sum(m).alias(m) for m in measures])
    return out.select(
        F.col("tahun").cast("int"), "kuartal", "tahun_kuartal",
        F.col("jumlah_transaksi").cast("bigint"),
        F.col("jumlah_tenant_aktif").cast("bigint"),
        F.col("pemakaian_listrik").cast(SUM_TYPE).alias("total_pemakaian_listrik"),
        F.col("pemakaian_air").cast(SUM_TYPE).alias("total_pemakaian_air"),
        F.col("tagihan_listrik").cast(SUM_TYPE).alias("total_tagihan_listrik"),
        F.col("tagihan_air").cast(SUM_TYPE).alias("total_tagihan_air"),
        F.col("biaya_akhir").cast(SUM_TYPE).alias("total_pendapatan"),
        _mean("biaya_akhir", "jumlah_transaksi"))


def sector_monthly_summary(fact: DataFrame, date_dim: DataFrame, tenant_dim: DataFrame) -> DataFrame:
    """Bills, usage, revenue and mean bill per month and industry sector.

    Only fact rows with both a date and a known tenant count; sectors are
    grouped by exact text, NULL forming its own group.
    """
    measures = ["pemakaian_listrik", "pemakaian_air", "biaya_akhir"]
    month_keys = [k for k in MONTH_SECTOR_KEYS if k != "sektor_industri"]
    dated = fact.join(F.broadcast(date_dim.select("id_waktu", *month_keys)), "id_waktu")
    per_tenant_month = _per_key(dated, [*month_keys, "id_tenant"], measures)
    sectors = broadcast_if_small(tenant_dim.select("id_tenant", "sektor_industri"))
    joined = per_tenant_month.join(sectors, "id_tenant")
    out = joined.groupBy(*MONTH_SECTOR_KEYS).agg(F.sum("n").alias("jumlah_transaksi"), *_sums(measures))
    return out.select(
        F.col("tahun").cast("int"), "bulan", F.col("bulan_angka").cast("int"), "kuartal",
        "tahun_kuartal", "sektor_industri",
        F.col("jumlah_transaksi").cast("bigint"),
        F.col("pemakaian_listrik").cast(SUM_TYPE).alias("total_pemakaian_listrik"),
        F.col("pemakaian_air").cast(SUM_TYPE).alias("total_pemakaian_air"),
        F.col("biaya_akhir").cast(SUM_TYPE).alias("total_pendapatan"),
        _mean("biaya_akhir", "jumlah_transaksi"))


def order_by_period(sector_monthly: DataFrame) -> DataFrame:
    """Sector-month rows in calendar order: year, month number, then sector (NULL first)."""
    return sector_monthly.orderBy(
        F.col("tahun").asc(), F.col("bulan_angka").asc(), F.col("sektor_industri").asc_nulls_first())


def order_quarters(quarterly: DataFrame) -> DataFrame:
    """Quarterly rows in calendar order."""
    return quarterly.orderBy("tahun", "kuartal")


def _per_tenant(fact: DataFrame, tenant_dim: DataFrame) -> DataFrame:
    """Bills and revenue per known tenant, with the tenant's attributes."""
    per = _per_key(fact.where(F.col("id_tenant").isNotNull()), ["id_tenant"], ["biaya_akhir"])
    return per.join(tenant_dim, "id_tenant")


def country_summary(fact: DataFrame, tenant_dim: DataFrame) -> DataFrame:
    """Tenants with bills, bills, revenue and mean bill per country of origin.

    Bills of unknown tenants drop; dates are not consulted.  Unordered.
    """
    out = _per_tenant(fact, tenant_dim).groupBy("asal_negara").agg(
        F.count(F.lit(1)).alias("jumlah_tenant"),
        F.sum("n").alias("jumlah_transaksi"),
        F.sum("biaya_akhir").alias("total_pendapatan"))
    return out.select(
        "asal_negara",
        F.col("jumlah_tenant").cast("bigint"),
        F.col("jumlah_transaksi").cast("bigint"),
        F.col("total_pendapatan").cast(SUM_TYPE),
        _mean("total_pendapatan", "jumlah_transaksi"))


def tenant_totals(fact: DataFrame, tenant_dim: DataFrame,
                  group_keys: Sequence[str] = TENANT_GROUP_KEYS) -> DataFrame:
    """Bills, total billed and mean bill per tenant as named.

    Groups by name, sector and country, not by id, so different tenants with
    the same three values merge into one row (unnamed tenants included).
    """
    out = _per_tenant(fact, tenant_dim).groupBy(*group_keys).agg(
        F.sum("n").alias("jumlah_transaksi"),
        F.sum("biaya_akhir").alias("total_tagihan"))
    return out.select(
        *group_keys,
        F.col("jumlah_transaksi").cast("bigint"),
        F.col("total_tagihan").cast(SUM_TYPE),
        _mean("total_tagihan", "jumlah_transaksi"))


def top_tenants(totals: DataFrame, k: int = 10,
                group_keys: Sequence[str] = TENANT_GROUP_KEYS) -> DataFrame:
    """The ``k`` tenant groups with the largest total billed, ranked 1..k.

    Ties are broken by the group keys in ascending code-point order.  The
    sort with a limit keeps ``k`` rows per task before merging.
    """
    order = [F.col("total_tagihan").desc(), *[F.col(c).asc() for c in group_keys]]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("peringkat", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("peringkat", *group_keys, "jumlah_transaksi", "total_tagihan",
                         "rata_rata_tagihan").orderBy("peringkat")


def monthly_revenue(fact: DataFrame, date_dim: DataFrame, tenant_dim: DataFrame,
                    unit_dim: DataFrame) -> DataFrame:
    """Revenue and bills per month within quarter, over the dashboard rows.

    Only bills matching all three dimensions count.  The tenant and unit
    checks are semi-joins on key columns alone, with hot keys split out.
    """
    known = join_dimension(fact.select("id_waktu", "id_tenant", "id_properti", "biaya_akhir"),
                           tenant_dim.select("id_tenant"), "id_tenant", "left_semi")
    known = join_dimension(known, unit_dim.select("id_properti"), "id_properti", "left_semi")
    per_day = _per_key(known, ["id_waktu"], ["biaya_akhir"])
    dated = per_day.join(F.broadcast(date_dim.select("id_waktu", "tahun", "kuartal", "bulan_angka")),
                         "id_waktu")
    out = dated.groupBy("tahun", "kuartal", "bulan_angka").agg(
        F.sum("n").alias("jumlah_transaksi"), F.sum("biaya_akhir").alias("total_pendapatan"))
    return out.select(
        F.col("tahun").cast("int"), "kuartal", F.col("bulan_angka").cast("int"),
        F.col("jumlah_transaksi").cast("bigint"),
        F.col("total_pendapatan").cast(SUM_TYPE))


def approx_active_tenants(fact: DataFrame, date_dim: DataFrame, rsd: float = 0.01,
                          exact_below: int = 1000) -> DataFrame:
    """Bills (exact) and an approximate distinct tenant count per quarter.

    Each quarter's count comes from HyperLogLog++ sketches merged across
    tasks (relative standard deviation ``rsd``).  Quarters whose estimate is
    under ``exact_below`` are small by definition, so their tenants are
    counted exactly in a second pass restricted to those quarters.
    """
    dated = fact.join(F.broadcast(date_dim.select("id_waktu", *QUARTER_KEYS)), "id_waktu")
    est = dated.groupBy(*QUARTER_KEYS).agg(
        F.count(F.lit(1)).alias("jumlah_transaksi"),
        F.approx_count_distinct("id_tenant", rsd).alias("_approx"))
    # One row per quarter: bounded by the calendar, safe to broadcast.
    small = F.broadcast(est.where(F.col("_approx") < exact_below).select(*QUARTER_KEYS))
    exact = (dated.join(small, list(QUARTER_KEYS), "left_semi")
                  .groupBy(*QUARTER_KEYS).agg(F.count_distinct("id_tenant").alias("_exact")))
    out = est.join(exact, list(QUARTER_KEYS), "left")
    return out.select(F.col("tahun").cast("int"), "kuartal", "tahun_kuartal",
                      F.col("jumlah_transaksi").cast("bigint"),
                      F.coalesce("_exact", "_approx").cast("bigint").alias("jumlah_tenant_aktif_approx"))


def unit_type_summary(fact: DataFrame, date_dim: DataFrame, unit_dim: DataFrame) -> DataFrame:
    """Units billed, bills, usage, revenue and mean bill per year and unit type.

    Only fact rows with a date and a registered unit count (the dashboard's
    unit attributes); the tenant is not consulted.  A NULL type forms its own
    group.  Fact rows are reduced per (year, unit) before the unit join.
    """
    measures = ["pemakaian_listrik", "pemakaian_air", "biaya_akhir"]
    dated = fact.join(F.broadcast(date_dim.select("id_waktu", "tahun")), "id_waktu")
    per_unit = _per_key(dated, ["tahun", "id_properti"], measures)
    typed = per_unit.join(broadcast_if_small(unit_dim.select("id_properti", "tipe_unit")), "id_properti")
    out = typed.groupBy("tahun", "tipe_unit").agg(
        F.count(F.lit(1)).alias("jumlah_unit"), F.sum("n").alias("jumlah_transaksi"), *_sums(measures))
    return out.select(
        F.col("tahun").cast("int"), "tipe_unit",
        F.col("jumlah_unit").cast("bigint"), F.col("jumlah_transaksi").cast("bigint"),
        F.col("pemakaian_listrik").cast(SUM_TYPE).alias("total_pemakaian_listrik"),
        F.col("pemakaian_air").cast(SUM_TYPE).alias("total_pemakaian_air"),
        F.col("biaya_akhir").cast(SUM_TYPE).alias("total_pendapatan"),
        _mean("biaya_akhir", "jumlah_transaksi"))


def unit_occupancy(fact: DataFrame, unit_dim: DataFrame) -> DataFrame:
    """Registered units, units with at least one bill, vacant units and occupancy per unit type.

    A unit counts as occupied when any fact row names it, over the whole
    period.  The fact side is reduced to its distinct unit ids (partial
    aggregation) before it meets the unit register.
    """
    billed = (fact.where(F.col("id_properti").isNotNull()).select("id_properti").distinct()
                  .withColumn("_billed", F.lit(True)))
    flagged = unit_dim.select("id_properti", "tipe_unit").join(billed, "id_properti", "left")
    out = flagged.groupBy("tipe_unit").agg(
        F.count(F.lit(1)).alias("jumlah_unit"), F.count_if(F.col("_billed")).alias("unit_terisi"))
    return out.select(
        "tipe_unit", F.col("jumlah_unit").cast("bigint"), F.col("unit_terisi").cast("bigint"),
        (F.col("jumlah_unit") - F.col("unit_terisi")).cast("bigint").alias("unit_kosong"),
        (F.col("unit_terisi").cast("double") / F.col("jumlah_unit")).alias("rasio_hunian"))


def capacity_pressure(bills: DataFrame, unit_dim: DataFrame, limit: float = 1.0) -> DataFrame:
    """Unit-months whose electricity exceeds what the unit's connection can deliver.

    A connection of ``kapasitas_listrik`` VA delivers at most
    ``kapasitas_listrik / 1000 x 24 x days in the month`` kWh.  One row per
    (unit, year, month) whose electricity, summed over the month's bills, has
    a load factor above ``limit`` (1 = the physical maximum): a misread meter
    or a wrong capacity in the register.  ``bills`` are deduplicated, dated
    bills before imputation and capping, so only real readings count, at
    their full height.  They are summed per (unit, month) before the join.
    """
    read = bills.where(F.col("pemakaian_listrik").isNotNull() & F.col("tanggal").isNotNull())
    per_month = read.groupBy(F.col("properti_id").alias("id_properti"), F.year("tanggal").alias("tahun"),
                             F.month("tanggal").alias("bulan_angka")).agg(
        F.sum("pemakaian_listrik").alias("pemakaian_listrik"),
        F.max(F.dayofmonth(F.last_day("tanggal"))).alias("_days"))
    units = broadcast_if_small(unit_dim.select("id_properti", "kode_blok", "tipe_unit", "kapasitas_listrik")
                               .where(F.col("kapasitas_listrik") > 0))
    joined = per_month.join(units, "id_properti")
    max_kwh = F.col("kapasitas_listrik").cast("double") / 1000 * 24 * F.col("_days")
    out = joined.withColumn("maks_kwh", max_kwh).withColumn(
        "faktor_beban", F.col("pemakaian_listrik").cast("double") / F.col("maks_kwh"))
    return out.where(F.col("faktor_beban") > limit).select(
        "id_properti", "kode_blok", "tipe_unit", "kapasitas_listrik",
        F.col("tahun").cast("int"), F.col("bulan_angka").cast("int"),
        F.col("pemakaian_listrik").cast(SUM_TYPE).alias("pemakaian_listrik"),
        "maks_kwh", "faktor_beban")
