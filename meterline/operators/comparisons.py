"""Comparisons between months, between units, and between what a number says and how it was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.numbers import english_numeral, numeral_to_decimal
from meterline.operators.cleaning import BILL_MEASURES, fill_with, parse_mixed_dates, repair_negatives
from meterline.operators.medians import group_middles
from meterline.operators.reviews import REVENUE_TYPE, Medians, with_amount
from meterline.operators.serial import running_counts
from meterline.operators.star import join_dimension
from meterline.sources.storage import materialize

METERS = {"pemakaian_listrik": "listrik", "pemakaian_air": "air"}
BRIDGE = ("sewa_baru", "sewa_berakhir", "sewa_terlewat", "listrik", "air", "layanan")


def with_english_numerals(records: DataFrame) -> DataFrame:
    """Add ``meant_<measure>``: the numeral meant by measure texts in English format, else null."""
    return records.withColumns({f"meant_{m}": english_numeral(m) for m in BILL_MEASURES})


def misread_numbers(repaired: DataFrame, medians: Medians) -> DataFrame:
    """Bills with a number in English format, beside their price with that number read as it was meant.

    ``repaired`` are bills before imputation, with the columns of ``with_english_numerals``.
    """
    english = {m: F.col(f"meant_{m}").isNotNull() for m in BILL_MEASURES}
    names = F.concat_ws(",", *[F.when(is_english, F.lit(m)) for m, is_english in english.items()])
    wrong = repaired.withColumn("salah_baca", names).where("salah_baca <> ''")
    charged = with_amount(fill_with(wrong, medians)).withColumnRenamed("biaya_akhir", "_charged")
    meant = repair_negatives(charged.withColumns({
        m: F.when(is_english, numeral_to_decimal(F.col(f"meant_{m}"))).otherwise(F.col(m))
        for m, is_english in english.items()}))
    return parse_mixed_dates(with_amount(fill_with(meant, medians))).select(
        "trx_id", "tanggal", F.col("tenant_id").alias("id_tenant"), F.col("properti_id").alias("id_properti"),
        "salah_baca", F.col("_charged").alias("biaya_akhir"), F.col("biaya_akhir").alias("biaya_benar"),
        (F.col("biaya_akhir") - F.col("_charged")).cast("decimal(16,2)").alias("selisih"))


def revenue_bridge(stored: DataFrame) -> DataFrame:
    """Why each month's revenue differs from that of the month before it, in six parts that add up.

    ``stored`` are bills with their rounded measures.  Leases are summed by month
    first, so one with many bills costs no more than others.  A month's lease
    counts in its own month and, with the opposite sign, in the next one.
    """
    month, lease = ["tahun", "bulan_angka"], ["tenant_id", "properti_id"]
    add = lambda *cols: F.sum(sum(F.coalesce(c, F.lit(0)) for c in cols)).cast(REVENUE_TYPE)
    used = stored.where("tanggal is not null").groupBy(
        F.year("tanggal").alias("tahun"), F.month("tanggal").alias("bulan_angka"), *lease).agg(
            add("tagihan_listrik", "pajak_pju").alias("listrik"), add("tagihan_air").alias("air"),
            add("biaya_akhir").alias("total"))
    used = materialize(used, "lease-months")
    # One row for each calendar month that occurs.
    months = materialize(used.select(*month).distinct().withColumn(
        "place", F.row_number().over(Window.orderBy(*month))), "billed-months")
    by_time = Window.partitionBy(*lease).orderBy("place")
    now = F.struct("place", "listrik", "air", "total")
    rows = used.join(F.broadcast(months), month).select(
        *lease, "place", "listrik", "air", "total", F.lag(now).over(by_time).alias("old"),
        F.lead("place").over(by_time).alias("next"))
    both = F.col("old.place") == F.col("place") - 1
    change = {c: F.when(both, F.col(c) - F.col(f"old.{c}")) for c in ("listrik", "air", "total")}
    own = {"sewa_baru": F.when(F.col("old").isNull(), F.col("total")),
           "sewa_terlewat": F.when(F.col("old").isNotNull() & ~both, F.col("total")),
           "listrik": change["listrik"], "air": change["air"],
           "layanan": change["total"] - change["listrik"] - change["air"], "pendapatan": F.col("total")}
    after = {"sewa_berakhir": F.when(F.col("next").isNull(), -F.col("total")),
             "sewa_terlewat": F.when(F.col("next") > F.col("place") + 1, -F.col("total")),
             "pendapatan_lalu": F.col("total")}
    parts = ("pendapatan_lalu", *BRIDGE, "pendapatan")
    entry = lambda place, given: F.struct(place.alias("place"), *[
        given.get(p, F.lit(None)).cast(REVENUE_TYPE).alias(p) for p in parts])
    entries = F.array(entry(F.col("place"), own), entry(F.col("place") + 1, after))
    sums = rows.select(F.explode(entries).alias("e")).select("e.*").groupBy("place").agg(
        *[F.coalesce(F.sum(p), F.lit(0)).cast(REVENUE_TYPE).alias(p) for p in parts])
    return months.join(sums, "place").select(*month, *parts)


def unit_benchmark(repaired: DataFrame, unit_dim: DataFrame) -> DataFrame:
    """Each unit's usual use per square metre in a year, and the share of units of its type that use less.

    ``repaired`` are bills before imputation; bills without a date, and readings
    below zero, are left out, and so are units without a type or a building.
    """
    group = ["properti_id", "tahun", "meter"]
    readings = F.array(*[F.struct(F.lit(name).alias("meter"), F.col(m).alias("reading")) for m, name in METERS.items()])
    read = (parse_mixed_dates(repaired).where("tanggal is not null and properti_id is not null")
            .select("properti_id", F.year("tanggal").alias("tahun"), F.explode(readings).alias("r"))
            .select("properti_id", "tahun", "r.*").where("reading >= 0"))
    units = unit_dim.where("tipe_unit is not null and luas_bangunan > 0").select(
        F.col("id_properti").alias("properti_id"), "tipe_unit", "luas_bangunan")
    per_m2 = F.round((F.col("low") + F.col("high")) / (F.col("luas_bangunan") * 2), 4).cast("decimal(22,4)")
    usual = materialize(join_dimension(group_middles(read, group, "reading"), units, "properti_id")
                        .select(*group, "tipe_unit", per_m2.alias("per_m2")), "unit-usage")
    # Units with equal use have equal ranks: only distinct values are ranked.
    peers = ["tipe_unit", "tahun", "meter"]
    ranked = running_counts(usual.groupBy(*peers, "per_m2").agg(F.count(F.lit(1)).alias("n")), peers, "per_m2").select(
        *peers, "per_m2", (F.col("all") - 1).alias("pembanding"), "lower")
    return usual.join(ranked, [*peers, "per_m2"]).select(
        F.col("properti_id").alias("id_properti"), "tahun", "meter", "tipe_unit", "per_m2", "pembanding",
        F.when(F.col("pembanding") > 0, F.col("lower") / F.col("pembanding")).alias("persentil"))
