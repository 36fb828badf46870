"""Reviews of what was billed: estimates, gaps, restatements, tenant versions and forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.billing import STORAGE_TYPES, price_bills, round_for_storage
from meterline.operators.cleaning import (
    BILL_MEASURES, FILE_ORDER, cap_outliers, fill_missing_label, fill_with, null_fault_tokens, parse_locale_numbers,
    parse_mixed_dates, repair_negatives, standardize_labels,
)
from meterline.operators.medians import group_medians
from meterline.operators.star import TENANT_ATTRIBUTES, broadcast_if_small, join_dimension
from meterline.sources.storage import materialize

Medians = Mapping[str, Decimal | None]
METERS = {"pemakaian_listrik": "listrik_kosong", "pemakaian_air": "air_kosong"}
REVENUE_TYPE = "decimal(25,2)"
HISTORY_MONTHS = 12


def with_amount(bills: DataFrame) -> DataFrame:
    """Add ``biaya_akhir`` as stored: capped, priced and rounded."""
    return round_for_storage(price_bills(cap_outliers(bills)), {"biaya_akhir": STORAGE_TYPES["biaya_akhir"]})


def first_periods(log: DataFrame) -> DataFrame:
    """The period of each export file at its first delivery."""
    first = F.min_by("period", F.struct(F.col("received_at").isNull(), "received_at", "period"))
    return (log.where("export_id is not null and period is not null")
               .groupBy("export_id").agg(first.alias("periode")))


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def estimated_bill_review(repaired: DataFrame, medians: Medians) -> DataFrame:
    """Bills charged on the estate's medians for want of a reading, and their price on the unit's own.

    ``repaired`` are stored bills before imputation.  A unit without any
    reading of a measure keeps the estate's median.
    """
    bills = repaired.where(" or ".join(f"{m} is null" for m in METERS)).withColumns(
        {flag: F.col(m).isNull() for m, flag in METERS.items()})
    for m in METERS:
        usual = materialize(group_medians(repaired, "properti_id", m, f"_unit_{m}"), "unit-medians")
        bills = join_dimension(bills, usual, "properti_id", "left")
    charged = with_amount(fill_with(bills, medians))
    by_unit = charged.withColumnRenamed("biaya_akhir", "_charged").withColumns(
        {m: F.when(F.col(flag), F.coalesce(f"_unit_{m}", m)).otherwise(F.col(m)) for m, flag in METERS.items()})
    return parse_mixed_dates(with_amount(by_unit)).select(
        "trx_id", "tanggal", F.col("tenant_id").alias("id_tenant"), F.col("properti_id").alias("id_properti"),
        *METERS.values(), F.col("_charged").alias("biaya_akhir"), F.col("biaya_akhir").alias("biaya_unit"),
        (F.col("_charged") - F.col("biaya_akhir")).cast("decimal(16,2)").alias("selisih"))


def missed_bills(records: DataFrame, repaired: DataFrame, medians: Medians) -> DataFrame:
    """Months between a tenant's first and last record for a unit that have no bill.

    Records that came for such a month gave way to a later one with the same
    bill id; the value of the last of them is what was lost.
    """
    pair = ["tenant_id", "properti_id"]
    known = " and ".join(f"{c} is not null" for c in ("tanggal", *pair))
    dated = parse_mixed_dates(records).where(known).withColumn("bulan", _month("tanggal"))
    spans = dated.groupBy(*pair).agg(F.min("bulan").alias("first"), F.max("bulan").alias("last"))
    expected = spans.select(*pair, F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("bulan"))
    billed = parse_mixed_dates(repaired).where(known).select(*pair, _month("tanggal").alias("bulan")).distinct()
    missing = materialize(expected.join(billed, [*pair, "bulan"], "left_anti"), "missed-months")
    came = dated.join(missing, [*pair, "bulan"]).dropDuplicates(list(FILE_ORDER))
    last = came.groupBy(*pair, "bulan").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct(*BILL_MEASURES), F.struct(*FILE_ORDER)).alias("last"))
    parsed = repair_negatives(parse_locale_numbers(null_fault_tokens(last.select(*pair, "bulan", "n", "last.*"))))
    lost = with_amount(fill_with(parsed, medians)).select(*pair, "bulan", "n", "biaya_akhir")
    return missing.join(lost, [*pair, "bulan"], "left").select(
        F.col("tenant_id").alias("id_tenant"), F.col("properti_id").alias("id_properti"), "bulan",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("jumlah_diterima"), F.col("biaya_akhir").alias("nilai_hilang"))


def known_bills(bills: DataFrame, periods: DataFrame) -> DataFrame:
    """Every record that was once the current one of its bill id: known from ``periode`` until ``until``.

    ``bills`` are records with every row of a bill id; ``until`` is null for the current ones.
    """
    others = [c for c in bills.columns if c != "trx_id"]
    latest = bills.join(periods, "export_id").groupBy("trx_id", "periode").agg(
        F.max(F.struct(*FILE_ORDER)).alias("place"),
        F.max_by(F.struct(*others), F.struct(*FILE_ORDER)).alias("bill"))
    by_time = Window.partitionBy("trx_id").orderBy("periode")
    best = F.max("place").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (latest.withColumn("best", best).where("best is null or place > best")
                  .withColumn("until", F.lead("periode").over(by_time))
                  .select("trx_id", "periode", "until", "bill.*"))


def restated_revenue(bills: DataFrame, exports: DataFrame, log: DataFrame, medians: Medians) -> DataFrame:
    """Each month's bills and revenue as known after every period's deliveries.

    ``bills`` are parsed bill records with every row of a bill id, ``exports``
    the ids of the delivered files.  A bill enters with the period that brought
    it and leaves with the one that replaced it, so only changes are summed,
    then accumulated.
    """
    periods = first_periods(log)
    small = broadcast_if_small(periods)
    # One row for each calendar month in which files came.
    came = exports.distinct().join(small, "export_id").select("periode").distinct()
    times = sorted(r.periode for r in came.collect())
    priced = parse_mixed_dates(with_amount(fill_with(known_bills(bills, small), medians)))
    changes = F.array(F.struct(F.col("periode").alias("periode"), F.lit(1).alias("sign")),
                      F.struct(F.col("until").alias("periode"), F.lit(-1).alias("sign")))
    month = ["tahun", "bulan_angka"]
    moved = (priced.where("tanggal is not null")
                   .select(F.year("tanggal").alias("tahun"), F.month("tanggal").alias("bulan_angka"), "biaya_akhir",
                           F.explode(changes).alias("c"))
                   .where("c.periode is not null").groupBy(*month, F.col("c.periode").alias("periode"))
                   .agg(F.sum("c.sign").alias("n"),
                        F.sum((F.col("biaya_akhir") * F.col("c.sign")).cast("decimal(15,2)")).alias("amount")))
    moved = materialize(moved, "restated-months")
    rows = moved.select(*month).distinct().withColumn("periode", F.explode(F.lit(times).cast("array<string>")))
    so_far = Window.partitionBy(*month).orderBy("periode")
    return (rows.join(moved, [*month, "periode"], "left")
                .select(*month, "periode", F.sum("n").over(so_far).cast("bigint").alias("jumlah_transaksi"),
                        F.sum("amount").over(so_far).cast(REVENUE_TYPE).alias("total_pendapatan"))
                .where("jumlah_transaksi > 0"))


def tenant_history(records: DataFrame, log: DataFrame, clean: DataFrame) -> DataFrame:
    """Every version of a tenant's attributes, with the bills dated while it was valid.

    Bills are summed by tenant and month first, so a tenant with many bills
    costs no more than others.  Bills older than a tenant's first version count for it.
    """
    latest = (records.join(broadcast_if_small(first_periods(log)), "export_id").groupBy("tenant_id", "periode")
                     .agg(F.max_by(F.struct(*TENANT_ATTRIBUTES), F.struct(*FILE_ORDER)).alias("v"))
                     .select("tenant_id", "periode", "v.*"))
    labelled = fill_missing_label(standardize_labels(latest, changed_col=None))
    by_time = Window.partitionBy("tenant_id").orderBy("periode")
    now = F.struct(*TENANT_ATTRIBUTES)
    versions = (labelled.withColumn("opens", ~now.eqNullSafe(F.lag(now).over(by_time))).where("opens")
                        .withColumns({"versi": F.row_number().over(by_time),
                                      "until": F.lead("periode").over(by_time)}))
    versions = materialize(versions, "tenant-versions")
    billed = (with_amount(clean).where("tanggal is not null and tenant_id is not null")
              .groupBy("tenant_id", F.date_format("tanggal", "yyyy-MM").alias("periode"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("biaya_akhir").alias("amount")))
    both = versions.select("tenant_id", "periode", "versi").unionByName(billed, allowMissingColumns=True)
    valid = F.last("versi", ignorenulls=True).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sums = (both.withColumn("versi", F.coalesce(valid, F.lit(1))).groupBy("tenant_id", "versi")
                .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return versions.join(sums, ["tenant_id", "versi"], "left").select(
        F.col("tenant_id").alias("id_tenant"), "versi", *TENANT_ATTRIBUTES, F.col("periode").alias("berlaku_dari"),
        F.col("until").alias("berlaku_sampai"), F.coalesce("n", F.lit(0)).cast("bigint").alias("jumlah_transaksi"),
        F.coalesce("amount", F.lit(0)).cast(REVENUE_TYPE).alias("total_pendapatan"))


def unit_usage_forecast(repaired: DataFrame, month: date, history: int = HISTORY_MONTHS) -> DataFrame:
    """Each unit's electricity in ``month``, forecast as the median of its months in the year before.

    ``aktual`` is what the unit used in that month, where it has a reading.
    """
    target = F.lit(month)
    used = (parse_mixed_dates(cap_outliers(repaired))
            .where("pemakaian_listrik is not null and properti_id is not null")
            .withColumn("bulan", _month("tanggal"))
            .where((F.col("bulan") >= F.add_months(target, -history)) & (F.col("bulan") <= target))
            .groupBy("properti_id", "bulan").agg(F.sum("pemakaian_listrik").alias("kwh")))
    return (used.groupBy(F.col("properti_id").alias("id_properti"))
                .agg(F.median(F.when(F.col("bulan") < target, F.col("kwh").cast("double"))).alias("prediksi"),
                     F.max(F.when(F.col("bulan") == target, F.col("kwh"))).cast("decimal(28,4)").alias("aktual"))
                .where("prediksi is not null"))
