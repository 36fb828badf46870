"""What each month's deliveries changed: tenants' statements and changes to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.billing import FACT_MEASURES, price_bills, round_for_storage
from meterline.operators.cleaning import (
    BILL_MEASURES, FILE_ORDER, cap_outliers, fill_with, parse_mixed_dates,
)
from meterline.operators.medians import exact_medians
from meterline.operators.reviews import REVENUE_TYPE, Medians, first_periods, known_bills, with_amount
from meterline.operators.star import broadcast_if_small
from meterline.sources.storage import materialize


def tenant_statements(bills: DataFrame, log: DataFrame, medians: Medians) -> DataFrame:
    """Each tenant's monthly statement: its new bills, and corrections of bills stated before.

    ``bills`` are parsed bill records with every row of a bill id.  A bill id
    that passes to another tenant is credited to the one and new to the other.
    Bills without a tenant are on no statement.
    """
    known = with_amount(fill_with(known_bills(bills, broadcast_if_small(first_periods(log))), medians)).select(
        "trx_id", "periode", "tenant_id", F.coalesce("biaya_akhir", F.lit(0)).alias("amount"))
    by_time = Window.partitionBy("trx_id").orderBy("periode")
    first = F.min("periode").over(Window.partitionBy("trx_id", "tenant_id"))
    before = known.withColumns({"old_tenant": F.lag("tenant_id").over(by_time),
                                "old_amount": F.lag("amount").over(by_time)}).withColumn("first", first)
    stays = F.col("tenant_id").eqNullSafe(F.col("old_tenant"))
    money = "decimal(16,2)"
    entries = F.array(
        F.struct(F.col("tenant_id").alias("id_tenant"), (F.col("first") == F.col("periode")).alias("new"),
                 (F.col("amount") - F.when(stays, F.col("old_amount")).otherwise(0)).cast(money).alias("value")),
        F.struct(F.when(~stays, F.col("old_tenant")).alias("id_tenant"), F.lit(False).alias("new"),
                 (-F.col("old_amount")).cast(money).alias("value")))
    moved = before.select("periode", F.explode(entries).alias("e")).select("periode", "e.*").where(
        "id_tenant is not null and (new or value <> 0)")
    count = lambda new: F.count_if(F.col("new") == new)
    total = lambda new: F.coalesce(F.sum(F.when(F.col("new") == new, F.col("value"))), F.lit(0)).cast(REVENUE_TYPE)
    return moved.groupBy("id_tenant", "periode").agg(
        count(True).alias("jumlah_baru"), total(True).alias("nilai_baru"), count(False).alias("jumlah_koreksi"),
        total(False).alias("nilai_koreksi"), F.sum("value").cast(REVENUE_TYPE).alias("total_tagihan"))


def _priced(states: DataFrame, state: str, medians: Medians) -> DataFrame:
    """Replace the records in the column ``state`` by their stored bills, filled with that state's own medians."""
    others = [c for c in states.columns if c != state]
    flat = states.select(*others, F.col(state).isNotNull().alias("_known"), f"{state}.*")
    stored = round_for_storage(price_bills(cap_outliers(parse_mixed_dates(fill_with(flat, medians)))))
    bill = F.struct("tanggal", F.col("tenant_id").alias("id_tenant"), F.col("properti_id").alias("id_properti"),
                    *FACT_MEASURES)
    return stored.select(*others, F.when(F.col("_known"), bill).alias(state))


def publish_changes(bills: DataFrame, log: DataFrame, period: str | None = None) -> DataFrame:
    """Bills that the deliveries of ``period`` added or changed (by default the latest period).

    A copy of the warehouse as it was before that period becomes the present one
    when these bills replace those with the same id and the others are added.
    Medians move with every delivery, so bills delivered long ago may change too.
    """
    dated = bills.join(broadcast_if_small(first_periods(log)), "export_id")
    if period is None:
        period = dated.agg(F.max("periode")).first()[0]
    place, record = F.struct(*FILE_ORDER), F.struct("tanggal", "tenant_id", "properti_id", *BILL_MEASURES)
    states = dated.where(F.col("periode") <= F.lit(period)).groupBy("trx_id").agg(
        F.max_by(record, F.when(F.col("periode") < F.lit(period), place)).alias("old"),
        F.max_by(record, place).alias("new"))
    states = materialize(states, "published-states")
    middles = {state: exact_medians(states.select(f"{state}.*"), BILL_MEASURES) for state in ("old", "new")}
    # A bill whose record stayed the same can only have changed where a median stands in for a measure.
    filled = reduce(Column.__or__, [F.col(f"new.{c}").isNull() for c in BILL_MEASURES])
    both = states.where(~F.col("old").eqNullSafe(F.col("new")) | filled)
    for state, medians in middles.items():
        both = _priced(both, state, medians)
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "trx_id", F.when(F.col("old").isNull(), "tambah").otherwise("ubah").alias("perubahan"), "new.*")
