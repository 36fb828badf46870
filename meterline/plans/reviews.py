"""Jobs that review billing over a data folder; each takes a session and the folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import billing, cleaning, comparisons, deliveries, medians, reviews
from meterline.plans import jobs
from meterline.sources import tables

FORECAST_MONTH = date(2026, 5, 1)


def _stored_bills(spark: SparkSession, data_dir: str) -> tuple[DataFrame, reviews.Medians]:
    """Bills before imputation, stored once, and the medians that imputation uses."""
    repaired = cleaning.materialize(jobs.repaired_records(spark, data_dir))
    return repaired, medians.exact_medians(repaired, jobs.MEASURES)


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed bill records with every row of a bill id."""
    return cleaning.repair_negatives(jobs.parsed_records(spark, data_dir)).select(*jobs.BILL_COLUMNS)


def estimated_bill_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills charged without a reading, beside their price at the unit's usual usage."""
    return reviews.estimated_bill_review(*_stored_bills(spark, data_dir))


def missed_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a tenant's unit went unbilled, and the value of bills lost there."""
    return reviews.missed_bills(jobs.bill_records(spark, data_dir), *_stored_bills(spark, data_dir))


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue as it was known after every later month's deliveries."""
    _, middle = _stored_bills(spark, data_dir)
    return reviews.restated_revenue(_all_records(spark, data_dir), tables.bill_rows(spark, data_dir).select("export_id"),
                                    tables.export_log(spark, data_dir), middle)


def tenant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every tenant's name, sector and country, with the bills of each."""
    return reviews.tenant_history(jobs.tenant_records(spark, data_dir), tables.export_log(spark, data_dir),
                                  jobs.clean_bills(spark, data_dir))


def unit_usage_forecast(spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH) -> DataFrame:
    """Forecast of every unit's electricity in a month from the year before it."""
    return reviews.unit_usage_forecast(jobs.repaired_records(spark, data_dir), month)


def tenant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statements of every tenant: new bills, and corrections of earlier ones."""
    _, middle = _stored_bills(spark, data_dir)
    return deliveries.tenant_statements(_all_records(spark, data_dir), tables.export_log(spark, data_dir), middle)


def publish_changes(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Bills to add to, or replace in, a copy of the warehouse after a month's deliveries."""
    return deliveries.publish_changes(_all_records(spark, data_dir), tables.export_log(spark, data_dir), period)


def misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills priced from a number in English format that was read as an Indonesian one."""
    records = comparisons.with_english_numerals(jobs.bill_records(spark, data_dir))
    bills = cleaning.materialize(cleaning.repaired_bills(records))
    return comparisons.misread_numbers(bills, medians.exact_medians(bills, jobs.MEASURES))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue, split by its causes."""
    return comparisons.revenue_bridge(billing.round_for_storage(billing.price_bills(jobs.clean_bills(spark, data_dir))))


def unit_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit's use per square metre beside that of other units of its type."""
    return comparisons.unit_benchmark(jobs.repaired_records(spark, data_dir), jobs.unit_dim(spark, data_dir))
