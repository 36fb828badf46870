"""Every DuckDB statement of a job returns the same rows as the Spark job."""

from __future__ import annotations

import pytest

from compare import diff
from meterline.operators import duckdb_sql as sql
from meterline.plans import jobs, reviews, staged
from meterline.streaming import bills as streams

PAIRS = {
    "bill_records": (jobs.bill_records, sql.READ_BILL_EXPORT_SQL),
    "fault_free_records": (jobs.fault_free_records, sql.NULL_FAULT_TOKENS_SQL),
    "parsed_records": (jobs.parsed_records, sql.PARSE_LOCALE_NUMBERS_SQL),
    "latest_records": (jobs.latest_records, sql.DEDUP_KEEP_LAST_SQL),
    "repaired_records": (jobs.repaired_records, sql.REPAIR_NEGATIVES_SQL),
    "imputed_records": (jobs.imputed_records, sql.IMPUTE_MEDIAN_SQL),
    "capped_records": (jobs.capped_records, sql.CAP_OUTLIERS_SQL),
    "clean_bills": (jobs.clean_bills, sql.CLEAN_BILLS_SQL),
    "usage_charges": (jobs.usage_charges, sql.USAGE_CHARGES_SQL),
    "service_and_tax": (jobs.service_and_tax, sql.SERVICE_AND_TAX_SQL),
    "bill_total": (jobs.bill_total, sql.BILL_TOTAL_SQL),
    "price_bills": (jobs.price_bills, sql.PRICE_BILLS_SQL),
    "round_for_storage": (jobs.round_for_storage, sql.ROUND_FOR_STORAGE_SQL),
    "build_date_dim": (jobs.build_date_dim, sql.BUILD_DATE_DIM_SQL),
    "lookup_date_key": (jobs.lookup_date_key, sql.LOOKUP_DATE_KEY_SQL),
    "build_fact": (jobs.build_fact, sql.BUILD_FACT_SQL),
    "quarterly_summary": (jobs.quarterly_summary, sql.QUARTERLY_SUMMARY_SQL),
    "unit_type_summary": (jobs.unit_type_summary, sql.UNIT_TYPE_SUMMARY_SQL),
    "unit_occupancy": (jobs.unit_occupancy, sql.UNIT_OCCUPANCY_SQL),
    "capacity_pressure": (jobs.capacity_pressure, sql.CAPACITY_PRESSURE_SQL),
    "unit_dim": (jobs.unit_dim, sql.BUILD_UNIT_DIM_SQL),
    "trx_id_collisions": (jobs.trx_id_collisions, sql.TRX_ID_COLLISIONS_SQL),
    "late_bills": (jobs.late_bills, sql.LATE_BILLS_SQL),
    "resent_exports": (jobs.resent_exports, sql.RESENT_EXPORTS_SQL),
    "export_footer_reconcile": (jobs.export_footer_reconcile, sql.EXPORT_FOOTER_RECONCILE_SQL),
    "tenant_records": (jobs.tenant_records, sql.READ_TENANT_REPORT_SQL),
    "tenant_master": (jobs.tenant_master, sql.TENANT_MASTER_MERGE_SQL),
    "tenant_dim": (jobs.tenant_dim, sql.BUILD_TENANT_DIM_SQL),
    "country_summary": (jobs.country_summary, sql.COUNTRY_SUMMARY_SQL),
    "tenant_totals": (jobs.tenant_totals, sql.TENANT_TOTALS_SQL),
    "top_tenants": (jobs.top_tenants, sql.TOP_TENANTS_SQL),
    "sector_monthly_summary": (jobs.sector_monthly_summary, sql.SECTOR_MONTHLY_SUMMARY_SQL),
    "monthly_revenue": (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    "find_orphans": (jobs.find_orphans, sql.FIND_ORPHANS_SQL),
    "join_dimensions": (jobs.join_dimensions, sql.JOIN_DIMENSIONS_SQL),
    "standardized_tenants": (jobs.standardized_tenants, sql.STANDARDIZE_LABELS_SQL),
    "named_tenants": (jobs.named_tenants, sql.FILL_MISSING_LABEL_SQL),
    "misread_numbers": (reviews.misread_numbers, sql.MISREAD_NUMBERS_SQL),
    "revenue_bridge": (reviews.revenue_bridge, sql.REVENUE_BRIDGE_SQL),
    "unit_benchmark": (reviews.unit_benchmark, sql.UNIT_BENCHMARK_SQL),
    "bill_stream_ingest": (streams.bill_stream_ingest, sql.CURRENT_BILLS_SQL),
    "bill_upsert_by_trx": (staged.bill_upsert_by_trx, sql.CURRENT_BILLS_SQL),
}


@pytest.mark.parametrize("name", list(PAIRS))
def test_job_equals_statement_on_odd_rows(spark, odd, name):
    job, statement = PAIRS[name]
    n_spark, n_duck, only_spark, only_duck = diff(job(spark, odd), odd, statement)
    assert (n_spark, only_spark, only_duck) == (n_duck, [], [])


@pytest.mark.parametrize("name", ["clean_bills", "quarterly_summary", "build_fact"])
def test_job_equals_statement_at_sf001(spark, sf001, name):
    job, statement = PAIRS[name]
    n_spark, n_duck, only_spark, only_duck = diff(job(spark, sf001), sf001, statement)
    assert (n_spark, only_spark, only_duck) == (n_duck, [], [])
