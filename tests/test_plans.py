"""Physical plans stay JVM-side and free of all-pairs joins."""

from __future__ import annotations

import pytest

from meterline.operators import quality, star
from meterline.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ["clean_bills", "quarterly_summary", "dashboard", "sector_monthly_summary", "country_summary",
        "top_tenants", "monthly_revenue", "trx_id_collisions", "late_bills", "export_footer_reconcile",
        "approx_active_tenants", "unit_occupancy", "cleaning_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_all_pairs_operators(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.trx_id_collisions(spark, sf001).select("trx_id"))
    assert "FileScan parquet" in plan
    resent = _plan(jobs.resent_exports(spark, sf001))
    assert "ReadSchema: struct<export_id:bigint,line_no:int>" in resent


def test_collisions_sort_and_send_only_numbers(spark, sf001):
    above, hashed, _ = _plan(jobs.trx_id_collisions(spark, sf001)).partition("xxhash64(")
    assert hashed and "Sort " in above and "pemakaian" not in above and "tanggal" not in above


def test_rules_take_one_scan_and_one_shuffle_of_keys_a_table(spark, sf001):
    dates = jobs.StarBuild(spark, sf001).date_dim
    plan = quality.check_constraints({"dim_waktu": dates})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning(rule") == 2
    assert plan.count("Exchange hashpartitioning(rule#") == plan.count("Exchange")


def test_fact_ids_come_from_the_stored_bills(spark, sf001):
    build = jobs.StarBuild(spark, sf001, numbered=True)
    ids = build.fact().select("id_fakta_tagihan", *star.FACT_MEASURES)
    again = star.stamp_fact(star.build_fact(build.clean, build.date_dim), build.loaded_at)
    assert ids.exceptAll(again.select(*ids.columns)).isEmpty()
    assert ids.agg({"id_fakta_tagihan": "max"}).first()[0] == ids.count() == again.count()
