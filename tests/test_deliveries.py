"""Statements and published changes after each month's deliveries, over rows written out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterline.functions.numbers import english_numeral
from meterline.operators import billing, cleaning, comparisons, deliveries
from meterline.operators.reviews import first_periods
from meterline.plans import jobs, reviews
from meterline.sources import reports, tables

PARSED = ("trx_id bigint, export_id bigint, line_no int, tanggal string, tenant_id bigint, properti_id bigint, "
          "pemakaian_listrik decimal(18,4), pemakaian_air decimal(18,4), service_charge_base decimal(18,4)")
ESTATE = {"pemakaian_listrik": D(0), "pemakaian_air": D(0), "service_charge_base": D(1000)}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _bill(trx, export, tenant, service, line=6, unit=7, day="2024-01-20"):
    return (trx, export, line, day, tenant, unit, D(0), D(0), None if service is None else D(service))


def _log(spark, *exports):
    return spark.createDataFrame([(e, p, datetime(2024, 1, 1)) for e, p in exports],
                                 "export_id bigint, period string, received_at timestamp")


def test_statements_charge_and_credit(spark):
    log = _log(spark, (10, "2024-01"), (11, "2024-02"), (12, "2024-03"), (13, "2024-04"))
    bills = spark.createDataFrame(
        [_bill(1, 10, 5, 100), _bill(1, 11, 5, 70), _bill(1, 12, 5, 70, line=9),  # corrected, then sent again unchanged
         _bill(2, 10, 5, 40), _bill(2, 11, 6, 50), _bill(2, 13, 5, 45),            # passes to another tenant and back
         _bill(3, 11, None, 9), _bill(3, 12, 6, None, day=None),                  # had no tenant at first
         _bill(4, 12, 6, 0), _bill(5, 99, 5, 1000)], PARSED)                      # free of charge; file not logged
    assert _rows(deliveries.tenant_statements(bills, log, ESTATE)) == [
        (5, "2024-01", 2, D(140), 0, D(0), D(140)), (5, "2024-02", 0, D(0), 2, D(-70), D(-70)),
        (5, "2024-04", 0, D(0), 1, D(45), D(45)), (6, "2024-02", 1, D(50), 0, D(0), D(50)),
        (6, "2024-03", 2, D(1000), 0, D(0), D(1000)), (6, "2024-04", 0, D(0), 1, D(-50), D(-50))]


def test_statements_add_up_to_the_stored_bills(spark, odd):
    logged = tables.bill_rows(spark, odd).join(first_periods(tables.export_log(spark, odd)), "export_id", "left_anti")
    assert logged.isEmpty()  # every file is in the log, so nothing may be missing
    stated = reviews.tenant_statements(spark, odd).groupBy("id_tenant").agg(F.sum("total_tagihan").alias("amount"))
    billed = jobs.build_fact(spark, odd).where("id_tenant is not null").groupBy("id_tenant").agg(
        F.coalesce(F.sum("biaya_akhir"), F.lit(0)).alias("amount"))
    assert {tuple(r) for r in stated.collect()} == {tuple(r) for r in billed.collect()}


@pytest.mark.parametrize("period", [None, "2024-02"])
def test_published_changes_turn_the_old_copy_into_the_new(spark, odd, period):
    log = first_periods(tables.export_log(spark, odd))
    rows = tables.bill_rows(spark, odd).join(log, "export_id")
    last = period or rows.agg(F.max("periode")).first()[0]

    def copy(condition):
        clean = cleaning.clean_bills(reports.read_bill_export(rows.where(condition).drop("periode")))
        stored = billing.round_for_storage(billing.price_bills(clean))
        return {r[0]: tuple(r) for r in stored.select(
            "trx_id", "tanggal", "tenant_id", "properti_id", *billing.FACT_MEASURES).collect()}

    old, new = copy(F.col("periode") < last), copy(F.col("periode") <= last)
    changes = reviews.publish_changes(spark, odd, period).collect()
    assert {r.trx_id: r.perubahan for r in changes} == {
        k: "ubah" if k in old else "tambah" for k, v in new.items() if old.get(k) != v}
    assert old | {r.trx_id: (r[0], *r[2:]) for r in changes} == new


def test_only_bills_that_may_have_changed_are_priced(spark):
    bills = spark.createDataFrame([_bill(1, 1, 5, 100), _bill(2, 1, 5, 130)], PARSED)
    changes = deliveries.publish_changes(bills, _log(spark, (10, "2024-01")))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    first = plan[plan.rindex("Filter "):]
    assert 0 < first.find("isnull(new") < first.index("raise_error")


def test_nothing_delivered(spark):
    none = spark.createDataFrame([], PARSED)
    log = _log(spark, (10, "2024-01"))
    assert deliveries.publish_changes(none, log).isEmpty()
    assert deliveries.tenant_statements(none, log, ESTATE).isEmpty()
    assert comparisons.revenue_bridge(billing.round_for_storage(billing.price_bills(
        cleaning.parse_mixed_dates(none)))).isEmpty()


def test_english_numbers(spark):
    texts = {"12,345.67": "12345.67", "1,234,567": "1234567", "12,345": None, " RP. -1,234.5 ": "-1234.5",
             "Rp1,234,567.8": "1234567.8", "1234,567.8": None, "1.234,56": None, "1,234.": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(map(tuple, df.select("t", english_numeral("t")).collect())) == texts


def test_bridge_between_months(spark):
    month = lambda m: date(2024, m, 5)
    bills = [_bill(1, 1, 5, 100, day=month(1)), _bill(2, 1, 5, 130, day=month(3)), _bill(3, 1, 5, 10, day=month(4)),
             _bill(4, 1, 6, 7, day=month(1)), _bill(5, 1, 6, 8, day=month(4)), _bill(6, 1, None, 1, day=month(3)),
             _bill(7, 1, 5, 999, day=None)]
    clean = spark.createDataFrame(bills, PARSED.replace("tanggal string", "tanggal date"))
    found = comparisons.revenue_bridge(billing.round_for_storage(billing.price_bills(clean)))
    assert _rows(found) == [
        (2024, 1, D(0), D(107), D(0), D(0), D(0), D(0), D(0), D(107)),
        (2024, 3, D(107), D(1), D(0), D(-7), D(0), D(0), D(30), D(131)),
        (2024, 4, D(131), D(0), D(-1), D(8), D(0), D(0), D(-120), D(18))]
