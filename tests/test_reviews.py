"""Reviews of what was billed, over a few rows written out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from meterline.operators import medians, reviews

KEYS = "trx_id bigint, export_id bigint, line_no int, tanggal string, tenant_id bigint, properti_id bigint, "
TEXT = KEYS + "pemakaian_listrik string, pemakaian_air string, service_charge_base string"
PARSED = KEYS + ("pemakaian_listrik decimal(18,4), pemakaian_air decimal(18,4), "
                 "service_charge_base decimal(18,4)")
ESTATE = {"pemakaian_listrik": D(100), "pemakaian_air": D(10), "service_charge_base": D(1000)}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _log(spark, *rows):
    return spark.createDataFrame([(e, p, datetime(2024, 1, day)) for e, p, day in rows],
                                 "export_id bigint, period string, received_at timestamp")


def test_group_medians(spark):
    values = {1: [3, 1, 2], 2: [1, 2, 2, 5], 3: [7], 4: [1, 1, 1, 9, 9, 9], 5: [None]}
    df = spark.createDataFrame([(k, None if v is None else D(v)) for k, vs in values.items() for v in vs]
                               + [(None, D(1)), (6, D("0.0001")), (6, D("0.0002"))], "k int, v decimal(18,4)")
    assert _rows(medians.group_medians(df, "k", "v", "m")) == [
        (1, D(2)), (2, D(2)), (3, D(7)), (4, D(5)), (6, D("0.0002"))]


def test_estimates_beside_the_units_own_usage(spark):
    bills = spark.createDataFrame(
        [(1, 1, 6, "2024-01-20", 5, 7, None, D(1), D(0)), (2, 1, 7, "2024-01-20", 5, 7, D(10), D(1), D(0)),
         (3, 1, 8, "2024-01-20", 5, 7, D(20), D(3), D(0)), (4, 1, 9, "21/01/2024", 5, 8, None, None, None),
         (5, 1, 10, None, 5, None, D(60000), None, D(0))], PARSED)
    # A kWh costs 1,650 with tax, a cubic metre 5,000.
    assert _rows(reviews.estimated_bill_review(bills, ESTATE)) == [
        (1, date(2024, 1, 20), 5, 7, True, False, D(170000), D(29750), D(140250)),
        (4, date(2024, 1, 21), 5, 8, True, True, D(216000), D(216000), D(0)),
        (5, None, 5, None, False, True, D(82550000), D(82550000), D(0))]


def test_missed_months_and_lost_bills(spark):
    records = spark.createDataFrame(
        [(1, 1, 6, "2024-01-20", 5, 7, "1", "0", "0"), (2, 2, 6, "2024-02-20", 5, 7, "-2", "Rusak", "0"),
         (2, 2, 6, "2024-02-20", 5, 7, "-2", "Rusak", "0"), (2, 2, 7, "2024-02-21", 6, 8, "1", "0", "0"),
         (3, 4, 6, "2024-04-20", 5, 7, "1", "0", "0"), (4, 4, 7, None, 5, 9, "1", "0", "0")], TEXT)
    kept = records.where("not (trx_id = 2 and tenant_id = 5)")
    assert _rows(reviews.missed_bills(records, kept, ESTATE)) == [
        (5, 7, date(2024, 2, 1), 1, D(53300)), (5, 7, date(2024, 3, 1), 0, None)]


def test_revenue_as_known_each_period(spark):
    def bill(trx, export, line, day, service):
        return (trx, export, line, day, 5, 7, D(0), D(0), D(service))

    bills = spark.createDataFrame(
        [bill(1, 10, 6, "2024-01-20", 100), bill(1, 12, 6, "2024-01-20", 70), bill(2, 11, 6, "2024-01-21", 5),
         bill(3, 11, 7, "2024-02-20", 9), bill(3, 12, 7, None, 9), bill(4, 99, 6, "2024-01-20", 1000),
         # The export of the later month has the smaller id, so its row never counts.
         bill(5, 20, 6, "2024-03-01", 1), bill(5, 9, 6, "2024-03-01", 2)], PARSED)
    log = _log(spark, (10, "2024-01", 1), (10, "2024-09", 9), (11, "2024-02", 1), (12, "2024-03", 1),
               (20, "2024-02", 1), (9, "2024-03", 1), (50, "2024-05", 1))
    assert _rows(reviews.restated_revenue(bills, bills.select("export_id"), log, ESTATE)) == [
        (2024, 1, "2024-01", 1, D(100)), (2024, 1, "2024-02", 2, D(105)), (2024, 1, "2024-03", 2, D(75)),
        (2024, 2, "2024-02", 1, D(9)), (2024, 3, "2024-02", 1, D(1)), (2024, 3, "2024-03", 1, D(1))]


def test_bills_go_to_the_version_valid_at_their_date(spark):
    records = spark.createDataFrame(
        [(10, 5, 1, "A", "mnfktur", "X"), (10, 6, 1, "A", "Retail", "X"), (11, 5, 1, "A", "Retail ", "X"),
         (12, 5, 1, None, "Retail", "X"), (12, 6, 2, "B", None, None), (99, 5, 1, "Z", "Z", "Z")],
        "export_id bigint, line_no int, tenant_id bigint, nama_perusahaan string, sektor_industri string, "
        "asal_negara string")
    log = _log(spark, (10, "2024-01", 1), (11, "2024-02", 1), (12, "2024-03", 1))
    days = [date(2023, 1, 1), date(2024, 2, 29), date(2024, 3, 1), None]
    clean = spark.createDataFrame([(i, 1, i, None, 1, 7, D(0), D(0), D(10 ** i)) for i in range(4)], PARSED)
    dated = spark.createDataFrame(list(enumerate(days)), "trx_id bigint, tanggal date")
    clean = clean.drop("tanggal").join(dated, "trx_id")
    assert _rows(reviews.tenant_history(records, log, clean)) == [
        (1, 1, "A", "Retail", "X", "2024-01", "2024-03", 2, D(11)),
        (1, 2, "Tenant Tidak Diketahui", "Retail", "X", "2024-03", None, 1, D(100)),
        (2, 1, "B", None, None, "2024-03", None, 0, D(0))]


@pytest.mark.parametrize("actual", [D(1), D(49000)])
def test_forecast_ignores_the_month_itself(spark, actual):
    days = [("2023-12-01", D(999)), ("2024-01-05", D(10)), ("2024-01-09", D(10)), ("2024-02-01", D(90000)),
            ("2024-03-01", D(30)), ("2025-01-02", actual), ("2025-02-01", D(7))]
    bills = spark.createDataFrame([(i, 1, i, day, 5, 7, kwh, None, None) for i, (day, kwh) in enumerate(days)]
                                  + [(99, 1, 99, "2025-01-01", 5, 8, D(3), None, None)], PARSED)
    assert _rows(reviews.unit_usage_forecast(bills, date(2025, 1, 1))) == [(7, 30.0, actual)]
