"""Reports over a few rows written out by hand, with the expected rows beside them."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from meterline.operators import marts, quality

BILL = ("trx_id bigint, export_id bigint, line_no int, tanggal string, tenant_id bigint, properti_id bigint, "
        "pemakaian_listrik string, pemakaian_air string, service_charge_base string")
LOG = "export_id bigint, report_kind string, file_name string, period string, exported_at timestamp, received_at timestamp"


def _log(spark, *rows):
    return spark.createDataFrame(
        [(e, kind, f"{e}.csv", period, datetime(2024, 1, 1), datetime(2024, 1, day)) for e, kind, period, day in rows],
        LOG)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_bills_count_calendar_months(spark):
    clean = spark.createDataFrame(
        [(1, 10, date(2024, 1, 31)), (2, 10, date(2023, 12, 31)), (3, 11, date(2022, 12, 1)), (4, 11, None),
         (5, 10, date(2024, 2, 1))], "trx_id bigint, export_id bigint, tanggal date")
    log = _log(spark, (10, "tagihan", "2024-01", 1), (10, "tagihan", "2024-01", 5), (11, "tagihan", "2024-01", 2))
    assert _rows(quality.late_bills(clean, log)) == [
        (2, date(2023, 12, 31), 10, "2024-01", 1), (3, date(2022, 12, 1), 11, "2024-01", 13)]


def test_resent_exports_count_surplus_rows(spark):
    log = _log(spark, (10, "tagihan", "2024-01", 1), (10, "tagihan", "2024-01", 5), (11, "tagihan", "2024-01", 2),
               (12, "tenant", "2024-01", 3), (12, "tenant", "2024-01", 4))
    bills = spark.createDataFrame([(10, 6), (10, 6), (10, 7), (10, 7), (11, 6)], "export_id bigint, line_no int")
    tenants = spark.createDataFrame([(12, 5)], "export_id bigint, line_no int")
    first, last = datetime(2024, 1, 1), datetime(2024, 1, 5)
    assert _rows(quality.resent_exports(log, [bills, tenants])) == [
        (10, "tagihan", 2, first, last, 2), (12, "tenant", 2, datetime(2024, 1, 3), datetime(2024, 1, 4), 0)]


def test_collisions_need_different_contents(spark):
    same = ("2024-01-20", 1, 1, "5", None, "1")
    bills = spark.createDataFrame(
        [(1, 10, 6, *same), (1, 10, 6, *same), (2, 10, 7, *same), (2, 10, 8, "2024-01-20", 1, 2, "5", None, "1"),
         (2, 9, 99, *same), (3, 10, 9, *same)], BILL)
    assert _rows(quality.trx_id_collisions(bills)) == [(2, 3, 2, 10, 8)]


def test_collisions_see_which_column_is_null(spark):
    bills = spark.createDataFrame([(1, 10, 6, "2024-01-20", 1, 1, "5", None, "1"),
                                   (1, 10, 7, "2024-01-20", 1, 1, None, "5", "1")], BILL)
    assert _rows(quality.trx_id_collisions(bills)) == [(1, 2, 2, 10, 7)]


@pytest.fixture
def small_star(spark):
    fact = spark.createDataFrame(
        [(1, 7, Decimal(10), Decimal(1), Decimal(100)), (1, 7, Decimal(20), Decimal(2), Decimal(200)),
         (2, 8, Decimal(5), Decimal(3), Decimal(60)), (None, 8, Decimal(5), Decimal(3), Decimal(60)),
         (1, 99, Decimal(5), Decimal(3), Decimal(60))],
        "id_waktu bigint, id_properti bigint, pemakaian_listrik decimal(12,2), pemakaian_air decimal(12,2), "
        "biaya_akhir decimal(15,2)")
    dates = spark.createDataFrame([(1, 2024), (2, 2025)], "id_waktu bigint, tahun int")
    units = spark.createDataFrame([(7, "Gudang"), (8, "Gudang"), (9, "Gudang"), (10, "Kios")],
                                  "id_properti bigint, tipe_unit string")
    return fact, dates, units


def test_unit_types_by_year(small_star):
    assert _rows(marts.unit_type_summary(*small_star)) == [
        (2024, "Gudang", 1, 2, Decimal(30), Decimal(3), Decimal(300), 150.0),
        (2025, "Gudang", 1, 1, Decimal(5), Decimal(3), Decimal(60), 60.0)]


def test_occupied_and_vacant_units(small_star):
    fact, _, units = small_star
    assert _rows(marts.unit_occupancy(fact, units)) == [("Gudang", 3, 2, 1, 2 / 3), ("Kios", 1, 0, 1, 0.0)]


def test_only_real_readings_press_on_capacity(spark):
    # A connection of 1000 VA delivers at most 696 kWh in February 2024.
    bills = spark.createDataFrame(
        [(7, date(2024, 2, 1), Decimal(400)), (7, date(2024, 2, 29), Decimal(992)), (7, date(2024, 3, 1), Decimal(744)),
         (8, date(2024, 2, 1), None), (9, date(2024, 2, 1), Decimal(9999)), (7, None, Decimal(9999))],
        "properti_id bigint, tanggal date, pemakaian_listrik decimal(18,4)")
    units = spark.createDataFrame([(7, "A-1", "Kios", 1000), (8, "A-2", "Kios", 1), (9, "A-3", "Kios", None)],
                                  "id_properti bigint, kode_blok string, tipe_unit string, kapasitas_listrik int")
    assert _rows(marts.capacity_pressure(bills, units)) == [
        (7, "A-1", "Kios", 1000, 2024, 2, Decimal(1392), 696.0, 2.0)]


def test_shuffled_orphan_counts(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id_tenant bigint")
    dims = {"dim_tenant": spark.createDataFrame([(2,)], "id_tenant bigint")}
    assert _rows(quality.find_orphans(fact, dims, [("id_tenant", "dim_tenant")])) == [("id_tenant", "dim_tenant", 3)]
