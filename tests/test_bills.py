"""Bill cleaning, pricing and the star schema on a small hand-computed example."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.operators import billing, cleaning, marts, medians, star
from meterline.sources import reports

BILL_SCHEMA = ("export_id bigint, line_no int, trx_id string, tanggal string, tenant_id string, "
               "properti_id string, pemakaian_listrik string, pemakaian_air string, service_charge_base string")

# Made-up bill export rows: a repeated id whose last row is a different bill,
# a negative reading, an outlier, fault notes, mixed formats and dates, plus
# footer rows.
HAND_ROWS = [
    (1, 6, "1", "2024-01-20", "1", "1", "Rp. 10.000,00", "100,00", "Rp. 5.000.000,00"),
    (1, 7, "2", "2024-01-21", "2", "251", "999,00", "10,00", "1500000"),
    (1, 8, "2", "22/01/2024", "2", "251", "-1.000,01", None, "1500000"),
    (1, 9, "3", "2024-04-20", "1", "1", "200000.5", "300,00", "Rp. 5.000.000,00"),
    (1, 10, "4", "2024-04-20", "2", "251", "Rusak", "N/A", None),
    (1, 11, "5", "04/03/2024", "3", "2", "20.000,01", "50.5", "7500000"),
    (1, 12, "=== AKHIR REKAP UTILITAS ===", None, None, None, None, None, None),
    (1, 13, "Jumlah baris: 6", None, None, None, None, None, None),
]

D = Decimal
EXPECTED_FACT = {
    # trx_id: id_waktu, listrik, tagihan_listrik, air, tagihan_air, service, pajak, biaya
    1: (1, D("10000.00"), D("15000000.00"), D("100.00"), D("500000.00"), D("5000000.00"), D("1500000.00"), D("22000000.00")),
    2: (2, D("1000.01"), D("1500015.00"), D("100.00"), D("500000.00"), D("1500000.00"), D("150001.50"), D("3650016.50")),
    3: (3, D("50000.00"), D("75000000.00"), D("300.00"), D("1500000.00"), D("5000000.00"), D("7500000.00"), D("89000000.00")),
    4: (3, D("15000.01"), D("22500007.50"), D("100.00"), D("500000.00"), D("5000000.00"), D("2250000.75"), D("30250008.25")),
    5: (4, D("20000.01"), D("30000015.00"), D("50.50"), D("252500.00"), D("7500000.00"), D("3000001.50"), D("40752516.50")),
}


@pytest.fixture(scope="module")
def hand(spark):
    rows = spark.createDataFrame(HAND_ROWS, BILL_SCHEMA)
    records = reports.read_bill_export(rows)
    clean = cleaning.clean_bills(records)
    date_dim = star.build_date_dim(clean)
    fact = star.build_fact(clean, date_dim)
    return records, clean, date_dim, fact


def test_records_drop_footers(hand):
    records = hand[0]
    assert records.count() == 6
    assert sorted(r.trx_id for r in records.collect()) == [1, 2, 2, 3, 4, 5]


def test_medians_of_hand_example(hand, spark):
    records = hand[0]
    repaired = cleaning.repaired_bills(records)
    got = medians.exact_medians(repaired, reports.BILL_MEASURES)
    assert got == {"pemakaian_listrik": D("15000.0050"), "pemakaian_air": D("100.0000"),
                   "service_charge_base": D("5000000.0000")}


def test_dedup_keeps_last_row_even_with_fewer_values(hand):
    clean = hand[1]
    two = clean.where("trx_id = 2").first()
    assert two.line_no == 8 and str(two.tanggal) == "2024-01-22"
    assert two.pemakaian_listrik == D("1000.0100") and two.pemakaian_air == D("100.0000")


def test_fact_rows_match_hand_computation(hand):
    fact = hand[3]
    got = {r.trx_id: (r.id_waktu, r.pemakaian_listrik, r.tagihan_listrik, r.pemakaian_air, r.tagihan_air,
                      r.service_charge, r.pajak_pju, r.biaya_akhir) for r in fact.collect()}
    assert got == EXPECTED_FACT


def test_pricing_is_from_unrounded_median(hand):
    priced = billing.price_bills(hand[1]).where("trx_id = 4").first()
    assert priced.pemakaian_listrik == D("15000.0050")
    assert priced.tagihan_listrik == D("22500007.5000")
    assert priced.pajak_pju == D("2250000.75000")
    assert priced.biaya_akhir == D("30250008.25000")
    law = 1650 * priced.pemakaian_listrik + 5000 * priced.pemakaian_air + priced.service_charge
    assert priced.biaya_akhir == law


def test_quarterly_summary_of_hand_example(hand):
    _, _, date_dim, fact = hand
    rows = {r.tahun_kuartal: r for r in marts.quarterly_summary(fact, date_dim).collect()}
    assert set(rows) == {"2024-Q1", "2024-Q2"}
    q1, q2 = rows["2024-Q1"], rows["2024-Q2"]
    assert (q1.jumlah_transaksi, q1.jumlah_tenant_aktif, q1.total_pendapatan) == (3, 3, D("66402533.00"))
    assert (q2.jumlah_transaksi, q2.jumlah_tenant_aktif, q2.total_pendapatan) == (2, 2, D("119250008.25"))
    assert q1.rata_rata_tagihan == pytest.approx(66402533.00 / 3)


def test_stamp_fact_numbers_in_file_order(hand):
    fact = hand[3]
    at = datetime(2026, 6, 1, 8, 0, 0)
    stamped = star.stamp_fact(fact, at, keep=("trx_id",)).collect()
    assert sorted((r.id_fakta_tagihan, r.trx_id) for r in stamped) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert {r.etl_loaded_at for r in stamped} == {at}


def test_cap_is_idempotent_and_keeps_nulls(spark):
    df = spark.createDataFrame([(D("50000.0001"),), (D("50000"),), (None,), (D("-3"),)], "pemakaian_listrik decimal(18,4)")
    once = cleaning.cap_outliers(df)
    twice = cleaning.cap_outliers(once)
    assert [r[0] for r in once.collect()] == [D("50000.0000"), D("50000.0000"), None, D("-3.0000")]
    assert once.collect() == twice.collect()


def test_repair_negatives_only_touches_electricity(spark):
    df = spark.createDataFrame([(D("-5"), D("-6"), D("-7"))],
                               "pemakaian_listrik decimal(18,4), pemakaian_air decimal(18,4), service_charge_base decimal(18,4)")
    row = cleaning.repair_negatives(df).first()
    assert tuple(row) == (D("5.0000"), D("-6.0000"), D("-7.0000"))


def test_round_for_storage_fails_on_overflow(spark):
    df = spark.createDataFrame([(D("123456789012.345"),)], "pemakaian_listrik decimal(18,4)")
    bad = billing.round_for_storage(df, {"pemakaian_listrik": (12, 2)})
    with pytest.raises(Exception):
        bad.collect()


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.005"),), (D("-0.005"),), (D("2.345"),)], "biaya_akhir decimal(26,5)")
    got = [r[0] for r in billing.round_for_storage(df, {"biaya_akhir": (15, 2)}).collect()]
    assert got == [D("0.01"), D("-0.01"), D("2.35")]


def test_date_keys_follow_first_appearance(hand):
    date_dim = hand[2]
    got = {str(r.tanggal_tagihan): r.id_waktu for r in date_dim.collect()}
    assert got == {"2024-01-20": 1, "2024-01-22": 2, "2024-04-20": 3, "2024-03-04": 4}
    labels = date_dim.where(F.col("id_waktu") == 4).first()
    assert (labels.bulan, labels.bulan_angka, labels.kuartal, labels.tahun_kuartal, labels.hari, labels.tahun) == \
        ("March", 3, "Q1", "2024-Q1", "Monday", 2024)
