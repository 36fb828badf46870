"""Summaries (laws and brute force), data-quality checks and export audits."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators import marts, quality, star
from meterline.plans import jobs


@pytest.fixture(scope="module")
def built(spark, sf01):
    b = jobs.StarBuild(spark, sf01)
    fact = b.fact_rows.cache()
    return b, fact, b.date_dim.cache(), b.tenant_dim.cache(), b.unit_dim.cache()


def test_summary_revenue_laws(built):
    b, fact, date_dim, tenant_dim, unit_dim = built
    dated_total = fact.where("id_waktu is not null").agg(F.sum("biaya_akhir")).first()[0]
    q = marts.quarterly_summary(fact, date_dim).agg(F.sum("total_pendapatan")).first()[0]
    assert q == dated_total
    known = fact.join(tenant_dim.select("id_tenant"), "id_tenant", "left_semi")
    assert marts.country_summary(fact, tenant_dim).agg(F.sum("total_pendapatan")).first()[0] == \
        known.agg(F.sum("biaya_akhir")).first()[0]
    assert marts.tenant_totals(fact, tenant_dim).agg(F.sum("total_tagihan")).first()[0] == \
        known.agg(F.sum("biaya_akhir")).first()[0]
    monthly = {(r.tahun, r.kuartal): r for r in marts.monthly_revenue(fact, date_dim, tenant_dim, unit_dim)
               .groupBy("tahun", "kuartal").agg(F.sum("total_pendapatan").alias("t")).collect()}
    for r in marts.quarterly_summary(fact, date_dim).collect():
        assert monthly.get((r.tahun, r.kuartal)) is None or monthly[(r.tahun, r.kuartal)].t <= r.total_pendapatan


def test_quarterly_tenants_and_sector_summary_brute_force(built):
    b, fact, date_dim, tenant_dim, _ = built
    dates = {r.id_waktu: r for r in date_dim.collect()}
    sectors = {r.id_tenant: r.sektor_industri for r in tenant_dim.collect()}
    per_q = defaultdict(set)
    per_ms = defaultdict(lambda: [0, Decimal(0)])
    for r in fact.collect():
        if r.id_waktu is None:
            continue
        d = dates[r.id_waktu]
        if r.id_tenant is not None:
            per_q[d.tahun_kuartal].add(r.id_tenant)
        if r.id_tenant in sectors:
            k = (d.tahun, d.bulan_angka, sectors[r.id_tenant])
            per_ms[k][0] += 1
            per_ms[k][1] += r.biaya_akhir
    got = {r.tahun_kuartal: r.jumlah_tenant_aktif for r in marts.quarterly_summary(fact, date_dim).collect()}
    assert got == {k: len(v) for k, v in per_q.items()}
    ms = {(r.tahun, r.bulan_angka, r.sektor_industri): [r.jumlah_transaksi, r.total_pendapatan]
          for r in marts.sector_monthly_summary(fact, date_dim, tenant_dim).collect()}
    assert ms == {k: v for k, v in per_ms.items()}


def test_order_by_period_and_top_tenants(spark, built):
    b, fact, date_dim, tenant_dim, _ = built
    ordered = marts.order_by_period(marts.sector_monthly_summary(fact, date_dim, tenant_dim)).collect()
    keys = [(r.tahun, r.bulan_angka, r.sektor_industri is not None, r.sektor_industri or "") for r in ordered]
    assert keys == sorted(keys)
    totals = marts.tenant_totals(fact, tenant_dim).collect()
    expect = sorted(totals, key=lambda r: (-r.total_tagihan, r.nama_perusahaan.encode(),
                                           r.sektor_industri.encode(), r.asal_negara.encode()))[:10]
    top = marts.top_tenants(marts.tenant_totals(fact, tenant_dim)).collect()
    assert [r.peringkat for r in top] == list(range(1, 11))
    assert [(r.nama_perusahaan, r.sektor_industri, r.asal_negara) for r in top] == \
        [(r.nama_perusahaan, r.sektor_industri, r.asal_negara) for r in expect]


def test_tenant_totals_merge_same_named_tenants(spark):
    fact = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00")), (3, Decimal("1.00"))],
                                 "id_tenant bigint, biaya_akhir decimal(15,2)")
    dim = spark.createDataFrame([(1, "A", "S", "C"), (2, "A", "S", "C"), (3, "A ", "S", "C")],
                                "id_tenant bigint, nama_perusahaan string, sektor_industri string, asal_negara string")
    got = {r.nama_perusahaan: (r.jumlah_transaksi, r.total_tagihan) for r in marts.tenant_totals(fact, dim).collect()}
    assert got == {"A": (2, Decimal("15.00")), "A ": (1, Decimal("1.00"))}
    country = marts.country_summary(fact, dim).first()
    assert (country.jumlah_tenant, country.jumlah_transaksi) == (3, 3)


def test_approx_active_tenants_close_to_exact(built):
    b, fact, date_dim, _, _ = built
    exact = {r.tahun_kuartal: r.jumlah_tenant_aktif for r in marts.quarterly_summary(fact, date_dim).collect()}
    for r in marts.approx_active_tenants(fact, date_dim).collect():
        e = exact[r.tahun_kuartal]
        assert r.jumlah_tenant_aktif_approx == e if e < 100 else abs(r.jumlah_tenant_aktif_approx - e) <= 0.05 * e


def test_check_constraints_rules_fire(spark):
    fact = spark.createDataFrame(
        [(1, None, 5, 7, Decimal("-1.00"), Decimal("2.00")), (1, 3, 5, 7, Decimal("1.00"), Decimal("-2.00"))],
        "id_fakta_tagihan bigint, id_waktu bigint, id_tenant bigint, id_properti bigint, "
        "pemakaian_listrik decimal(12,2), pemakaian_air decimal(12,2)")
    tenant = spark.createDataFrame([(5, "x" * 256, None, "ID")],
                                   "id_tenant bigint, nama_perusahaan string, sektor_industri string, asal_negara string")
    got = {(r.table_name, r.rule): r.bad_rows for r in
           quality.check_constraints({"fact_tagihan_utilitas": fact, "dim_tenant": tenant}).collect()}
    assert got == {
        ("fact_tagihan_utilitas", "unique:id_fakta_tagihan"): 2,
        ("fact_tagihan_utilitas", "not_null:id_waktu"): 1,
        ("fact_tagihan_utilitas", "non_negative:pemakaian_listrik"): 1,
        ("fact_tagihan_utilitas", "non_negative:pemakaian_air"): 1,
        ("dim_tenant", "max_length:nama_perusahaan"): 1,
        ("dim_tenant", "not_null:sektor_industri"): 1,
    }


def test_find_orphans(spark, built):
    b, fact, date_dim, tenant_dim, unit_dim = built
    got = {r.key_column: r.bad_rows for r in quality.find_orphans(
        fact, {"dim_waktu": date_dim, "dim_tenant": tenant_dim, "dim_unit_properti": unit_dim}).collect()}
    tenants = {r.id_tenant for r in tenant_dim.collect()}
    unitset = {r.id_properti for r in unit_dim.collect()}
    rows = fact.select("id_tenant", "id_properti").collect()
    assert got["id_waktu"] == 0
    assert got["id_tenant"] == sum(1 for r in rows if r.id_tenant is not None and r.id_tenant not in tenants)
    assert got["id_properti"] == sum(1 for r in rows if r.id_properti is not None and r.id_properti not in unitset)


def test_footer_reconcile_brute_force(spark, odd):
    got = {r.export_id: r for r in jobs.export_footer_reconcile(spark, odd).collect()}
    bills = pq.read_table(f"{odd}/bill_rows.parquet").to_pylist()
    lines = defaultdict(dict)
    for r in bills:
        lines[r["export_id"]][r["line_no"]] = r
    for e, by_line in lines.items():
        data = {n for n, r in by_line.items() if r["tenant_id"] is not None}
        last = max(data) if data else 0
        stated = None
        for n in sorted(by_line):
            m = re.fullmatch(r"[^:]+:\s*([0-9]+)\s*", by_line[n]["trx_id"] or "")
            if m and n > last:
                stated = int(m.group(1))
        assert got[e].data_rows == len(data)
        assert got[e].stated_rows == stated
        assert got[e].ok == (stated == len(data))
    assert any(not r.ok for r in got.values())


def test_cleaning_report_counts(spark, sf01):
    got = {r.metric: r.value for r in jobs.cleaning_report(spark, sf01).collect()}
    records = jobs.bill_records(spark, sf01)
    n_read = records.count()
    assert got["bill_rows_read"] == n_read
    assert got["duplicate_bills"] == n_read - records.select("trx_id").distinct().count()
    assert got["dropped_bill_rows"] == spark.read.parquet(f"{sf01}/bill_rows.parquet").count() - n_read
    assert got["fact_rows"] == jobs.clean_bills(spark, sf01).count()
    assert got["tenant_rows"] == jobs.tenant_records(spark, sf01).count()
    assert got["sector_typos"] == jobs.standardized_tenants(spark, sf01).where("changed").count()
    assert got["capped_electricity"] > 0 and got["negative_electricity"] > 0
    assert set(got) == {
        "tenant_rows", "sector_typos", "null_names", "bill_rows_read", "dropped_bill_rows",
        "duplicate_bills", "negative_electricity", "null_electricity", "null_water",
        "null_service_charge", "median_electricity", "median_water", "median_service_charge",
        "capped_electricity", "fact_rows"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_equals_plain_join(spark, how):
    # One tenant holds a third of the rows; some rows have no or an unknown tenant.
    rows = [(1, i) for i in range(300)] + [(i % 50 + 2, i) for i in range(560)] + \
           [(None, i) for i in range(20)] + [(999, i) for i in range(20)]
    fact = spark.createDataFrame(rows, "id_tenant bigint, v bigint")
    dim = spark.createDataFrame([(i, f"t{i}") for i in range(1, 60)], "id_tenant bigint, name string")
    split = star.join_dimension(fact, dim, "id_tenant", how, max_rows=10)
    plain = fact.join(dim, "id_tenant", how)
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
    assert 1 in star.hot_keys(fact, "id_tenant")
    assert star.hot_keys(fact, "id_tenant", share=0.2) == [1]


def test_dashboard_and_joins_brute_force(spark, built):
    b, fact, date_dim, tenant_dim, unit_dim = built
    stamped = b.fact().collect()
    dates = {r.id_waktu: r for r in date_dim.collect()}
    tenants_ = {r.id_tenant: r for r in tenant_dim.collect()}
    units_ = {r.id_properti: r for r in unit_dim.collect()}
    both = [r for r in stamped if r.id_waktu in dates and r.id_tenant in tenants_]
    full = [r for r in both if r.id_properti in units_]
    joined = star.sector_rows(b.fact(), date_dim, tenant_dim).collect()
    assert sorted(r.id_fakta_tagihan for r in joined) == sorted(r.id_fakta_tagihan for r in both)
    sample = {r.id_fakta_tagihan: r for r in joined}
    for r in both[:200]:
        j = sample[r.id_fakta_tagihan]
        assert (j.tanggal_tagihan, j.nama_perusahaan, j.biaya_akhir) == \
            (dates[r.id_waktu].tanggal_tagihan, tenants_[r.id_tenant].nama_perusahaan, r.biaya_akhir)
    dash = star.dashboard(b.fact(), date_dim, tenant_dim, unit_dim)
    assert dash.count() == len(full)
    assert "id_tenant" not in dash.columns and len(dash.columns) == 23
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in full:
        d = dates[r.id_waktu]
        want[(d.tahun, d.kuartal, d.bulan_angka)][0] += 1
        want[(d.tahun, d.kuartal, d.bulan_angka)][1] += r.biaya_akhir
    got = {(r.tahun, r.kuartal, r.bulan_angka): [r.jumlah_transaksi, r.total_pendapatan]
           for r in marts.monthly_revenue(fact, date_dim, tenant_dim, unit_dim).collect()}
    assert got == dict(want)


def test_usage_anomalies_against_unit_values(spark, sf001):
    found = jobs.usage_anomalies(spark, sf001).collect()
    assert found
    bills = jobs.repaired_records(spark, sf001).collect()
    per_unit = defaultdict(lambda: defaultdict(list))
    for b in bills:
        if b.properti_id is not None:
            for m in ("pemakaian_listrik", "pemakaian_air"):
                if getattr(b, m) is not None:
                    per_unit[b.properti_id][m].append(getattr(b, m))
    for r in found:
        assert r.ratio > 3 or r.ratio < 1 / 3
        values = sorted(per_unit[r.properti_id][r.measure])
        assert r.typical in values and r.value in values
        n = len(values)
        rank = values.index(r.typical) + 1
        last = n - values[::-1].index(r.typical)
        assert rank - 1 <= n / 2 + 1 and last + 1 >= n / 2 - 1
    flagged = {(r.trx_id, r.measure) for r in found}
    for b in bills[:2000]:
        if b.properti_id is None:
            continue
        for m in ("pemakaian_listrik", "pemakaian_air"):
            v = getattr(b, m)
            vals = sorted(per_unit[b.properti_id][m])
            if v is None or not vals:
                continue
            lo, hi = vals[(len(vals) - 1) // 2], vals[len(vals) // 2]
            if lo > 0 and (v > 3 * hi or v < lo / 3):
                assert (b.trx_id, m) in flagged


def test_bills_join_tenants_and_units_through_their_leases(spark):
    # One lease with most of the bills, keys without a dimension row, and bills without a key.
    rows = [(1, 1)] * 50 + [(t, t % 7) for t in range(30)] + [(None, 1), (2, None), (99, 1), (None, None)]
    fact = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, id_tenant long, id_properti long")
    tenants = spark.createDataFrame([(i, f"t{i}") for i in range(25)], "id_tenant long, name string")
    units = spark.createDataFrame([(i, f"u{i}") for i in range(6)], "id_properti long, label string")
    expected = sorted((i, f"t{t}", f"u{u}") for i, (t, u) in enumerate(rows)
                      if t is not None and u is not None and t < 25 and u < 6)
    for share in (0.2, 1.0):
        found = star.join_leases(fact, tenants, units, max_rows=3, share=share).select("n", "name", "label")
        assert sorted(map(tuple, found.collect())) == expected


def test_dates_are_joined_after_the_facts_were_shuffled(spark, monkeypatch):
    monkeypatch.setattr(star.join_leases, "__defaults__", (1, 1.0))
    fact = spark.createDataFrame([(d, t, t % 3) for d in (1, 2, 3) for t in range(5)],
                                 "id_waktu long, id_tenant long, id_properti long")
    dates = spark.createDataFrame([(1, "Q1"), (2, "Q2")], "id_waktu long, kuartal string")
    tenants = spark.createDataFrame([(i, f"t{i}") for i in range(4)], "id_tenant long, name string")
    units = spark.createDataFrame([(i, f"u{i}") for i in range(3)], "id_properti long, label string")
    joined = star.join_dimensions(fact, dates, tenants, units)
    joins = [x for x in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in x]
    assert "id_waktu" in joins[0] and not any("id_waktu" in x for x in joins[1:])
    assert sorted(map(tuple, joined.select("kuartal", "name", "label").collect())) == [
        (q, f"t{t}", f"u{t % 3}") for q in ("Q1", "Q2") for t in range(4)]
