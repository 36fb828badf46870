"""Leases: unit allocation by class, second leases, billing schedule."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from meterline.operators import leasing
from meterline.plans import jobs


@pytest.fixture(scope="module")
def dims(spark, sf01):
    return jobs.tenant_dim(spark, sf01).cache(), jobs.unit_dim(spark, sf01).cache()


@pytest.fixture(scope="module")
def first(dims):
    return leasing.allocate_units(*dims).cache()


def test_every_tenant_gets_one_unit_of_its_class(dims, first):
    tenants, units = dims
    rows = first.collect()
    assert len(rows) == tenants.count() == len({r.id_tenant for r in rows})
    sector = {r.id_tenant: r.sektor_industri for r in tenants.collect()}
    utype = {r.id_properti: r.tipe_unit for r in units.collect()}
    mixed = [r for r in rows if sector[r.id_tenant] == "Logistik"]
    assert sum(r.unit_class == "shop" for r in mixed) == round(0.2 * len(mixed))
    for r in rows:
        if sector[r.id_tenant] == "Jasa & Ritel":
            assert r.unit_class == "shop"
        elif sector[r.id_tenant] != "Logistik":
            assert r.unit_class == "factory"
        want = {"shop": {"Ruko Komersial", "Kios Bisnis"},
                "factory": {"Pabrik Besar", "Pabrik Sedang", "Gudang Logistik"}}[r.unit_class]
        assert utype[r.id_properti] in want


def test_units_repeat_only_after_the_pool_is_used(dims, first):
    _, units = dims
    pools = Counter(leasing.unit_pools(units).select("unit_class").toPandas()["unit_class"])
    rows = first.collect()
    for cls in ("shop", "factory"):
        given = Counter(r.id_properti for r in rows if r.unit_class == cls)
        n = sum(given.values())
        assert max(given.values()) - min(given.values()) <= 1 if n >= pools[cls] else max(given.values()) == 1


def test_second_leases(dims, first):
    _, units = dims
    leases = leasing.add_second_leases(first, units).collect()
    n = first.count()
    seconds = [r for r in leases if r.lease_no == 2]
    assert len(seconds) == int(n * 0.1)
    firsts = {r.id_tenant: r for r in leases if r.lease_no == 1}
    assert len(firsts) == n
    for r in seconds:
        assert r.unit_class == firsts[r.id_tenant].unit_class
    again = leasing.add_second_leases(first, units).collect()
    assert sorted(again) == sorted(leases)


def test_billing_schedule(spark, dims, first):
    _, units = dims
    leases = leasing.add_second_leases(first, units).cache()
    bills = leasing.billing_schedule(leases, date(2024, 1, 1), date(2024, 3, 1)).collect()
    n = leases.count()
    assert len(bills) == 3 * n
    assert sorted(r.trx_id for r in bills) == list(range(1, 3 * n + 1))
    assert all(20 <= r.tanggal.day <= 25 for r in bills)
    ordered = sorted(bills, key=lambda r: r.trx_id)
    assert [r.tanggal.month for r in ordered] == sorted(r.tanggal.month for r in bills)
    january = [r for r in ordered if r.tanggal.month == 1]
    assert [r.id_tenant for r in january] == sorted(r.id_tenant for r in january)
