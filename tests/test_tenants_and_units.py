"""Tenant export parsing, tenant master merge, labels, unit dimension, report export."""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators import cleaning, tenants, units
from meterline.plans import jobs
from meterline.sources import reports

WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def brute_tenant_records(path):
    """Tenant records parsed line by line with Python's csv module."""
    table = pq.read_table(path).to_pylist()
    out = []
    for row in table:
        if row["line_no"] <= 4:
            continue
        line = row["line"]
        if line.strip(WS) == "":
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        fields = (fields + [None] * 4)[:4]
        fields = [None if f is None or f == "" or f in reports.NA_TOKENS else f for f in fields]
        key = fields[0].strip(WS) if fields[0] is not None else None
        if key is None or not re.fullmatch(r"-?[0-9]+", key) or not -2**63 <= int(key) < 2**63:
            continue
        out.append((row["export_id"], row["line_no"], int(key), fields[1], fields[2], fields[3]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tenant_records_match_csv_module(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in jobs.tenant_records(spark, d).collect())
    assert got == brute_tenant_records(f"{d}/tenant_report_lines.parquet")


def test_bad_header_fails(spark):
    lines = spark.createDataFrame(
        [(1, 1, "T"), (1, 2, "T"), (1, 3, ""), (1, 4, "id,name"), (1, 5, "1,a,b,c")],
        "export_id bigint, line_no int, line string")
    with pytest.raises(Exception, match="header"):
        reports.read_tenant_report(lines).collect()


def brute_master(records):
    best = {}
    first = {}
    for r in sorted(records, key=lambda r: (r[0], r[1])):
        best[r[2]] = r
        first.setdefault(r[2], r[0])
    return sorted((k, v[3], v[4], v[5], first[k], v[0]) for k, v in best.items())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_master_is_last_record_per_tenant(spark, folder, request):
    d = request.getfixturevalue(folder)
    records = [tuple(r) for r in jobs.tenant_records(spark, d).collect()]
    got = sorted(tuple(r) for r in jobs.tenant_master(spark, d).collect())
    assert got == brute_master(records)


def test_merging_batches_equals_merging_all(spark, sf01):
    records = jobs.tenant_records(spark, sf01)
    shaped = tenants.tenant_records_for_merge(records)
    ids = sorted(r[0] for r in records.select("export_id").distinct().collect())
    master = None
    for e in ids:
        master = tenants.merge_tenant_batch(master, shaped.where(F.col("_o_export_id") == e))
    again = tenants.merge_tenant_batch(master, shaped.where(F.col("_o_export_id") == ids[-1]))
    whole = tenants.tenant_master_merge(records)
    cols = list(tenants.MASTER_COLUMNS)
    assert sorted(master.select(*cols).collect()) == sorted(whole.collect())
    assert sorted(again.select(*cols).collect()) == sorted(whole.collect())


def test_standardize_labels(spark):
    df = spark.createDataFrame(
        [(1, "mnfktur"), (2, "LOGISTIK "), (3, " elektronika"), (4, "logistik"), (5, None), (6, "Otomotif")],
        "tenant_id bigint, sektor_industri string")
    out = {r.tenant_id: (r.sektor_industri, r.changed) for r in cleaning.standardize_labels(df).collect()}
    assert out == {1: ("Manufaktur", True), 2: ("Logistik", True), 3: ("Elektronik", True),
                   4: ("logistik", False), 5: (None, False), 6: ("Otomotif", False)}
    again = cleaning.standardize_labels(cleaning.standardize_labels(df).drop("changed")).collect()
    assert {r.tenant_id: r.sektor_industri for r in again} == {k: v[0] for k, v in out.items()}


def test_fill_missing_label_keeps_spaces(spark):
    df = spark.createDataFrame([(1, None), (2, "  "), (3, ' "Quoted" ')], "tenant_id bigint, nama_perusahaan string")
    got = {r.tenant_id: r.nama_perusahaan for r in cleaning.fill_missing_label(df).collect()}
    assert got == {1: "Tenant Tidak Diketahui", 2: "  ", 3: ' "Quoted" '}


def test_unit_dim_rules(spark):
    df = spark.createDataFrame(
        [(1, " Blok A-1 ", "pabrik besar ", 100.005, 99.994, 5000), (2, None, None, None, None, None),
         (3, "Ruko C-3", "Gudang", 10.0, 20.0, 1)],
        "unit_id bigint, kode_blok string, tipe_unit string, luas_tanah double, luas_bangunan double, kapasitas_listrik int")
    rows = {r.id_properti: r for r in units.build_unit_dim(df).collect()}
    assert (rows[1].kode_blok, rows[1].tipe_unit, str(rows[1].luas_tanah), str(rows[1].luas_bangunan)) == \
        ("Blok A-1", "Pabrik Besar", "100.01", "99.99")
    assert rows[2].kode_blok is None and rows[2].tipe_unit is None and rows[2].luas_tanah is None
    assert rows[3].tipe_unit == "Gudang" and rows[3].luas_bangunan > rows[3].luas_tanah


def test_block_codes(spark):
    ids = [1, 10, 250, 251, 300, 301, 316, 317, 332, 333, 0]
    df = spark.createDataFrame([(i,) for i in ids], "i bigint")
    got = [r[0] for r in df.select(units.block_code("i")).collect()]
    assert got == ["Blok B-1", "Blok A-10", "Blok A-250", "Bizpark-1", "Bizpark-50", "Blok K-1",
                   "Blok K-16", "Blok L-1", "Blok L-16", None, None]


def test_export_report_round_trips(spark, sf01, scratch):
    dim = jobs.tenant_dim(spark, sf01)
    target = f"{scratch}/report-{id(dim)}"
    lines = jobs.export_report(spark, sf01, target)
    rows = lines.collect()
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [r.line for r in sorted(rows, key=lambda r: r.line_no)]
    numbers = sorted(r.line_no for r in rows)
    assert numbers == list(range(1, len(rows) + 1))
    n = dim.count()
    by_no = {r.line_no: r.line for r in rows}
    assert by_no[3] == "id_tenant,nama_perusahaan,sektor_industri,asal_negara"
    assert by_no[len(rows)] == f"Jumlah tenant: {n}"
    back = reports.read_tenant_report(
        lines.select(F.lit(1).cast("bigint").alias("export_id"), "line_no", "line"),
        title_lines=len(jobs.TENANT_REPORT_TITLES),
        fields=("id_tenant", "nama_perusahaan", "sektor_industri", "asal_negara"))
    assert sorted(back.drop("export_id", "line_no").collect()) == sorted(dim.collect())


def test_exports_merged_again_change_nothing(spark, sf01, scratch):
    from meterline.plans import staged

    root = f"{scratch}/master-{id(spark)}"
    lines = spark.read.parquet(f"{sf01}/tenant_report_lines.parquet")
    first = lines.agg(F.min("export_id")).first()[0]
    for rows in (lines.where(F.col("export_id") == first), lines, lines):
        merged = staged.merge_tenant_exports(rows, root)
    assert sorted(merged.collect()) == sorted(jobs.tenant_master(spark, sf01).collect())


def test_report_in_ordered_parts(spark, scratch):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(1, 501)], "line_no int, line string")
    target = f"{scratch}/parts-{id(lines)}"
    reports.write_report_file(lines, target, parts=4)
    files = sorted(f for f in os.listdir(target) if f.startswith("part-"))
    assert len(files) > 1
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read() for f in files)
    assert text.split("\n")[:-1] == [f"line {i}" for i in range(1, 501)]
