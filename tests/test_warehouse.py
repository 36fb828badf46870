"""Warehouse runs: gated reload, quarantine, reconciliation, views, restart, upsert, streams."""

from __future__ import annotations

import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline.operators import quality, star
from meterline.plans import staged, warehouse
from meterline.plans.catalog import Tables, merged
from meterline.plans.jobs import StarBuild
from meterline.streaming import bills as streams

AT = datetime(2026, 6, 1, 12, 0, 0)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gated_reload_writes_nothing_when_rules_fail(spark, sf01, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    out = warehouse.full_reload(spark, sf01, root, AT).collect()
    assert out and all(r.stored_rows is None and r.bad_rows > 0 for r in out)
    rules = {(r.table_name, r.rule) for r in out}
    assert ("fact_tagihan_utilitas", "orphan:id_tenant") in rules
    assert not Tables(spark, root).has(warehouse.FACT)


def test_gated_reload_loads_clean_input(spark, sf001, scratch):
    build = StarBuild(spark, sf001, AT)
    tables = build.tables()
    bad_tenants = tables["dim_tenant"].where(F.length("nama_perusahaan") > 255).select("id_tenant")
    # Keep only fact rows and dimension rows that pass every rule, then load them.
    fact = (tables["fact_tagihan_utilitas"]
            .where("id_waktu is not null and pemakaian_air >= 0")
            .join(tables["dim_tenant"].join(bad_tenants, "id_tenant", "left_anti").select("id_tenant"), "id_tenant", "left_semi")
            .join(tables["dim_unit_properti"].where("kode_blok is not null and tipe_unit is not null")
                  .select("id_properti"), "id_properti", "left_semi"))
    clean_tables = {
        "dim_waktu": tables["dim_waktu"],
        "dim_tenant": tables["dim_tenant"].join(bad_tenants, "id_tenant", "left_anti"),
        "dim_unit_properti": tables["dim_unit_properti"].where("kode_blok is not null and tipe_unit is not null"),
        "fact_tagihan_utilitas": fact,
    }
    assert warehouse.validation_report(clean_tables).count() == 0
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    store = Tables(spark, root)
    store.replace(clean_tables)
    dash = warehouse.refresh_dashboard(store)
    again = warehouse.refresh_dashboard(store)
    assert _same(dash, again)
    expected = star.dashboard(fact, clean_tables["dim_waktu"], clean_tables["dim_tenant"],
                              clean_tables["dim_unit_properti"])
    assert _same(dash, expected)
    views = {r.view_name: r.row_count for r in warehouse.register_summary_views(store).collect()}
    assert views["vw_top_tenant"] == 10 and views["vw_ringkasan_kuartal"] > 0
    assert spark.table("vw_ringkasan_negara").count() == views["vw_ringkasan_negara"]


def test_reconcile_counts_after_load(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    rows = warehouse.reconcile_after_load(spark, sf001, root, AT).collect()
    assert {r.table_name for r in rows} == set(warehouse.WAREHOUSE_TABLES)
    assert all(r.ok and r.expected_rows == r.stored_rows for r in rows)


def test_quarantine_load_passes_all_rules(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    out = {r.table_name: r for r in warehouse.quarantine_load(spark, sf001, root, AT).collect()}
    store = Tables(spark, root)
    loaded = {t: store.read(t) for t in warehouse.WAREHOUSE_TABLES}
    assert quality.check_constraints(loaded).count() == 0
    assert quality.find_orphans(loaded["fact_tagihan_utilitas"], loaded).where("bad_rows > 0").count() == 0
    ids = sorted(r[0] for r in loaded["fact_tagihan_utilitas"].select("id_fakta_tagihan").collect())
    assert ids == list(range(1, len(ids) + 1))
    q = store.read("quarantine")
    assert q.count() == sum(out[t].quarantined for t in warehouse.WAREHOUSE_TABLES) == out["quarantine"].stored_rows
    assert q.where(F.size("reasons") == 0).count() == 0
    second_root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    warehouse.quarantine_load(spark, sf001, second_root, AT)
    other = Tables(spark, second_root)
    for t in warehouse.WAREHOUSE_TABLES:
        assert _same(loaded[t], other.read(t))


def test_restart_resumes_to_the_same_tables(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    first = staged.restartable_reload(spark, sf001, root, files_per_batch=5, stop_after=2, loaded_at=AT)
    assert not Tables(spark, root).has(warehouse.FACT)
    done_after_stop = Tables(spark, f"{root}/staging").count(staged.TAKEN)
    status = staged.restartable_reload(spark, sf001, root, loaded_at=AT)
    statuses = status.collect()
    assert {r.status for r in statuses} <= {"loaded", "repeat"}
    done = Tables(spark, f"{root}/staging").read(staged.TAKEN)
    assert done.count() == done.select("export_id").distinct().count() == \
        sum(r.status == "loaded" for r in statuses) > done_after_stop
    ref_root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    warehouse.quarantine_load(spark, sf001, ref_root, AT)
    a, b = Tables(spark, root), Tables(spark, ref_root)
    for t in (*warehouse.WAREHOUSE_TABLES, "quarantine"):
        assert _same(a.read(t), b.read(t)), t
    assert first.count() == status.count()


def test_upsert_merges_and_repeats_change_nothing(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    rows = spark.read.parquet(f"{sf001}/bill_rows.parquet")
    middle = rows.agg(F.percentile_approx("export_id", 0.5)).first()[0]
    # Later files first: the order of merging does not matter.
    staged.upsert_bill_exports(rows.where(F.col("export_id") > middle), root)
    table = staged.upsert_bill_exports(rows, root)
    streamed = streams.ingest_current_bills(spark, sf001, f"{root}/stream", pattern="bill_rows*.parquet")
    assert _same(table, streamed)
    assert _same(staged.upsert_bill_exports(rows, root), streamed)


def test_a_merge_shuffles_only_the_new_rows(spark, scratch):
    tables = Tables(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    make = lambda rows: spark.createDataFrame(rows, "k bigint, at int, first int, v string")
    tables.merge("t", make([(1, 1, 5, "a"), (2, 9, 5, "b"), (3, 1, 5, None)]), ["k"], ["at"], ["first"])
    new = make([(1, 2, 7, None), (2, 3, 1, "old"), (4, 1, 1, "new")])
    plan = merged(tables.read("t"), new, ["k"], ["at"], ["first"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    for _ in range(2):
        table = tables.merge("t", new, ["k"], ["at"], ["first"])
        assert sorted(map(tuple, table.collect())) == [(1, 2, 5, None), (2, 9, 1, "b"), (3, 1, 5, None), (4, 1, 1, "new")]


def test_a_failed_load_leaves_the_tables(spark, scratch):
    tables = Tables(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    tables.replace({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("made up"))).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="made up"):
        tables.replace({"a": spark.range(7), "b": broken})
    assert (tables.count("a"), tables.count("b")) == (3, 4)


def test_two_loads_at_once(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    with ThreadPoolExecutor(2) as pool:
        for load in [pool.submit(warehouse.quarantine_load, spark, sf001, root, AT) for _ in range(2)]:
            load.result()
    tables = Tables(spark, root)
    assert tables.count(warehouse.DASHBOARD) == tables.count(warehouse.FACT) > 0


def test_stream_in_several_batches_equals_batch_summary(spark, sf001, scratch):
    src = tempfile.mkdtemp(prefix="src-", dir=scratch)
    rows = spark.read.parquet(f"{sf001}/bill_rows.parquet")
    ids = sorted(r[0] for r in rows.select("export_id").distinct().collect())
    cut = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    for i in range(3):
        part = rows.where((F.col("export_id") >= cut[i]) & (F.col("export_id") < cut[i + 1]))
        part.coalesce(1).write.parquet(f"{src}/part{i}")
        for f in os.listdir(f"{src}/part{i}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/part{i}/{f}", f"{src}/bill_rows_{i}.parquet")
    run = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    summary = streams.maintain_quarterly_summary(spark, src, f"{run}/tables", pattern="bill_rows_*.parquet",
                                                 files_per_trigger=1)
    from meterline.plans import jobs
    assert _same(summary, jobs.quarterly_summary(spark, sf001))


def test_reset_and_an_empty_warehouse(spark, sf001):
    tables = warehouse.current_warehouse(spark, sf001)
    warehouse.reset_warehouse(tables)
    assert not tables.has(warehouse.DASHBOARD)
    for t, schema in warehouse.WAREHOUSE_SCHEMAS.items():
        df = tables.read(t)
        assert df.count() == 0
        assert df.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    assert [warehouse.refresh_dashboard(tables).count() for _ in range(2)] == [0, 0]
    # A reset that stopped here is no loaded warehouse.
    assert warehouse.dashboard_refresh(spark, sf001).count() == tables.count(warehouse.FACT) > 0
    assert warehouse.rebuild_warehouse(spark, sf001).where("stored_rows = 0").isEmpty()


def test_stream_resumes_from_its_checkpoint(spark, sf001, scratch):
    src = tempfile.mkdtemp(prefix="src-", dir=scratch)
    run = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    rows = spark.read.parquet(f"{sf001}/bill_rows.parquet")
    cut = sorted(r[0] for r in rows.select("export_id").distinct().collect())[len(
        rows.select("export_id").distinct().collect()) // 2]
    parts = [rows.where(F.col("export_id") < cut), rows.where(F.col("export_id") >= cut)]

    def add(i):
        parts[i].coalesce(1).write.parquet(f"{src}/stage{i}")
        name = next(f for f in os.listdir(f"{src}/stage{i}") if f.endswith(".parquet"))
        shutil.copy(f"{src}/stage{i}/{name}", f"{src}/bill_rows_{i}.parquet")

    add(0)
    first = streams.ingest_current_bills(spark, src, f"{run}/tables", pattern="bill_rows_*.parquet",
                                         checkpoint=f"{run}/checkpoint")
    taken = lambda: len(os.listdir(f"{run}/checkpoint/commits"))
    n_first, batches = first.count(), taken()
    add(1)
    second = streams.ingest_current_bills(spark, src, f"{run}/tables", pattern="bill_rows_*.parquet",
                                          checkpoint=f"{run}/checkpoint")
    assert taken() > batches
    from meterline.plans import jobs
    from meterline.operators import cleaning
    batch = cleaning.parse_mixed_dates(jobs.latest_records(spark, sf001)).select(*streams.CURRENT_COLUMNS)
    assert _same(second, batch)
    assert n_first < second.count()
