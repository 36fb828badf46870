"""What streams and the stored warehouse keep between calls."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from meterline.operators import cleaning, marts, quality
from meterline.plans import jobs, warehouse
from meterline.sources import reports, tables
from meterline.streaming import bills as streams


def _split_copy(spark, source: str, scratch: str) -> str:
    """A data folder whose bill rows are a dataset of several files."""
    folder = tempfile.mkdtemp(prefix="data-", dir=scratch)
    tables.bill_rows(spark, source).repartition(3).write.parquet(f"{folder}/bill_rows.parquet")
    return folder


def test_stream_of_several_files_resumes(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, scratch)
    batch = cleaning.parse_mixed_dates(jobs.latest_records(spark, sf001)).select(*streams.CURRENT_COLUMNS)
    first = streams.bill_stream_ingest(spark, folder)
    assert first.exceptAll(batch).count() == 0 == batch.exceptAll(first).count()
    late = tables.bill_rows(spark, folder).where("trx_id rlike '^[0-9]+$'").limit(1).withColumn("trx_id", F.lit("99999999"))
    late.write.mode("append").parquet(f"{folder}/bill_rows.parquet")
    assert streams.bill_stream_ingest(spark, folder).count() == batch.count() + 1


def test_refresh_and_views_leave_the_loaded_tables(spark, sf001):
    warehouse.warehouse_load_quarantine(spark, sf001)
    store = warehouse.current_warehouse(spark, sf001)
    places = lambda: {t: store.read(t).inputFiles() for t in warehouse.WAREHOUSE_TABLES}
    before = places()
    assert warehouse.dashboard_refresh(spark, sf001).count() == store.count(warehouse.FACT)
    warehouse.register_views(spark, sf001)
    warehouse.reconcile_counts(spark, sf001)
    assert places() == before
    tables_ = {t: store.read(t) for t in warehouse.WAREHOUSE_TABLES}
    assert warehouse.validation_report(tables_).count() == 0
    assert all(df.schema == spark.createDataFrame([], warehouse.WAREHOUSE_SCHEMAS[t]).schema
               for t, df in tables_.items())


def test_tenant_file_cut_off_in_its_titles_is_listed(spark, sf001):
    lines = tables.tenant_lines(spark, sf001)
    cut = lines.limit(1).withColumn("export_id", F.lit(-5).cast("bigint")).withColumn("line_no", F.lit(1))
    both = lines.unionByName(cut)
    found = quality.export_footer_reconcile(reports.parse_tenant_lines(both), tables.bill_rows(spark, sf001),
                                            tables.export_log(spark, sf001), both.select("export_id"))
    row = found.where("export_id = -5").first()
    assert (row.stated_rows, row.data_rows, row.ok) == (None, 0, False)


def test_views_follow_the_tables_in_every_session(spark, sf001):
    layout = warehouse.rebuild_warehouse(spark, sf001).collect()
    store = warehouse.current_warehouse(spark, sf001)
    fact, dates, tenants = (store.read(t) for t in (warehouse.FACT, "dim_waktu", "dim_tenant"))
    expected = {
        "vw_ringkasan_kuartal": marts.quarterly_summary(fact, dates),
        "vw_ringkasan_sektor_bulanan": marts.sector_monthly_summary(fact, dates, tenants),
        "vw_ringkasan_negara": marts.country_summary(fact, tenants),
        "vw_top_tenant": marts.top_tenants(marts.tenant_totals(fact, tenants))}
    other = spark.newSession()
    for name, df in expected.items():
        rows = df.collect()
        assert rows and sorted(map(str, other.table(name).collect())) == sorted(map(str, rows))
        assert other.table(name).dtypes == df.dtypes
    assert {(r.table_name, r.stored_rows) for r in layout} == {(t, store.count(t)) for t in warehouse.WAREHOUSE_TABLES}
    assert [r.data_type for r in layout if r.column_name == "luas_tanah"] == ["decimal(10,2)"]
    store.replace({warehouse.FACT: fact.limit(0)})
    other.catalog.refreshTable(store.name(warehouse.FACT))
    assert spark.table("vw_ringkasan_kuartal").count() == other.table("vw_ringkasan_kuartal").count() == 0
    store.replace({warehouse.FACT: fact})


def test_report_files_read_back_over_several_splits(spark, sf001, scratch):
    folder = tempfile.mkdtemp(prefix="reports-", dir=scratch)
    written = [jobs.export_report(spark, sf001, f"{folder}/{i}") for i in range(2)]
    names = [next(f for f in os.listdir(f"{folder}/{i}") if f.startswith("part-")) for i in range(2)]
    log = spark.createDataFrame(list(enumerate(names)), "export_id bigint, file_name string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = reports.read_report_lines(spark, [f"{folder}/0", f"{folder}/1"], log)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for i, report in enumerate(written):
        back = lines.where(F.col("export_id") == i).select("line_no", "line")
        assert sorted(back.collect()) == sorted(report.collect())
    records = reports.read_tenant_report(lines, len(jobs.TENANT_REPORT_TITLES), tuple(jobs.tenant_dim(spark, sf001).columns))
    assert records.count() == 2 * jobs.tenant_dim(spark, sf001).count()
