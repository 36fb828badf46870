"""Incremental loads of export files: restartable staging, bill upserts and the tenant master.

Every load merges rows by key into a stored table.  Merging the same rows again
changes nothing, so a run that stopped anywhere is simply run again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning, tenants
from meterline.operators.serial import with_serial_id
from meterline.operators.star import broadcast_if_small
from meterline.plans.catalog import Tables
from meterline.plans.jobs import StarBuild
from meterline.plans.warehouse import quarantine_load, warehouse_root_for
from meterline.sources import reports, tables
from meterline.streaming.bills import CURRENT_COLUMNS, parsed_bills

FILES_PER_BATCH = 10_000_000  # about a billion bills
TAKEN, BILLS, LINES = "taken_files", "staged_bills", "staged_tenant_lines"


# ---------------------------------------------------------------- staged reload


def delivery_status(log: DataFrame, done: DataFrame) -> DataFrame:
    """Every export-log row: ``loaded`` if this delivery was taken, ``repeat`` if another one was, else ``pending``."""
    taken = done.groupBy("export_id").agg(F.min("received_at").alias("_taken"))
    return log.join(taken, "export_id", "left").select(
        "export_id", "received_at",
        F.when(F.col("_taken").isNull(), F.lit("pending"))
         .when(F.col("received_at") == F.col("_taken"), F.lit("loaded"))
         .otherwise(F.lit("repeat")).alias("status"))


def _stored(stored: Tables, table: str, like: DataFrame) -> DataFrame:
    return stored.read(table).select(*like.columns) if stored.has(table) else like.limit(0)


def _deliveries(log: DataFrame) -> DataFrame:
    """The first delivery of every export file."""
    return log.groupBy("export_id").agg(F.min("received_at").alias("received_at"))


def stage_files(staging: Tables, log: DataFrame, bill_rows: DataFrame, tenant_lines: DataFrame,
                files_per_batch: int = FILES_PER_BATCH, stop_after: int | None = None) -> bool:
    """Stage the first delivery of every file not taken yet, in order of arrival.

    A batch is ``files_per_batch`` files and the most that a stopped run has
    to repeat; its files count as taken once their rows are staged.
    ``stop_after`` ends the run after so many batches.  Returns True once every
    file is taken.
    """
    first = _deliveries(log)
    taken = broadcast_if_small(_stored(staging, TAKEN, first).select("export_id"))
    ordered = with_serial_id(first.join(taken, "export_id", "left_anti"), ["received_at", "export_id"], "_arrival")
    for number, start in enumerate(range(0, ordered.count(), files_per_batch)):
        if number == stop_after:
            return False
        files = ordered.where(F.col("_arrival").between(start + 1, start + files_per_batch)).drop("_arrival")
        ids = broadcast_if_small(files.select("export_id"))
        # Later files have larger ids, so the range lets the scan skip most other files' rows.
        low, high = files.agg(F.min("export_id"), F.max("export_id")).first()
        for table, rows in ((BILLS, bill_rows), (LINES, tenant_lines)):
            new = rows.where(F.col("export_id").between(low, high)).join(ids, "export_id", "left_semi")
            staging.merge(table, new.dropDuplicates(["export_id", "line_no"]), ["export_id", "line_no"])
        staging.merge(TAKEN, files, ["export_id"])
    return True


def restartable_reload(spark: SparkSession, data_dir: str, root: str,
                       files_per_batch: int = FILES_PER_BATCH, stop_after: int | None = None,
                       loaded_at: datetime | None = None) -> DataFrame:
    """Stage export files in arrival order, then rebuild the warehouse from staged rows.

    A stopped run resumes from its records on the next call with the same
    ``root``.  Once every file is staged the four tables, quarantine and
    dashboard are rebuilt exactly as ``quarantine_load`` builds them.
    Returns one row per export-log row with its delivery status.
    """
    staging = Tables(spark, f"{root}/staging")
    log = tables.export_log(spark, data_dir)
    bills, lines = tables.bill_rows(spark, data_dir), tables.tenant_lines(spark, data_dir)
    if stage_files(staging, log, bills, lines, files_per_batch, stop_after):
        build = StarBuild(spark, None, loaded_at, bills=_stored(staging, BILLS, bills),
                          tenant_text=_stored(staging, LINES, lines), register=tables.unit_register(spark, data_dir))
        quarantine_load(spark, None, root, loaded_at, build=build)
    return delivery_status(log, _stored(staging, TAKEN, _deliveries(log)))


def warehouse_reload_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable staged reload over a data folder (see ``restartable_reload``)."""
    return restartable_reload(spark, data_dir, f"{warehouse_root_for(spark, data_dir)}/restartable")


# ---------------------------------------------------------------- upserts


def upsert_bill_exports(bill_rows: DataFrame, root: str) -> DataFrame:
    """Merge the rows of bill files into the bills under ``root``: one row per ``trx_id``.

    As ``(export_id, line_no)`` decides which row stays, the order of merging
    does not matter, and a file merged again changes nothing.
    """
    latest = cleaning.dedup_keep_last(parsed_bills(bill_rows)).select(*CURRENT_COLUMNS)
    return Tables(bill_rows.sparkSession, root).merge("bills", latest, ["trx_id"], cleaning.FILE_ORDER)


def bill_upsert_by_trx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bill export files of a data folder into its stored bills."""
    return upsert_bill_exports(tables.bill_rows(spark, data_dir),
                               f"{warehouse_root_for(spark, data_dir)}/bills-by-trx")


def merge_tenant_exports(tenant_lines: DataFrame, root: str) -> DataFrame:
    """Merge tenant exports into the tenant master under ``root``, whatever their order and however often."""
    records = tenants.tenant_records_for_merge(reports.read_tenant_report(tenant_lines))
    order = [f"_o_{c}" for c in cleaning.FILE_ORDER]
    master = Tables(tenant_lines.sparkSession, root).merge(
        "tenants", tenants.merge_tenant_batch(None, records), ["tenant_id"], order, keep_min=["first_export_id"])
    return master.select(*tenants.MASTER_COLUMNS)


def tenant_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tenant exports of a data folder into its stored tenant master."""
    return merge_tenant_exports(tables.tenant_lines(spark, data_dir),
                                f"{warehouse_root_for(spark, data_dir)}/tenant-master")
