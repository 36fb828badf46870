"""Bill export rows as a stream: current bills and a current quarterly summary.

Bill rows arrive as Parquet files in a folder.  Each micro-batch is parsed
exactly like the batch path (ids, fault notes, numbers, dates), reduced to its
latest row per ``trx_id`` and merged into a stored table.  "Latest" is decided
by the rows' own ``(export_id, line_no)``, not by arrival, so the table is the
same whatever the order and grouping of the micro-batches, and a batch replayed
after a stop changes nothing.  The stream's checkpoint folder records the files
taken.

The quarterly summary depends on whole-table medians, which move as data
arrives, so it is recomputed exactly from the current bills after every
micro-batch rather than maintained incrementally.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import cleaning, marts, star
from meterline.plans.catalog import Tables
from meterline.sources import reports
from meterline.sources.storage import checkpoint_dir, warehouse_root_for

CURRENT_COLUMNS: tuple[str, ...] = (
    "trx_id", "export_id", "line_no", "tanggal", "tenant_id", "properti_id",
    *reports.BILL_MEASURES)


def parsed_bills(rows: DataFrame) -> DataFrame:
    """Bill rows parsed as in the batch path, without imputation, repair or cap."""
    records = reports.read_bill_export(rows)
    return cleaning.parse_mixed_dates(cleaning.parse_locale_numbers(cleaning.null_fault_tokens(records)))


def bill_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream of bill export rows from the Parquet files of ``source_dir`` (a folder or a glob)."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(spark: SparkSession, stream: DataFrame, name: str,
         on_batch: Callable[[DataFrame, int], None], checkpoint: str | None) -> str:
    location = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/meterline-stream-{name}-{uuid.uuid4().hex}"
    query = (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
                   .foreachBatch(on_batch)
                   .option("checkpointLocation", location)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return location


def ingest_current_bills(spark: SparkSession, source_dir: str, root: str,
                         pattern: str = "*.parquet", files_per_trigger: int | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Run the stream over everything available and return the current bills stored under ``root``.

    One row per ``trx_id``: the row latest in ``(export_id, line_no)`` order,
    parsed, with dates as dates and measures as decimal(18,4).
    """
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        latest = cleaning.dedup_keep_last(parsed_bills(batch)).select(*CURRENT_COLUMNS)
        Tables(batch.sparkSession, root).merge("bills", latest, ["trx_id"], cleaning.FILE_ORDER)

    _run(spark, bill_stream(spark, source_dir, pattern, files_per_trigger), "bills", on_batch, checkpoint)
    return Tables(spark, root).read("bills")


def maintain_quarterly_summary(spark: SparkSession, source_dir: str, root: str, pattern: str = "*.parquet",
                               files_per_trigger: int | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Keep a quarterly summary stored under ``root`` current while bill rows stream in.

    Each micro-batch merges its latest records, then the summary is recomputed
    from all of them (cleaning with fresh medians, pricing, dates) and replaced.
    Returns the final summary.
    """
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        tables = Tables(batch.sparkSession, root)
        latest = cleaning.dedup_keep_last(reports.read_bill_export(batch))
        clean = cleaning.clean_bills(tables.merge("records", latest, ["trx_id"], cleaning.FILE_ORDER))
        date_dim = star.build_date_dim(clean)
        tables.replace({"quarterly_summary": marts.quarterly_summary(star.build_fact(clean, date_dim), date_dim)})

    _run(spark, bill_stream(spark, source_dir, pattern, files_per_trigger), "quarterly", on_batch,
         checkpoint)
    return Tables(spark, root).read("quarterly_summary")


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """Source files of a data folder, and the table and checkpoint folders that belong to it."""
    run = f"{warehouse_root_for(spark, data_dir)}/streams/{name}"
    return f"{data_dir.rstrip('/')}/bill_rows*.parquet", f"{run}/tables", f"{run}/checkpoint"


def bill_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new bill rows of ``data_dir`` into its current bills (one row per trx_id)."""
    source, root, checkpoint = _stream_dirs(spark, data_dir, "bills")
    return ingest_current_bills(spark, source, root, checkpoint=checkpoint)


def quarterly_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new bill rows of ``data_dir`` while keeping its quarterly summary current."""
    source, root, checkpoint = _stream_dirs(spark, data_dir, "quarterly")
    return maintain_quarterly_summary(spark, source, root, checkpoint=checkpoint)
