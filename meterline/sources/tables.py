"""Loading the raw input tables from a data folder.

A data folder holds one Parquet dataset per input: ``tenant_report_lines``
(raw tenant export text), ``bill_rows`` (bill export rows, every cell text),
``unit_register`` (property units) and ``export_log`` (delivered files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TENANT_LINES = "tenant_report_lines"
BILL_ROWS = "bill_rows"
UNIT_REGISTER = "unit_register"
EXPORT_LOG = "export_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """On a single machine, give a scan at least one partition per core.

    A small file with few row groups would otherwise leave most cores idle
    during the text parsing that follows every scan here.  A cluster reads the
    file splits as they are and shuffles nothing.
    """
    try:
        if not df.sparkSession.sparkContext.master.startswith("local"):
            return df
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input dataset; columns are pruned and filters pushed by Spark."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def tenant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TENANT_LINES)


def bill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BILL_ROWS)


def unit_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UNIT_REGISTER)


def export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LOG)
