"""Publishing warehouse tables to an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                 properties: Mapping[str, str], batch_size: int = 10_000,
                 write_partitions: int | None = None) -> DataFrame:
    """Replace each table in the database, in the given order, and read the counts back.

    Tables are written with ``truncate`` so the database keeps its own table
    definitions (keys, constraints) and only the rows are replaced; rows are
    sent in batches of ``batch_size`` by ``write_partitions`` parallel
    connections (the DataFrame's partitions when not given).  Dimensions
    should come before the fact so foreign keys find their rows.  Returns
    ``(table_name, stored_rows)`` as counted by the database.
    """
    props = {**properties, "truncate": "true", "batchsize": str(batch_size)}
    for name, df in tables.items():
        out = df.coalesce(write_partitions) if write_partitions else df
        out.write.jdbc(url, name, mode="overwrite", properties=props)
    counts = []
    for name in tables:
        query = f"(SELECT COUNT(*) AS stored_rows FROM {name}) counted"
        n = spark.read.jdbc(url, query, properties=dict(properties)).first()[0]
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, stored_rows bigint")
