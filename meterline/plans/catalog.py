"""Stored tables in the session's catalog, replaced as a whole or merged by key.

New content is written into a staging table first.  Publishing then points the
table at the staged files, which is one change in the catalog: readers see the
old table or the new one, and a run that fails leaves the old one.  Files of
earlier content stay until an operator prunes them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE = "meterline.state"


@dataclass(frozen=True)
class Staged:
    """Content written for a table and not yet current."""

    name: str
    place: str
    rows: DataFrame


class Tables:
    """The tables stored under ``root`` (any path Spark can write), in a database of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"meterline_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def loaded(self, tables: Iterable[str]) -> bool:
        """Whether every table has been published since it was created."""
        return all(self.has(t) and self.spark.sql(f"SHOW TBLPROPERTIES {self.name(t)} ('{_STATE}')").first()["value"]
                   == "loaded" for t in tables)

    def read(self, table: str) -> DataFrame:
        # Another session, such as a stream's, may have published since this one last looked.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def count(self, table: str) -> int:
        return self.read(table).count()

    def _new_place(self, table: str) -> tuple[str, str]:
        version = uuid.uuid4().hex
        return f"{table}_{version}", f"{self.root}/{table}/{version}"

    def create(self, schemas: Mapping[str, str]) -> None:
        """Create empty tables with the declared columns."""
        for table, columns in schemas.items():
            place = self._new_place(table)[1].replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet LOCATION '{place}' "
                           f"TBLPROPERTIES ('{_STATE}' = 'empty')")

    def drop(self, tables: Iterable[str]) -> None:
        """Take tables out of the catalog, if they are there; their files stay."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def stage(self, table: str, rows: DataFrame, keys: Sequence[str] = (), buckets: int = 0) -> Staged:
        """Write the next content of a table, in buckets of its keys if given."""
        name, place = self._new_place(table)
        writer = rows.write.format("parquet").option("compression", "zstd").option("path", place)
        if keys:
            writer = writer.bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(self.name(name))
        return Staged(self.name(name), place, self.read(name))

    def publish(self, staged: Mapping[str, Staged]) -> None:
        """Make staged contents current, in the given order."""
        for table, new in staged.items():
            place, name = new.place.replace("'", "\\'"), self.name(table)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} LIKE {new.name} USING parquet LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_STATE}' = 'loaded')")
            self.spark.sql(f"DROP TABLE {new.name}")

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, then make them current."""
        self.publish({t: self.stage(t, rows) for t, rows in tables.items()})

    def merge(self, table: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
              keep_min: Sequence[str] = ()) -> DataFrame:
        """Merge rows (one for each key, no NULL keys) into a table and return it.

        Of two rows with one key the later in ``order`` stays, else the stored
        one; columns in ``keep_min`` keep their smallest value.  Merging rows
        again changes nothing.  The table lies in buckets of its keys, so only
        the new rows are shuffled.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if self.has(table):
            described = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}")
            buckets = int(described.where("col_name = 'Num Buckets'").first()["data_type"])
            rows = merged(self.read(table), rows, keys, order, keep_min)
        self.publish({table: self.stage(table, rows, keys, buckets)})
        return self.read(table)


def merged(stored: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str],
           keep_min: Sequence[str]) -> DataFrame:
    """The rows of a table after merging others into it (see ``Tables.merge``)."""
    both = stored.select(*keys, F.struct("*").alias("_old")).join(
        rows.select(*keys, F.struct(*stored.columns).alias("_new")), list(keys), "full")
    later = F.col("_old").isNull()
    if order:
        later |= F.struct(*[f"_new.{c}" for c in order]) > F.struct(*[f"_old.{c}" for c in order])
    row = F.when(later, F.col("_new")).otherwise(F.col("_old"))
    return both.select(*[F.least(f"_old.{c}", f"_new.{c}").alias(c) if c in keep_min else row[c].alias(c)
                         for c in stored.columns])
