"""Where the package keeps the data it materializes.

Lineage cuts (``DataFrame.checkpoint``) go to the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Warehouse tables go under a root folder the
caller names; by default a ``meterline`` folder under the session's
``spark.sql.warehouse.dir``, which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only when unset.

    An unset folder is placed under the SQL warehouse folder, which every
    executor can reach; a machine-local temporary folder is never used.
    Sessions without a SparkContext (Spark Connect) read the setting only.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        return conf or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    current = sc.getCheckpointDir()
    if current:
        return current
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def default_warehouse_root(spark: SparkSession) -> str:
    """Default location of the warehouse tables for this session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/meterline"


def warehouse_root_for(spark: SparkSession, data_dir: str) -> str:
    """Store location of the warehouse built from ``data_dir``, told apart by its full path.

    An in-memory catalog forgets its tables when the application ends, so there
    every application has a location of its own.
    """
    path = data_dir.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in path.rsplit("/", 1)[-1])
    root = f"{default_warehouse_root(spark)}/{name or 'default'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    kept = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    return root if kept else f"{root}/{spark.conf.get('spark.app.id')}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the copy.

    This cuts the lineage where a result is read more than once: later reads
    do not repeat upstream shuffles, and a lost executor costs a re-read of
    stored files rather than a recomputation.  Unlike ``DataFrame.checkpoint``
    the plan runs once and rows are stored in a columnar format.  Each call
    writes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/meterline-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
