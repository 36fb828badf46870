"""Gap-free serial numbers in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order columns and sorted within
each partition, and every row records its partition and its position inside
it.  That layout is stored once (Parquet in the checkpoint folder), so every
later read sees the same numbers.  Each partition's row count gives its
starting offset (a table with one row per partition, bounded by the partition
count and safe to broadcast), and each row adds its position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

PLACE = ("_sp_pid", "_sp_pos")
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_order(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None,
             last: Column | None = None, made: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows range-partitioned and sorted by ``order``, with their ``PLACE``.

    ``made`` adds columns that each row gives by itself after the shuffle, which then need not carry them.

    Store the result before ``numbered`` reads it, so that places stay as they are.
    Rows for which ``last`` is true end their partition, so the places of the
    others have no gaps and ``numbered`` can number those alone.
    """
    pid = F.spark_partition_id().cast("bigint")
    ranges = df.repartitionByRange(_partitions(df, partitions), *order)
    return ((made(ranges) if made else ranges)
              .sortWithinPartitions(*([] if last is None else [last]), *order)
              .withColumn("_sp_pid", pid)
              .withColumn("_sp_pos", F.monotonically_increasing_id() - F.shiftleft(pid, _POS_BITS)))


def numbered(rows: DataFrame, name: str, start: int = 1, stored: DataFrame | None = None) -> DataFrame:
    """Add ``name`` from the places of ``in_order``, which are dropped.

    ``stored`` is the stored table that ``rows`` come from one for one, by
    default themselves; its rows are counted.
    """
    counts = (rows if stored is None else stored).groupBy("_sp_pid").agg(F.count(F.lit(1)).alias("_sp_cnt"))
    offsets = counts.select(
        "_sp_pid",
        (F.sum("_sp_cnt").over(Window.orderBy("_sp_pid")) - F.col("_sp_cnt")).alias("_sp_off"))
    return (rows.join(F.broadcast(offsets), "_sp_pid")
                .withColumn(name, (F.col("_sp_off") + F.col("_sp_pos") + F.lit(start)).cast("bigint"))
                .drop(*PLACE, "_sp_off"))


def with_serial_id(df: DataFrame, order: Sequence[str | Column], name: str,
                   start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (unique keys) for the numbering to be
    reproducible; it is when the keys identify rows, as ``(export_id,
    line_no)`` does for clean bills.
    """
    return numbered(materialize(in_order(df, order, partitions), "serial"), name, start)


def running_counts(values: DataFrame, group: Sequence[str], by: str, partitions: int | None = None) -> DataFrame:
    """Add ``lower``, the sum of ``n`` over smaller values of ``by`` in the group, and ``all``, the group's sum.

    ``values`` hold each value of a group once.  A few large groups would each
    need one task to sort them, so they are cut into ranges of values, and what
    lies in a group's lower ranges is added to the sums inside each range.
    """
    placed = materialize(in_order(values, [*group, by], partitions), "ranges")
    piece, whole = [*group, "_sp_pid"], Window.partitionBy(*group)
    pieces = placed.groupBy(*piece).agg(F.sum("n").alias("_in")).select(
        *piece, F.sum("_in").over(whole).alias("all"),
        (F.sum("_in").over(whole.orderBy("_sp_pid")) - F.col("_in")).alias("_below"))
    inside = F.sum("n").over(Window.partitionBy(*piece).orderBy("_sp_pos")) - F.col("n")
    return (placed.withColumn("_inside", inside).join(pieces, piece)
                  .withColumn("lower", F.col("_below") + F.col("_inside")).drop(*PLACE, "_inside", "_below"))
