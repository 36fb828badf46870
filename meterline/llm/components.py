"""Connected components of a large graph, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Every edge with the lowest of its ``a``'s neighbours (or ``a`` itself) as ``low``.

    The lows are stored first: the join then reads two plain tables, and a node
    with very many edges can be split over tasks.
    """
    lows = edges.groupBy("a").agg(F.min("b").alias("low"))
    lows = materialize(lows.select("a", F.least("a", "low").alias("low")), "lows")
    return edges.join(lows, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node it is linked with, for every node of an edge.

    ``edges`` has columns ``a`` and ``b`` of one type; order, repeats and loops
    do not matter, and edges with a null are ignored.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        small = _to_lowest(materialize(large, "links"))
        ends = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        links = materialize(small.select(F.explode(ends).alias("e")).select("e.a", "e.b").where("a != b").distinct(),
                            "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select("b", "b").distinct())
        state = now
