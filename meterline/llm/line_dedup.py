"""Drop lines that many documents share, keeping each in the newest document only.

Documents are taken in batches, newest ids first.  The index of line hashes is
a set of sorted runs in levels: a batch is anti-joined with the lines whose
fate the runs already settle, and what is left becomes a run of its own.  When
a level is full its runs are merged into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS, LEAST_DOCS = 20, 3
BATCHES, FAN_OUT = 4, 3


def line_key(line: Column, least_chars: int) -> Column:
    """Hash of a line without outer white space and A-Z case; null for short lines."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() is much faster than translate(), and the same on ASCII.
    lower = F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.length(bare) >= least_chars, F.xxhash64(lower))


class LineRuns:
    """Levelled sorted runs of ``line``, ``docs`` (how many hold it) and ``newest`` (largest id)."""

    def __init__(self, least_docs: int, fan_out: int):
        self.least_docs, self.fan_out = least_docs, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        together = reduce(DataFrame.unionAll, runs)
        return together.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))

    def all(self) -> DataFrame:
        return self.merged([run for level in self.levels for run in level])

    def add(self, batch: DataFrame) -> None:
        """Add the lines of older documents; those that the runs settle need no more counting."""
        for run in (run for level in self.levels for run in level):
            batch = batch.join(run.where(F.col("docs") >= self.least_docs), "line", "left_anti")
        self._store(batch, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._store(self.merged(full), level + 1)


def drop_shared_lines(docs: DataFrame, *, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS,
                      batches: int = BATCHES, fan_out: int = FAN_OUT, id_col: str = "doc_id",
                      text_col: str = "text", lines_col: str = "n_lines",
                      dropped_col: str = "n_dropped") -> DataFrame:
    """Remove every line of at least ``least_chars`` characters that ``least_docs`` documents
    hold, except in the document with the largest id that holds it.

    Lines compare without outer white space and A-Z case.  All columns stay;
    the text loses its dropped lines, and ``lines_col`` (lines before) and
    ``dropped_col`` are added or replaced.  A null text is one empty line and
    becomes empty.  Rows that share an id count as separate documents, and all
    with the largest id keep the line; a row without id counts as the oldest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("mark"))
    lines_of_row = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n")
    keys = materialize(rows.select("id", "mark", F.transform(lines_of_row, lambda x: line_key(x, least_chars))
                                   .alias("keys")), "line-keys")

    steps = [i / batches for i in range(1, batches)]
    cuts = (keys.agg(F.percentile_approx("id", steps)).first()[0] or []) if steps else []
    age = reduce(lambda a, b: a + b, [F.when(F.col("id") >= c, 0).otherwise(1) for c in cuts], F.lit(0))
    lines = keys.select("id", age.alias("age"), F.explode(F.array_distinct("keys")).alias("line"))
    runs = LineRuns(least_docs, fan_out)
    for batch in range(len(cuts) + 1):
        runs.add(lines.where((F.col("age") == batch) & F.col("line").isNotNull())
                      .groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("newest")))
    shared = materialize(runs.all().where(F.col("docs") >= least_docs), "shared-lines")

    older = F.coalesce(F.col("id") < F.col("newest"), F.col("newest").isNotNull())
    drops = (keys.select("id", "mark", F.posexplode("keys").alias("at", "line"))
                 .join(shared, "line").where(older)
                 .groupBy("id", "mark").agg(F.sort_array(F.collect_set("at")).alias("drops")))
    drops = materialize(drops, "line-drops").withColumnRenamed("mark", "mark_").withColumnRenamed("id", "id_")

    none = F.array().cast("array<int>")
    # Texts are sent once and unsorted, and split only where they arrive.
    found = (rows.join(drops.hint("shuffle_hash"),
                       (F.col("mark") == F.col("mark_")) & F.col("id").eqNullSafe(F.col("id_")), "left")
                 .select("row", lines_of_row.alias("lines"), F.coalesce("drops", none).alias("drops")))
    # What lies between two dropped lines stays.
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), "drops").alias("a"),
                        F.concat("drops", F.array(F.size("lines"))).alias("b"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("lines", g["a"] + 2, g["b"] - g["a"] - 1)))
    new = {text_col: F.when(F.size("drops") > 0, F.array_join(kept, "\n"))
                      .otherwise(F.coalesce(F.col("row")[text_col], F.lit(""))),
           lines_col: F.size("lines").cast("bigint"), dropped_col: F.size("drops").cast("bigint")}
    same = [F.col("row")[c].alias(c) if c not in new else new.pop(c).alias(c) for c in docs.columns]
    return found.select(*same, *[c.alias(n) for n, c in new.items()])
