"""Samples of labelled documents to learn from, and the fold that is kept apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, *,
                    most_chars: int = 100_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of label 0 and of 1.

    Drawn by a hash of the id, from documents outside the held-out fifth with
    at most ``most_chars`` characters, so the sample is bounded whatever the
    corpus holds.
    """
    usable = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    classes = [usable.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (0, 1)]
    picked = materialize(reduce(DataFrame.unionAll, classes).dropDuplicates(["id"]), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most twice per_class ids, so they can be sent to every task.
    found = texts.join(F.broadcast(picked), "id").where(F.length("text") <= most_chars).select("text", "label")
    return materialize(found, "labelled-texts")
