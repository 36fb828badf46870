"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept; ``run`` stores every stage's result and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import line_dedup, packing, simhash, substring_dedup, toxicity
from meterline.llm.tokens import default_tokenizer
from meterline.sources.storage import materialize
from meterline.sources.tables import table_path


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` (if there is one) counted anew."""
    counted = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return changed.withColumns(counted).select(*[f"`{c}`" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the model learned from the labels finds toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that at least three documents share, except in the newest."""
    return _like(docs, line_dedup.drop_shared_lines(docs, lines_col="_n_lines", dropped_col="_n_dropped"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    return _like(docs, substring_dedup.remove_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row for each piece of a document, with its ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
