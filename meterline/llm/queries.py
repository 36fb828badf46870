"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame; digests stand for long outputs, so results stay small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    ball_tree, byte_pairs, grammar_store, lexical_search, line_dedup, packing, piece_path, quality_network,
    quality_rules, simhash, spelling, substring_dedup, toxicity,
)
from meterline.llm.labelled import held_out
from meterline.llm.tokens import default_tokenizer
from meterline.sources.storage import checkpoint_dir
from meterline.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and digest what was read."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/meterline-token-files-{uuid.uuid4().hex}"
    grammar_store.write_tokens(table(spark, data_dir, "documents"), path, default_tokenizer())
    return grammar_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after dropping the lines that several documents share."""
    kept = line_dedup.drop_shared_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base limits and the voted verdict on the quality of every document."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels"))
    return _verdicts(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    network = quality_network.learn_quality(docs, table(spark, data_dir, "labels"))
    return _verdicts(quality_network.score_quality(docs, network), 0.3)


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return ball_tree.top_products(vectors, F.col("vec_id") % 20 == 0)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary and decode the pieces again.

    One row for each document and chunk, with digests of its ids and of the decoded text.
    """
    encoded = piece_path.encode_documents(table(spark, data_dir, "documents"), piece_path.default_model())
    decoded = piece_path.decode_documents(encoded, piece_path.default_model())
    return decoded.select("doc_id", "chunk", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"), F.length("text").cast("bigint").alias("n_chars"),
                          F.sha2("text", 256).alias("text_sha256"))


def items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with every benchmark item, by weighted words."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by ranked byte pairs and decode it again, with digests of both."""
    ranks = byte_pairs.default_ranks()
    encoded = byte_pairs.encode_documents(table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it is a variant of."""
    return spelling.spelling_forms(spelling.vocabulary(table(spark, data_dir, "documents")))
