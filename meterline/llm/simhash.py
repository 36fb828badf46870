"""Near-duplicate documents by 64-bit SimHash, filtered by distances to reference fingerprints.

Two fingerprints that differ in at most ``bits`` places agree in three of
``bits + 3`` blocks, so they meet in one of the tables keyed by three blocks.
There, a table of distances to reference fingerprints (pivots) discards pairs:
if the distances to any pivot differ by more than ``bits``, so do the
fingerprints.  Survivors are compared bit by bit.  Copies are one fingerprint
from the start, and a dense group yields a tree of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import few_rows
from meterline.llm.components import connected_components
from meterline.sources.storage import materialize

SHINGLE_WORDS, BITS, PIVOTS = 3, 3, 24
SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of the XXH64 of all word shingles; A-Z case and white space don't matter."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])[:max(1, len(words) - shingle_words + 1)].tolist()
    stops = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print`` (the SimHash as a signed 64-bit integer) of every whole text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            prints = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print bigint")


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the rows that the pairs link, and all linked with them, one label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter


def linked_rows(group: np.ndarray, prints: np.ndarray, pivots: np.ndarray, bits: int) -> np.ndarray:
    """For every row the first row that it is linked with inside its group.

    Rows come by group and, within it, by distance to the first pivot.
    """
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    labels, at, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[(group[at] == group[at + step]) & (table[at + step, 0] - table[at, 0] <= bits)]
        close = at[(np.abs(table[at] - table[at + step]) <= bits).all(1)]
        close = close[np.bitwise_count(prints[close] ^ prints[close + step]) <= bits]
        _unite(labels, close, close + step)
    return labels


def fingerprint_links(prints: DataFrame, bits: int = BITS, pivots: int = PIVOTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``bits`` apart."""
    blocks = bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    fields = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = np.array([sum(c) for c in combinations(fields, 3)], np.uint64).view(np.int64).tolist()
    references = np.random.default_rng(1).integers(0, 1 << 64, pivots, np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1).astype(np.int64)])
            if not len(rows):
                continue
            new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
            group = np.cumsum(new)
            found = np.ascontiguousarray(rows[:, 3]).view(np.uint64)
            labels = linked_rows(group, found, references, bits)
            linked = np.flatnonzero(labels != np.arange(len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(rows[linked, 3]), pa.array(rows[labels[linked], 3])],
                                             names=["a", "b"])
            # Only rows that the next batch can still link with are kept.
            held = rows[(group == group[-1]) & (rows[:, 2] >= rows[-1, 2] - bits)]

    first = int(references[:1].view(np.int64)[0])
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    near = F.bit_count(F.col("print").bitwiseXOR(F.lit(first))).alias("near")
    rows = prints.select(F.explode(keys).alias("k"), near, "print").select("k.table", "k.key", "near", "print")
    return (rows.repartition("table", "key").sortWithinPartitions("table", "key", "near")
                .mapInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, bits: int = BITS,
                    pivots: int = PIVOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``: the smallest id reachable over links of at most ``bits`` bits.

    A text with fewer words than a shingle is one shingle; null texts and texts
    without words have print zero and link like others.  Repeated rows are
    returned as often as they occur; rows without id get their group's id.
    """
    found = materialize(fingerprints(docs, shingle_words, id_col, text_col), "prints")
    distinct = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    roots = connected_components(fingerprint_links(distinct.select("print"), bits, pivots))
    rooted = materialize(distinct.join(roots, F.col("print") == F.col("node"), "left")
                         .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted-prints")
    heads = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = materialize(rooted.join(heads, "root").select("print", "component_id"), "named-prints")
    return found.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that carry their group's smallest id, with all columns.

    Rows of one id are one document and stay together; rows without id stay.
    """
    groups = near_duplicates(docs, id_col=id_col, **options)
    others = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)), "near-copies")
    return docs.join(others, id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
