"""Ranked word search of many items in all documents, as dense matrix products.

Items are taken in tiles with the words they use, documents in tiles with the
impact of each of those words; their product is a tile of scores.  Weights and
impacts are whole numbers whose sums within a product stay below 2**53, so
float64 gives them exactly whatever the order of addition, and equal scores are
truly equal.  Every task keeps the best documents of each item as it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

K = 10
ITEMS_AT_ONCE = 4096                     # items searched in one pass over the documents
ITEM_TILE, WORD_TILE, DOC_TILE = 64, 4096, 2048
SPLIT_AT_ONCE = 256                      # texts split into words at a time
# A weight is below 10**5 and an impact at most 10**6, so a sum over WORD_TILE words stays below 2**53.
# ASCII letters and digits, in lower case, and all bytes beyond ASCII belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """The words of a text, with only A-Z lower-cased."""
    return text.encode().translate(_WORD_BYTES).split()


def _count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, all its words ``n``, and the ``words`` (by number) of the items in it with their ``times``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SPLIT_AT_ONCE):
                part = batch.slice(at, SPLIT_AT_ONCE)
                split = [words_of(t) for t in part.column(1).to_pylist()]
                sizes = np.array([len(s) for s in split], np.int64)
                found = np.fromiter((numbers.get(w, -1) for s in split for w in s), np.int64, sizes.sum())
                keys = np.repeat(np.arange(len(split)) * len(numbers), sizes) + found
                keys, times = np.unique(keys[found >= 0], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(split) + 1) * len(numbers)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32)))
                         for v in (keys % max(1, len(numbers)), times)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *lists],
                                                 names=["doc_id", "n", "words", "times"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n bigint, words array<int>, times array<int>")


class Tile:
    """Some items and the distinct words they hold, as a matrix of word weights."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, start: int):
        self.start, self.words = start, np.unique(np.concatenate(items))
        self.parts = []
        for at in range(0, len(self.words), WORD_TILE):
            words = self.words[at:at + WORD_TILE]
            matrix = np.zeros((len(items), len(words)))
            for row, item in enumerate(items):
                held = np.searchsorted(words, item[(item >= words[0]) & (item <= words[-1])])
                matrix[row, held] = weights[words[held]]
            self.parts.append((words, matrix))

    def scores(self, rows: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
        """The score of every item in every document, as 64-bit integers."""
        total = 0
        for held, matrix in self.parts:
            at = np.minimum(np.searchsorted(held, words), len(held) - 1)
            here = held[at] == words
            dense = np.zeros((len(held), n_docs))
            dense[at[here], rows[here]] = impacts[here]
            total = total + (matrix @ dense).astype(np.int64)
        return total


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest positive scores and their ids, equal scores by smaller id."""
    if len(scores) > k:
        keep = scores >= max(1, np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        keep = scores > 0
    scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(counts: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int,
            k: int) -> DataFrame:
    """``item`` (its place), ``doc_id`` and ``score``: the best of each task, for every item."""
    tiles = [Tile(items[i:i + ITEM_TILE], weights, i) for i in range(0, len(items), ITEM_TILE)]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for at in range(0, len(batch), DOC_TILE):
                ids, n, words, times = batch.slice(at, DOC_TILE).columns
                ids, n = ids.to_numpy(zero_copy_only=False), n.to_numpy()
                rows = np.repeat(np.arange(len(ids)), np.diff(words.offsets.to_numpy()))
                words, tf = words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * n * n_docs // n_words
                impacts = 1_000_000_000 * tf // (1000 * tf + 8 * length[rows])
                for tile in tiles:
                    for item, scores in enumerate(tile.scores(rows, words, impacts, len(ids)), tile.start):
                        old, old_ids = best[item]
                        if len(old) < k or scores.max() >= old[-1]:
                            best[item] = _best(np.append(old, scores), np.append(old_ids, ids), k)
        if found := [(i, d, s) for i, (scores, ids) in enumerate(best) for d, s in zip(ids.tolist(), scores.tolist())]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             names=["item", "doc_id", "score"])

    return counts.mapInArrow(searched, "item bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``item`` (the place of its text), ``rank``, ``doc_id`` and ``score``."""
    split = [set(words_of(t)) for t in texts]
    numbers = {w: i for i, w in enumerate(sorted(set().union(*split)))}
    counts = materialize(_count_words(docs, numbers), "item-words")
    n_docs, n_words = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(numbers), np.int64)
    for word, n in counts.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holders[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], float)
    items = [np.sort(np.array([numbers[w] for w in s], np.int64)) for s in split]
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (_search(counts, items, weights, n_docs, n_words, k)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))


def search(docs: DataFrame, items: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents that share a word with the item count; equal scores go by
    smaller id.  Ids of documents are whole numbers; a document without one takes
    no part.  Texts that are NULL or hold no word match nothing.  Rows of
    ``items`` with one id are searched each on its own.  More items than
    ``ITEMS_AT_ONCE`` are searched in several passes over the documents.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    rows = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    names = f"item bigint, item_id {rows.schema['item_id'].dataType.simpleString()}"
    spark, found = docs.sparkSession, None
    for block in batched((r for r in rows.toLocalIterator() if words_of(r["text"] or "")), ITEMS_AT_ONCE):
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], names)
        some = _search_block(docs, [r["text"] for r in block], k).join(F.broadcast(ids), "item")
        found = some if found is None else found.unionAll(some)
    if found is None:
        found = spark.createDataFrame([], f"{names}, rank int, doc_id bigint, score bigint")
    return found.select("item_id", "rank", "doc_id", "score")
