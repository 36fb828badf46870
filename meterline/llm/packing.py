"""Mixture-controlled packing of documents into fixed-length training sequences.

Every source is a queue of tokens.  Deficit round-robin serves the queues
window by window: a window gives each queue its target share, a queue's unused
fraction of a token carries over to the next window, and a queue that runs dry
leaves its share to the others.  What a queue has given after ``w`` windows is
a closed formula of the queue totals, so every task finds the places of its
own documents, with all deficits carried, from the totals alone.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import few_rows
from meterline.llm.tokens import encoder, read_definition
from meterline.sources.storage import materialize

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64  # a window is one training batch
MAX_QUEUES = 1000      # sources beyond those with a target and the largest share one queue


class Mixture:
    """Where each queue's tokens lie in the packed stream.

    ``totals`` are the tokens of the queues and ``shares`` their targets.  At
    virtual time ``v`` a queue has given ``min(share * v, total)`` tokens.
    """

    def __init__(self, totals: np.ndarray, shares: np.ndarray, window: int, sequence: int):
        self.totals, self.shares = totals.astype(np.float64), shares / shares.sum()
        self.window, self.sequence, self.all = window, sequence, int(totals.sum())
        self.dry = self.totals / self.shares
        self.times = np.unique(np.append(self.dry, 0.0))
        volumes = [np.minimum(self.shares * v, self.totals).sum() for v in self.times]
        self.volumes = np.maximum.accumulate(volumes)
        self.given = lru_cache(4096)(self._given)
        self.starts = lru_cache(4096)(self._starts)

    def _given(self, windows: int) -> np.ndarray:
        """Whole tokens that every queue has given after so many windows."""
        if windows * self.window >= self.all:
            return self.totals.astype(np.int64)
        v = np.interp(windows * self.window, self.volumes, self.times)
        return np.minimum(np.floor(self.shares * v), self.totals).astype(np.int64)

    def _starts(self, window: int) -> np.ndarray:
        """Place in the stream of the first token that every queue gives to a window."""
        given = self.given(window)
        return given.sum() + np.append(0, np.cumsum(self.given(window + 1) - given)[:-1])

    def window_of(self, queue: int, token: int) -> int:
        """The window that takes a queue's token."""
        v = (token + 1) / self.shares[queue]
        w = max(0, int(np.interp(v, self.times, self.volumes) // self.window) - 1)
        while self.given(w)[queue] > token:
            w -= 1
        while self.given(w + 1)[queue] <= token:
            w += 1
        return w

    def pieces(self, queue: int, first: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut a document whose tokens are ``first`` onwards in its queue.

        Yields start in the document, length, sequence and offset there.
        """
        done = 0
        while done < n:
            w = self.window_of(queue, first + done)
            take = min(int(self.given(w + 1)[queue]) - first, n)
            at = int(self.starts(w)[queue]) + first + done - int(self.given(w)[queue])
            while done < take:
                length = min(take - done, self.sequence - at % self.sequence)
                yield done, length, at // self.sequence, at % self.sequence
                done, at = done + length, at + length


def own_queues(docs: DataFrame, source_col: str, most: int, named: Collection[str | None]) -> dict[str | None, int]:
    """Queue numbers of all named sources and of those with most documents; the rest share the next number."""
    counts = docs.groupBy(F.col(source_col).cast("string").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    first = F.when(F.col("s").isNull(), None in named).otherwise(F.col("s").isin([s for s in named if s is not None]))
    rows = counts.orderBy(F.desc(first), F.desc("n"), "s").limit(max(most, len(named))).collect()
    return {r["s"]: i for i, r in enumerate(rows)}


def queued_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, queues: dict[str | None, int],
                  id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document's ids and its place among its task's documents of the same queue."""
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    rest = len(queues)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        given = [0] * (rest + 1)
        for batch in few_rows(batches):
            ids = [raw + end for raw in encoder(definition).encode(batch.column(1).to_pylist())]
            queue = [queues.get(s, rest) for s in batch.column(2).to_pylist()]
            places = []
            for q, raw in zip(queue, ids, strict=True):
                places.append(given[q])
                given[q] += len(raw) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(queue, pa.int32()),
                 pa.array(places, pa.int64()), pa.array([len(raw) // 4 for raw in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "part", "queue", "place", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.col(source_col).cast("string").alias("source"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, part int, queue int, place bigint, "
                                   "doc_tokens bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, end_id: int = 1,
                   shares: Mapping[str, float] | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   window_sequences: int = WINDOW_SEQUENCES, max_queues: int = MAX_QUEUES,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences; one row for each piece of a document.

    ``shares`` are target proportions of tokens by source; a source without
    one has its share of the corpus, so by default every window looks like the
    whole.  Sequences are filled without gaps: only the last may be short.
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows that repeat are packed as often as they occur, a null source is a
    source of its own, other columns are ignored, and no documents give no rows.

    Columns: doc_id, start and length (tokens of the document), doc_tokens,
    sequence_id, offset (in the sequence), ids (little-endian unsigned 32-bit).
    """
    queues = own_queues(docs, source_col, max_queues - 1, shares or {})
    stored = materialize(queued_tokens(docs, tokenizer_path, end_id, queues, id_col, text_col, source_col),
                         "tokens")
    parts = materialize(stored.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("n")), "queue-parts")
    totals = np.zeros(len(queues) + 1, np.int64)
    for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r["queue"]] = r["n"]
    targets = totals / max(1, totals.sum())
    for source, share in (shares or {}).items():
        if source in queues:
            targets[queues[source]] = share
    used = np.flatnonzero(totals)
    number = {int(q): i for i, q in enumerate(used)}
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task and queue: small enough to be sent to all tasks unless tasks are very many.
    offsets = materialize(parts.select("part", "queue", F.coalesce(F.sum("n").over(before), F.lit(0))
                                       .alias("before")), "queue-offsets")
    totals, targets = totals[used], np.maximum(targets[used], 1e-12)
    window = sequence_tokens * window_sequences

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(totals, targets, window, sequence_tokens)
        for batch in few_rows(batches):
            rows, places, raw = [], [], batch.column(4).to_pylist()
            for i, (queue, first, n) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)),
                                                      strict=True)):
                for place in mixture.pieces(number[queue], first, n):
                    rows.append(i)
                    places.append(place)
            start, length, sequence, offset = (pa.array(c, pa.int64()) for c in
                                               (zip(*places) if places else ([], [], [], [])))
            ids = [raw[i][4 * p[0]:4 * (p[0] + p[1])] for i, p in zip(rows, places, strict=True)]
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), start, length, batch.column(3).take(taken), sequence, offset,
                 pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return (stored.join(offsets, ["part", "queue"])
                  .select("doc_id", "queue", (F.col("place") + F.col("before")).alias("first"), "doc_tokens", "ids")
                  .mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint, ids binary"))
