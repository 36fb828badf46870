"""Token files compressed with a grammar of frequent pairs, readable from any place.

Documents are stored in ascending id order.  Each shard holds blocks of a few
million tokens; a block repeatedly replaces its most frequent neighbouring ids
by one new symbol and keeps the rules, so a block decodes on its own.  The stored
lengths that rules expand to lead to any token without decoding the rest.

A file row is one block: shard, block, first_token (tokens of the shard before
it), n_tokens, doc_ids, doc_tokens (by document), vocabulary (ids from there on
are rules), rules (pairs of symbols) and symbols, both little-endian unsigned
integers of ``width`` bytes, and lengths (tokens of each rule, four bytes).  Files are Parquet, so they can lie in any store
that Spark reaches, and an interrupted write leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tokens import encoder, read_definition

BLOCK_TOKENS = 1 << 21
LEAST_USES = 4  # a rule takes the room of its pair and its length, so a rarer pair saves nothing
SLOT_BITS = 18
AT_ONCE = 1 << 15
_ODD = 0x9E3779B1  # spreads pairs over the slots


def compress(ids: np.ndarray, vocabulary: int, least: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent neighbouring symbols by new ones: rules (pairs), their expansion lengths and what remains.

    Each pass replaces the most frequent pair and all others used at least a quarter as often, until no pair is
    worth a rule.  Symbols of two bytes stay so: once their numbers are used up, one more rule would double
    the size of every symbol.
    """
    wide = vocabulary >= 1 << 16
    kind, shift = (np.uint64, 32) if wide else (np.uint32, 16)
    low = kind((1 << shift) - 1)
    left = ids.astype(kind)
    rules = [np.zeros((0, 2), kind)]
    lengths = np.ones(vocabulary, np.int64)
    while len(left) > 1 and (room := (1 << shift) - len(lengths)):
        pairs = (left[:-1] << kind(shift)) | left[1:]
        ordered = np.sort(pairs)
        # Only a pair used often enough equals the one so many places before it.
        full = np.flatnonzero(ordered[least - 1:] == ordered[:max(0, len(ordered) - least + 1)])
        if not len(full):
            break
        values = ordered[full]
        ends = np.flatnonzero(np.append(values[1:] != values[:-1], True))
        uses = np.diff(ends, prepend=-1) + least - 1
        often = np.flatnonzero(uses >= max(least, uses.max() // 4))
        often = np.sort(often[np.argsort(-uses[often], kind="stable")[:room]])
        chosen = values[ends[often]]
        # Rules are found by their pair's hash; of chosen pairs with the same one, all but one wait for the next pass.
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        slot = lambda some: (some * kind(_ODD)) >> kind(2 * shift - SLOT_BITS)
        slots[slot(chosen)] = np.arange(len(chosen))
        held = chosen[slots]
        # Few pairs at a time stay in the processor's cache.
        at = np.concatenate([np.flatnonzero(held[slot(some)] == some) + i for i in range(0, len(pairs), AT_ONCE)
                             for some in (pairs[i:i + AT_ONCE],)])
        rule = slots[slot(pairs[at])]
        # Of pairs that overlap in a row, every other one is replaced; the others are gone with them.
        first = np.append(True, np.diff(at) != 1)
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        even = (run & 1) == 0
        at, rule = at[even], rule[even]
        used = np.bincount(rule, minlength=len(chosen)) > 0
        left[at] = len(lengths) + (np.cumsum(used) - 1)[rule]
        keep = np.ones(len(left), bool)
        keep[at + 1] = False
        left = left[keep]
        rules.append(np.stack([chosen[used] >> kind(shift), chosen[used] & low], 1))
        lengths = np.append(lengths, lengths[rules[-1]].sum(1))
    width = "<u4" if wide else "<u2"
    return np.concatenate(rules).astype(width), lengths[vocabulary:].astype("<u4"), left.astype(width)


def expansions(rules: np.ndarray, vocabulary: int) -> list[bytes]:
    """The ids, as little-endian unsigned 32-bit integers, that each symbol stands for."""
    raw = np.arange(vocabulary, dtype="<u4").tobytes()
    known = [raw[i:i + 4] for i in range(0, len(raw), 4)]
    for a, b in rules.tolist():
        known.append(known[a] + known[b])
    return known


def expanded(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, vocabulary: int) -> bytes:
    """All ids of a block, as little-endian unsigned 32-bit integers."""
    table = np.frombuffer(b"".join(expansions(rules, vocabulary)), "<u4")
    sizes = np.append(np.ones(vocabulary, np.int64), lengths)
    starts, taken = np.cumsum(sizes) - sizes, sizes[symbols]
    before = np.cumsum(taken) - taken
    return table[np.repeat(starts[symbols] - before, taken) + np.arange(taken.sum())].tobytes()


def token_range(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, vocabulary: int,
                start: int, stop: int) -> bytes:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    ends = np.cumsum(np.append(np.ones(vocabulary, np.int64), lengths)[symbols])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1

    def expand(symbol: int) -> list[int]:
        out, open_ = [], [symbol]
        while open_:
            s = open_.pop()
            if s < vocabulary:
                out.append(s)
            else:
                open_ += rules[s - vocabulary].tolist()[::-1]
        return out

    ids = [i for s in symbols[first:last].tolist() for i in expand(s)]
    skip = start - (int(ends[first - 1]) if first else 0)
    return np.array(ids[skip:skip + stop - start], "<u4").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int = 2,
                 block_tokens: int = BLOCK_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, each with ``end_id`` after it, and write them in id order to a new folder.

    A null or empty text is ``end_id`` alone.  Rows that repeat are all kept,
    rows without id come first, and other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = max(encoder(definition).size, end_id + 1)
        shard, place, number = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []

        def row() -> pa.RecordBatch:
            nonlocal place, number
            ids = np.frombuffer(b"".join(raw for _, raw in held), "<u4")
            rules, lengths, symbols = compress(ids, vocabulary)
            values = [shard, number, place, len(ids), [i for i, _ in held], [len(raw) // 4 for _, raw in held],
                      vocabulary, symbols.dtype.itemsize, rules.tobytes(), lengths.tobytes(),
                      symbols.tobytes()]
            place, number = place + len(ids), number + 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, layout, strict=True)],
                                              schema=layout)

        for batch in batches:
            layout = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()),
                                ("n_tokens", pa.int64()), ("doc_ids", pa.list_(batch.column(0).type)),
                                ("doc_tokens", pa.list_(pa.int64())), ("vocabulary", pa.int32()),
                                ("width", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()),
                                ("symbols", pa.binary())])
            count = 0
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                for doc, raw in zip(part.column(0).to_pylist(),
                                    encoder(definition).encode(part.column(1).to_pylist()), strict=True):
                    held.append((doc, raw + end))
                count = sum(len(raw) for _, raw in held) // 4
                if count >= block_tokens:
                    yield row()
        if held:
            yield row()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(blocks, f"shard int, block int, first_token bigint, n_tokens bigint, doc_ids array<{kind}>, "
                             "doc_tokens array<bigint>, vocabulary int, width int, rules binary, lengths binary, "
                             "symbols binary")
         .write.mode("errorifexists").parquet(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids.

    With ``doc_ids`` only these documents are read and expanded.
    """
    files = spark.read.parquet(path)
    # One row for each shard, so no more than the writing job had tasks.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        files = files.where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast(f"array<{kind}>")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {n: batch.column(n)[i] for n in batch.schema.names}
                vocabulary, width = block["vocabulary"].as_py(), f"<u{block['width'].as_py()}"
                rules = np.frombuffer(block["rules"].as_py(), width).reshape(-1, 2)
                lengths = np.frombuffer(block["lengths"].as_py(), "<u4")
                symbols = np.frombuffer(block["symbols"].as_py(), width)
                docs, sizes = block["doc_ids"].values, block["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                if wanted is None:
                    picked = np.arange(len(sizes))
                    raw = expanded(rules, lengths, symbols, vocabulary)
                    ids = [raw[4 * (e - n):4 * e] for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                else:
                    picked = np.array([k for k, d in enumerate(docs.to_pylist()) if d in wanted], np.int64)
                    ids = [token_range(rules, lengths, symbols, vocabulary, int(ends[k] - sizes[k]), int(ends[k]))
                           for k in picked]
                starts = block["before"].as_py() + block["first_token"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(picked)), pa.array(starts[picked]), pa.array(sizes[picked]),
                     pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return (files.join(F.broadcast(offsets), "shard")
                 .mapInArrow(documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"))
