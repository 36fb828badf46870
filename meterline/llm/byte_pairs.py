"""Byte-level BPE in Spark expressions, from a file of ranked byte sequences.

A text is cut into words by the vocabulary's pattern.  Within a word, every byte
sequence that the vocabulary ranks is a possible merge.  Since merging never
yields a sequence ranked before the one just merged (``read_ranks`` makes sure),
one fold over the possible merges in order of rank and place decides each of them
once: it holds if exactly two pieces fill it at its turn.

Words that are frequent in the corpus are encoded once and shipped to all tasks in
a table of bounded size; the other words are encoded where they occur.  Decoding
joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

COMMON_WORDS = 1_000_000  # words in the shipped table, at most; about 30 MB
BUCKETS = 1 << 16
SHORT = 62                # bytes of a word whose cuts fit one long integer
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_ranks() -> str:
    """The ranks for many languages in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _pieces_of(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """A token's bytes merged in order of rank, as far as its own rank."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 1:
        found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = found.index(min(found))
        if found[at] > ranks[token]:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences by rank.  Fails if one cannot be reached by merges ranked before it."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    if lost := [t for t in ranks if len(_pieces_of(t, ranks)) > 1]:
        raise ValueError(f"{path}: no merges lead to {lost[:3]}")
    return ranks


def _unknown_to_jvm(spark: SparkSession, kind: str) -> str:
    """As ranges: characters of a Unicode class (L, N) that tiktoken knows and this JVM's older tables lack."""
    import tiktoken

    library = tiktoken.Encoding("class", pat_str=rf"\p{{{kind}}}+", special_tokens={},
                                mergeable_ranks={bytes([b]): b for b in range(256)})
    every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000)
    known = spark.createDataFrame([(bytes(library.encode_ordinary(every)).decode(),)], "s string")
    left = np.array([ord(c) for c in known.select(F.regexp_replace("s", rf"\p{{{kind}}}+", "")).first()[0]], int)
    runs = np.split(left, np.flatnonzero(np.diff(left) > 1) + 1)
    return "".join(f"\\x{{{r[0]:x}}}-\\x{{{r[-1]:x}}}" for r in runs if len(r))


def split_pattern(spark: SparkSession) -> str:
    """``PATTERN`` with this JVM's character classes brought up to the library's."""
    pattern = PATTERN
    for kind in "LN":
        if newer := _unknown_to_jvm(spark, kind):
            # The first range spares all older characters the long list.
            more = rf"\p{{{kind}}}[\x{{80}}-\x{{10ffff}}&&[{newer}]]"
            pattern = pattern.replace(rf" ?\p{{{kind}}}+", f" ?[{more}]+").replace(rf"\p{{{kind}}}]", more + "]")
            pattern = pattern.replace(r"[^\s\p{L}\p{N}", rf"[^\s{more}\p{{N}}") if kind == "L" else pattern
    return "(?U)" + pattern


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shift(value: Column, by: Column) -> Column:
    return F.call_function("shiftleft", value, by)


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: maps of few sequences each, found by their checksum.

    A byte is written as the character of the same number.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        name = token.decode("latin-1")
        buckets[crc32(name.encode()) % BUCKETS][name] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,bigint>>")


def _rank(table: Column, name: Column) -> Column:
    return F.element_at(F.get(table, F.crc32(name.cast("binary")).bitwiseAND(BUCKETS - 1).cast("int")), name)


def _short_word(word: Column, size: Column, table: Column, longest: int) -> Column:
    """Ranks of the pieces of a word of 1 to ``SHORT`` bytes; bit i of the fold's state is a cut before byte i."""
    merges = F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(size - 2, F.lit(0))), lambda i: F.transform(
        F.sequence(F.lit(2), F.greatest(F.least(size - i, F.lit(longest)), F.lit(2))),
        lambda n: _rank(table, F.substring(word, i + 1, n)) * 4096 + (i * 64 + n))))

    def merge(cuts: Column, x: Column) -> Column:
        n, i = x.bitwiseAND(63).cast("int"), F.shiftright(x, 6).bitwiseAND(63).cast("int")
        inside, ends = _shift(_shift(one, n - 1) - 1, i + 1), _shift(_shift(one, n) + 1, i)
        whole = (cuts.bitwiseAND(ends) == ends) & (F.bit_count(cuts.bitwiseAND(inside)) == 1)
        return F.when(whole, cuts.bitwiseAND(F.bitwise_not(inside))).otherwise(cuts)

    one = F.lit(1).cast("bigint")
    cuts = F.aggregate(F.sort_array(F.filter(merges, lambda x: x.isNotNull())), _shift(one, size + 1) - 1, merge)
    starts = _let(cuts, lambda c: F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.getbit(c, i) == 1))
    return _let(starts, lambda s: F.transform(s, lambda at, k: _rank(
        table, F.substring(word, at + 1, F.coalesce(F.get(s, k + 1), size) - at)).cast("int")))


def _long_word(word: Column, size: Column, table: Column) -> Column:
    """The same for a word of any length: each step merges the best pair wherever it stands."""
    left, right = "\u0100", "\u0101"  # around every piece; no byte is written so

    def step(state: Column, _: Column) -> Column:
        pieces = F.split(F.btrim(state["text"], F.lit(left + right)), right + left)

        def merge(pieces: Column) -> Column:
            best = F.array_min(F.transform(pieces, lambda p, i: F.shiftleft(
                _rank(table, F.concat(p, F.get(pieces, i + 1))), 31) + i)).bitwiseAND((1 << 31) - 1).cast("int")
            return _let(best, lambda at: F.struct(
                F.when(at.isNull(), state["text"]).otherwise(F.replace(
                    state["text"],
                    F.concat(F.lit(left), F.get(pieces, at), F.lit(right + left), F.get(pieces, at + 1), F.lit(right)),
                    F.concat(F.lit(left), F.get(pieces, at), F.get(pieces, at + 1), F.lit(right)))).alias("text"),
                at.isNull().alias("done")))

        return F.when(state["done"], state).otherwise(_let(pieces, merge))

    start = F.concat(F.lit(left), F.array_join(F.split(word, ""), right + left), F.lit(right))
    merged = F.aggregate(F.sequence(F.lit(1), size), F.struct(start.alias("text"), F.lit(False).alias("done")), step)
    return F.transform(F.split(F.btrim(merged["text"], F.lit(left + right)), right + left),
                       lambda p: _rank(table, p).cast("int"))


def encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of every word of an array, as an array of arrays."""
    longest = max(map(len, ranks))

    def encoded(word: Column, table: Column) -> Column:
        return _let(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), lambda w: F.when(
            F.length(w) <= SHORT, _short_word(w, F.length(w), table, longest)).otherwise(
            _long_word(w, F.length(w), table)))

    return _let(rank_table(ranks), lambda table: F.transform(words, lambda w: encoded(w, table)))


def _common_words(words: DataFrame, ranks: dict[bytes, int], most: int) -> pa.Table:
    """The most frequent words, at most ``most``, with their ids."""
    counts = materialize(words.select(F.explode("words").alias("word")).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")), "words")
    level = F.floor(F.log2("n") * 8)
    least, total = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = counts.where(level >= least).select("word").repartition(tasks)
    return common.select("word", F.get(encode_words(F.array("word"), ranks), F.lit(0)).alias("ids")).toArrow()


def _look_up(batch: pa.RecordBatch, known: pa.Array, starts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """The ids between a text's uncommon words (one run more than those), and the uncommon words."""
    words, ends = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
    ends = ends[1:] - ends[0]
    at = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
    rare = np.flatnonzero(at < 0)
    sizes = np.where(at < 0, 0, starts[at + 1] - starts[at])
    before = np.append(0, np.cumsum(sizes))
    picked = ids[np.repeat(starts[at] - before[:-1], sizes) + np.arange(before[-1])]
    # A run of ids ends at an uncommon word or at the end of a text.
    marks = np.concatenate([2 * rare + 1, 2 * ends])
    order = np.argsort(marks, kind="stable")
    stops = np.append(0, before[(marks // 2)[order]]).astype(np.int32)
    texts = np.append(0, np.flatnonzero(order >= len(rare)) + 1).astype(np.int32)
    runs = pa.ListArray.from_arrays(texts, pa.ListArray.from_arrays(stops, pa.array(picked, pa.int32())))
    left = pa.ListArray.from_arrays(np.append(0, np.searchsorted(rare, ends)).astype(np.int32), words.take(rare))
    return pa.RecordBatch.from_arrays([batch.column(0), runs, left], names=["id", "runs", "left"])


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     common_words: int = COMMON_WORDS) -> DataFrame:
    """The id column and ``ids`` (array of int) of every whole text; NULL and empty texts have no ids.

    The ids are those of the tiktoken library without special tokens.  Rows are
    kept one for one, repeated ones too.
    """
    spark, ranks = docs.sparkSession, read_ranks(ranks_path)
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(split_pattern(spark)), F.lit(0)).alias("words"))
    shipped = spark.sparkContext.broadcast(_common_words(words, ranks, common_words))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value
        known = pa.concat_arrays(table["word"].chunks) if len(table) else pa.array([], pa.string())
        lists = pa.concat_arrays(table["ids"].chunks) if len(table) else pa.array([[]], pa.list_(pa.int32()))
        starts, ids = np.append(lists.offsets.to_numpy(), 0), lists.flatten().to_numpy()
        for batch in batches:
            yield _look_up(batch, known, starts, ids)

    kind = words.schema["id"].dataType.simpleString()
    found = words.mapInArrow(look_up, f"id {kind}, runs array<array<int>>, left array<string>")
    filled = F.zip_with("runs", encode_words(F.col("left"), ranks),
                        lambda run, word: F.concat(run, F.coalesce(word, F.array().cast("array<int>"))))
    return found.select(F.col("id").alias(id_col), F.flatten(filled).alias("ids"))


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for."""
    tokens = {rank: token.decode("latin-1") for token, rank in read_ranks(ranks_path).items()}
    names = F.from_json(F.lit(json.dumps([tokens.get(i) for i in range(max(tokens) + 1)])), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(names, i)), ""), "ISO-8859-1")
