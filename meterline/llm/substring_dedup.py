"""Remove passages that repeat, by hashing every run of several consecutive sentences.

A sentence ends at its stop or line.  A long one counts as several: of any few
words in a row without a sentence's start, the one with the smallest hash starts
a part, so equal words are parted alike wherever they stand.  A run goes from
the start of a sentence or part over at least ``words`` words to the start of
another.  Runs are joined over all documents: the first place that holds a run
keeps it, and all words that another place's run covers are removed.

In scripts without spaces between words every character stands for a word, and
``CHARACTERS`` of them count as one towards a run's length.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import few_rows
from meterline.sources.storage import materialize

SENTENCES, WORDS = 3, 25
CHARACTERS = 2  # of a script without spaces, for one word
STOPS = tuple(".!?。．！？｡।॥؟۔։።၊။།។")
LINE_END = "\udc0a"  # stands for a line's end; no valid text holds it
# Thai, Lao, Tibetan, Burmese, Khmer; Chinese and Japanese with their punctuation.
_SCRIPTS = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
            "\u3001-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff")
_MARKS = "".join(c for c in map(chr, [*range(0x300, 0x370), *range(0xE00, 0x10A0), *range(0x1780, 0x1800),
                                      *range(0x3000, 0x3100), *range(0xFE00, 0xFE10)])
                 if unicodedata.category(c).startswith("M"))
_CHARACTER = re.compile(f"[{_SCRIPTS}][{_MARKS}]*")
_WORD = re.compile(rf"{_CHARACTER.pattern}|[^\s{_SCRIPTS}]+")
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2 ** 64
_LOW = np.uint64((1 << 32) - 1)


class WordHashes(dict):
    """Hashes of words, kept for their next occurrence.

    The lowest bit tells whether a stop ends the word, the next whether it is a character that stands for one.
    """

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 500_000:
            self.clear()
        kind = 4 | bool(_CHARACTER.match(word)) << 1 | word.endswith(STOPS)
        found = 0 if word == LINE_END else xxh64_intdigest(word) & ~7 | kind
        self[word] = found
        return found


_hashes = WordHashes()


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2 ** 64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring keys."""
    size = 1
    while 2 * size <= width:
        keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
    return keys if size == width else np.minimum(keys[:size - width], keys[width - size:])


def runs(text: str, sentences: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs, and the words each takes: its first above the lower 32 bits, the one after it in them.

    Runs compare without case and white space.  Parts have at most so many
    words that a run has ``sentences`` of them.  From every start, a run goes to
    the best place beyond ``words`` words, and to every start comes one from the
    best place before them, so that runs reach both ends of a repeated passage.
    Each place depends on the words around it alone.
    """
    text = text.lower().replace("\n", f" {LINE_END} ")
    tokens = _CHARACTER.sub(r" \g<0> ", text).split()
    values = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    at = np.flatnonzero(values)
    values, n = values[at], len(at)
    before = np.append(0, np.cumsum(np.where(values & np.uint64(2), 1, CHARACTERS)))
    least = words * CHARACTERS
    if before[-1] < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens = np.ones(n + 1, bool)
    opens[1:n] = (values[:-1] & np.uint64(1)).astype(bool) | (np.diff(at) > 1)
    width = max(1, (words - 1) // max(1, sentences - 1))
    keys = np.full(n + 2 * width - 1, ~np.uint64(0))
    own = keys[width - 1:n + width]
    own[:n] = values & ~_LOW
    own[opens] = 0
    own |= np.arange(n + 1, dtype=np.uint64)
    best = (smallest(keys, width) & _LOW).astype(np.int64)
    opens[best] = True
    starts = np.flatnonzero(opens)
    first, last = starts[before[starts] <= before[-1] - least], starts[before[starts] >= least]
    stops = best[np.searchsorted(before, before[first] + least) + width - 1]
    begins = best[np.searchsorted(before, before[last] - least, "right") - 1]
    spans = np.unique(np.append(first << 32 | stops, begins << 32 | last))
    first, last = spans >> 32, spans & int(_LOW)
    size = 1 << n.bit_length()
    sums = np.append(np.uint64(0), np.cumsum(values * powers(_BASE, size)[:n]))
    hashes = (sums[last] - sums[first]) * powers(pow(_BASE, -1, 1 << 64), size)[first]
    return hashes.view(np.int64), spans


def without_sentences(text: str, drops: list[int]) -> str:
    """The text without the words of these runs; white space belongs to the word before."""
    if not drops:
        return text
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    starts[0], kept, done = 0, [], 0
    for span in sorted(drops):
        first, last = span >> 32, span & int(_LOW)
        if first > done:
            kept.append(text[starts[done]:starts[first]])
        done = max(done, last)
    return "".join([*kept, text[starts[done]:]])


def remove_repeated_passages(docs: DataFrame, *, sentences: int = SENTENCES, words: int = WORDS,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with all columns; texts lose the passages that an earlier place holds.

    Earlier is the smaller id, then the earlier sentence, so a passage that
    repeats within one document is reduced too.  A text may become empty; null
    texts stay null.  Rows that repeat with their id count as one document and
    rows without id come first.
    """
    mark = F.xxhash64(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), mark.alias("mark"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [runs(t, sentences, words) for t in batch.column(2).to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(h) for h, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], names=["id", "mark", "runs", "spans"])
        # The worker goes on to other work, which needs the room.
        _hashes.clear()

    stored = materialize(rows.mapInArrow(hashed, f"id {kind}, mark bigint, runs array<bigint>, spans array<bigint>"),
                         "runs")
    # Most runs occur once, so places are compared only for the others.
    repeated = materialize(stored.select(F.explode("runs").alias("run")).groupBy("run").count()
                           .where("count > 1").select("run"), "repeated-runs")
    each = stored.select("id", "mark", F.explode(F.arrays_zip("runs", "spans")).alias("r"))
    places = materialize(each.select("id", "mark", F.col("r.spans").alias("span"), F.col("r.runs").alias("run"))
                         .join(repeated, "run"), "repeated-places")
    place = F.struct("id", "mark", "span")
    # Stored, so that the join can split a run that very many places hold.
    firsts = materialize(places.groupBy("run").agg(F.min(place).alias("first")), "first-places")
    covered = (places.join(firsts, "run")
               .where(~place.eqNullSafe(F.col("first")))
               .groupBy("id", "mark").agg(F.collect_set("span").alias("covered")))
    covered = materialize(covered, "covered").select(F.col("id").alias("id_"), F.col("mark").alias("mark_"), "covered")

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(id_col).alias("id"), mark.alias("mark"))
    joined = packed.join(covered, (F.col("mark") == F.col("mark_")) & F.col("id").eqNullSafe(F.col("id_")), "left")
    place_of_text = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            columns, texts = batch.columns[:-1], batch.column(place_of_text).to_pylist()
            for i, found in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if found:
                    texts[i] = without_sentences(texts[i], found)
            columns[place_of_text] = pa.array(texts, columns[place_of_text].type)
            yield pa.RecordBatch.from_arrays(columns, names=docs_columns)

    docs_columns = docs.columns
    return (joined.select(*[F.col("row")[c].alias(f"c{i}") for i, c in enumerate(docs.columns)], "covered")
                  .mapInArrow(cut, docs.schema))
