"""Encoding and decoding with SentencePiece vocabularies, whole documents in parallel.

A text's pieces are the path with the highest sum of piece scores.  Giant
documents are split into chunks.  A piece may reach over a chunk's end, so the
state at a boundary is how far it reaches; a chunk's transfer matrix holds the
best score from each state before it to each state after it.  These matrices
combine by maximum and plus, ``FAN`` neighbours at a time in rounds, until one is
left for each document.  The best states then go back the same way, and every chunk
finds its own pieces.  Whole words of letters come from the library's own search for
the best path.

The ids are those of the best total score, also where the vocabulary was made for
merging pairs; the library's own ids for such a vocabulary differ (README).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

CHUNK = 32_768          # characters
FAN = 16                # neighbouring chunks, or blocks of chunks, combined at a time
SPACE, LITERAL = "▁", "\udc81"  # a space, and what stands for a real "▁" in the text
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
NEVER = -np.inf
MAX_KNOWN = 200_000     # words kept by each worker, about 60 MB
AT_ONCE = 1024          # rows held as Python strings at a time
_LETTERS = re.compile(f"{SPACE}[a-zA-ZÀ-ÖØ-öø-ÿ]+")


def default_model() -> str:
    """The SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """Ids and scores of the pieces (None: only begins one), with the ids of single bytes."""

    table: dict[str, tuple[int, float] | None]
    bytes_: list[int]
    texts: list[bytes]
    library: Any
    longest: int = 0
    unknown: float = 0.0
    known: dict[str, tuple[float, bytes]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.table))
        self.scores = [0.0] * len(self.texts)
        for piece in filter(None, self.table.values()):
            self.scores[piece[0]] = piece[1]
        self.unknown = min(p[1] for p in self.table.values() if p) - UNKNOWN_PENALTY

    def paths(self, text: str, start: int, stop: int):
        """Best scores of ways from ``start`` to every place up to ``longest`` beyond ``stop``.

        Every piece begins before ``stop``.  Also returns where each place's last piece began.
        """
        score, begin = [NEVER] * (len(text) + 1), [-1] * (len(text) + 1)
        score[start], table = 0.0, self.table
        for i in range(start, min(stop, len(text))):
            here = score[i]
            if here == NEVER:
                continue
            if not table.get(text[i]) and here + self.unknown > score[i + 1]:
                score[i + 1], begin[i + 1] = here + self.unknown, i
            for j in range(i + 1, len(text) + 1):
                piece = table.get(text[i:j], 0)
                if piece == 0:
                    break
                if piece and here + piece[1] > score[j]:
                    score[j], begin[j] = here + piece[1], i
        return score, begin

    def spell(self, text: str, begin: list[int], start: int, stop: int) -> bytes:
        """The ids of the best way from ``start`` to ``stop``; unknown characters become bytes."""
        out: list[int] = []
        while stop > start:
            i = begin[stop]
            piece = self.table.get(text[i:stop])
            if piece is None:
                raw = (SPACE if text[i] == LITERAL else text[i]).encode()
                out += [self.bytes_[b] for b in raw[::-1]]
            else:
                out.append(piece[0])
            stop = i
        return np.array(out[::-1], "<i4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Take new words of letters from the library, all at once."""
        new = [w for w in {*words} if w not in self.known and _LETTERS.fullmatch(w)]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
        for word, ids in zip(new, self.library.encode([w[1:] for w in new], num_threads=1), strict=True):
            self.known[word] = (sum(map(self.scores.__getitem__, ids)), np.array(ids, "<i4").tobytes())

    def word(self, text: str) -> tuple[float, bytes]:
        """Score and ids of a whole word, kept for its next occurrence."""
        found = self.known.get(text)
        if found is None:
            score, begin = self.paths(text, 0, len(text))
            found = self.known[text] = (score[-1], self.spell(text, begin, 0, len(text)))
        return found

    def split(self, chunk: str) -> tuple[str, list[str], str]:
        """What comes before the first space, the whole words, and the last word of a chunk."""
        first, *words = chunk.split(SPACE)
        words = [SPACE + w for w in words]
        self.learn(words)
        return first, words[:-1], words[-1] if words else ""

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best score from each state before the chunk to each state after it.

        No piece reaches over a space, so only the chunk's first and last words
        depend on the states.
        """
        size = self.longest
        out = np.full((size, size), NEVER)
        head, words, tail = self.split(chunk)
        beyond = ahead.split(SPACE)[0]
        middle = sum(self.word(w)[0] for w in words)
        if tail:
            scores, _ = self.paths(tail + beyond, 0, len(tail))
            after = np.full(size, NEVER)
            ends = scores[len(tail):len(tail) + size]
            after[:len(ends)] = ends
            for state in range(min(size, len(head) + 1)):
                out[state] = self.paths(head, state, len(head))[0][-1] + middle + after
        else:
            for state in range(min(size, len(head) + 1)):
                ends = self.paths(head + beyond, state, len(head))[0][len(head):len(head) + size]
                out[state, :len(ends)] = ends
        return out

    def encode_chunk(self, chunk: str, ahead: str, state: int, to: int) -> bytes:
        """The ids of the pieces that begin in the chunk, between two known states."""
        head, words, tail = self.split(chunk)
        last = (tail or head) + ahead[:to]
        parts = []
        if tail:
            parts.append(self.spell(head, self.paths(head, state, len(head))[1], state, len(head)))
            parts += [self.word(w)[1] for w in words]
            state = 0
        if not to and tail:
            parts.append(self.word(tail)[1])
        else:
            begin = self.paths(last, state, len(last) - to)[1]
            parts.append(self.spell(last, begin, state, len(last)))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode()


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring chunks."""
    return (left[:, :, None] + right[None]).max(1)


def best_states(matrices: list[np.ndarray], start: int = 0, stop: int = 0) -> list[int]:
    """The states at all boundaries of the best path between two states (0: no reach)."""
    scores = [np.where(np.arange(len(matrices[0])) == start, 0.0, NEVER)]
    for m in matrices:
        scores.append((scores[-1][:, None] + m).max(0))
    states = [stop]
    for m, before in zip(matrices[::-1], scores[-2::-1], strict=True):
        states.append(int((before + m[:, states[-1]]).argmax()))
    return states[::-1]


def _boundaries(steps: DataFrame, size: int) -> DataFrame:
    """``mark``, ``chunk``, ``state`` and ``to``: the best states before and after every chunk.

    No task holds more than ``FAN`` matrices of a document at a time.
    """
    def matrices(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.array(m).reshape(size, size) for m in rows["matrix"]]

    def up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        return pd.DataFrame({"mark": rows["mark"][:1], "chunk": rows["chunk"][:1] // FAN,
                             "matrix": [reduce(combine, matrices(rows)).ravel().tolist()]})

    def down(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        found = best_states(matrices(rows), int(rows["state"].iloc[0]), int(rows["to"].iloc[0]))
        return rows[["mark", "chunk"]].assign(state=found[:-1], to=found[1:])

    block, levels = F.floor(F.col("chunk") / FAN).cast("int"), [steps]
    while not levels[-1].where("chunk > 0").isEmpty():
        levels.append(materialize(levels[-1].groupBy("mark", block.alias("block")).applyInPandas(
            up, "mark bigint, chunk int, matrix array<double>"), "matrices"))
    states = levels.pop().select("mark", "chunk", F.lit(0).alias("state"), F.lit(0).alias("to"))
    for level in reversed(levels):
        above = states.withColumnRenamed("chunk", "block")
        states = materialize(level.withColumn("block", block).join(above, ["mark", "block"]).groupBy("mark", "block")
                             .applyInPandas(down, "mark bigint, chunk int, state int, to int"), "chunk-states")
    return states


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """The normal pieces of a model; those with a space inside are left out."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    best = sentencepiece_model_pb2.ModelProto.FromString(model)
    best.trainer_spec.model_type = 1  # the library then looks for the best path
    sp = SentencePieceProcessor(model_proto=model)
    table, single, texts = {}, [0] * 256, []
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            value = int(piece[3:5], 16)
            single[value] = i
            texts.append(bytes([value]))
            continue
        texts.append(b"" if sp.is_control(i) or sp.is_unknown(i) else piece.replace(SPACE, " ").encode())
        if texts[-1] and not sp.is_unused(i) and SPACE not in piece[1:]:
            table[piece] = (i, sp.get_score(i))
    begins = {piece[:n]: None for piece in table for n in range(1, len(piece))}
    return Pieces(begins | table, single, texts, SentencePieceProcessor(model_proto=best.SerializeToString()))


def _marked(text: str) -> str:
    """With the leading space that the vocabulary expects, and spaces as it writes them."""
    return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def encode_documents(docs: DataFrame, model_path: str, *, chunk: int = CHUNK, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The pieces of every whole text: one row for each document and chunk.

    Columns: doc_id, chunk (from 0), ids (little-endian signed 32-bit).  Null
    and empty texts have the one piece that stands for the leading space.
    Characters without a piece become the pieces of their bytes, so that
    ``decode_documents`` restores every text.  Of ways that score alike any may
    be taken.  Repeated rows are all returned; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ahead = load_pieces(model).longest

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in _slices(batches):
            ids = [pieces.encode_chunk(_marked(t), "", 0, 0) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([0] * len(ids), pa.int32()),
                                              pa.array(ids, pa.binary())], names=["doc_id", "chunk", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, t in enumerate(batch.column(1).to_pylist()):
                starts = range(0, len(t), chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(starts))), batch.column(2).take(pa.array([i] * len(starts))),
                     pa.array(range(len(starts)), pa.int32()), pa.array([t[s:s + chunk] for s in starts]),
                     pa.array([t[s + chunk:s + chunk + ahead] for s in starts])],
                    names=["doc_id", "mark", "chunk", "text", "ahead"])

    def read(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        """A chunk as the vocabulary sees it; only a document's first has a leading space."""
        for number, own, after in zip(*(batch.column(n).to_pylist() for n in ("chunk", "text", "ahead")), strict=True):
            yield _marked(own)[number > 0:], _marked(after)[1:]

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            found = [pieces.transfer(*c).ravel().tolist() for c in read(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:3], pa.array(found, pa.list_(pa.float64()))],
                                             names=["mark", "chunk", "matrix"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            ends = zip(batch.column("state").to_pylist(), batch.column("to").to_pylist(), strict=True)
            ids = [pieces.encode_chunk(*c, *e) for c, e in zip(read(batch), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "chunk", "ids"])

    fields = f"doc_id {kind}, chunk int, ids binary"
    giant = rows.where(F.length("text") > chunk).withColumn("mark", F.monotonically_increasing_id())
    chunks = materialize(giant.mapInArrow(cut, f"doc_id {kind}, mark bigint, chunk int, text string, ahead string")
                         .repartition("mark", "chunk"), "chunks")
    # A document's matrices take a sixteenth of its text.
    steps = materialize(chunks.mapInArrow(matrices, "mark bigint, chunk int, matrix array<double>"), "matrices")
    long = chunks.join(_boundaries(steps, ahead), ["mark", "chunk"]).mapInArrow(spell, fields)
    return rows.where(F.length("text") <= chunk).mapInArrow(short, fields).unionAll(long)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The encoded rows with their ``text``; a document's chunks one after another are its text.

    A chunk's text begins and ends where its pieces do.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in _slices(batches):
            texts = [pieces.decode(raw)[chunk == 0:] for chunk, raw in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "chunk", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "chunk", "ids").mapInArrow(
        decode, f"doc_id {kind}, chunk int, ids binary, text string")
