"""Toxicity by a learned lexicon whose misspellings and quotations are told apart.

Word stems that toxic documents use and others don't form a trie.  Words run
through the trie's Levenshtein automaton, built as they need it, which accepts
a stem's words and whole words one edit away.  Around every hit a window tells
quotation from abuse, and a logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import few_rows
from meterline.llm.labelled import labelled_sample

SAMPLE = 5000       # labelled documents of each class to learn from
MOST_STEMS = 2000
LEAST_SHARE = 0.02  # of toxic documents that hold a stem
SHORTEST_STEM, LONGEST_STEM, LEAST_FUZZY = 4, 12, 5
WINDOW = 8          # words on each side of a hit
_WORDS = re.compile(r"[^\W_]+")
_OPEN, _CLOSE = tuple("\"'“‘«„‹"), re.compile(r"[\"'”’»“›][.,;:!?)]*$")


class Automaton:
    """The lexicon trie intersected with "at most one edit", as a lazily built state machine.

    A state is a set of (trie node, edits).  Nodes are stems' prefixes.
    """

    def __init__(self, stems: list[str]):
        self.stems = frozenset(stems)
        self.next: dict[str, set[str]] = {}
        for s in stems:
            for i in range(len(s)):
                self.next.setdefault(s[:i], set()).add(s[i])
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.sets: list[frozenset] = [frozenset()]
        self.moves: list[dict[str, int]] = [{}]
        self.result = [0]  # of a word that ends in the state; 2 ends the search
        self.start = self._number({("", 0)})

    def _number(self, state: set[tuple[str, int]]) -> int:
        """The state's number, once it holds the nodes reached by leaving out a letter."""
        whole = frozenset(state | {(n + c, 1) for n, e in state if e == 0 for c in self.next.get(n, ())})
        if whole not in self.numbers:
            self.numbers[whole] = len(self.sets)
            self.sets.append(whole)
            self.moves.append({})
            ends = [(n, e) for n, e in whole if n in self.stems]
            self.result.append(2 if any(e == 0 for _, e in ends) else
                               int(any(len(n) >= LEAST_FUZZY for n, _ in ends)))
        return self.numbers[whole]

    def _move(self, state: int, letter: str) -> int:
        to = set()
        for node, edits in self.sets[state]:
            children = self.next.get(node, ())
            if letter in children:
                to.add((node + letter, edits))
            if edits == 0:
                to.add((node, 1))
                to.update((node + c, 1) for c in children)
        self.moves[state][letter] = number = self._number(to)
        return number

    def match(self, word: str) -> int:
        """2 if the word starts with a stem, 1 if it is one edit from a longer stem, else 0."""
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state == 0 or self.result[state] == 2:
                break
        return self.result[state]


@dataclass
class ToxicityModel:
    """A lexicon and the weights of what is found with it."""

    stems: list[str]
    weights: np.ndarray | None = None
    known: dict[str, int] = field(default_factory=dict)
    automaton: Automaton | None = None

    def _hit(self, piece: str) -> int:
        return max(map(self.automaton.match, _WORDS.findall(piece)), default=0)

    def features(self, text: str) -> list[float]:
        """Logarithms of the counts of used and quoted hits, exact and misspelled."""
        if self.automaton is None:
            self.automaton = Automaton(self.stems)
        pieces = text.lower().split()
        if len(self.known) > 500_000:
            self.known.clear()
        self.known.update([(p, self._hit(p)) for p in set(pieces) if p not in self.known])
        counts = [0, 0, 0, 0]
        hits = list(map(self.known.__getitem__, pieces))
        if any(hits):
            for i in np.flatnonzero(hits).tolist():
                opened = any(p.startswith(_OPEN) for p in pieces[max(0, i - WINDOW):i + 1])
                quoted = opened and any(_CLOSE.search(p) for p in pieces[i:i + WINDOW + 1])
                counts[2 * quoted + hits[i] - 1] += 1
        return [*np.log1p(counts).tolist(), float(counts[1] > 0), 1.0]

    def scores(self, texts: list[str]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 6)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "weights": self.weights, "known": {}, "automaton": None}


def _stem_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents each stem of a word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = {w[:LONGEST_STEM] for w in _WORDS.findall(text.lower())}
                seen[label].update({w[:n] for w in words for n in range(SHORTEST_STEM, len(w) + 1)})
            for label, counts in enumerate(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.string()), pa.array([label] * len(counts), pa.int32()),
                     pa.array(list(counts.values()), pa.int64())], names=["stem", "label", "n"])

    found = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        count, "stem string, label int, n bigint")
    return found.groupBy("stem").agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                                     F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"))


def choose_stems(counts: dict[str, int]) -> list[str]:
    """From telling stems, those that no shorter one covers, each as long as it loses no documents."""
    chosen: set[str] = set()
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if any(stem[:n] in chosen for n in range(SHORTEST_STEM, len(stem) + 1)):
            continue
        while longer := [s for s in counts if len(s) == len(stem) + 1 and s.startswith(stem)
                         and counts[s] >= 0.9 * counts[stem]]:
            stem = longer[0]
        chosen.add(stem)
    return sorted(s for s in chosen if not any(s[:n] in chosen for n in range(SHORTEST_STEM, len(s))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", per_class: int = SAMPLE,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn lexicon and weights from at most ``per_class`` labelled documents of each class.

    Documents above 100,000 characters are scored but not learned from.
    Without labelled toxic documents the lexicon is empty and every score is low.
    """
    sample = labelled_sample(docs, labels, label_col, per_class, id_col=id_col, text_col=text_col)
    sizes = {int(r["label"]): r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    # A share of the toxic documents, so that words that only a few copies hold are no terms.
    telling = ((F.col("toxic") >= max(3, LEAST_SHARE * toxic))
               & ((F.col("toxic") + 0.5) / (toxic + 1) >= 20 * (F.col("other") + 0.5) / (other + 1)))
    rows = _stem_counts(sample).where(telling).orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS * 5).collect()
    model = ToxicityModel(choose_stems({r["stem"]: r["toxic"] for r in rows})[:MOST_STEMS])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [model.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)],
                                             names=["x", "label"])

    found = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        describe, "x array<double>, label int").collect()
    x, y = np.array([r["x"] for r in found]).reshape(-1, 6), np.array([r["label"] for r in found], float)
    usual = np.array([0, 0, 0, 0, 0, -3.0])  # a text without hits is not toxic
    w = usual.copy()
    for _ in range(30):  # Newton's method, held slightly to the usual weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grade = x.T @ (p - y) + 0.1 * (w - usual)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(6), grade).clip(-3, 3)
    model.weights = w
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text; null is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))],
                                             names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, *, reject_from: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """The documents that score below ``reject_from``, with all their columns."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            scores = model.scores([t or "" for t in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(scores < reject_from))

    return docs.mapInArrow(keep, docs.schema)
