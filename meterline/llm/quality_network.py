"""Text quality by a small convolutional network over bytes, trained and run in numpy.

The network reads symbols: a byte, and whether the four bytes from it on also
stood a short way before, which shows text that repeats itself.  Learned
filters slide over the whole document; their strongest answers in overlapping
chunks are averaged, and also maximised, over all chunks, and one logistic
unit turns both into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.labelled import held_out, labelled_sample

SAMPLE = 1500      # labelled documents of each class to learn from
WIDTH, STRIDE, FILTERS, DEPTH = 8, 2, 16, 6
BLOCK = 64         # filter places in half a chunk
REACH = 32         # how far back repeated bytes are looked for


def symbols(text: str) -> np.ndarray:
    """One number below 512 for every byte, padded to whole blocks."""
    raw = np.frombuffer(text.encode(), np.uint8)
    size = max(1, -(-len(raw) // (BLOCK * STRIDE))) * BLOCK * STRIDE + WIDTH
    out = np.zeros(size, np.int64)
    out[:len(raw)] = raw
    if len(raw) > 4:
        four = np.lib.stride_tricks.sliding_window_view(raw, 4).copy().view("<u4").ravel()
        again = np.zeros(len(four), bool)
        for back in range(1, min(REACH, len(four) - 1) + 1):
            again[back:] |= four[back:] == four[:-back]
        out[:len(four)] += 256 * again
    return out


@dataclass
class QualityNetwork:
    """Symbol vectors, filters over ``WIDTH`` of them, and the final unit."""

    vectors: np.ndarray   # 512 x DEPTH
    filters: np.ndarray   # WIDTH x DEPTH x FILTERS
    unit: np.ndarray      # mean and maximum of each filter, then the constant
    offset: float = 0.0   # from the sample's share of good documents to the corpus's
    tables: np.ndarray | None = None

    @classmethod
    def start(cls, seed: int = 7) -> QualityNetwork:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.5, (512, DEPTH)), draw.normal(0, 0.3, (WIDTH, DEPTH, FILTERS)),
                   np.append(draw.normal(0, 0.3, 2 * FILTERS), 0.0))

    def answers(self, text_symbols: np.ndarray) -> np.ndarray:
        """What every filter answers at every place."""
        if self.tables is None:
            self.tables = np.einsum("sd,wdf->wsf", self.vectors, self.filters).astype(np.float32)
        n = (len(text_symbols) - WIDTH) // STRIDE
        out = self.tables[0][text_symbols[0:STRIDE * n:STRIDE]]
        for w in range(1, WIDTH):
            out += self.tables[w][text_symbols[w:w + STRIDE * n:STRIDE]]
        return out

    def pooled(self, text_symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each chunk, and its place."""
        blocks = self.answers(text_symbols).reshape(-1, BLOCK, FILTERS)
        place = blocks.argmax(1)
        best = np.take_along_axis(blocks, place[:, None], 1)[:, 0]
        place = place + np.arange(len(blocks))[:, None] * BLOCK
        if len(best) > 1:  # a chunk is a block and the next one
            later = best[1:] > best[:-1]
            best, place = np.where(later, best[1:], best[:-1]), np.where(later, place[1:], place[:-1])
        return best, place

    def summary(self, best: np.ndarray) -> np.ndarray:
        squashed = np.tanh(best)
        return np.concatenate([squashed.mean(0), squashed.max(0), [1.0]])

    def score(self, text: str) -> float:
        odds = self.summary(self.pooled(symbols(text))[0]) @ self.unit + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    def train(self, texts: list[str], labels: np.ndarray, rounds: int = 6, batch: int = 32,
              rate: float = 0.01, seed: int = 3) -> None:
        """Adam on the logistic loss; the gradient passes to the places that won their chunk."""
        if not texts:
            return
        data, order = [symbols(t) for t in texts], np.random.default_rng(seed)
        weights = [self.vectors, self.filters, self.unit]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            for some in np.array_split(order.permutation(len(data)), max(1, len(data) // batch)):
                grades = [np.zeros_like(w) for w in weights]
                self.tables = None
                for k in some:
                    best, place = self.pooled(data[k])
                    x = self.summary(best)
                    error = 1 / (1 + np.exp(-np.clip(x @ self.unit, -30, 30))) - labels[k]
                    grades[2] += error * x
                    squashed = np.tanh(best)
                    back = np.tile(error * self.unit[:FILTERS] / len(best), (len(best), 1))
                    back[squashed.argmax(0), np.arange(FILTERS)] += error * self.unit[FILTERS:-1]
                    back *= 1 - squashed ** 2
                    seen = data[k][place[..., None] * STRIDE + np.arange(WIDTH)]  # chunk, filter, width
                    grades[1] += np.einsum("cfwd,cf->wdf", self.vectors[seen], back)
                    np.add.at(grades[0], seen, np.einsum("wdf,cf->cfwd", self.filters, back))
                step += 1
                for w, g, m, v in zip(weights, grades, first, second, strict=True):
                    g = g / len(some) + 1e-5 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.tables = None


def learn_quality(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", per_class: int = SAMPLE,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityNetwork:
    """Train on at most ``per_class`` labelled documents of each class, none above 20,000 characters.

    Scores refer to the labelled corpus: its share of good documents is counted
    over the labels outside the held-out fifth.
    """
    sample = labelled_sample(docs, labels, label_col, per_class, id_col=id_col, text_col=text_col,
                             most_chars=20_000).collect()
    sample.sort(key=lambda r: (r["text"], r["label"]))
    y = np.array([r["label"] for r in sample], float)
    network = QualityNetwork.start()
    network.train([r["text"] for r in sample], y)
    known = labels.where(~held_out(id_col))
    good, bad = known.agg(F.sum(F.when(F.col(label_col) == 1, 1)), F.sum(F.when(F.col(label_col) == 0, 1))).first()
    ratio = lambda a, b: np.log(((a or 0) + 1) / ((b or 0) + 1))
    network.offset = float(ratio(good, bad) - ratio(y.sum(), (1 - y).sum()))
    return network


def score_quality(docs: DataFrame, network: QualityNetwork, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every whole text; null is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
