"""Spelling variants: rare words that differ by one letter from a much more frequent word.

The vocabulary is compared through sorted lists.  Two words one edit apart share
their first half or their last half, so each word joins the lists of words that
begin alike and, written backwards, of those that end alike.  In a list, the rows
of the edit matrix up to the letters that neighbours share are kept, and a run of
words whose shared beginning already needs two edits is skipped at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7   # code points
LEAST_COUNT = 2
RATIO = 10         # how many times as frequent a word's form must be


def _after(band: tuple[int, int, int], same: int) -> tuple[int, int, int]:
    """The next row of an edit matrix, limited to the diagonal and its two neighbours.

    ``same`` tells in three bits whether the new letter equals the other word's
    letter on each of them.  Values above one edit are kept as 2.
    """
    low = min(band[0] + 1 - (same & 1), band[1] + 1)
    mid = min(band[1] + 1 - (same >> 1 & 1), band[2] + 1, low + 1)
    return min(low, 2), min(mid, 2), min(band[2] + 1 - (same >> 2), mid + 1, 2)


def _automaton() -> tuple[list[list[int]], list[tuple[int, int, int]], int]:
    """Every reachable band numbered, with the next one for each combination of equal letters."""
    bands, steps = [(2, 0, 1)], []
    for band in bands:
        steps.append([])
        for same in range(8):
            after = _after(band, same)
            if after not in bands:
                bands.append(after)
            steps[-1].append(bands.index(after))
    return steps, bands, bands.index((2, 2, 2))


_STEPS, _BANDS, _DEAD = _automaton()


def near_pairs(words: list[str], shared: int, base: int) -> Iterator[tuple[int, int]]:
    """Positions of all words exactly one edit apart in a sorted list of distinct words.

    All words have ``base`` letters or one more and begin with the same ``shared``
    letters; pairs of two longer words are left out.
    """
    n = len(words)
    # common[j]: letters that words j-1 and j share; fewer[j]: the next place that shares fewer.
    common, fewer, waiting = [0] * n + [-1], [n] * (n + 1), []
    for j in range(1, n):
        a, b, k = words[j - 1], words[j], shared
        while k < len(a) and k < len(b) and a[k] == b[k]:
            k += 1
        common[j] = k
    for j in range(n + 1):
        while waiting and common[waiting[-1]] > common[j]:
            fewer[waiting.pop()] = j
        waiting.append(j)
    for i, word in enumerate(words):
        size, framed = len(word), f"\0{word}\0\0\0"
        rows = [0] * (size + 3)
        for d in range(size):
            rows[d + 1] = _STEPS[rows[d]][(framed[d] == word[d]) | 2 | (framed[d + 2] == word[d]) << 2]
        j = i + 1
        while j < n:
            other, d = words[j], common[j]
            band, end = rows[d], len(other)
            while d < end and band != _DEAD:
                letter = other[d]
                band = _STEPS[band][(framed[d] == letter) | (framed[d + 1] == letter) << 1
                                    | (framed[d + 2] == letter) << 2]
                d += 1
                rows[d] = band
            j += 1
            if band == _DEAD:
                while common[j] >= d:
                    j = fewer[j]
            elif abs(size - end) <= 1 and _BANDS[band][size - end + 1] == 1 and min(size, end) == base:
                yield i, j - 1


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str], list[int]]]:
    """The rows of each list, which come one after another, across batches."""
    key, words, counts = None, [], []
    for batch in batches:
        for k, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != key:
                if len(words) > 1:
                    yield key, words, counts
                key, words, counts = k, [], []
            words.append(word)
            counts.append(n)
    if len(words) > 1:
        yield key, words, counts


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of every list: how many words are near, and the most frequent of them."""
    found: dict[str, list] = {"word": [], "n_near": [], "near_n": [], "near": []}
    for key, words, counts in _lists(batches):
        backwards, base = key[0] == "<", int(key[1:key.index(" ")])
        near: dict[int, tuple[int, int, str]] = {}
        plain = [w[::-1] for w in words] if backwards else words
        for pair in near_pairs(words, len(key) - key.index(" ") - 1, base):
            # Words that also begin alike are found in the forward lists.
            if backwards and plain[pair[0]][:base // 2] == plain[pair[1]][:base // 2]:
                continue
            for a, b in (pair, pair[::-1]):
                some, most, best = near.get(a, (0, -counts[b], plain[b]))
                near[a] = (some + 1, *min((most, best), (-counts[b], plain[b])))
        for a, (some, most, best) in near.items():
            for column, value in zip(found.values(), (plain[a], some, -most, best), strict=True):
                column.append(value)
        if len(found["word"]) > 10_000:
            yield pa.RecordBatch.from_pydict(found)
            found = {name: [] for name in found}
    if found["word"]:
        yield pa.RecordBatch.from_pydict(found)


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for the words of whole texts: runs of Latin letters, with A-Z in lower case.

    One word in 31, told by the checksum of the document's id and the word, is
    taken with one letter left out, so that every corpus holds slips to find.
    """
    run = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(f"[a-z\u00c0-\u00ff]{{{LEAST_LENGTH},}}"), 0)
    runs = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(run).alias("run"))
    h, size = F.crc32(F.encode(F.concat("id", F.lit(":"), "run"), "UTF-8")), F.length("run")
    cut = (h % size).cast("int")
    word = F.when(h % 31 == 0, F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, size)))
    return (runs.select(F.coalesce(word, "run").alias("word")).where(F.length("word") >= LEAST_LENGTH)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT))


def _lists_of(words: DataFrame) -> DataFrame:
    """Every word in its lists: by first half and by last half, as the shorter of a pair and as the longer."""
    size = F.length("word")

    def key(mark: str, base, text, shared):
        return F.struct(F.concat(F.lit(mark), base.cast("string"), F.lit(" "), F.substring(text, F.lit(1), shared))
                        .alias("list"), text.alias("form"))

    word, back = F.col("word"), F.reverse("word")
    keys = [k for base in (size, size - 1) for half in [F.floor(base / 2).cast("int")]
            for k in (key(">", base, word, half), key("<", base, back, base - half))]
    return words.select(F.explode(F.array(*keys)).alias("k"), "n").select("k.list", "k.form", "n")


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word's near words, its form and the root at the end of its forms.

    ``words`` has distinct ``word`` and ``n``.  Near words differ by exactly one
    letter put in, left out or replaced.  ``form`` is the most frequent near word
    (the first in code-point order among equals) if it is at least ``ratio`` times
    as frequent, else NULL; ``root`` is the word itself if it has no form.  A list
    holds distinct words of like length that share half of their letters, so
    neither frequent words nor a large source make it long.  An empty vocabulary
    gives no rows.
    """
    spark = words.sparkSession
    words = materialize(words.select("word", "n"), "vocabulary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = (_lists_of(words).repartition(tasks, "list").sortWithinPartitions("list", "form")
            .mapInArrow(_compare, "word string, n_near bigint, near_n bigint, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    fits = -F.col("best.n") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.n")).alias("form_n")), "forms")
    # Each step up multiplies the count, so few rounds of doubled steps reach every root.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
