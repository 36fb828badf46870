"""Word search, byte pairs and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from meterline.llm import byte_pairs, lexical_search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(texts, items, k):
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in texts.items()}
    held = [c for c in terms.values() if c]
    n_docs, n_words = len(held), sum(sum(c.values()) for c in held)
    out = {}
    for item, text in items:
        scores = Counter()
        for term in set(TERM.findall((text or "").translate(LOWER))):
            df = sum(term in c for c in held)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, c in terms.items():
                if tf := c[term]:
                    m = 100 - 90 + 90 * sum(c.values()) * n_docs // n_words
                    scores[i] += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("item_tile, word_tile, doc_tile, at_once", [(64, 4096, 2048, 4096), (2, 7, 5, 3)])
def test_search(spark, docs, texts, monkeypatch, item_tile, word_tile, doc_tile, at_once):
    monkeypatch.setattr(lexical_search, "ITEM_TILE", item_tile)
    monkeypatch.setattr(lexical_search, "WORD_TILE", word_tile)
    monkeypatch.setattr(lexical_search, "DOC_TILE", doc_tile)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    items = [(i, (texts[i] or "")[:90].upper()) for i in range(1, 9)]
    items += [(20, None), (21, "?! \n"), (22, "nosuchword"), (23, "WORD word wörd"), (24, "é😀▁ X one")]
    rows = lexical_search.search(docs, spark.createDataFrame(items, "item_id int, text string"), k=6).collect()
    assert len({(r.item_id, r.rank) for r in rows}) == len(rows)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows} == brute_search(texts, items, 6)


def test_search_of_nothing(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert lexical_search.search(no_docs, items).isEmpty()
    empty = lexical_search.search(docs, items.where("false"))
    assert empty.isEmpty() and empty.columns == ["item_id", "rank", "doc_id", "score"]


ODD_TEXTS = {
    100: "a" * 1000, 101: "=" * 333 + " " * 200 + "\n" * 70, 102: "日本語のテキスト。" * 40, 103: "don't I'LL we're x's 's",
    104: " \t\r\n   x　", 105: "ࡰࡱ \U00031350a 1²٤٣", 106: "ACGTTGCA" * 60,
    107: "\x00\x01é́👩‍👩‍👧 <|endoftext|>", 108: "Donaudampfschifffahrtsgesellschaft" * 5,
}


@pytest.mark.parametrize("common", [2_000_000, 40, 0])
def test_byte_pairs(spark, docs, texts, common):
    import tiktoken

    path = byte_pairs.default_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path),
                                special_tokens={})
    draw = random.Random(1)
    odd = ODD_TEXTS | {200 + i: "".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(160, 0x3000),
                                                         draw.randrange(0x10000, 0x20000)])) for _ in range(60))
                       for i in range(30)}
    more = spark.createDataFrame(list(odd.items()), "doc_id bigint, text string")
    encoded = byte_pairs.encode_documents(docs.select("doc_id", "text").unionAll(more), path, common_words=common)
    rows = encoded.withColumn("bytes", byte_pairs.decoded(F.col("ids"), path)).collect()
    assert len(rows) == len(texts | odd)
    for r in rows:
        text = (texts | odd)[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text), text[:50]
        assert bytes(r.bytes).decode() == text


def test_byte_pairs_of_nothing(no_docs):
    encoded = byte_pairs.encode_documents(no_docs, byte_pairs.default_ranks())
    assert encoded.isEmpty() and encoded.columns == ["doc_id", "ids"]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_forms(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spelling_forms(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé", k=draw.randint(7, 9))): 2 * 7 ** draw.randint(0, 6) for _ in range(900)}
    counts |= {"aaaaaaa": 5000, "aaaaaaaa": 50, "aaaaaaaaa": 5, "zzzzzzzz": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = spelling.spelling_forms(words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == brute_forms(counts, 10)
    assert len(rows) == len(counts)


def test_vocabulary(docs, texts, no_docs):
    counts = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = crc32(f"{i}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    rows = spelling.vocabulary(docs).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    assert spelling.spelling_forms(spelling.vocabulary(no_docs)).isEmpty()
