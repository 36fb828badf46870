"""Shared lines, SimHash groups and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterline.llm import components, line_dedup, simhash, substring_dedup

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("batches", [1, 5])
def test_shared_lines(docs, texts, batches):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    gone = lambda i, line: len(held[key(line)]) >= 3 and i < max(held[key(line)])
    rows = line_dedup.drop_shared_lines(docs, batches=batches, fan_out=2).collect()
    assert len(rows) == len(texts) and sum(r.n_dropped for r in rows) > 20
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in lines if not gone(r.doc_id, line)]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (r.row, r.lines) == ("x", "y")


def test_shared_lines_send_texts_once(docs):
    plan = line_dedup.drop_shared_lines(docs)._jdf.queryExecution().executedPlan().toString()
    above, join, below = plan.partition("ShuffledHashJoin")
    assert join and "split(" in above and "split(" not in below and "Sort " not in plan


def brute_print(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id reachable, by spreading labels until nothing changes."""
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= bits
    labels = np.array(ids)
    while True:
        new = np.where(near, labels, max(ids)).min(1)
        if (new == labels).all():
            return dict(zip(ids, labels.tolist(), strict=True))
        labels = new


def test_near_duplicates(docs, texts):
    prints = {i: brute_print(t or "") for i, t in texts.items()}
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.print % 2 ** 64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, 3)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups(prints, 3).values())


def test_links_connect_a_dense_group(spark):
    draw, centre = np.random.default_rng(2), 0x0123456789ABCDEF
    values = {centre ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)) for _ in range(300)}
    values |= {int(v) for v in draw.integers(0, 2 ** 64, 300, np.uint64)}
    prints = dict(enumerate(sorted(values)))
    signed = [(int(np.uint64(v).view(np.int64)),) for v in prints.values()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print bigint"))
    assert links.count() < 20 * len(prints)
    place = {v[0]: i for i, v in enumerate(signed)}
    low = defaultdict(lambda: len(place))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    for v, i in place.items():
        low[found.get(v, v)] = min(low[found.get(v, v)], i)
    assert {i: low[found.get(v, v)] for v, i in place.items()} == groups(prints, 3)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (50, 51), (51, 50), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(41)} | {(50, 50), (51, 50)}


def test_repeated_passages_stay_once(spark, words):
    draw = np.random.default_rng(4)
    prose = lambda n: " ".join(" ".join(draw.choice(words, 12)).capitalize() + "." for _ in range(n))
    passage, own = prose(6), [prose(5) for _ in range(5)]
    rows = [(1, own[0] + "\n" + passage), (2, own[1]), (3, passage + "\n" + own[2]), (4, own[3] + " " + passage.upper()),
            (5, own[4] + "\n" + passage + "\n" + passage), (6, None), (7, ""), (8, own[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: rows[0][1], 2: own[1], 3: own[2], 4: own[3] + " ", 5: own[4] + "\n", 6: None, 7: "", 8: ""}


@pytest.mark.parametrize("stops", [0, 0.05])
def test_passages_inside_long_sentences_stay_once(spark, words, stops):
    draw = np.random.default_rng(7)
    prose = lambda n: " ".join(w + "." * int(draw.random() < stops) for w in draw.choice(words, n))
    passages = [prose(60) for _ in range(30)]
    around = lambda p: f"{prose(draw.integers(1, 60))} {p} {prose(draw.integers(1, 60))}"
    rows = [(2 * i + k, around(p)) for i, p in enumerate(passages) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, p in enumerate(passages):
        (_, first), (_, second) = rows[2 * i:2 * i + 2]
        assert found[2 * i] == first
        before, after = second.split(p)
        left = found[2 * i + 1]
        assert left.startswith(before) and left.endswith(after)
        assert len(left.split()) <= len(second.split()) - 25


def test_both_ends_of_repeated_sentences_go(spark, words):
    draw = np.random.default_rng(8)
    prose = lambda: " ".join(" ".join(draw.choice(words, draw.integers(2, 25))) + "." for _ in range(8))
    rows = []
    for i in range(0, 60, 2):
        passage, own = prose(), [prose() for _ in range(4)]
        rows += [(i, f"{own[0]} {passage} {own[1]}"), (i + 1, f"{own[2]} {passage} {own[3]}", f"{own[2]} {own[3]}")]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == {r[0]: r[-1] for r in rows}


@pytest.mark.parametrize(("letters", "stop"), [((0x4E00, 0x9000), "。"), ((0x3042, 0x3090), "！"), ((0x0E01, 0x0E2F), " ")])
def test_passages_without_spaces_stay_once(spark, letters, stop):
    # Letters drawn at random, not real sentences.
    draw = np.random.default_rng(9)
    sentence = lambda: "".join(map(chr, draw.integers(*letters, draw.integers(10, 40)))) + stop
    prose = lambda n: "".join(sentence() for _ in range(n))
    passage, own = prose(8), [prose(3) for _ in range(4)]
    rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, own[0][:40])]
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1], found[3]) == (rows[0][1], rows[2][1])
    assert found[2].startswith(own[2]) and found[2].endswith(own[3])
    assert len(found[2]) <= len(own[2] + own[3]) + (24 if stop == " " else 0)


def test_passages_against_all_earlier_places(spark):
    """Every word is new unless copied, so its earlier places are known without looking for runs."""
    draw, new, texts = random.Random(12), iter(range(10 ** 6)), []
    for i in range(120):
        text = [f"w{next(new)}" + "." * (draw.random() < draw.choice([0.02, 0.2])) for _ in range(draw.randint(0, 150))]
        for _ in range(draw.randint(0, 3)):
            source = draw.choice(texts) if texts else []
            start, at = draw.randint(0, len(source)), draw.randint(0, len(text))
            text[at:at] = source[start:start + draw.randint(5, 120)]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    kept = {r.doc_id: Counter(r.text.split()) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    first: dict[str, tuple[int, int]] = {}
    long = 0
    for i, text in enumerate(texts):
        places = [first.setdefault(w, (i, j)) for j, w in enumerate(text)]
        once = Counter(text)
        assert all(kept[i][w] for w, p in zip(text, places, strict=True) if p[0] == i), i  # nothing is lost
        breaks = [j for j in range(1, len(text)) if places[j] != (places[j - 1][0], places[j - 1][1] + 1)]
        for a, b in zip([0, *breaks], [*breaks, len(text)]):
            if b - a >= 49 and places[a][0] < i:
                long += 1
                assert not any(kept[i][w] for w in text[a + 12:b - 12] if once[w] == 1), (i, a, b)
    assert long > 10


def test_words_are_the_same_when_hashed_and_removed(texts):
    for t in [*texts.values(), "ก็ดี ab漢字cd。Ef\u0301 x\n か\u3099\u3000y"]:
        tokens = substring_dedup._CHARACTER.sub(r" \g<0> ", t or "").split()
        assert tokens == substring_dedup._WORD.findall(t or "")


def test_sentences_cover_the_text(texts):
    for t in texts.values():
        assert substring_dedup.without_sentences(t or "", []) == (t or "")


def test_no_documents(no_docs):
    assert line_dedup.drop_shared_lines(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
