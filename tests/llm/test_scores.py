"""Quality rules, learned scores and top-k search."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import ball_tree, quality_network, quality_rules, toxicity


@pytest.mark.parametrize("hash_bits", [64, 3])  # with 3 bits, different windows share hashes
def test_measures(docs, texts, hash_bits):
    for r in quality_rules.measures(docs, hash_bits=hash_bits).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


def test_votes_separate_junk_from_prose(spark, words):
    draw = random.Random(8)
    prose = lambda: ". ".join(" ".join(draw.choices(words, k=9)).capitalize() for _ in range(12)) + "."
    rows = [(i, prose()) for i in range(80)] + [(100 + i, prose().upper().replace(" ", "!! ")) for i in range(12)]
    rows += [(200 + i, prose().replace(" ", "### ").replace(".", "")) for i in range(12)] + [(300, None), (301, "x")]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(80))
    assert {r.doc_id for r in found if r.base_failed} == {300, 301}


def test_learned_accuracies_against_plain_bayes():
    """The learned weights give the posterior that the rules' own accuracies give."""
    draw = np.random.default_rng(4)
    good = draw.random(60_000) < 0.7
    right = (0.9, 0.8, 0.85, 0.7)  # how often each rule votes for the truth; it abstains on a fifth
    votes = np.stack([np.where(draw.random(len(good)) < 0.2, 0, np.where((draw.random(len(good)) < a) == good, 1, -1))
                      for a in right], 1)
    patterns = Counter(map(tuple, votes.tolist()))
    prior, weights = quality_rules.learn_weights(patterns, rounds=200)
    for pattern in patterns:
        chance = [0.7, 0.3]
        for v, a in zip(pattern, right, strict=True):
            if v:
                chance = [chance[0] * (a if v > 0 else 1 - a), chance[1] * (1 - a if v > 0 else a)]
        odds = prior + sum(w[v] for w, v in zip(weights, pattern, strict=True))
        assert abs(1 / (1 + np.exp(-odds)) - chance[0] / sum(chance)) < 0.06, pattern


def test_misspelled_words_against_edit_distance():
    draw = random.Random(6)
    word = lambda least, most: "".join(draw.choices("abc", k=draw.randint(least, most)))

    def one_edit(a, b):
        changed = {a[:i] + c + a[i + keep:] for i in range(len(a) + 1) for c in ("", *"abc") for keep in (0, 1)}
        return b in changed

    stems = sorted({word(4, 8) for _ in range(12)})
    automaton = toxicity.Automaton(stems)
    for _ in range(4000):
        w = word(0, 10)
        want = 2 if w.startswith(tuple(stems)) else int(any(one_edit(s, w) for s in stems if len(s) >= toxicity.LEAST_FUZZY))
        assert automaton.match(w) == want, w


@pytest.fixture(scope="module")
def labelled(spark, words):
    """Abuse, junk and prose, all made up for the test."""
    draw, rows, labels = random.Random(9), [], []
    for i in range(400):
        text = [" ".join(draw.choices(words, k=8)).capitalize() + "." for _ in range(6)]
        toxic, quality = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            text[2] = "You " + draw.choice(["blockhead", "blockheads", "numskull"]) + " " + text[2]
        rows.append((i, " ".join(text) if quality else " ".join(text).upper().replace(" ", "!! ")))
        labels.append((i, quality, toxic))
    rows += [(900, None), (901, "")]
    return (spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame([*labels, (900, None, None)], "doc_id bigint, quality int, toxic int"))


def unseen() -> list[int]:
    """The labelled documents that no model learns from."""
    return [i for i in range(400) if crc32(str(i).encode()) % 5 == 0]


def test_toxicity_of_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = toxicity.learn_toxicity(docs, labels)
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scored) == 402 and scored[900] < 0.5 and scored[901] < 0.5
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in unseen())
    assert {r.doc_id for r in toxicity.without_toxic(docs, model).collect()} == {i for i, s in scored.items() if s < 0.5}


def test_automaton_accepts_stems_and_single_edits():
    own = toxicity.Automaton(["numskull", "oafs"])
    assert [own.match(w) for w in ("numskull", "numskulls", "numskul", "nunskull", "nmskull", "nummskull")] == [2, 2, 1, 1, 1, 1]
    assert [own.match(w) for w in ("nnskull", "oaf", "oafs", "", "skull")] == [0, 0, 2, 0, 0]


def test_quotation_is_told_from_use():
    model = toxicity.ToxicityModel(["numskull"])
    assert model.features("he is a numskull today")[1] > 0 == model.features("he is a numskull today")[3]
    assert model.features('they wrote "what a numskull" in it')[3] > 0


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    network = quality_network.learn_quality(docs, labels)
    scored = {r.doc_id: r.score for r in quality_network.score_quality(docs, network).collect()}
    assert len(scored) == 402 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == (i % 5 != 0) for i in unseen()]) > 0.95


def plain_odds(network, text):
    """The network's answer by its definition, place by place and chunk by chunk."""
    q, s = quality_network, quality_network.symbols(text)
    answers = np.array([np.einsum("wd,wdf->f", network.vectors[s[p:p + q.WIDTH]], network.filters)
                        for p in range(0, len(s) - q.WIDTH, q.STRIDE)])
    best = np.tanh([answers[i:i + 2 * q.BLOCK].max(0) for i in range(0, max(1, len(answers) - q.BLOCK), q.BLOCK)])
    return np.concatenate([best.mean(0), best.max(0), [1.0]]) @ network.unit + network.offset


def test_network_against_its_definition(texts):
    network = quality_network.QualityNetwork.start()
    for text in (texts[5], texts[65], texts[66], "", "x" * 128, "x" * 129):
        assert network.score(text) == pytest.approx(1 / (1 + np.exp(-plain_odds(network, text))), abs=1e-5)


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_first_step_goes_down_the_slope(texts, label):
    """The first step moves every weight by the same amount, against the sign of its measured slope."""
    start, moved = quality_network.QualityNetwork.start(), quality_network.QualityNetwork.start()
    text, draw, checked = texts[5][:300], np.random.default_rng(5), 0
    moved.train([text], np.array([label]), rounds=1)
    loss = lambda: np.logaddexp(0, plain_odds(start, text)) - label * plain_odds(start, text)
    seen = np.unique(quality_network.symbols(text))
    for before, after in ((start.vectors, moved.vectors), (start.filters, moved.filters), (start.unit, moved.unit)):
        for _ in range(25):
            at = tuple(draw.integers(0, before.shape))
            if before is start.vectors:
                at = (draw.choice(seen), at[1])
            old, losses = before[at], []
            for change in (-1e-5, 1e-5):
                before[at] = old + change
                losses.append(loss())
            before[at] = old
            slope = (losses[1] - losses[0]) / 2e-5
            if abs(slope) > 1e-3:
                checked += 1
                assert np.sign(after[at] - old) == -np.sign(slope), (at, slope)
    assert checked > 40


@pytest.mark.parametrize("scale", [64, 2 ** 29])
def test_top_products(spark, scale):
    draw = np.random.default_rng(1)
    vectors = {i: [int(x) for x in np.floor(draw.normal(0, 1, 8) * scale)] for i in range(700)}
    vectors |= {700 + i: vectors[3] for i in range(30)}
    rows = [*vectors.items(), (900, None), (901, [1, None]), (None, [1] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(3)
    found = ball_tree.top_products(table, F.col("vec_id") % 20 == 0, k=7, shard=150).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    want = {}
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:7])}
    assert got == want


def test_search_skips_far_shards(spark):
    draw = np.random.default_rng(2)
    middles = draw.normal(0, 1, (16, 12))
    middles *= 4000 / np.sqrt((middles ** 2).sum(1, keepdims=True))
    vectors = np.floor(middles[np.arange(3200) % 16] + draw.normal(0, 20, (3200, 12))).astype(np.int64)
    table = spark.createDataFrame([(i, v, i % 20 == 0) for i, v in enumerate(vectors.tolist())],
                                  "id bigint, vector array<bigint>, asks boolean")
    centres = ball_tree.fit_regions(table, 100)
    shards = ball_tree.make_shards(table, centres, 100).cache()
    visits = ball_tree.needed_visits(ball_tree.search_at_home(shards, 5), shards, centres)
    blocks = shards.count()
    assert blocks >= 32 and visits.count() < 0.25 * blocks * (blocks - 1)
    found = ball_tree.top_products(table, F.col("asks"), k=5, shard=100, id_col="id").collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -2 ** 62)
    want = {(q, n + 1): (int(i), int(scores[q, i])) for q in range(0, 3200, 20)
            for n, i in enumerate(np.lexsort((np.arange(3200), -scores[q]))[:5])}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == want


def test_search_broadcasts_balls_and_no_queries(spark):
    table = spark.createDataFrame([(i, [i, 1], i % 2 == 0) for i in range(40)], "id bigint, vector array<bigint>, asks boolean")
    centres = ball_tree.fit_regions(table, 10)
    shards = ball_tree.make_shards(table, centres, 10).cache()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visits = ball_tree.needed_visits(ball_tree.search_at_home(shards, 5), shards, centres)
        plan = visits._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BuildRight" in plan and "BuildLeft" not in plan and "SortMergeJoin" not in plan


def test_no_rows(spark, no_docs, labelled):
    assert quality_rules.judge_documents(no_docs).count() == 0
    assert ball_tree.top_products(spark.createDataFrame([], "vec_id bigint, vector array<bigint>"), F.lit(True)).count() == 0
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    scored = toxicity.score_toxicity(labelled[0], toxicity.learn_toxicity(no_docs, none)).collect()
    assert len(scored) == 402 and max(r.score for r in scored) < 0.5
    assert quality_network.score_quality(no_docs, quality_network.learn_quality(no_docs, none)).count() == 0


def test_pipeline_keeps_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("_n_lines_before", F.lit(1))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
    assert 0 < kept.count() <= before
