"""Packing, token files and piece paths against plain encoding of each text."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import grammar_store, packing, piece_path
from meterline.llm.batches import few_rows
from meterline.llm.tokens import default_tokenizer, encoder, read_definition


@pytest.fixture(scope="module")
def expected(texts) -> dict[int, bytes]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    return {i: np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for i, t in texts.items()}


@pytest.mark.parametrize("text", ["", " ", "  a", "a  b", " a\n b \n\n c  ", "a \x1c b", "<|endoftext|> x", "don't we'll  '",
                                  "x  y   z"])
def test_cached_pieces_give_the_plain_ids(text):
    own = encoder(read_definition(default_tokenizer()))
    assert own.encode([text, text]) == own._plain([text, text])


@pytest.mark.parametrize("shares", [None, {"s1": 0.7, "s2": 0.1}])
def test_every_token_is_packed_once(docs, expected, shares):
    rows = packing.pack_documents(docs, default_tokenizer(), shares=shares, sequence_tokens=64, window_sequences=4,
                                  max_queues=3).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    at, found = 0, {i: {} for i in expected}
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and r.offset + r.length <= 64 and len(r.ids) == 4 * r.length
        at += r.length
        found[r.doc_id][r.start] = r.ids
    end = np.array([1], "<u4").tobytes()
    assert {i: b"".join(p for _, p in sorted(f.items())) for i, f in found.items()} == {
        i: raw + end for i, raw in expected.items()}


@pytest.mark.parametrize("named", ["small", None])
def test_a_small_source_keeps_its_target(spark, named):
    rows = [(i, "one two three " * 20, "large" if i % 4 else "middle") for i in range(80)]
    rows += [(100 + i, "one two three " * 20, named) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    packed = packing.pack_documents(docs, default_tokenizer(), shares={named: 0.5}, sequence_tokens=64,
                                    window_sequences=4, max_queues=2).where("sequence_id < 4").collect()
    assert 0.3 < sum(r.length for r in packed if r.doc_id >= 100) / sum(r.length for r in packed) < 0.4


def test_windows_hold_the_target_shares():
    totals = np.array([70_000, 20_000, 10_000, 3])
    mixture = packing.Mixture(totals, np.array([0.5, 0.3, 0.2, 1e-6]), 1000, 100)
    for w in range(40):
        assert np.abs(np.diff([mixture.given(w), mixture.given(w + 1)], axis=0)[0][:3] - [500, 300, 200]).max() <= 1
    assert mixture.given(200).tolist() == totals.tolist()
    places = sorted((s * 100 + o, n) for q, t in enumerate(totals) for _, n, s, o in mixture.pieces(q, 0, int(t)))
    assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()


def test_token_files_give_back_all_documents(spark, docs, expected, scratch):
    path = os.path.join(scratch, "token-files")
    grammar_store.write_tokens(docs.union(docs.where("doc_id = 5")), path, default_tokenizer(), block_tokens=3000)
    rows = grammar_store.read_tokens(spark, path).orderBy("start").collect()
    end, at = np.array([2], "<u4").tobytes(), 0
    assert [r.doc_id for r in rows] == sorted([*expected, 5])
    for r in rows:
        assert (r.start, r.ids) == (at, expected[r.doc_id] + end) and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    some = grammar_store.read_tokens(spark, path, [5, 60, 67]).collect()
    assert sorted((r.doc_id, r.ids) for r in some) == sorted((i, expected[i] + end) for i in (5, 5, 60, 67))


@pytest.mark.parametrize("vocabulary", [300, 70_000])
def test_grammar_shrinks_and_restores(vocabulary):
    ids = np.tile(np.random.default_rng(0).integers(0, 300, 500), 40)
    rules, lengths, left = grammar_store.compress(ids, vocabulary)
    assert len(left) < len(ids) / 4
    assert np.unique(np.stack([left[:-1], left[1:]]), axis=1, return_counts=True)[1].max() < grammar_store.LEAST_USES
    known = grammar_store.expansions(rules, vocabulary)
    whole = b"".join(known[s] for s in left.tolist())
    assert whole == ids.astype("<u4").tobytes() == grammar_store.expanded(rules, lengths, left, vocabulary)
    assert [4 * n for n in lengths.tolist()] == [len(k) for k in known[vocabulary:]]
    assert grammar_store.token_range(rules, lengths, left, vocabulary, 777, 1234) == whole[4 * 777:4 * 1234]


def test_grammar_keeps_two_byte_symbols():
    ids = np.random.default_rng(1).integers(0, 90, 60_000)
    rules, lengths, left = grammar_store.compress(ids, 65_000)
    assert len(rules) == len(lengths) == 536 and left.dtype == rules.dtype == np.dtype("<u2")
    known = grammar_store.expansions(rules, 65_000)
    assert b"".join(known[s] for s in left.tolist()) == ids.astype("<u4").tobytes()


def test_pieces_restore_texts_and_chunks_agree(docs, texts):
    model = piece_path.default_model()
    with open(model, "rb") as f:
        pieces = piece_path.load_pieces(f.read())
    scores = {p[0]: p[1] for p in pieces.table.values() if p}
    total = lambda raw: sum(scores.get(i, 0) for i in np.frombuffer(raw, "<i4").tolist())
    results = []
    for chunk in (100, 10_000_000):
        encoded = piece_path.encode_documents(docs, model, chunk=chunk)
        rows = sorted(piece_path.decode_documents(encoded, model).collect(), key=lambda r: (r.doc_id, r.chunk))
        found = {i: ["", 0.0] for i in texts}
        for r in rows:
            found[r.doc_id][0] += r.text
            found[r.doc_id][1] += total(r.ids)
        assert {i: t for i, (t, _) in found.items()} == {i: t or "" for i, t in texts.items()}
        results.append({i: s for i, (_, s) in found.items()})
    assert results[0] == results[1]


def test_repeated_giants_in_many_blocks(docs, texts):
    model = piece_path.default_model()
    twice = docs.where("doc_id = 67").unionAll(docs.where("doc_id IN (67, 65)"))
    encoded = piece_path.encode_documents(twice, model, chunk=20)
    rows = piece_path.decode_documents(encoded, model).orderBy("doc_id", "chunk").collect()
    assert len({r.chunk for r in rows}) > piece_path.FAN ** 2
    for i, copies in ((65, 1), (67, 2)):
        own = [r.text for r in rows if r.doc_id == i]
        assert all("".join(own[n::copies]) == texts[i] for n in range(copies))


def test_matrices_combine_in_any_grouping():
    draw = np.random.default_rng(2)
    parts = [np.where(draw.random((4, 4)) < 0.3, -np.inf, -draw.integers(1, 99, (4, 4))) for _ in range(5)]
    combine = piece_path.combine
    whole = combine(combine(parts[0], parts[1]), combine(combine(parts[2], parts[3]), parts[4]))
    for start in range(4):
        for stop in range(4):
            ways = [sum(m[a, b] for m, a, b in zip(parts, (start, *way), (*way, stop), strict=True))
                    for way in product(range(4), repeat=4)]
            assert whole[start, stop] == max(ways)
            if max(ways) > -np.inf:
                states = piece_path.best_states(parts, start, stop)
                assert sum(m[a, b] for m, a, b in zip(parts, states, states[1:])) == max(ways)


def test_pieces_are_the_best_path(words):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(piece_path.default_model(), "rb") as f:
        raw = f.read()
    pieces = piece_path.load_pieces(raw)
    model = sentencepiece_model_pb2.ModelProto.FromString(raw)
    model.trainer_spec.model_type = 1  # the library's own best path over the same scores
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    scores = {p[0]: p[1] for p in pieces.table.values() if p}
    for word in words[:200]:
        found = np.frombuffer(pieces.word("▁" + word)[1], "<i4").tolist()
        pieces.learn(["▁" + word + "x"])
        score, begin = pieces.paths("▁" + word + "x", 0, len(word) + 2)
        assert pieces.word("▁" + word + "x")[0] == pytest.approx(score[-1]) and begin[-1] >= 0
        assert sum(scores[i] for i in found) == sum(scores[i] for i in library.encode(word))


def test_no_documents(spark, no_docs, scratch):
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0
    assert piece_path.encode_documents(no_docs, piece_path.default_model()).count() == 0
    path = os.path.join(scratch, "no-tokens")
    grammar_store.write_tokens(no_docs, path, default_tokenizer())
    assert grammar_store.read_tokens(spark, path).count() == 0


def test_workers_take_few_rows_at_a_time():
    batch = pa.RecordBatch.from_pydict({"id": list(range(2500))})
    some = list(few_rows(iter([batch, batch.slice(0, 0)])))
    assert [b.num_rows for b in some] == [1000, 1000, 500, 0]
    assert [i for b in some for i in b["id"].to_pylist()] == list(range(2500))
