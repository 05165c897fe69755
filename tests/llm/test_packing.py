"""Packing: every token exactly once, without overlap, in few sequences."""

from __future__ import annotations

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regilake.llm.slack_packing import fillings, fullest, pack_documents
from regilake.llm.token_ids import tokenizer_definition
from regilake.llm.token_matrix import best_fit_decreasing, id_type, token_matrix

TEXTS = [None, "", "It's a test... isn't it?!", "ÉCOLE Σίσυφος ΟΔΟΣ é  x", "42 km (26 mi)", "a " * 150, "b c " * 60, "a " * 150]
# Made up for the test: special tokens written out in a text, alone, inside words and in capitals.
TEXTS += ["<|startoftext|>One.<|endoftext|>two <|endoftext|> <|ENDOFTEXT|> <|start<|endoftext|>oftext|>, É<|endoftext|>"]
DOCS = "doc_id bigint, text string, length string"


def _ids() -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}


def test_pieces_hold_every_id_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], DOCS)
    places, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_definition(), capacity=64).collect():
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, ids in _ids().items():
        cut = [ids[k : k + 64] for k in range(0, len(ids), 64)]
        assert sorted(pieces[doc_id]) == [
            (k, 64 * k, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(cut)
        ]
    for used in places.values():
        at = 0
        for offset, length in sorted(used):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) == -(-sum(map(len, _ids().values())) // 64)
    assert pack_documents(docs.limit(0), tokenizer_definition()).count() == 0


def test_fullest_combination_equals_search_of_all():
    rng = random.Random(1)
    for _ in range(50):
        items = [rng.randint(1, 30) for _ in range(8)]
        counts = {n: items.count(n) for n in items}
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        found = fullest(counts, 40)
        assert sum(n * c for n, c in found.items()) == max(s for s in sums if s <= 40)
        assert all(c <= counts[n] for n, c in found.items())


def test_fillings_use_every_piece():
    counts = {4096: 7, 4000: 10**9, 96: 10**9 + 5, 1: 3}
    used = defaultdict(int)
    for times, copies in fillings(counts):
        assert sum(n * c for n, c in copies.items()) <= 4096
        for n, c in copies.items():
            used[n] += times * c
    assert used == counts


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    room, want = [], []
    for k in sorted(range(300), key=lambda k: -lengths[k]):
        fits = [(left, j) for j, left in enumerate(room) if left >= lengths[k]]
        j = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(100)
        room[j] -= lengths[k]
    rows = best_fit_decreasing(lengths, 100)
    assert sorted(k for r in rows for k in r) == list(range(300))
    assert sorted(100 - sum(lengths[k] for k in r) for r in rows) == sorted(room)


def test_matrix_gives_the_ids_back(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], DOCS)
    found = defaultdict(dict)
    for r in token_matrix(docs, tokenizer_definition(), row_tokens=64).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 64
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_lengths, r.cu_lengths[1:]):
            found[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: sum((x[k] for k in sorted(x)), []) for d, x in found.items()} == _ids()


def test_ids_above_16_bits_stay_whole(spark):
    made_up = json.loads(tokenizer_definition())
    word = made_up["model"]["vocab"]
    first = next(w for w, n in word.items() if n == 320)
    word[first] = 70_000
    definition = json.dumps(made_up)
    assert (id_type(tokenizer_definition()), id_type(definition)) == ("<u2", "<u4")
    docs = spark.createDataFrame([(0, first.replace("</w>", ""))], "doc_id bigint, text string")
    row = token_matrix(docs, definition, row_tokens=8, pad_id=69_999).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [70_000, 1] + [69_999] * 6
    for wrong in ({"row_tokens": 70_000}, {"pad_id": 70_000}):
        with pytest.raises(ValueError):
            token_matrix(docs, tokenizer_definition(), **wrong)
