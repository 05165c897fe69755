"""Benchmark passages and licence phrases against plain searches."""

from __future__ import annotations

import random
import re
import time

import pytest

from regilake.llm.decontaminate import benchmark_passages, contamination, without_passages
from regilake.llm.license_rules import PHRASES, ordered_rules
from regilake.llm.licenses import Intervals, detect, license_detections

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def _places(words, part):
    return [i for i in range(len(words) - len(part) + 1) if words[i : i + len(part)] == part]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    items = [" ".join(rng.choice("ab") for _ in range(n)) for n in (20, 15, 14, 6, 13)]
    items += ["Ünder; one", items[0], None, "...", "solo"]
    docs = [None, "", "--", "solo", "nothing here", items[0].upper() + "!"]
    docs += [" ".join(rng.choice("aaabbbc") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    docs += [f"x {items[k]} y ünder one z {items[3]}" for k in range(5)]
    return items, docs


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_hits_equal_a_plain_search(spark, texts, automaton_bytes):
    items, docs = texts
    found = benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"),
        automaton_bytes=automaton_bytes,
    )
    rows = {r.doc_id: r for r in contamination(found).collect()}
    assert len(rows) == len(docs)
    for doc_id, text in enumerate(docs):
        words, hit, names = _words(text), set(), set()
        for item, item_text in enumerate(items):
            part = _words(item_text)
            width = min(13, len(part))
            for k in range(len(part) - width + 1 if part else 0):
                for at in _places(words, part[k : k + width]):
                    hit |= set(range(at, at + width))
                    names.add(str(item))
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.items) == (len(words), len(hit), sorted(names))
        assert row.contaminated == (0 < len(words) <= 20 * len(hit))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 20])
def test_rows_that_share_an_id_stay_apart(spark, automaton_bytes):
    docs = [(1, "x red fox"), (1, "blue whale"), (1, "blue whale"), (None, "green"), (None, "a green frog")]
    items = [(1, "red fox"), (2, "blue whale"), (3, "green frog"), (4, "old owl")]
    found = benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        automaton_bytes=automaton_bytes,
    )
    got = [(r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found.collect()]
    want = [(1, 3, [(1, 3)], ["1"]), (1, 2, [(0, 2)], ["2"]), (1, 2, [(0, 2)], ["2"])]
    want += [(None, 1, [], []), (None, 3, [(1, 3)], ["3"])]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_long_spans_are_cut(spark):
    item = " ".join(f"q{k}" for k in range(14))
    docs = spark.createDataFrame([(1, f"Keep, {item}; this."), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    cleaned = without_passages(docs, benchmark_passages(docs, items))
    assert sorted(map(tuple, cleaned.collect())) == [(1, "Keep, ; this."), (2, None)]


LICENCE_TEXTS = [
    None,
    "",
    "CC-BY cc by cc, by",
    "All rights reserved. GNU General Public License v3",
    "Licensed under the Apache License, Version 2.0",
    "SPDX-License-Identifier: MIT",
    "plain words about a commit and a permit",
]


def test_licences(spark):
    docs = spark.createDataFrame(list(enumerate(LICENCE_TEXTS)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in license_detections(docs).collect()}
    for doc_id, text in enumerate(LICENCE_TEXTS):
        want = sorted((at, label) for label, p in PHRASES for at in _places(_words(text), p.split()))
        assert sorted((d["first"], d.label) for d in rows[doc_id].detections if d.base) == want
    labels = [{d.label for d in rows[k].detections} for k in range(len(LICENCE_TEXTS))]
    assert labels == [set(), set(), {"cc-by"}, {"reserved", "gpl", "gpl-3.0"}, {"apache-2.0"}, {"mit"}, set()]


def test_every_rule_can_match_only_with_its_word():
    rules = ordered_rules()
    assert len(rules) > 200
    assert all(r.word.decode() in r.pattern.pattern.decode() for r in rules)


def test_intervals_within_earlier_ones_are_left_out():
    rng = random.Random(6)
    for _ in range(200):
        outermost, kept = Intervals(), []
        for _ in range(40):
            a = rng.randrange(30)
            b = a + rng.randint(1, 10)
            within = any(c <= a and b <= d for c, d in kept)
            assert outermost.add(a, b) == (not within)
            kept.append((a, b))


def test_texts_full_of_licences_take_seconds():
    line = b"copyright 2019 the authors all rights reserved licensed under the mit license cc by"
    start = time.monotonic()
    found = detect(line.split() * 30_000)
    assert time.monotonic() - start < 20
    assert sum(d.base for d in found) == 60_000
