"""Exact and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from helpers import as_bag, duckdb_rows
from regilake.llm.exact_dedup import EXACT_COPIES_SQL, exact_document_copies, exact_duplicates
from regilake.llm.near_duplicates import near_duplicates, ngram_hashes, prefix_length

DOCS = "doc_id bigint, text string, keep_id string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    long = " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(3000))
    base = [f"w{rng.randint(0, 400)}" for _ in range(60)]
    near = []
    for _ in range(12):
        words = list(base)
        words[rng.randrange(60)] = "changed"
        near.append(" ".join(words))
    return [None, "", " ", "a", "a", "b", long, long, long + "x", long[:-1] + "y", *near, near[0].upper(), near[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "other") for i, t in enumerate(_texts())], DOCS)


def test_exact_groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == want


def test_exact_groups_equal_sql(spark, medium_dir):
    _, want = duckdb_rows(EXACT_COPIES_SQL, medium_dir, ("documents",))
    assert as_bag(exact_document_copies(spark, medium_dir).collect()) == as_bag(want)


def test_repeated_rows_share_their_fate(spark):
    rows = spark.createDataFrame([(1, "x", ""), (1, "x", ""), (None, "x", ""), (None, "y", "")], DOCS)
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows).collect()]
    assert as_bag(got) == as_bag([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0


def test_links_equal_all_pairs(docs):
    sets = {r.doc_id: set(ngram_hashes((r.text or "").encode()).tolist()) for r in docs.collect()}
    links = defaultdict(set)
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    classes = {}
    for start in sorted(sets):
        todo = [] if start in classes else [start]
        while todo:
            if (k := todo.pop()) not in classes:
                classes[k] = start
                todo += links[k]
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(links[k]) for k in sets}
    assert {k: r.class_id for k, r in got.items()} == classes


def test_prefix_is_as_long_as_the_recall_allows():
    k = prefix_length(0.8, 0.999)
    assert 1 - (1 - 0.8**k) ** 20 >= 0.999 > 1 - (1 - 0.8 ** (k + 1)) ** 20
