"""The language model: totals, base scores and probabilities that add up to one."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regilake.llm.katz import katz_scores

LEARNT = ["a b a b c", "a b c", "a a", None, "b c a d e f g", "c"] * 2


@pytest.fixture(scope="module")
def scores(spark):
    """Scores of held-out texts of one or two words, after learning from LEARNT."""
    words = [*"abcdefg", "unseen"]
    asked = ["", *words, *(f"{u} {w}" for u in words for w in words)]
    rows = [(i, t) for i, t in enumerate(LEARNT)] + [(100 + i, t) for i, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") >= 100).collect()}
    return {t: found[100 + i] for i, t in enumerate(asked)}, found


def test_base_score(scores):
    counts = Counter(w for t in LEARNT for w in [*(t or "").split(), None])
    total = sum(counts.values())
    for text, row in scores[0].items():
        tokens = [*text.split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert (row.train_tokens, row.held_out) == (total, True)


def test_chances_add_up_to_one(scores):
    """After every context, the chances of all words, an unknown one and the end make one.

    A text's score holds the chance of its end, so the chances themselves are
    unknowns: with y(w) = 1 / P(end | w) they solve a linear system, one equation
    per context.  The start of a text is one context more, which checks the result.
    """
    chance = {t: 10**r.score for t, r in scores[0].items()}
    words = [*"abcdefg", "unseen"]
    alone = np.array([chance[w] for w in words])
    pairs = np.array([[chance[f"{u} {w}"] for w in words] for u in words])
    y = np.linalg.solve(np.diag(alone) - pairs, alone)
    assert (y >= 1).all()
    assert alone @ y + chance[""] == pytest.approx(1)


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert [r.score for r in katz_scores(docs, F.lit(True)).collect()] == [0.0, 0.0]
    assert katz_scores(docs.limit(0), F.lit(True)).count() == 0
