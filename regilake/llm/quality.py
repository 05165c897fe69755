"""Quality classifier learnt from heuristics that disagree.

Heuristic labellers vote on every text.  Expectation-maximisation over how often
each combination of votes occurs estimates how far each labeller can be trusted.
The posterior labels then train a linear scorer over hashed word shapes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import text_bytes

GOOD, BAD, SILENT = "+", "-", "."
#: Shorter texts are measured as if they had this many words, so that a single mark
#: does not condemn them.
FEWEST_WORDS = 10
#: Text without spaces counts as words of this many characters.
LONG_WORD = 12
#: Distinct words are counted in stretches of this many, as longer texts use more words again.
STRETCH = 1000
#: The scorer is fitted on at most this many texts, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 16

#: Two symbols in a row.  Single ones are common in program code and tables.
_SYMBOLS = re.compile(rb"[#$%&*|=<>{}\[\]\\^~@_+]{2,}")
#: Words without a letter or digit.
_LONE = re.compile(rb"(?<!\S)[^\sA-Za-z0-9\x80-\xFF]+(?!\S)")
_DIGITS = re.compile(rb"[0-9]+")
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
_SPACE = b" \t\n\r\x0b\x0c"
#: Bytes that do not begin a character.
_WITHIN = bytes(range(128, 192))
_SHAPES = bytes(
    ord("a") if 97 <= c <= 122 or c >= 128 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)


class Marks(NamedTuple):
    """What labellers and scorer count in a UTF-8 text, with the sizes they compare it to."""

    #: Number of words, by length where words are very long.
    size: int
    #: Bytes that are not white space.
    visible: int
    letters: int
    symbols: int
    lone: int
    capitals: int
    others: int
    repeats: int
    #: Share of words that repeat one of the same stretch of text, of STRETCH words at most.
    known: float


def marks(text: bytes, words: list[bytes]) -> Marks:
    """Counts of a text; short texts get the sizes of one with FEWEST_WORDS words."""
    text = _DIGITS.sub(b"0", text)  # a number counts as one mark, however long it is
    visible = len(text.translate(None, _SPACE))
    capitals = n_of(text, _CAPITALS)
    least = FEWEST_WORDS * LONG_WORD
    return Marks(
        max(len(words), FEWEST_WORDS, (visible - n_of(text, _WITHIN)) // LONG_WORD),
        max(visible, least),
        max(capitals + n_of(text, _SMALL), least),
        len(_SYMBOLS.findall(text)),
        len(_LONE.findall(text)),
        capitals,
        visible - len(text.translate(None, _NO_LETTERS)),
        sum(map(eq, words, words[1:])),
        1 - sum(len(set(words[k : k + STRETCH])) for k in range(0, len(words), STRETCH)) / max(len(words), 1),
    )


def votes(text: bytes) -> str:
    """One vote per labeller on a UTF-8 text: GOOD, BAD or SILENT.

    Only a text without words leaves all of them silent.
    """
    words = text.split()
    n = len(words)
    if not n:
        return SILENT * 8
    found = marks(text, words)
    signs = [
        found.symbols > 0.1 * found.size,
        text.count(b"|") > 0.1 * found.size,
        found.lone > 0.2 * found.size,
        found.others > 0.3 * found.visible,
        found.capitals > 0.3 * found.letters,
        text.count(b"!") + text.count(b"?") > 0.1 * found.size,
        found.repeats > 0.1 * found.size,
    ]
    distinct = SILENT if n < FEWEST_WORDS else BAD if found.known > 0.65 else GOOD
    return "".join(BAD if bad else GOOD for bad in signs) + distinct


def n_of(text: bytes, kinds: bytes) -> int:
    """How many bytes of ``text`` are among ``kinds``."""
    return len(text) - len(text.translate(None, kinds))


def label_model(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that texts with each combination of votes are good.

    A mixture of two classes in which labellers err independently.  It starts from
    the assumption that a text with any BAD vote is bad.  Combinations without a
    vote get the share of good texts.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    kinds = np.array([[[v == k for k in (GOOD, BAD)] for v in p] for p in patterns], float)
    good = np.array([0.1 if BAD in p else 0.9 for p in patterns])
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            seen = np.einsum("p,plk->lk", share * weight, kinds) + [[0.5, 0.5]]
            rates = seen / seen.sum(1, keepdims=True)
            logs.append(np.einsum("plk,lk->p", kinds, np.log(rates)) + np.log((share * weight).sum() + 1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(patterns, good.tolist()))


def features(text: bytes) -> dict[int, float]:
    """Hashed shapes of a text's words with their shares, and the shares of its marks.

    A shape keeps marks and digits but not which letters a word has.  The shares of
    marks also tell something about texts whose shapes no other text has, such as
    those without spaces.
    """
    shapes = text.translate(_SHAPES)
    for run in (b"aa", b"AA", b"00"):
        while run in shapes:
            shapes = shapes.replace(run, run[:1])
    words = text.split()
    counted = marks(text, words)
    shares: dict[int, float] = {}
    for shape, n in Counter(shapes.split()).items():
        bucket = zlib.crc32(shape) % BUCKETS
        shares[bucket] = shares.get(bucket, 0.0) + n / counted.size
    for name, share in (
        (b" again", counted.repeats / counted.size),
        (b" symbols", counted.symbols / counted.size),
        (b" lone", counted.lone / counted.size),
        (b" capitals", counted.capitals / counted.letters),
        (b" others", counted.others / counted.visible),
        (b" known", max(counted.known - 0.5, 0) * 2),
    ):
        bucket = zlib.crc32(name) % BUCKETS
        shares[bucket] = shares.get(bucket, 0.0) + share
    return shares


class Scorer(NamedTuple):
    """Linear scorer: log odds that a text is good."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        odds = self.bias + sum(self.weights[k] * x for k, x in features(text).items())
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(rows: list[tuple[dict[int, float], float]], steps: int = 400, rate: float = 0.1) -> Scorer:
    """Logistic regression on features and soft labels, with Adam steps over all rows."""
    size = np.array([len(x) for x, _ in rows], int)
    row = np.repeat(np.arange(len(rows)), size)
    bucket = np.array([k for x, _ in rows for k in x], int)
    share = np.array([v for x, _ in rows for v in x.values()])
    label = np.array([y for _, y in rows])
    used, place = np.unique(bucket, return_inverse=True)
    w, first, second = np.zeros((3, len(used) + 1))
    for t in range(1, steps + 1):
        odds = np.bincount(row, share * w[place], len(rows)) + w[-1]
        error = 1 / (1 + np.exp(-odds)) - label
        slope = np.append(np.bincount(place, share * error[row], len(used)), error.sum()) / len(rows)
        slope[:-1] += 1e-5 * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-9)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return Scorer(weights, float(w[-1]))


def _mapped(docs: DataFrame, function, schema: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield function(batch.column(0), (x.as_py() for x in batch.column(1)))

    return docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")).mapInArrow(scan, schema)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[str, float], Scorer]:
    """The label model over all ``docs`` (doc_id, text) and the scorer fitted to its labels.

    Without documents every text scores one half.
    """

    def vote(ids, texts):
        return pa.record_batch([pa.array([votes(x) for x in texts], pa.string())], ["votes"])

    def describe(ids, texts):
        found = [(votes(x), list(features(x).items())) for x in texts]
        kind = pa.list_(pa.struct([("bucket", pa.int32()), ("share", pa.float64())]))
        shares = [[{"bucket": k, "share": v} for k, v in x] for _, x in found]
        return pa.record_batch(
            [pa.array([v for v, _ in found], pa.string()), pa.array(shares, kind)], ["votes", "shares"]
        )

    counts = {r.votes: r["count"] for r in _mapped(docs, vote, "votes string").groupBy("votes").count().collect()}
    labels = label_model(counts)
    place = F.xxhash64(F.col("doc_id").cast("bigint"))
    last = docs.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    if last is None:
        return labels, Scorer(np.zeros(BUCKETS), 0.0)
    sample = _mapped(
        docs.filter(place <= last).limit(rows), describe,
        "votes string, shares array<struct<bucket:int,share:double>>",
    ).collect()
    return labels, fit([({x.bucket: x.share for x in r.shares}, labels[r.votes]) for r in sample])


def quality_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): votes, weak_label, score and keep.

    Score is the probability that the text is of good quality; texts of at least
    one half are kept.  Null texts and those without words leave nothing to judge
    and are kept.
    """
    labels, scorer = train(docs)
    model = docs.sparkSession.sparkContext.broadcast((labels, scorer))

    def judge(ids, texts):
        known, linear = model.value
        rows = [(v := votes(x), known.get(v, 0.5), linear.score(x)) for x in texts]
        keep = [s >= 0.5 or v[0] == SILENT for v, _, s in rows]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.float64(), pa.float64()))]
        return pa.record_batch([ids, *columns, pa.array(keep)], ["doc_id", "votes", "weak_label", "score", "keep"])

    return _mapped(docs, judge, "doc_id bigint, votes string, weak_label double, score double, keep boolean")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether a training corpus should keep it."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"))
