"""Secrets in texts: three plain patterns, and a linear-chain conditional random field.

The field tags tokens as the beginning of a secret, its inside or outside, from
their shape, the words around them and what the whole text is like.  It tags every
token of a text and is decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from struct import Struct
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.secret_lines import marked_lines

#: Plain patterns by kind, with the group whose length counts and its minimum.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A run of digits is taken whole, so asking for its length at once changes nothing.
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"

#: A token with the white space after it, or the white space before the first one.
PIECE = re.compile(r"^\s+|(?:[\w+-][\w+/-]*|[^\w\s])\s*")
GAP_END = re.compile(r"\s(?!\s)")
#: Tokens whose features are worked out at once, and characters of texts decoded at once.
BLOCK, GROUP = 1 << 13, 1 << 20
#: Descriptions of so many pieces are kept, if no longer than this.
KEPT, LONG = 1 << 18, 64
#: Shorter findings are not secrets.
SHORTEST = 6

BEGIN, INSIDE, OUTSIDE = 0, 1, 2
#: Scores of a place without a token, which is always outside.
NO_TOKEN = [-1e4, -1e4, 0.0]
SLOTS = 1 << 16
N_FEATURES = 22


class Span(NamedTuple):
    """A secret from character ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int


class Field(NamedTuple):
    """Weights of the random field: by feature and tag, and from tag to tag."""

    features: np.ndarray
    steps: np.ndarray


# ---------------------------------------------------------------- features


def _hash(name: str) -> int:
    return crc32(name.encode())


#: A described piece, and the name where there is no token.
ROW, NONE = Struct("15I"), _hash("none")


def _slots(name: str, *values: np.ndarray) -> np.ndarray:
    """For every token, the slot of a feature made of these values."""
    mixed = np.uint32(_hash(name))
    for value in values:
        mixed = (mixed ^ value) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(16)


def _size(n: int) -> int:
    return bisect_left((1, 3, 5, 7, 11, 15, 19, 23, 31, 39, 40, 63, 64), n)


class _Kinds(dict):
    """For str.translate: the kind of every character."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return self[code]


KINDS = _Kinds()
WORD, VOWEL = re.compile("[A-Z]?[a-z]+|[A-Z]+"), re.compile("[aeiouyàáâãäåæèéêëìíîïòóôõöøùúûüœ]", re.I)


def _parts(token: str, kinds: str) -> list[str]:
    """The words an identifier is made of; a random string gives its kind instead."""
    if len(token) == 1 and not token.isalnum():
        return [token]
    if len(token) > 40 or kinds.count("0") > 2:
        return ["random"]
    return [w.lower() for w in WORD.findall(token)[-3:]] or ["symbols"]


@lru_cache(maxsize=1 << 14)
def _shape(kinds: str, size: int, vowels: int, hexadecimal: bool) -> tuple[int, ...]:
    """Slots of what the kinds of a token's characters tell."""
    runs = re.sub(r"(.)\1+", r"\1", kinds)
    letters = kinds.count("a") + kinds.count("A")
    names = (
        f"letters {4 * vowels // max(letters, 1)} {letters * 4 // len(kinds)} {size // 3}",
        f"runs {runs[:6]}",
        f"kinds {''.join(sorted(set(kinds)))[:6]} {size}",
        f"changes {_size(len(runs))} {size}",
        f"hex {hexadecimal} {size}",
    )
    return tuple(_hash(name) >> 16 for name in names)


def _description(piece: str) -> bytes:
    """What features are made of, as numbers: width with and without white space,
    size, whether the next token is joined, name, names as a key, and own slots.

    White space alone and empty pieces stand for the lack of a token."""
    token = piece.rstrip()
    if not token:
        return ROW.pack(len(piece), 0, 0, 0, NONE, NONE, *[0] * 9)
    kinds, size = token.translate(KINDS), _size(len(token))
    names = _parts(token, kinds)
    named = [_hash(name) for name in names]
    is_key = len(token) > 2 and names[0] not in ("random", "symbols")
    keys = (*named[::-1], 0, 0)[:3] if is_key else (0, 0, 0)
    shape = _shape if len(token) <= LONG else _shape.__wrapped__
    return ROW.pack(
        len(piece), len(token), size, len(token) == len(piece), named[-1], *keys,
        *shape(kinds, size, len(VOWEL.findall(token)), not token.strip("0123456789abcdef")),
        _hash(token[:4]) >> 16, named[-1] >> 16,
    )


class _Descriptions(dict):
    """Descriptions by piece; those of short pieces are kept for a while."""

    def __missing__(self, piece: str) -> bytes:
        row = _description(piece)
        if len(piece) <= LONG:
            if len(self) >= KEPT:
                self.clear()
            self[piece] = row
        return row


DESCRIPTIONS = _Descriptions()


def _pieces(texts: list[str]) -> Iterator[list[str]]:
    """All tokens of the texts in lists of bounded length, with three blanks before each text."""
    for text in texts:
        text, start = f"\n{text}\n", 0
        yield ["", ""]
        while start < len(text):
            end = GAP_END.search(text, min(start + GROUP, len(text) - 1)).end()
            yield PIECE.findall(text, start, end)
            start = end
    yield [""]


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """For every token of the texts, in blocks: the slots of its features, the number of
    its text, and its start and end there.  Tokens of no width part the texts."""
    pieces = chain.from_iterable(_pieces(texts))
    manners = np.array([_manner(text) for text in texts], np.uint32)
    begins = np.cumsum([1] + [len(text) + 2 for text in texts])
    columns, number, place = np.zeros((15, 0), np.uint32), -1, 0
    while block := b"".join(map(DESCRIPTIONS.__getitem__, islice(pieces, BLOCK))):
        # Three tokens before a block and one after it are needed.
        columns = np.hstack([columns, np.frombuffer(block, np.uint32).reshape(-1, len(columns)).T])
        width, length, size, joined, name = columns[:5]
        keyed = np.maximum.accumulate(np.where(columns[5] > 0, np.arange(len(width)), 0))
        columns[5:8] = columns[5:8, keyed]
        numbers = number + np.cumsum((width > 0) & (length == 0))
        starts = place + np.cumsum(width, dtype=np.int64) - width

        here, before, second, third, after = (slice(3 - k, len(width) - 1 - k) for k in (0, 1, 2, 3, -1))
        size, key, of = size[here], columns[5:8, before], numbers[here]
        ties = 2 * joined[before] + joined[here]
        before, second, third, after = name[before], name[second], name[third], name[after]
        slots = [
            *columns[8:, here], _slots("joined", ties, before), _slots("joined size", ties, size),
            _slots("before", before), _slots("second", second), _slots("third", third),
            _slots("both", second, before, size // 3), _slots("after", after), _slots("between", before, after),
            _slots("manner", manners[of], size), *[_slots("key", part) for part in key],
            _slots("last key", key[0], before), _slots("sized key", key[0], size),
            _slots("kind key", key[0], columns[8, here]),
        ]
        start = starts[here] - begins[of]
        yield np.array(slots), of, start, start + length[here]
        number, place = number + int(((width > 0) & (length == 0))[:-4].sum()), int(starts[-4])
        columns = columns[:, -4:]


def _manner(text: str) -> int:
    """Whether a text reads like prose or like code."""
    marks = sum(text.count(c) for c in "={};<>_#")
    return int(np.searchsorted((1, 4, 16, 64), 1000 * marks / (len(text) + 100)))


# ---------------------------------------------------------------- training


def _sequences(examples):
    """Features, tags and mask of marked lines, padded to one length."""
    texts, secrets = zip(*examples)
    slots, numbers, starts, ends = (np.concatenate(part, axis=-1) for part in zip(*_features(texts)))
    slots, numbers, starts, ends = (part[..., starts < ends] for part in (slots, numbers, starts, ends))
    lengths = np.bincount(numbers, minlength=len(texts))
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded, tags = np.zeros((*mask.shape, N_FEATURES), np.int64), np.full(mask.shape, OUTSIDE)
    padded[mask] = slots.T
    for i, first in enumerate(np.cumsum(lengths) - lengths):
        line = slice(first, first + lengths[i])
        for a, b in secrets[i]:
            held = np.flatnonzero((a < ends[line]) & (starts[line] < b))
            tags[i, held] = INSIDE
            tags[i, held[0]] = BEGIN
    return padded, tags, mask


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(scores: np.ndarray, steps: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each tag, and expected counts of each step from tag to tag."""
    n, length, _ = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + steps[OUTSIDE]
    for t in range(1, length):
        moved = _log_sum(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
        forward[:, t] = np.where(mask[:, t, None], moved, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        moved = _log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(mask[:, t + 1, None], moved, 0)
    total = _log_sum(forward[:, -1], 1)
    tags = np.exp(forward + backward - total[:, None, None]) * mask[..., None]
    pairs = forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    counts = (np.exp(np.minimum(pairs, 0)) * mask[:, 1:, None, None]).sum(axis=(0, 1))
    counts[OUTSIDE] += tags[:, 0].sum(axis=0)
    return tags, counts


@lru_cache(maxsize=1)
def trained_field(rounds: int = 24, epochs: int = 12, rate: float = 0.3, decay: float = 1e-5) -> Field:
    """Weights that make the marked lines likely: AdaGrad on the exact gradient."""
    slots, tags, mask = _sequences(marked_lines(rounds))
    weights, steps = np.zeros((SLOTS, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -30.0
    seen, seen_steps = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(slots)), max(len(slots) // 256, 1)):
            width = int(mask[rows].sum(axis=1).max())
            here, given, held = slots[rows, :width], tags[rows, :width], mask[rows, :width]
            likely, counts = _expected(weights[here].sum(axis=2), steps, held)
            error = likely - np.eye(3)[given] * held[..., None]
            flat = np.repeat(error.reshape(-1, 3), N_FEATURES, axis=0)
            slope = np.stack([np.bincount(here.ravel(), flat[:, k], SLOTS) for k in range(3)], axis=1) / len(rows)
            slope += decay * weights
            truth = np.zeros((3, 3))
            np.add.at(truth, (given[:, :-1][held[:, 1:]], given[:, 1:][held[:, 1:]]), 1)
            np.add.at(truth, (OUTSIDE, given[:, 0]), 1)
            slope_steps = (counts - truth) / len(rows)
            slope_steps[OUTSIDE, INSIDE] = 0
            seen += slope**2
            seen_steps += slope_steps**2
            weights -= rate * slope / np.sqrt(seen)
            steps -= rate * slope_steps / np.sqrt(seen_steps)
    steps[OUTSIDE, INSIDE] = -np.inf
    return Field(weights.astype(np.float32), steps)


# ---------------------------------------------------------------- decoding


def _open_runs(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of tokens that may hold a secret; all others are outside.

    The likeliest tags would not be the likeliest if a secret scored less than none, or
    more when it ended earlier.  So what its tokens gain at most over being outside, added
    up from any of them to its end, is bounded from below."""
    stay, leave = steps[OUTSIDE, OUTSIDE], steps[:OUTSIDE, OUTSIDE]
    outside = scores[:, OUTSIDE] + stay
    sums = np.append(0, np.cumsum((scores + steps.max(axis=0))[:, :OUTSIDE].max(axis=1) - outside, dtype=np.float64))
    best = np.maximum.accumulate(sums[::-1])[::-1]
    slack = max(np.ptp(leave), leave.max() - stay) + 1e-3
    is_open = best[1:] - sums[:-1] >= -slack
    runs = np.flatnonzero(np.diff(is_open, prepend=False, append=False)).reshape(-1, 2)
    begins = scores[:, BEGIN] + steps[OUTSIDE, BEGIN] - outside + best[1:] - sums[1:] + leave.max() - stay >= -1e-3
    counts = np.append(0, np.cumsum(begins))
    return runs[counts[runs[:, 1]] > counts[runs[:, 0]]]


def _best_tags(scores: list[list[float]], steps: list[list[float]]) -> list[int]:
    """The likeliest tags of a stretch, by Viterbi's algorithm."""
    best = [s + t for s, t in zip(scores[0], steps[OUTSIDE])]
    back = []
    for here in scores[1:]:
        came, now = [], []
        for tag in range(3):
            options = [best[k] + steps[k][tag] for k in range(3)]
            k = options.index(max(options))
            came.append(k)
            now.append(options[k] + here[tag])
        back.append(came)
        best = now
    tags = [best.index(max(best))]
    for came in reversed(back):
        tags.append(came[tags[-1]])
    return tags[::-1]


def tagged_secrets_of(texts: list[str], field: Field) -> list[list[Span]]:
    """For each text, the secrets that the random field finds; every token is tagged."""
    found: list[list[Span]] = [[] for _ in texts]
    parts = []
    for slots, *places in _features(texts):
        scores = sum(field.features.take(slot, axis=0) for slot in slots)
        scores[places[1] == places[2]] = NO_TOKEN
        parts.append((scores, *places))
    scores, *places = (np.concatenate(part) for part in zip(*parts))
    steps = field.steps.tolist()
    for a, b in _open_runs(scores, field.steps):
        tags = _best_tags([*scores[a:b].tolist(), NO_TOKEN], steps)
        for tag, number, start, end in zip(tags, *(place[a:b].tolist() for place in places)):
            if tag == BEGIN:
                found[number].append(Span(TAGGED, start, end))
            elif tag == INSIDE:
                found[number][-1] = found[number][-1]._replace(end=end)
    return [[s for s in spans if s.end - s.start >= SHORTEST] for spans in found]


def tagged_secrets(text: str, field: Field) -> list[Span]:
    """Secrets that the random field finds in one text."""
    return tagged_secrets_of([text], field)[0]


def secrets_in(text: str, tagged: list[Span]) -> list[Span]:
    """All secrets of a text: every match of the plain patterns, and the tagged ones
    apart from them; by place, then kind."""
    plain = [
        Span(kind, *m.span())
        for kind, (pattern, group, least) in PATTERNS.items()
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    plain.sort(key=lambda s: s.start)
    taken = sorted((s.start, s.end) for s in plain)
    more, k, reach = [], 0, -1
    for span in tagged:
        while k < len(taken) and taken[k][0] < span.end:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= span.start:
            more.append(span)
    return sorted(plain + more, key=lambda s: s.start)


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about GROUP characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= GROUP:
            yield group
            group, held = [], 0
    if group:
        yield group


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def document_secrets_found(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans``, an array of kind, start and end by place.

    Places count code points.  Null and empty texts have no spans; repeated rows and
    null ids stay.  Other columns are ignored, so their names cannot clash.
    """
    field = trained_field()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [s._asdict() for s in secrets_in(text, tagged)]
                for texts in _groups(text.as_py() or "" for text in batch.column(1))
                for text, tagged in zip(texts, tagged_secrets_of(texts, field))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], names=["id", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by plain pattern and where all of them stand."""
    found = document_secrets_found(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TAGGED)
    return found.select("doc_id", *[counted(kind) for kind in PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
