"""Katz backoff language model: Good-Turing discounts, exactly normalised backoff weights.

The counts live in partitioned tables.  Documents are gathered into blocks, and
a block asks for each of its distinct words and word pairs once: every question
goes to the partition that holds the entry, is counted there together with those
of all other blocks, and the total comes back.  So a frequent pair travels once
per block instead of once per occurrence, and no task needs the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regilake.llm.common import split_tokens, text_bytes
from regilake.sources.storage import written

#: Counts above this are taken as they are; smaller ones are discounted.
DISCOUNTED = 5
BLOCK_BYTES = 16 << 20
PART_TOKENS = 2_000_000
#: A word with more than this share of all tokens has its pairs spread over all partitions.
FREQUENT_SHARE = 1 / 1000
#: Stands for the end of a text; no word contains white space.
END = xxhash.xxh64_intdigest(b"\n")


class Discounts(NamedTuple):
    """Totals of one order of the model; ``factors[c]`` scales a count of c."""

    tokens: int
    distinct: int
    factors: np.ndarray
    #: What the discounts take from all entries together.
    free: float


def good_turing(tokens: int, distinct: int, seen: list[int]) -> Discounts:
    """Discounts from how many entries were seen 1, 2, ... DISCOUNTED + 1 times.

    Counts of counts that give no usable discount, as in very small corpora,
    take half a count from each entry instead.
    """
    count = np.arange(1, DISCOUNTED + 1)
    factors = (count - 0.5) / count
    if all(seen):
        tail = (DISCOUNTED + 1) * seen[-1] / seen[0]
        ratio = (count + 1) * np.array(seen[1:]) / (count * np.array(seen[:-1], float))
        if tail < 1 and ((ratio > tail) & (ratio < 1)).all():
            factors = (ratio - tail) / (1 - tail)
    free = float((count * (1 - factors)) @ seen[:-1])
    return Discounts(tokens, distinct, np.concatenate(([0.0], factors, [1.0])), free)


def discounted(counts: np.ndarray, total, free, model: Discounts) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of entries seen ``counts`` times of ``total``, and what is left to all others.

    ``free`` is what the discounts take from the ``total``; at least half a count
    is set free, so unseen entries never get a probability of zero.
    """
    kept = counts * model.factors[np.minimum(counts, DISCOUNTED + 1)]
    left = np.maximum(free, 0.5)
    return kept * (total - left) / (total - free) / total, left / total


def word_probability(counts: np.ndarray, model: Discounts) -> tuple[np.ndarray, float]:
    """Unigram probabilities of known words, and the one that all unknown words share."""
    if not model.tokens:
        return np.zeros(len(counts)), 1.0
    return discounted(counts, model.tokens, model.free, model)


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash, rising with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on, compressed."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )


def _schema(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


_I, _B, _F = pa.int64(), pa.binary(), pa.float64()
_WORD = pa.struct([("word", _I), ("total", _I)])
_FIRST = pa.struct([("word", _I), ("few", pa.list_(_I)), ("followed", _F)])
_BLOCK = _schema(block=_I, n_tokens=_I, docs=pa.list_(_I), sizes=_B, held=_B, words=_B, tokens=_B)
_WORDS = _schema(block=_I, part=_I, words=_B, counts=_B)
_WORD_TOTALS = _schema(block=_I, part=_I, counts=_B, seen=_B, top=pa.list_(_WORD))
_PAIRS = _schema(block=_I, part=_I, firsts=_B, sizes=_B, seconds=_B, counts=_B, alone=_B)
_PAIR_TOTALS = _schema(block=_I, part=_I, counts=_B, few=_B, followed=_B, seen=_B, shared=pa.list_(_FIRST))
_SCORE = _schema(
    doc_id=_I, held_out=pa.bool_(), n_tokens=_I, n_known=_I, train_tokens=_I,
    base_score=_F, score=_F,
)


def token_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of documents (doc_id, text): hashes of distinct words, and tokens as places among them."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, places, size = [], {b"\n": 0}, 0
        for batch in batches:
            for doc_id, held, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                words = split_tokens(text.as_py())
                words.append(b"\n")
                ids = (places.setdefault(w, len(places)) for w in words)
                docs.append((doc_id, held, np.fromiter(ids, np.uint32, len(words))))
                size += len(text.as_buffer())
                if size >= BLOCK_BYTES:
                    yield _batch(_BLOCK, [_block(number, docs, places)])
                    number, docs, places, size = number + 1, [], {b"\n": 0}, 0
        if docs:
            yield _batch(_BLOCK, [_block(number, docs, places)])

    rows = docs.select(
        F.col("doc_id").cast("bigint"), held_out.alias("held"), text_bytes("text").alias("text")
    )
    return rows.mapInArrow(gather, from_arrow_schema(_BLOCK))


def _block(number: int, docs: list[tuple[int, bool, np.ndarray]], places: dict[bytes, int]) -> tuple:
    ids, held, tokens = zip(*docs)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
    sizes = np.array([len(x) for x in tokens])
    return (
        number, int(sizes.sum()), ids, pack(sizes), pack(np.array(held, bool)),
        pack(hashes), pack(np.concatenate(tokens)),
    )


class _Block:
    """One row of ``token_blocks`` as arrays; words are sorted hashes, tokens places among them."""

    def __init__(self, table: pa.Table):
        def numbers(name: str, kind) -> np.ndarray:
            return unpack(table.column(name)[0].as_buffer(), kind)

        self.number = table.column("block")[0].as_py()
        self.docs = table.column("docs")[0].values
        self.sizes, self.held = numbers("sizes", np.int64), numbers("held", bool)
        # Frequent words come first in a text, so stored places are mostly small.
        self.words, place = np.unique(numbers("words", np.uint64), return_inverse=True)
        self.tokens = place[numbers("tokens", np.uint32)]
        self.learnt = np.repeat(~self.held, self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs as first * words + second, and each token's place among them.

        A text starts after the end of another.
        """
        before = np.roll(self.tokens, 1)
        before[np.cumsum(self.sizes) - self.sizes] = np.searchsorted(self.words, np.uint64(END))
        return np.unique(before * len(self.words) + self.tokens, return_inverse=True)


def _word_questions(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = _Block(pa.Table.from_batches([batch.slice(k, 1)]))
                counts = np.bincount(block.tokens[block.learnt], minlength=len(block.words))
                edges = np.searchsorted(_places(block.words, parts), np.arange(parts + 1))
                yield _batch(_WORDS, [
                    (block.number, part, pack(block.words[a:b]), pack(counts[a:b]))
                    for part, (a, b) in enumerate(zip(edges, edges[1:])) if a < b
                ])
    return ask


def _seen(counts: np.ndarray) -> bytes:
    """Sum, number above 0, and numbers of 1, 2, ... DISCOUNTED + 1."""
    few = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return np.array([counts.sum(), (counts > 0).sum(), *few[1:-1]], np.int64).tobytes()


def _joined(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's numbers in one array, and where each row's begin."""
    rows = [unpack(x.as_buffer(), kind) for x in table.column(name)]
    return np.concatenate(rows), np.cumsum([0, *map(len, rows)])


def _keys(table: pa.Table) -> Iterator[tuple[int, int]]:
    return zip(table.column("block").to_pylist(), table.column("part").to_pylist())


def _word_totals(table: pa.Table) -> pa.Table:
    words, edges = _joined(table, "words", np.uint64)
    counts, _ = _joined(table, "counts", np.int64)
    words, place = np.unique(words, return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)
    answers, seen = totals[place], _seen(totals)
    often = totals > totals.sum() * FREQUENT_SHARE
    top = [{"word": w, "total": n} for w, n in zip(words[often].view(np.int64), totals[often])]
    return pa.Table.from_batches([_batch(_WORD_TOTALS, [
        (block, part, pack(answers[a:b]), None if k else seen, [] if k else top)
        for k, ((block, part), a, b) in enumerate(zip(_keys(table), edges, edges[1:]))
    ])])


def _totals(answers: DataFrame) -> Discounts:
    """The discounts, from one row of sums per partition."""
    zero = np.zeros(DISCOUNTED + 3, np.int64)
    rows = answers.filter("seen is not null").select("seen").toLocalIterator()
    tokens, distinct, *seen = sum((np.frombuffer(r.seen, np.int64) for r in rows), zero).tolist()
    return good_turing(tokens, distinct, seen)


def _frequent(answers: DataFrame, words: Discounts) -> np.ndarray:
    """Sorted hashes of words with more than FREQUENT_SHARE of all tokens: at most 1000."""
    top = answers.select(F.explode("top").alias("x")).select("x.*")
    rows = top.filter(F.col("total") > words.tokens * FREQUENT_SHARE).collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def _answers(table: pa.Table, name: str, kind) -> np.ndarray:
    """All partitions' answers to a block, in the order of its questions."""
    order = np.argsort(table.column("part").to_numpy())
    return np.concatenate([unpack(table.column(name)[int(k)].as_buffer(), kind) for k in order])


class _Asked(NamedTuple):
    """A block's distinct pairs in the order in which the partitions are asked."""

    order: np.ndarray
    part: np.ndarray
    first: np.ndarray
    second: np.ndarray
    #: Where a first word's run of pairs starts within a partition.
    runs: np.ndarray


def _asked(block: _Block, pairs: np.ndarray, frequent: np.ndarray, parts: int) -> _Asked:
    """Pairs lie where their first word does, those of frequent first words where the second does."""
    first, second = np.divmod(pairs, len(block.words))
    part = _places(block.words[np.where(np.isin(block.words, frequent)[first], second, first)], parts)
    order = np.argsort(part, kind="stable")
    part, first, second = part[order], first[order], second[order]
    new = np.diff(part, prepend=-1).astype(bool) | np.diff(first, prepend=-1).astype(bool)
    return _Asked(order, part, first, second, np.flatnonzero(new))


def _pair_questions(frequent: np.ndarray, parts: int):
    def ask(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, counts = _Block(blocks), _answers(answers, "counts", np.int64)
        pairs, place = block.pairs()
        learnt = np.bincount(place[block.learnt], minlength=len(pairs))
        asked = _asked(block, pairs, frequent, parts)
        learnt = learnt[asked.order].astype(np.uint32)
        sizes = np.diff(asked.runs, append=len(pairs)).astype(np.uint32)
        # The first 48 bits tell the followers of one word apart.
        seconds = block.words[asked.second].view(np.uint8).reshape(-1, 8)[:, 2:]
        alone, rows = counts[asked.second], []
        edges = np.searchsorted(asked.part, np.arange(parts + 1))
        runs = np.searchsorted(asked.runs, edges)
        for part, (a, b, c, d) in enumerate(zip(edges, edges[1:], runs, runs[1:])):
            if a < b:
                rows.append((
                    block.number, part, pack(block.words[asked.first[asked.runs[c:d]]]),
                    pack(sizes[c:d]), pack(seconds[a:b]), pack(learnt[a:b]), pack(alone[a:b]),
                ))
        return pa.Table.from_batches([_batch(_PAIRS, rows)])
    return ask


def _pair_totals(words: Discounts, frequent: np.ndarray):
    def total(table: pa.Table) -> pa.Table:
        """Totals of a partition's pairs; per first word, its rare pairs and the chance of its followers."""
        asked, runs = _joined(table, "firsts", np.uint64)
        sizes, _ = _joined(table, "sizes", np.uint32)
        seconds, _ = _joined(table, "seconds", np.uint8)
        counts, edges = _joined(table, "counts", np.uint32)
        alone, _ = _joined(table, "alone", np.int64)
        firsts, place = np.unique(asked, return_inverse=True)
        first = np.repeat(place, sizes)
        key = np.zeros((len(counts), 8), np.uint8)
        key[:, 2:] = seconds.reshape(-1, 6)
        key = key.view(np.uint64).ravel() ^ (firsts * np.uint64(0x9E3779B97F4A7C15))[first]
        _, one, pair = np.unique(key, return_index=True, return_inverse=True)
        totals = np.bincount(pair, counts).astype(np.int64)
        known = totals > 0
        owner, known_totals = first[one][known], totals[known]
        followed = np.bincount(owner, word_probability(alone[one][known], words)[0], len(firsts))
        few = np.stack([
            np.bincount(owner[known_totals == c], minlength=len(firsts))
            for c in range(1, DISCOUNTED + 1)
        ], 1).astype(np.uint32)
        shared = [
            {"word": w, "few": x.tolist(), "followed": f}
            for w, x, f, often in zip(firsts.view(np.int64), few, followed, np.isin(firsts, frequent))
            if often
        ]
        answers, seen = totals[pair].astype(np.uint32), _seen(totals)
        return pa.Table.from_batches([_batch(_PAIR_TOTALS, [
            (block, part, pack(answers[a:b]), pack(few[place[c:d]]), pack(followed[place[c:d]]),
             None if k else seen, [] if k else shared)
            for k, ((block, part), a, b, c, d) in enumerate(
                zip(_keys(table), edges, edges[1:], runs, runs[1:]))
        ])])
    return total


def _shared(answers: DataFrame) -> dict[int, tuple[np.ndarray, float]]:
    """Rare pairs and followers' chance of each frequent first word, over all partitions."""
    rows = answers.select(F.explode("shared").alias("x")).select("x.*").groupBy("word").agg(
        *[F.sum(F.col("few")[c]).alias(f"few{c}") for c in range(DISCOUNTED)],
        F.sum("followed").alias("followed"),
    )
    return {w: (np.array(few), followed) for w, *few, followed in rows.collect()}


def _scores(words: Discounts, pairs_model: Discounts, frequent: np.ndarray, shared: dict, parts: int):
    taken = np.arange(1, DISCOUNTED + 1) * (1 - pairs_model.factors[1:-1])

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(blocks)
        of_words = answers.filter(pa.compute.is_null(answers.column("few")))
        of_pairs = answers.filter(pa.compute.is_valid(answers.column("few")))
        counts = _answers(of_words, "counts", np.int64)
        chance, unknown = word_probability(counts, words)
        chance = np.where(counts > 0, chance, unknown)
        pairs, place = block.pairs()
        asked = _asked(block, pairs, frequent, parts)
        few, followed = np.zeros((len(counts), DISCOUNTED)), np.zeros(len(counts))
        owner = asked.first[asked.runs]
        few[owner] = _answers(of_pairs, "few", np.uint32).reshape(-1, DISCOUNTED)
        followed[owner] = _answers(of_pairs, "followed", np.float64)
        for k in np.flatnonzero(np.isin(block.words, frequent)):
            few[k], followed[k] = shared.get(int(block.words[k].view(np.int64)), (0, 0.0))
        seen = _answers(of_pairs, "counts", np.uint32).astype(np.int64)
        total, free = counts[asked.first], (few @ taken)[asked.first]
        with np.errstate(all="ignore"):
            direct, left = discounted(seen, total, free, pairs_model)
            backoff = left / (1 - followed[asked.first])
        # A first word that was never learnt leaves everything to the single words.
        value = np.where(seen > 0, direct, np.where(total > 0, backoff, 1.0) * chance[asked.second])
        by_pair = np.empty(len(pairs))
        by_pair[asked.order] = np.log10(value)
        starts = np.cumsum(block.sizes) - block.sizes
        base = np.log10((counts + 1) / (words.tokens + words.distinct + 1))
        return pa.table([
            block.docs, pa.array(block.held), pa.array(block.sizes),
            np.add.reduceat((counts > 0)[block.tokens].astype(np.int64), starts),
            np.full(len(starts), words.tokens), np.add.reduceat(base[block.tokens], starts),
            np.add.reduceat(by_pair[place], starts),
        ], schema=_SCORE)
    return score


def katz_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text) under a bigram model.

    The model learns from the rows for which ``held_out`` is false.  A text is its
    words and an end; the first word follows the end of another text.  A null text
    equals an empty one, which has the end alone.  If nothing is learnt, every
    word has probability 1.  Rows that share an id are scored separately.
    """
    blocks = written(token_blocks(docs, held_out), "token-blocks")
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(8, -(-tokens // PART_TOKENS))
    by_block = blocks.groupBy("block")
    word_questions = blocks.mapInArrow(_word_questions(parts), from_arrow_schema(_WORDS))
    word_answers = written(
        word_questions.groupBy("part").applyInArrow(_word_totals, from_arrow_schema(_WORD_TOTALS)),
        "word-totals",
    )
    words = _totals(word_answers)
    frequent = _frequent(word_answers, words)
    pair_questions = by_block.cogroup(word_answers.groupBy("block")).applyInArrow(
        _pair_questions(frequent, parts), from_arrow_schema(_PAIRS)
    )
    pair_answers = written(
        pair_questions.groupBy("part").applyInArrow(
            _pair_totals(words, frequent), from_arrow_schema(_PAIR_TOTALS)
        ),
        "pair-totals",
    )
    pairs = _totals(pair_answers)
    answers = pair_answers.select("block", "part", "counts", "few", "followed").unionByName(
        word_answers.select("block", "part", "counts"), allowMissingColumns=True
    )
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _scores(words, pairs, frequent, _shared(pair_answers), parts), from_arrow_schema(_SCORE)
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, one in seven of them held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return katz_scores(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), F.coalesce(held_out, F.lit(False))
    )
