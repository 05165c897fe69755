"""Benchmark passages in training text, found with a generalised suffix automaton.

The automaton holds every word sequence of the test items.  A document's words
stream through it; the length of the longest item passage that ends at each word
tells where windows of the items occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import split_words, text_bytes
from regilake.sources.storage import written

WINDOW = 13
#: Test items are searched in groups of about this many bytes of text, so an
#: automaton never needs more than some 100 MB however many items there are.
AUTOMATON_BYTES = 1 << 20
_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


class PassageAutomaton:
    """Suffix automaton over the words of many items.

    ``window`` consecutive words of an item make a window; an item with fewer
    words is one window as a whole, an item without words is none.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        kept = []
        for item, words in items:
            if words:
                ids = [self.words.setdefault(w, len(self.words)) for w in words]
                kept.append((item, ids))
                last = 0
                for word in ids:
                    last = self._extend(last, word)
        self.shortest = min([window, *(len(ids) for _, ids in kept)])
        self._mark(kept)

    def _extend(self, last: int, word: int) -> int:
        """The state of the item read so far plus ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._clone(last, word, known)
        state = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            exact = self.length[known] == self.length[at] + 1
            self.link[state] = known if exact else self._clone(at, word, known)
        return state

    def _state(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, at: int, word: int, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        """Note at each state which items' windows end there."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        #: The state that holds the last ``window`` words of a state's passages.
        self.full = [0] * len(self.next)
        for v in order:
            up = self.link[v]
            if self.length[v] >= self.window:
                self.full[v] = self.full[up] if self.length[up] >= self.window else v
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, ids in items:
            v = 0
            for n, word in enumerate(ids, 1):
                v = self.next[v][word]
                if n >= self.window:
                    self.owners.setdefault(self.full[v], set()).add(item)
            if len(ids) < self.window:
                self.short.setdefault(v, {}).setdefault(len(ids), set()).add(item)
        #: The nearest state up the suffix links, itself included, that ends a short item.
        self.ends = [0] * len(self.next)
        for v in order:
            self.ends[v] = v if v in self.short else self.ends[self.link[v]]

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items of those windows."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        hit, found = np.zeros(len(ids), bool), set()
        # A window lies between two words that no item has.
        gaps = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            first = int(gaps[k]) + 1
            self._follow(ids[first : gaps[k + 1]].tolist(), hit[first:], found)
        return hit, found

    def _follow(self, ids: list[int], hit: np.ndarray, found: set[str]) -> None:
        moves, link, length = self.next, self.link, self.length
        v = matched = 0
        for i, word in enumerate(ids, 1):
            while (to := moves[v].get(word)) is None:
                v = link[v]
                matched = length[v]
            v, matched = to, matched + 1
            if matched >= self.window:
                hit[i - self.window : i] = True
                found |= self.owners[self.full[v]]
            end = self.ends[v]
            while end:
                for n, items in self.short[end].items():
                    if n <= matched:
                        hit[i - n : i] = True
                        found |= items
                end = self.ends[link[end]]


def cut_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """``text`` without the words from each span's start up to, not including, its end."""
    places = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*parts, text[at:]])


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]


_FOUND = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _search(docs: DataFrame, automaton: PassageAutomaton) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"id": batch.column(0), "n_words": [], "spans": [], "items": []}
            for text in batch.column(1):
                words = split_words(text.as_py())
                hit, found = shared.value.find(words)
                rows["n_words"].append(len(words))
                rows["spans"].append(
                    [{"start": a, "end": b} for a, b in _spans(hit)] if found else []
                )
                rows["items"].append(sorted(found))
            yield pa.RecordBatch.from_pydict(rows, _FOUND)

    return docs.mapInArrow(
        scan,
        "id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>",
    )


def benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, spans of words hit, items found.

    ``items`` has item_id and text.  Words are lower-cased runs of letters and
    digits.  Null or empty texts have no words; without items nothing is hit.
    Items that share an id count as one.  Items beyond ``automaton_bytes`` are
    searched group by group, each in a pass of its own, and the spans are joined.
    Rows with a null id or one that others have too stay rows of their own.
    """
    items = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        text_bytes("text").alias("text"),
    )
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = max(1, -(-size // automaton_bytes))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_bytes("text").alias("text"))
    if groups > 1:
        # Written, so that every pass sees the same keys.
        keyed = written(texts.withColumn("key", F.monotonically_increasing_id()), "keyed-texts")
        texts = keyed.select(F.col("key").alias("id"), "text")
    found = []
    for k in range(groups):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == k)
        rows = [(r.item, split_words(bytes(r.text))) for r in part.toLocalIterator()]
        found.append(_search(texts, PassageAutomaton(rows, window)))
    if groups == 1:
        return found[0].withColumnRenamed("id", "doc_id")
    merged = _merged([written(x, "passages") for x in found]).withColumnRenamed("id", "key")
    ids = keyed.select("key", F.col("id").alias("doc_id"))
    return ids.join(merged, "key").select("doc_id", "n_words", "spans", "items")


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per id from the rows of all groups of items; ids are unique."""
    rows = parts[0].withColumn("part", F.lit(0))
    for k, part in enumerate(parts[1:], 1):
        rows = rows.unionByName(part.filter("size(items) > 0").withColumn("part", F.lit(k)))
    per_doc = rows.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = """aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        case when size(done) > 0 and element_at(done, -1).end >= s.start
             then concat(slice(done, 1, size(done) - 1), array(named_struct(
                 'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))))
             else concat(done, array(s)) end)"""
    return per_doc.withColumn("spans", F.expr(joined))


def contamination(passages: DataFrame) -> DataFrame:
    """Adds n_hit and contaminated: at least a twentieth of the words was hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return passages.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def without_passages(docs: DataFrame, passages: DataFrame, longest: int = WINDOW) -> DataFrame:
    """``docs`` with spans of at least ``longest`` words cut from the texts."""

    @F.udf("string")
    def cut(text, spans):
        if text is None or not spans:
            return text
        long = [(s["start"], s["end"]) for s in spans if s["end"] - s["start"] >= longest]
        return cut_spans(text.encode(), long).decode()

    spans = passages.filter("size(items) > 0").select("doc_id", F.col("spans").alias("_spans"))
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("text", cut("text", "_spans")).select(*docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = benchmark_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )
    return contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
