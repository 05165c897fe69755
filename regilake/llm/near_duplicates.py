"""Join of texts whose word n-grams overlap, through banded MinHash signatures.

Every text gets a short signature for each of several trees.  Its length is the
same for all texts: the longest at which similar texts meet in some tree with the
wanted probability.  Texts that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import split_words, text_bytes
from regilake.operators.components import connected_components
from regilake.operators.totals import with_group_totals
from regilake.sources.storage import written

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 20
DEPTH = 8
#: Candidate groups are compared in pairs of blocks of about this many texts.
BLOCK_TEXTS = 500
_CACHED_WORDS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, kept for reuse."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


_HASHES = _WordHashes()


def ngram_hashes(text: bytes, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.

    A text of fewer than ``n`` words is one n-gram as a whole, also one without words.
    """
    words = split_words(text)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        grams = grams * _MIX + hashes[k : k + len(grams)]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(grams ^ grams >> np.uint64(32))


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which similar texts meet in some tree with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


@lru_cache(maxsize=4)
def _orders(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7).integers(0, 1 << 32, (2, n), dtype=np.uint32)
    return draw[0], draw[1] | np.uint32(1)


def tree_prefixes(grams: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """A 64-bit key per tree of the first ``length`` minima of its signature."""
    flip, factor = _orders(trees * length)
    low = grams.astype(np.uint32)
    least = np.full(trees * length, (1 << 32) - 1, np.uint32)
    for k in range(0, len(low), 1024):
        part = low[k : k + 1024, None] ^ flip
        part *= factor
        np.minimum(least, part.min(0), out=least)
    keys = np.arange(trees, dtype=np.uint64)
    for minima in least.reshape(trees, length).T:
        keys = (keys ^ keys >> np.uint64(31)) * _MIX + minima
    return keys


def _signatures(docs: DataFrame, n: int, length: int) -> DataFrame:
    """doc_id, digest of the n-gram set, and tree prefixes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys = [], []
            for text in batch.column(1):
                grams = ngram_hashes(text.as_py(), n)
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()))
                keys.append(tree_prefixes(grams, length).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "grams", "prefixes"],
            )

    return docs.mapInArrow(sign, "id bigint, grams binary, prefixes array<bigint>")


def linked(sets: list[np.ndarray], similarity: float, rows: int) -> np.ndarray:
    """Which of all sets are similar to each of the first ``rows``, a set itself left out."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = shared[gram] > 1
    column, owner = np.cumsum(shared > 1)[gram[keep]] - 1, owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((rows, len(sets)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part[:rows] @ part.T
    alike = both >= similarity * (sizes[:rows, None] + sizes - both) - 1e-6
    alike[np.arange(rows), np.arange(rows)] = False
    return alike


def reached(links: np.ndarray, start: int) -> np.ndarray:
    """Places that ``start`` reaches through a symmetric matrix of links, itself included."""
    found = np.zeros(len(links), bool)
    found[start], new = True, np.array([start])
    while len(new):
        near = links[new].any(0) & ~found
        found |= near
        new = np.flatnonzero(near)
    return found


def _compare(n: int, similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of the texts in a pair of blocks, and for each the smallest id it is connected to."""
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        table = table.sort_by("block")
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        rows = int((table.column("block").to_numpy() == first).sum())
        sets = [ngram_hashes(x.as_py(), n) for x in table.column("text")]
        links = np.zeros((len(ids), len(ids)), bool)
        links[:rows] = linked(sets, similarity, rows)
        if first != second:
            links[:rows, :rows] = False  # compared in a task of their own
            links |= links.T
        near = np.full(len(ids), -1)
        for k in range(len(ids)):
            if near[k] < 0:
                members = reached(links, k)
                near[members] = np.flatnonzero(members)[ids[members].argmin()]
        return pa.table([pa.array(ids), pa.array(links @ copies), pa.array(ids[near])], ["id", "links", "near"])

    return compare


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, n: int = NGRAM
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, class_id, n_links and class_size.

    Two texts are linked if the Jaccard similarity of their sets of word n-grams is
    at least ``similarity``.  n_links counts a document's partners, copies
    included; linked documents share a class, named by its smallest doc_id.  Texts
    without words are copies of each other.  Ids should be unique and not null.

    Texts with the same set are compared once.  No pair of texts is ever a row:
    groups of texts that met in the forest are compared block by block inside
    tasks, which return counts and as many edges as keep the links connected.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_bytes("text").alias("text"))
    signed = written(_signatures(texts, n, prefix_length(similarity, recall)), "signatures")
    sets = with_group_totals(
        signed.select("id", "grams"),
        ["grams"],
        {"first": ("min", F.col("id")), "copies": ("sum", F.lit(1))},
        spread_by="id",
    )
    sets = written(sets.drop("grams"), "same-grams")
    firsts = sets.filter("id = first").select("id", "copies")
    prefixes = signed.join(firsts, "id").select("id", F.posexplode("prefixes").alias("tree", "prefix"))
    met = with_group_totals(prefixes, ["tree", "prefix"], {"near": ("min", F.col("id"))}, spread_by="id")
    groups = connected_components(met.filter("near < id").select("id", "near"), "id", "near")
    compared = written(_compared(texts, groups, firsts, n, similarity), "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.filter("near <> id"), "id", "near")
    found = (
        firsts.join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias("first"),
            F.coalesce("component", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    members = sets.select(F.col("id").alias("doc_id"), "first").join(found, "first").drop("first")
    return with_group_totals(members, ["class_id"], {"class_size": ("sum", F.lit(1))}, spread_by="doc_id")


def _compared(texts: DataFrame, groups: DataFrame, firsts: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links within each candidate group, compared in pairs of blocks."""
    sized = with_group_totals(groups, ["component"], {"size": ("sum", F.lit(1))}, spread_by="node")
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    members = sized.select(
        F.col("node").alias("id"),
        F.col("component").alias("group"),
        F.pmod(F.xxhash64("node"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
    )
    return (
        texts.join(members.join(firsts, "id"), "id")
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .groupBy("group", "first", "second")
        .applyInArrow(_compare(n, similarity), "id bigint, links bigint, near bigint")
    )


def document_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
