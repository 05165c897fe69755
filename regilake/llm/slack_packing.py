"""Best-fit packing of documents into training sequences by minimum bin slack.

Each sequence is filled with the combination of available lengths that leaves
the least slack, found by a subset-sum search over a bitset.  The search works
on how many pieces there are of each length, and a combination is used as often
as the counts allow.  What it needs therefore depends on the capacity, not on
the number of documents; Spark then deals the pieces out to the places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regilake.llm.common import text_bytes
from regilake.llm.token_ids import tokenizer_definition, word_encoder
from regilake.sources.storage import written

CAPACITY = 4096
#: Pieces of one length are ranked in groups of about this many rows.
RANKED_ROWS = 500_000


class Filling(NamedTuple):
    """``times`` sequences that each hold ``copies`` pieces of every listed length."""

    times: int
    copies: dict[int, int]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum comes closest to ``room`` without passing it."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            more = (reach | reach << length) & mask
            if more == reach:
                break
            reach = more
        if reach >> room:
            break
    total, copies = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            copies[length] = copies.get(length, 0) + 1
    return copies


def fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Sequences for ``counts`` pieces of each length, largest piece first."""
    left, done = dict(counts), []
    while left:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        copies = fullest({n: c for n, c in others.items() if c}, capacity - largest)
        copies[largest] = copies.get(largest, 0) + 1
        times = min(left[n] // c for n, c in copies.items())
        for n, c in copies.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
        done.append(Filling(times, copies))
    return done


def _places(done: list[Filling]) -> dict[int, np.ndarray]:
    """For each length, by rank of its pieces: first rank, times, first sequence, offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, copies in done:
        offset = 0
        for length, n in copies.items():
            rows.setdefault(length, []).append((used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def pack_lengths(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` must give the same rows each time it is read, such as a written
    table.  An empty table stays empty.  Columns called sequence_id or offset
    are replaced; others are kept.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(fillings(counts, capacity)))
    groups = max(1, -(-max(counts.values(), default=1) // RANKED_ROWS)) * 8
    extra = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*extra).alias("row"), "length").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(groups))
    )
    before = Window.partitionBy("length").orderBy("part")
    starts = (
        rows.groupBy("length", "part")
        .count()
        .withColumn("first", F.sum("count").over(before) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("length", "part").orderBy("row")
    ranked = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .select("row", "length", (F.col("first") + F.col("rank")).alias("rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (np.asarray(batch.column(k)) for k in (1, 2))
            sequence, offset = np.zeros((2, len(ranks)), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                table = places.value[int(length)]
                first, times, base, start = table[
                    np.searchsorted(table[:, 0], ranks[at], "right") - 1
                ].T
                copy, instance = np.divmod(ranks[at] - first, times)
                sequence[at] = base + instance
                offset[at] = start + copy * length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence), pa.array(offset)],
                ["row", "sequence_id", "offset"],
            )

    kind = ranked.schema["row"].dataType.simpleString()
    return ranked.mapInArrow(place, f"row {kind}, sequence_id bigint, offset bigint").select(
        "row.*", "sequence_id", "offset"
    )


_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document (doc_id, text).

    A null or empty text is one piece that holds the end id alone.
    ``tokenizer`` is the text of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * len(_PIECE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text"))
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset."""
    return pack_lengths(written(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as possible."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_definition())
