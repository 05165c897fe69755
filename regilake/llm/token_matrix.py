"""Packed matrices of token ids, by best-fit-decreasing over a capacity segment tree.

Every task packs the documents it reads, pool by pool, without a shuffle.  A
packed row holds whole documents or pieces of documents longer than a row;
cumulative lengths say where segments start and positions restart there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regilake.llm.common import text_bytes
from regilake.llm.token_ids import END_ID, tokenizer_definition, word_encoder

ROW_TOKENS = 4096
#: Ids that a task gathers before it packs them: 16 MB of memory.
POOL_TOKENS = 1 << 23


class CapacityTree:
    """Open rows by the room left in them, with a search for the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += n
            at >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``length``, and that room."""
        at = length + self.size
        while not self.open[at]:
            while at & 1:  # a right child: what is larger lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.size
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of indexes into ``lengths``, each row's sum at most ``capacity``."""
    tree, rows = CapacityTree(capacity), []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        row, room = tree.take(lengths[k]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        tree.put(row, room - lengths[k])
    return rows


_ROW = pa.schema(
    [
        ("row_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("cu_lengths", pa.list_(pa.int32())),
        ("ids", pa.binary()),
        ("positions", pa.binary()),
    ]
)


def id_type(tokenizer: str) -> str:
    """16 bits where all ids of the tokenizer fit, else 32."""
    largest = max([END_ID, *Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values()])
    return "<u2" if largest < 1 << 16 else "<u4"


def token_matrix(
    docs: DataFrame,
    tokenizer: str,
    row_tokens: int = ROW_TOKENS,
    pool_tokens: int = POOL_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Rows of ``row_tokens`` ids that hold every token of ``docs`` (doc_id, text) once.

    ``row_tokens`` may be up to 65,536.  Columns: row_id; doc_ids and starts, the document of each segment and the number of
    its ids that went before; cu_lengths, from 0 to the number of ids used; ids
    as little-endian unsigned numbers of ``id_type(tokenizer)``; positions as such
    numbers of 16 bits, counting from 0 in each segment.  Ids after the last segment are ``pad_id`` at
    position 0.  A null or empty text has the end id alone.
    """
    if row_tokens > 1 << 16:
        raise ValueError(f"positions in rows of {row_tokens} tokens do not fit 16 bits")
    kind = id_type(tokenizer)
    if not 0 <= pad_id <= np.iinfo(kind).max:
        raise ValueError(f"pad_id {pad_id} does not fit the ids' type {kind}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, count = word_encoder(shared.value), np.arange(row_tokens, dtype="<u2")
        next_id = TaskContext.get().partitionId() << 40

        def matrix(pool: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = []
            for members in best_fit_decreasing([len(x[2]) for x in pool], row_tokens):
                parts = [pool[k] for k in members]
                ends = np.cumsum([0, *(len(x[2]) for x in parts)])
                ids = np.full(row_tokens, pad_id, kind)
                positions = np.zeros(row_tokens, "<u2")
                ids[: ends[-1]] = np.concatenate([x[2] for x in parts])
                positions[: ends[-1]] = np.concatenate([count[: len(x[2])] for x in parts])
                doc_ids, starts, _ = zip(*parts)
                rows.append((next_id, doc_ids, starts, ends, ids.tobytes(), positions.tobytes()))
                next_id += 1
                if len(rows) == 500:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

        pool, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()).astype(kind)
                for start in range(0, len(ids), row_tokens):
                    pool.append((doc_id, start, ids[start : start + row_tokens]))
                held += len(ids)
                if held >= pool_tokens:
                    yield from matrix(pool)
                    pool, held = [], 0
        yield from matrix(pool)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text"))
    return texts.mapInArrow(
        pack,
        "row_id bigint, doc_ids array<bigint>, starts array<bigint>, cu_lengths array<int>,"
        " ids binary, positions binary",
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), _ROW)], schema=_ROW
    )


def document_token_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment lengths and positions."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_matrix(docs, tokenizer_definition())
