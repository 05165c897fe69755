"""CSV records whose quoted fields contain line breaks, read by many tasks per file.

A line feed ends a record only outside quotes, which depends on every quote before
it.  So each file is cut into chunks of bytes and read twice.  The first pass counts
quotes and line feeds by chunk; sums over the chunks before tell each chunk whether it
begins inside quotes and how many lines and records precede it.  In the second pass a
task reads the records that begin in its chunks, the last one beyond the chunk's end.
The text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regilake.functions.parsing import csv_values, decode_line
from regilake.schemas import COMPANIES
from regilake.sources.archive_files import archive_file_listing, open_location
from regilake.sources.archives import dealt_out

CHUNK_BYTES = 16 << 20
QUOTE, LINE_FEED = 34, 10


def _line_feeds(data: bytes, inside: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Where line feeds stand, which of them end a record, and the number of quotes;
    ``inside`` says whether the data begins inside quotes."""
    codes = np.frombuffer(data, np.uint8)
    quotes, feeds = np.flatnonzero(codes == QUOTE), np.flatnonzero(codes == LINE_FEED)
    return feeds, (np.searchsorted(quotes, feeds) + inside) % 2 == 0, len(quotes)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            fs, inner = open_location(row["path"])
            with fs.open_input_file(inner) as file:
                feeds, ends, quotes = _line_feeds(file.read_at(row["size"], row["start"]), False)
            row |= {"quotes": quotes, "feeds": len(feeds), "ends": int(ends.sum())}
        yield pa.RecordBatch.from_pylist(rows, schema=_COUNTS)


_COUNTS = pa.schema([("path", pa.string()), *[(name, pa.int64()) for name in ("start", "size", "quotes", "feeds", "ends")]])


def file_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of ``files`` (path, length) with what precedes each: ``inside`` quotes or
    not, ``lines`` and ``records`` that ended before it."""
    last = F.greatest(F.col("length") - 1, F.lit(0))
    cut = files.select("path", "length", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_bytes))).alias("start")).select(
        "path", "start", F.least(F.lit(chunk_bytes), F.col("length") - F.col("start")).alias("size")
    )
    types = "path string, start bigint, size bigint, quotes bigint, feeds bigint, ends bigint"
    counts = dealt_out(cut, "path", "start").mapInArrow(_counted, types)
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)

    def preceding(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    entered = counts.select("*", (preceding("quotes") % 2 == 1).alias("inside"), preceding("feeds").alias("lines"))
    # A chunk that begins inside quotes ends records where it would not otherwise.
    ends = F.when(F.col("inside"), F.col("feeds") - F.col("ends")).otherwise(F.col("ends"))
    return entered.withColumn("ends", ends).select("path", "start", "size", "inside", "lines", preceding("ends").alias("records"))


def _chunk_records(row: dict) -> tuple[list[int], list[int], list[bytes]]:
    """Numbers, first lines and bytes of the records that begin in a chunk."""
    fs, inner = open_location(row["path"])
    with fs.open_input_file(inner) as file:
        data = file.read_at(row["size"], row["start"])
        feeds, ends, quotes = _line_feeds(data, row["inside"])
        starts = (feeds[ends] + 1).tolist()
        lines = (np.flatnonzero(ends) + row["lines"] + 2).tolist()
        numbers = list(range(row["records"] + 2, row["records"] + 2 + len(starts)))
        if row["start"] == 0:
            starts, lines, numbers = [0, *starts], [1, *lines], [1, *numbers]
        if not starts:
            return [], [], []
        tail, at, inside = [data[starts[-1]:]], row["start"] + len(data), (quotes + row["inside"]) % 2 == 1
        while more := file.read_at(1 << 16, at):
            feeds, ends, quotes = _line_feeds(more, inside)
            if ends.any():
                tail.append(more[: feeds[ends][0]])
                break
            tail.append(more)
            at, inside = at + len(more), (quotes + inside) % 2 == 1
    records = [data[a : b - 1] for a, b in zip(starts, starts[1:])]
    return numbers, lines, [*records, b"".join(tail)]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            numbers, lines, records = _chunk_records(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * len(records), pa.string()), pa.array(numbers, pa.int64()),
                 pa.array(lines, pa.int64()), pa.array(records, pa.binary())],
                names=["path", "record", "first_line", "conteudo"],
            )


def multiline_records(spark: SparkSession, folder: str, names: Sequence[str], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records of all files under ``folder``: path, ``record``, ``first_line``, ``names``.

    ``record`` is the record's place in its file and ``first_line`` the physical line
    it begins on, both from 1.  Fields bind to ``names`` by position as text, kept
    exactly: an empty field is the empty string, a missing one null, and further ones
    are dropped.  A blank line outside quotes counts as a record but gives no row.
    Where the chunks end makes no difference.
    """
    files = archive_file_listing(spark, folder, recursive=True).select("path", "length").where("length > 0")
    chunks = dealt_out(file_chunks(files, chunk_bytes), "path", "start")
    found = chunks.mapInArrow(_records, "path string, record bigint, first_line bigint, conteudo binary")
    line = F.col("_line")
    split = found.withColumn("_line", decode_line("conteudo")).where(line != "").withColumn("_values", csv_values(line))
    fields = [F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(names)]
    return split.select("path", "record", "first_line", *fields)


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Company records of the files under ``root``; ``arquivo`` is a file's path within it."""
    records = multiline_records(spark, root, COMPANIES.fields)
    within = F.regexp_extract("path", r"(cnpjs/[^/]+/[^/]+/[^/]+)\z", 1)
    return records.select(within.alias("arquivo"), "record", "first_line", *COMPANIES.fields)
