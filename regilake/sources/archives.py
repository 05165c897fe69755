"""Landed ZIP archives: selection by path, member listing and unpacking.

Archives are rows of a binary file listing (``path``, ``modification_time``,
``length``, ``content``), as ``spark.read.format("binaryFile")`` produces them
or as a stored table of that shape.  Selecting archives parses dataset,
month and page from the path with built-in expressions, so filters on them
are ordinary column predicates.

Spark has no ZIP reader, so unpacking runs Python's ``zipfile`` on the
executors through ``mapInArrow``: each task opens the archives of its own
input split, streams every member in bounded chunks and emits Arrow batches
of at most ``batch_lines`` lines, so memory stays bounded by the chunk size
and one archive's bytes, never by a member's line count.  A ZIP stream
cannot be split, so one archive is unpacked by one task; the lines are then
written as bronze files of bounded size so every later stage reads them in
parallel.  For archives stored as files, ``regilake.sources.archive_files``
reads them by path instead and unpacks each member in its own task.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.functions.dates import month_from_path
from regilake.schemas import BRONZE_LINES, DATASETS, dataset

ARCHIVE_NAME = r"(?:^|/)([A-Za-z]+)([0-9]+)\.zip$"
PREFIX_TO_DATASET = {spec.archive_prefix: spec.name for spec in DATASETS.values()}
CHUNK_BYTES = 8 << 20
BATCH_LINES = 65536

MEMBER_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("is_directory", T.BooleanType()),
        T.StructField("uncompressed_bytes", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


class ArchiveError(RuntimeError):
    """An archive could not be read; the message names its path."""


def archive_index(archives: DataFrame) -> DataFrame:
    """Add ``dataset``, ``data_arquivo`` and ``page`` parsed from ``path``.

    The file name must be ``{Prefix}{digits}.zip`` with a known prefix, case
    as written (``Empresas`` or ``Socios``); the folder ``{yyyy-MM}`` gives
    the month.  Other files get a null dataset.
    """
    prefix = F.regexp_extract("path", ARCHIVE_NAME, 1)
    digits = F.regexp_extract("path", ARCHIVE_NAME, 2)
    mapping = F.create_map(*[F.lit(x) for kv in PREFIX_TO_DATASET.items() for x in kv])
    return archives.select(
        "*",
        F.try_element_at(mapping, prefix).alias("dataset"),
        month_from_path("path").alias("data_arquivo"),
        F.when(digits != "", digits.try_cast("int")).alias("page"),
    )


def select_archives(
    archives: DataFrame,
    datasets: Sequence[str] = ("empresas", "socios"),
    months: Sequence | None = None,
    pages: Sequence[int] | None = None,
    with_content: bool = False,
) -> DataFrame:
    """Archives of the chosen datasets, months and pages.

    ``months`` and ``pages`` default to all.  An unknown dataset name is an
    error; a month without archives simply gives no rows.
    """
    names = [dataset(d).name for d in datasets]

    def chosen(frame: DataFrame) -> DataFrame:
        df = archive_index(frame).where(F.col("dataset").isin(names))
        df = df.where(F.col("data_arquivo").isNotNull() & F.col("page").isNotNull())
        if months is not None:
            df = df.where(F.col("data_arquivo").isin([F.lit(str(m)).cast("date") for m in months]))
        if pages is not None:
            df = df.where(F.col("page").isin(list(pages)))
        return df

    cols = ["path", "dataset", "data_arquivo", "page", "length", "modification_time"]
    return chosen(archives).select(*cols, *(["content"] if with_content else []))


def _open(path: str, content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
        raise ArchiveError(f"cannot read archive {path}: {exc}") from exc


def iter_member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo, path: str,
                      chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield the physical lines of one member in chunks of whole lines.

    Lines are split on LF and keep any CR; a final line without LF is still
    a line, and a member ending in LF has no empty line after it.
    """
    rest = b""
    try:
        with zf.open(info) as fh:
            while True:
                chunk = fh.read(chunk_bytes)
                if not chunk:
                    break
                parts = (rest + chunk).split(b"\n")
                rest = parts.pop()
                if parts:
                    yield parts
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError) as exc:
        raise ArchiveError(f"cannot read archive {path}, member {info.filename}: {exc}") from exc
    if rest:
        yield [rest]


def member_batches(zf: zipfile.ZipFile, info: zipfile.ZipInfo, path: str, key: tuple,
                   batch_lines: int = BATCH_LINES) -> Iterator[pa.RecordBatch]:
    """Bronze lines of one member as Arrow batches; ``key`` is its archive's dataset, month and page."""
    fields = [("dataset", pa.string()), ("data_arquivo", pa.date32()), ("page", pa.int32()),
              ("member", pa.string()), ("linha", pa.int64()), ("conteudo", pa.binary())]

    def batch(first: int, lines: list[bytes]) -> pa.RecordBatch:
        n = len(lines)
        columns = [*([value] * n for value in (*key, info.filename)), range(first, first + n), lines]
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, fields)]
        return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    pending: list[bytes] = []
    first = 1
    for lines in iter_member_lines(zf, info, path):
        pending.extend(lines)
        while len(pending) >= batch_lines:
            yield batch(first, pending[:batch_lines])
            first += batch_lines
            pending = pending[batch_lines:]
    if pending:
        yield batch(first, pending)


def _unpack_batches(batches: Iterable[pa.RecordBatch], batch_lines: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One archive's bytes are copied into Python at a time.
        for path, content, *key in zip(*[batch.column(c) for c in ("path", "content", "dataset", "data_arquivo", "page")]):
            zf = _open(path.as_py(), content.as_py())
            for info in zf.infolist():
                if not info.is_dir():
                    yield from member_batches(zf, info, path.as_py(), tuple(k.as_py() for k in key), batch_lines)


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows spread over the session's shuffle partitions by ``keys``.

    The rows may be small while the work behind each is large, so their number of
    tasks is fixed: adaptive execution would merge them by their size.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys)


def unpack_lines(selected: DataFrame, batch_lines: int = BATCH_LINES) -> DataFrame:
    """One row per physical line of every file member of every archive.

    ``selected`` needs ``path``, ``content``, ``dataset``, ``data_arquivo``
    and ``page`` (``select_archives(..., with_content=True)``).  Output
    columns: ``dataset, data_arquivo, page, member, linha, conteudo``; bytes
    are not decoded and no line is dropped.  An unreadable archive fails the
    job with an error naming its path.
    """
    src = dealt_out(selected.select("path", "content", "dataset", "data_arquivo", "page"), "path")
    return src.mapInArrow(lambda it: _unpack_batches(it, batch_lines), BRONZE_LINES)


def _list_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("path", pa.string()),
            ("member", pa.string()),
            ("is_directory", pa.bool_()),
            ("uncompressed_bytes", pa.int64()),
            ("lines", pa.int64()),
        ]
    )
    for batch in batches:
        paths, contents = batch.column("path"), batch.column("content")
        out = {name: [] for name in schema.names}
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            zf = _open(path, contents[i].as_py())
            for info in zf.infolist():
                count = 0
                if not info.is_dir():
                    for lines in iter_member_lines(zf, info, path):
                        count += len(lines)
                out["path"].append(path)
                out["member"].append(info.filename)
                out["is_directory"].append(info.is_dir())
                out["uncompressed_bytes"].append(info.file_size)
                out["lines"].append(count)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every entry of every archive, directories included, with its size and
    physical line count (0 for directories)."""
    return dealt_out(archives.select("path", "content"), "path").mapInArrow(_list_batches, MEMBER_LISTING)


def late_archives(archives: DataFrame) -> DataFrame:
    """Archives that landed after an archive of a later month of the same
    dataset had already landed.

    Instead of comparing every pair of archives, the earliest landing time of
    each (dataset, month) is computed and a window over the months of a
    dataset carries the minimum over all later months back to each month;
    an archive is late when that minimum is strictly earlier than its own
    landing time.
    """
    from pyspark.sql import Window

    idx = archive_index(archives.select("path", "modification_time")).where(
        F.col("dataset").isNotNull() & F.col("data_arquivo").isNotNull()
    )
    per_month = idx.groupBy("dataset", "data_arquivo").agg(
        F.min("modification_time").alias("first_landed")
    )
    later = Window.partitionBy("dataset").orderBy(F.col("data_arquivo").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_month = per_month.select(
        "dataset", "data_arquivo", F.min("first_landed").over(later).alias("later_first_landed")
    )
    days = F.floor(
        (F.unix_seconds("modification_time") - F.unix_date("data_arquivo") * F.lit(86400)) / 86400
    ).cast("int")
    return (
        idx.join(per_month, ["dataset", "data_arquivo"])
        .where(F.col("later_first_landed") < F.col("modification_time"))
        .select(
            "path",
            "dataset",
            "data_arquivo",
            "modification_time",
            days.alias("days_after_month_start"),
        )
    )
