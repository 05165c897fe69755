"""Archives read by path on the executors, one task per member.

``sources.archives.unpack_lines`` works on archive bytes that Spark has
already loaded into rows, which ties one archive to one task and to the
2 GiB limit of a binary row.  For archives stored as files this module
passes only their paths through Spark:

1. ``list_archive_members`` opens each archive with random access through
   ``pyarrow.fs`` and reads just its central directory, one row per file
   member;
2. the member rows are hash-partitioned on (path, position), so the members
   of one archive are unpacked by different tasks;
3. ``unpack_archive_files`` opens each member on its own and streams its
   lines in bounded chunks, never holding a whole archive or member in
   memory.

Paths are URIs that ``pyarrow.fs.FileSystem.from_uri`` understands
(``file:``, ``s3:``, ``gs:``, ``hdfs:``); ``s3a:`` and ``s3n:`` are read as
``s3:``.  The output has the same rows as ``unpack_lines``.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.schemas import BRONZE_LINES
from regilake.sources.archives import (
    BATCH_LINES,
    ArchiveError,
    archive_index,
    dealt_out,
    member_batches,
)

MEMBERS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("entry", T.IntegerType()),
        T.StructField("uncompressed_bytes", T.LongType()),
    ]
)


def open_location(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it.

    Spark lists paths unescaped, so spaces, accents and percent signs are escaped here.
    """
    uri = path
    for prefix in ("s3a://", "s3n://"):
        if uri.startswith(prefix):
            uri = "s3://" + uri[len(prefix):]
    return pafs.FileSystem.from_uri(quote(uri, safe="/:@") if ":" in uri else uri)


def open_archive(fs: pafs.FileSystem, inner: str) -> zipfile.ZipFile:
    """An archive opened with random access; an error that names it if it cannot be read."""
    try:
        return zipfile.ZipFile(fs.open_input_file(inner))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
        raise ArchiveError(f"cannot read archive {inner}: {exc}") from exc


def _open_remote(path: str) -> zipfile.ZipFile:
    return open_archive(*open_location(path))


def _member_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("entry", pa.int32()),
                        ("uncompressed_bytes", pa.int64())])
    for batch in batches:
        out = {name: [] for name in schema.names}
        for path in batch.column("path").to_pylist():
            with _open_remote(path) as zf:
                for entry, info in enumerate(zf.infolist()):
                    if info.is_dir():
                        continue
                    out["path"].append(path)
                    out["member"].append(info.filename)
                    out["entry"].append(entry)
                    out["uncompressed_bytes"].append(info.file_size)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def list_archive_members(paths: DataFrame) -> DataFrame:
    """File members of every archive in ``paths`` (a ``path`` column), read
    from the central directories only."""
    return dealt_out(paths.select("path"), "path").mapInArrow(_member_batches, MEMBERS)


def _line_batches(batches: Iterable[pa.RecordBatch], batch_lines: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open_remote(row["path"]) as zf:
                key = (row["dataset"], row["data_arquivo"], row["page"])
                yield from member_batches(zf, zf.infolist()[row["entry"]], row["path"], key, batch_lines)


def unpack_archive_files(paths: DataFrame, batch_lines: int = BATCH_LINES,
                         partitions: int | None = None) -> DataFrame:
    """Bronze lines of every member of the archives in ``paths``.

    ``paths`` holds archive paths in a ``path`` column (for example a
    ``binaryFile`` listing with only ``path`` selected, so no bytes are
    loaded).  Members are spread over ``partitions`` tasks (default: the
    session's shuffle partitions) by hashing (path, entry).
    """
    members = list_archive_members(archive_index(paths.select("path")).where(
        F.col("dataset").isNotNull() & F.col("data_arquivo").isNotNull() & F.col("page").isNotNull()
    ).select("path"))
    keyed = archive_index(members).select("path", "entry", "dataset", "data_arquivo", "page")
    spread = keyed.repartition(partitions, "path", "entry") if partitions else dealt_out(keyed, "path", "entry")
    return spread.mapInArrow(lambda it: _line_batches(it, batch_lines), BRONZE_LINES)


def archive_file_listing(spark: SparkSession, landing: str, recursive: bool = False) -> DataFrame:
    """Archive paths under a landing glob, without reading their bytes; with
    ``recursive``, those of all files at any depth under the folder ``landing``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    return reader.load(landing).select(
        "path", F.col("modificationTime").alias("modification_time"), "length"
    )
