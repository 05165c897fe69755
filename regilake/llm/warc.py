"""Web archives in which a payload is stored once: revisit records stand for repeats.

Records are compared by their payload digests alone.  The first of equal
payloads is written as a response, the others as revisits that refer to it.
Reading the archives joins revisits to their responses again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import text_bytes
from regilake.operators.totals import with_group_totals
from regilake.sources.archive_files import open_location
from regilake.sources.archives import dealt_out
from regilake.sources.storage import fresh_folder

BREAK = "\r\n"
#: A new archive file is begun after this many compressed bytes.
FILE_BYTES = 256 << 20
#: Readers pass records on in groups of about this many bytes.
GROUP_BYTES = 32 << 20
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: four times 40 bits as eight digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_record(first_id: Column) -> Column:
    """The record of a page; a revisit if another page's response holds its payload."""
    http = F.concat_ws(
        BREAK,
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("_bytes")),
        F.lit(BREAK),
    )
    revisit = ~F.col("_page").eqNullSafe(first_id)
    block = F.when(revisit, "").otherwise(F.concat(http, F.col("_html")))
    url = F.regexp_replace(F.coalesce("_url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _page_urn(F.col("_page"))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"
        ),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _page_urn(first_id))),
        F.when(revisit, F.lit(f"WARC-Profile: {_IDENTICAL}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.lit(""),
        block,
        F.lit(BREAK),
    )


def write_archives(pages: DataFrame, path: str, smallest: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files in a new folder ``path``.

    Every record is a gzip member of its own.  Files hold about ``file_bytes``, or one
    record if that is larger; ``path/_files`` lists them, and leaves out those of tasks
    that failed.

    Of equal payloads of at least ``smallest`` bytes, the page with the smallest id
    is the response.  A null html is an empty payload, a null url an empty one;
    white space and control characters in a url become %20.  Pages that repeat the
    id of a response are responses too.
    """
    html = text_bytes("html")
    rows = pages.select(
        F.col("page_id").alias("_page"),
        F.col("url").alias("_url"),
        F.coalesce("html", F.lit("")).alias("_html"),
        F.octet_length(html).alias("_bytes"),
        sha1_base32(html).alias("_digest"),
    )
    found = with_group_totals(rows, ["_digest"], {"_first": ("min", F.col("_page"))}, spread_by="_page")
    first = F.when(F.col("_bytes") >= smallest, F.col("_first")).otherwise(F.col("_page"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_location(path)
        fs.create_dir(base, recursive=True)
        task, files = TaskContext.get().taskAttemptId(), []
        records = (zlib.compress(value.as_buffer(), wbits=31) for batch in batches for value in batch.column(0))
        record = next(records, None)
        while record is not None:
            files.append(f"{task:08d}-{len(files):05d}.warc.gz")
            with fs.open_output_stream(f"{base}/{files[-1]}", compression=None) as out:
                size = 0
                while record is not None and (not size or size + len(record) <= file_bytes):
                    size += out.write(record)
                    record = next(records, None)
        yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.string())})

    records = found.select(warc_record(first).cast("binary").alias("record"))
    records.mapInArrow(store, "file string").write.parquet(f"{path}/_files")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers by lower-case name, and block, of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(BREAK)[1:]
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
    ("payload", pa.binary()),
]
_RECORD = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, payload binary"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _members(file: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpacker, parts, data = zlib.decompressobj(wbits=31), [], b""
    while data := data or file.read(1 << 16):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder that ``write_archives`` wrote; revisits have no payload.

    A task holds one record and a group of read ones at a time, however large its file is.
    """
    schema = pa.schema(_FIELDS)

    def grouped(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _FIELDS)], schema=schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_location(path)
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            rows, size = [], 0
            with fs.open_input_stream(f"{base}/{name}", compression=None) as file:
                for h, block in (record for member in _members(file) for record in parse_records(member)):
                    rows.append((
                        _page_id(h["warc-record-id"]),
                        h["warc-target-uri"],
                        h["warc-type"],
                        h["warc-payload-digest"].removeprefix("sha1:"),
                        _page_id(h.get("warc-refers-to")),
                        block.partition(b"\r\n\r\n")[2] if h["warc-type"] == "response" else None,
                    ))
                    size += len(block) + 500
                    if size >= GROUP_BYTES:
                        yield grouped(rows)
                        rows, size = [], 0
            if rows:
                yield grouped(rows)

    files = spark.read.schema("file string").parquet(f"{path}/_files")
    return dealt_out(files, "file").mapInArrow(parse, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Adds payload_bytes, for a revisit that of the response it refers to, and drops the payload."""
    slim = records.withColumn("_size", F.octet_length("payload")).drop("payload")
    slim = slim.withColumn("_response", F.coalesce("refers_to", "page_id", F.lit(-1)))
    found = with_group_totals(
        slim, ["_response", "payload_digest"], {"payload_bytes": ("max", F.col("_size"))}, spread_by="page_id"
    )
    return found.drop("_size", "_response")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to deduplicated archives and read back, revisits resolved."""
    path = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return resolve_revisits(read_archives(spark, path)).select(
        "page_id",
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
