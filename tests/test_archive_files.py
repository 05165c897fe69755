"""Archives read by path give the same lines as archives read as bytes.

The archives are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import as_bag
from regilake.sources.archive_files import archive_file_listing, list_archive_members, unpack_archive_files
from regilake.sources.archives import select_archives, unpack_lines
from test_archives import make_zip


def test_path_route_equals_bytes_route(spark, workdir):
    landing = os.path.join(workdir, "landing")
    files = {
        "2025-01/Empresas1.zip": make_zip({"A.CSV": b"a1\na2\r\n\na4", "parte/": None,
                                           "parte/B.CSV": b"b1\nb2\n", "C.CSV": b""}),
        "2025-01/Socios1.zip": make_zip({"S.CSV": b"".join(b"s%d\n" % i for i in range(3000))}),
        "2025-02/Empresas2.zip": make_zip({"D.CSV": b"d1"}),
        "2025-02/notes.txt": b"not an archive",
    }
    for rel, data in files.items():
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    listing = archive_file_listing(spark, f"{landing}/*/*")
    by_path = unpack_archive_files(listing, batch_lines=500, partitions=4)
    with_bytes = spark.read.format("binaryFile").load(f"{landing}/*/*").select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")
    by_bytes = unpack_lines(select_archives(with_bytes, with_content=True))
    assert as_bag(by_path.collect()) == as_bag(by_bytes.collect())
    members = {(os.path.basename(r.path), r.member) for r in list_archive_members(
        listing.where(F.col("path").endswith(".zip"))).collect()}
    assert ("Empresas1.zip", "parte/B.CSV") in members and ("Empresas1.zip", "parte/") not in members
    assert by_path.where("dataset = 'socios'").count() == 3000
    assert {r.data_arquivo for r in by_path.collect()} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}


def test_unreadable_archive_file_names_its_path(spark, workdir):
    import pytest

    landing = os.path.join(workdir, "landing", "2025-03")
    os.makedirs(landing)
    good = make_zip({"A.CSV": b"x\n" * 100})
    # Deliberately truncated archive, made up for the test.
    with open(os.path.join(landing, "Empresas1.zip"), "wb") as fh:
        fh.write(good[: len(good) // 2])
    listing = archive_file_listing(spark, os.path.join(workdir, "landing", "*", "*.zip"))
    with pytest.raises(Exception, match="Empresas1.zip"):
        unpack_archive_files(listing).count()
