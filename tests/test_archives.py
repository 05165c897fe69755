"""ZIP archives built in a temporary folder: pages, members, line endings,
corrupt files and late arrivals.  All contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from regilake.sources.archives import (
    archive_members,
    late_archives,
    select_archives,
    unpack_lines,
)

LISTING = "path string, modification_time timestamp, length bigint, content binary"


def make_zip(members: dict[str, bytes | None]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if data is None:
                zf.writestr(zipfile.ZipInfo(name), b"")  # directory entry when name ends in /
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def listing(spark, archives: dict[str, tuple[bytes, dt.datetime]]):
    rows = [(p, ts, len(b), b) for p, (b, ts) in archives.items()]
    return spark.createDataFrame(rows, LISTING)


@pytest.fixture()
def landed(spark):
    t0 = dt.datetime(2025, 1, 5, 10, 0, 0)
    a1 = make_zip({"EMP1.CSV": b'"00000001";"A\xc7\xc3O";"1";"2";"3,00";"03"\r\n\r\n"00000002";"B";"1";"2";"4";"01"'})
    a2 = make_zip({"parte/": None, "parte/EMP2.CSV": b"x;y\n\nz\n", "EMP3.CSV": b""})
    s1 = make_zip({"SOC1.CSV": b'"00000001";"2";"ANA";"***000001**";"23"\n'})
    late = make_zip({"SOC.CSV": b"late\n"})
    return listing(spark, {
        "landing/2025-01/Empresas1.zip": (a1, t0),
        "landing/2025-01/Empresas2.zip": (a2, t0),
        "landing/2025-01/Socios1.zip": (s1, t0),
        "landing/2025-01/readme.txt": (b"not an archive", t0),
        "landing/2025-02/Socios1.zip": (s1, t0 + dt.timedelta(days=30)),
        "landing/2025-01/Socios2.zip": (late, t0 + dt.timedelta(days=40, hours=3)),
    })


def test_select_archives_parses_paths(landed):
    rows = select_archives(landed, months=["2025-01-01"]).orderBy("path").collect()
    assert [(r.dataset, r.page) for r in rows] == [
        ("empresas", 1), ("empresas", 2), ("socios", 1), ("socios", 2)]
    assert all(r.data_arquivo == dt.date(2025, 1, 1) for r in rows)
    assert select_archives(landed, datasets=["empresas"], pages=[1]).count() == 1


def test_select_archives_rejects_unknown_dataset(landed):
    with pytest.raises(ValueError, match="unknown dataset"):
        select_archives(landed, datasets=["filiais"])


def test_unpack_keeps_every_physical_line(landed):
    sel = select_archives(landed, datasets=["empresas"], with_content=True)
    rows = unpack_lines(sel).orderBy("page", "member", "linha").collect()
    got = [(r.page, r.member, r.linha, bytes(r.conteudo)) for r in rows]
    assert got == [
        (1, "EMP1.CSV", 1, b'"00000001";"A\xc7\xc3O";"1";"2";"3,00";"03"\r'),
        (1, "EMP1.CSV", 2, b"\r"),
        (1, "EMP1.CSV", 3, b'"00000002";"B";"1";"2";"4";"01"'),
        (2, "parte/EMP2.CSV", 1, b"x;y"),
        (2, "parte/EMP2.CSV", 2, b""),
        (2, "parte/EMP2.CSV", 3, b"z"),
    ]


def test_unpack_streams_large_members_in_bounded_batches(spark):
    body = b"".join(b"line %d\n" % i for i in range(25000))
    arc = listing(spark, {"landing/2025-03/Empresas1.zip": (make_zip({"BIG.CSV": body}), dt.datetime(2025, 3, 2))})
    lines = unpack_lines(select_archives(arc, with_content=True), batch_lines=1000)
    assert lines.count() == 25000
    assert lines.agg({"linha": "max"}).first()[0] == 25000
    assert lines.where("linha = 12345").first().conteudo == b"line 12344"


def test_members_listing(landed):
    rows = {(r.path, r.member): r for r in archive_members(landed.where("path like '%.zip'")).collect()}
    d = rows[("landing/2025-01/Empresas2.zip", "parte/")]
    assert d.is_directory and d.lines == 0
    assert rows[("landing/2025-01/Empresas2.zip", "parte/EMP2.CSV")].lines == 3
    assert rows[("landing/2025-01/Empresas2.zip", "EMP3.CSV")].lines == 0
    assert rows[("landing/2025-01/Empresas1.zip", "EMP1.CSV")].lines == 3


def test_corrupt_archive_fails_naming_its_path(spark, landed):
    good = landed.where("path = 'landing/2025-01/Empresas1.zip'").first().content
    bad = listing(spark, {"landing/2025-04/Empresas1.zip": (good[: len(good) // 2], dt.datetime(2025, 4, 1))})
    with pytest.raises(Exception, match="landing/2025-04/Empresas1.zip"):
        unpack_lines(select_archives(bad, with_content=True)).count()


def test_late_archives(landed):
    rows = late_archives(landed).collect()
    assert [(r.path, r.days_after_month_start) for r in rows] == [("landing/2025-01/Socios2.zip", 44)]
