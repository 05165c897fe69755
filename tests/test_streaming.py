"""Streaming ingest survives a failed micro-batch and restarts exactly once.

The archives are made up for the test; one is deliberately truncated so the
first attempt fails in the middle of a micro-batch.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pytest

from regilake.sources.snapshots import read_snapshots
from regilake.streaming.jobs import start_archive_ingest, start_month_profiles, read_month_profiles


def zip_bytes(name: str, body: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, body)
    return buf.getvalue()


def land(root: str, rel: str, data: bytes, mtime: float) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))


COMPANIES = b'"00000001";"ALFA";"2062";"49";"10,00";"03"\n"00000002";"BETA";"2062";"49";"5,00";"01"\n'
PARTNERS = b'"00000001";"2";"ANA";"***000001**";"23"\n"00000001";"2";"RUI";"***000002**";"49"\n'


def test_ingest_restarts_after_failed_batch(spark, workdir):
    landing, bronze, ckpt = (os.path.join(workdir, d) for d in ("landing", "bronze", "ckpt"))
    good = zip_bytes("EMP.CSV", COMPANIES)
    land(landing, "2025-01/Empresas1.zip", good, 1_700_000_000)
    land(landing, "2025-01/Socios1.zip", good[: len(good) // 2], 1_700_000_100)
    q = start_archive_ingest(spark, f"{landing}/*/*.zip", bronze, ckpt, max_files_per_trigger=1)
    with pytest.raises(Exception):
        q.awaitTermination()
    # The truncated archive is replaced by a readable one and the job restarts.
    land(landing, "2025-01/Socios1.zip", zip_bytes("SOC.CSV", PARTNERS), 1_700_000_100)
    land(landing, "2025-02/Empresas1.zip", good, 1_700_000_200)
    start_archive_ingest(spark, f"{landing}/*/*.zip", bronze, ckpt, max_files_per_trigger=1).awaitTermination()
    rows = Counter((r.dataset, str(r.data_arquivo), r.linha, bytes(r.conteudo))
                   for r in read_snapshots(spark, bronze).collect())
    want = Counter()
    for ds, month, body in (("empresas", "2025-01-01", COMPANIES), ("socios", "2025-01-01", PARTNERS),
                            ("empresas", "2025-02-01", COMPANIES)):
        for i, line in enumerate(body.split(b"\n")[:-1]):
            want[(ds, month, i + 1, line)] += 1
    assert rows == want


def test_month_profiles_wait_for_both_datasets(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, d) for d in ("landing", "out", "ckpt"))
    land(landing, "2025-01/Empresas1.zip", zip_bytes("EMP.CSV", COMPANIES), 1_700_000_000)
    start_month_profiles(spark, f"{landing}/*/*.zip", out, ckpt).awaitTermination()
    assert not os.path.exists(os.path.join(out, "gold"))
    land(landing, "2025-01/Socios1.zip", zip_bytes("SOC.CSV", PARTNERS), 1_700_000_100)
    start_month_profiles(spark, f"{landing}/*/*.zip", out, ckpt).awaitTermination()
    got = sorted(tuple(r)[1:] for r in read_month_profiles(spark, out).collect())
    assert got == [("00000001", 2, True, True), ("00000002", 0, False, False)]
    # A late partner archive of the same month replaces the month's gold.
    land(landing, "2025-01/Socios2.zip", zip_bytes("SOC2.CSV", b'"00000001";"2";"EVA";"***000003**";"49"\n'),
         1_700_000_200)
    start_month_profiles(spark, f"{landing}/*/*.zip", out, ckpt).awaitTermination()
    got = sorted(tuple(r)[1:] for r in read_month_profiles(spark, out).collect())
    assert got == [("00000001", 3, True, True), ("00000002", 0, False, False)]


def test_partner_lines_stream_to_silver(spark, workdir):
    from regilake.streaming.jobs import start_partners_to_silver

    staged, silver, ckpt = (os.path.join(workdir, d) for d in ("lines", "silver", "ckpt"))
    rows = [("cnpjs/socios/2025-01-01/socios1.csv", i + 1, line)
            for i, line in enumerate(PARTNERS.split(b"\n")[:-1] + [b"", b"\r"])]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    df.write.mode("append").parquet(staged)
    start_partners_to_silver(spark, staged, silver, ckpt).awaitTermination()
    df.write.mode("append").parquet(staged)
    start_partners_to_silver(spark, staged, silver, ckpt).awaitTermination()
    got = sorted(tuple(r)[:5] for r in read_snapshots(spark, silver).collect())
    assert got == sorted([("00000001", 2, "ANA", "***000001**", "23"),
                          ("00000001", 2, "RUI", "***000002**", "49")] * 2)


def test_ingest_by_path_equals_ingest_by_bytes(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, "2025-01/Empresas1.zip", zip_bytes("EMP.CSV", COMPANIES), 1_700_000_000)
    land(landing, "2025-01/Socios1.zip", zip_bytes("SOC.CSV", PARTNERS), 1_700_000_100)
    results = []
    for by_path in (False, True):
        out = os.path.join(workdir, f"bronze-{by_path}")
        start_archive_ingest(spark, f"{landing}/*/*.zip", out, os.path.join(workdir, f"ckpt-{by_path}"),
                             read_by_path=by_path).awaitTermination()
        results.append(Counter(tuple(r) for r in read_snapshots(spark, out).select(
            "dataset", "data_arquivo", "page", "member", "linha", "conteudo").collect()))
    assert results[0] == results[1] and sum(results[0].values()) == 4
