"""Jobs that start from a folder of landed files.  All lines and archives are
made up for the test."""

from __future__ import annotations

import json
import os

import pytest
from regilake.plans.layers import csv_files_to_silver, named_records
from regilake.plans.pipeline import archive_files_to_gold, published_gold
from regilake.sources.exports import export_json_lines
from regilake.sources.snapshots import read_snapshots
from test_archives import make_zip


def _write(root: str, files: dict[str, bytes]) -> None:
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def test_csv_files_replace_only_their_months(spark, workdir):
    land, silver = f"{workdir}/land", f"{workdir}/silver"
    company = '"00000001";"SÃO ""X"" ;Y";2062;49;"1000,50";"03"'.encode("latin-1")
    _write(land, {
        "empresas/2025-07-01/a.csv": company + b"\r\n\n\r\n" + company + b";extra" * 30_000 + b"\n",
        "empresas/2025-08-01/a.csv": b'"00000002";"open quote;1;1;1;03\n"00000003"',
        "socios/2025-07-01/b.csv": b'"00000001";2;"P";"***000001**";"49"\n',
    })
    rows = csv_files_to_silver(spark, land, silver).orderBy("dataset", "data_arquivo", "cnpj").collect()
    assert [(r.dataset, str(r.data_arquivo), r.cnpj) for r in rows] == [
        ("empresas", "2025-07-01", "00000001"), ("empresas", "2025-07-01", "00000001"),
        ("empresas", "2025-08-01", "00000002"), ("empresas", "2025-08-01", "00000003"),
        ("socios", "2025-07-01", "00000001")]
    assert rows[0].razao_social == 'SÃO "X" ;Y' and rows[0].capital_social == 1000.5
    assert rows[0].nome_socio is None and rows[4].nome_socio == "P" and rows[4].cod_porte is None

    later = f"{workdir}/later"
    _write(later, {"empresas/2025-08-01/a.csv": b"\n", "socios/2025-08-01/b.csv": b'"00000009"\n'})
    again = csv_files_to_silver(spark, later, silver)
    assert [(r.dataset, r.cnpj) for r in again.collect()] == [("socios", "00000009")]
    months = read_snapshots(spark, f"{silver}/empresas").groupBy("data_arquivo").count().collect()
    assert {str(r[0]): r[1] for r in months} == {"2025-07-01": 2}


def test_named_records(spark, workdir):
    lines = [b'"1";"";;" a ";"x""y";"6";7', b"\r", b"", b";b\r", b'"1"x;\x00;\xe9']
    frame = spark.createDataFrame([("f.csv", bytearray(b)) for b in lines], "arquivo string, conteudo binary")
    records = named_records(frame, ["a", "b", "c"], "rest")
    want = [("f.csv", "1", "", "", [" a ", 'x"y', "6", "7"]), ("f.csv", "", "b", None, None),
            ("f.csv", '"1"x', "\x00", "\xe9", None)]
    assert [tuple(r) for r in records.collect()] == want
    export_json_lines(records, f"{workdir}/json")
    read = spark.read.schema(records.schema).json(f"{workdir}/json")
    assert sorted(map(str, read.collect())) == sorted(map(str, records.collect()))
    text = [r.value for r in spark.read.text(f"{workdir}/json").collect()]
    assert all(set(json.loads(t)) == {"arquivo", "a", "b", "c", "rest"} for t in text)
    assert any("\xe9" in t for t in text)
    with pytest.raises(ValueError, match="differ"):
        named_records(frame, ["a", "a"])


def test_archive_files_to_gold(spark, workdir):
    company = b'"00000001";"X";2062;49;"1,00";"03"\n'
    partners = b'"00000001";2;"P";"***000001**";"49"\n"00000001";2;"Q";"***000002**";"23"\n'
    _write(f"{workdir}/in", {
        "landing/2025-01/Empresas1.zip": make_zip({"A.CSV": company, "B.CSV": company}),
        "landing/2025-01/Socios1.zip": make_zip({"d/": None, "d/S.CSV": partners}),
        "landing/2025-02/Empresas1.zip": make_zip({"A.CSV": company}),
        "landing/readme.txt": b"not an archive",
    })
    for _ in range(2):
        report = archive_files_to_gold(spark, f"{workdir}/in", f"{workdir}/out", "cnpjs_test", relocate_table=True)
        assert [str(m) for m in report.computed] == ["2025-01-01"]
        assert {str(m): why for m, why in report.skipped.items()} == {"2025-02-01": "no archives of: socios"}
        rows = published_gold(spark, report).collect()
        assert [tuple(r)[1:] for r in rows] == [("00000001", 2, True, True)] * 2
