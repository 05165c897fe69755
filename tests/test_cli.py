"""The command line publishes a month and runs a backfill."""

from __future__ import annotations

import json
import os

from regilake.__main__ import main


def test_profile_and_backfill_commands(spark, small_dir, workdir, capsys):
    gold = os.path.join(workdir, "gold")
    main(["profile", "--lake", small_dir, "--gold", gold, "--month", "2025-03-01", "--table", "cli_gold"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["month"] == "2025-03-01"
    assert spark.table("cli_gold").count() > 0
    main(["backfill", "--lake", small_dir, "--gold", os.path.join(workdir, "bf"), "--table", "cli_bf",
          "--end", "2025-08-01"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert len(report["computed"]) == 8 and report["skipped"] == {}


def test_ingest_files_command(spark, workdir, capsys):
    from test_archives import make_zip

    landing = os.path.join(workdir, "landing", "2025-01")
    os.makedirs(landing)
    with open(os.path.join(landing, "Socios1.zip"), "wb") as fh:
        fh.write(make_zip({"S.CSV": b"l1\nl2\n"}))
    bronze = os.path.join(workdir, "bronze")
    main(["ingest-files", "--landing", os.path.join(workdir, "landing", "*", "*.zip"), "--bronze", bronze])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["bronze"] == bronze
    assert os.path.isdir(os.path.join(bronze, "dataset=socios", "data_arquivo=2025-01-01"))


def test_file_commands(spark, workdir, capsys):
    from test_archives import make_zip

    # Lines made up for the test.
    company, partner = b'"00000001";"X";2062;49;"1,00";"03"\n', b'"00000001";2;"P";"***000001**";"49"\n'
    files = {"cnpjs/empresas/2025-01-01/a.csv": company, "cnpjs/socios/2025-01-01/a.csv": partner,
             "landing/2025-01/Empresas1.zip": make_zip({"A.CSV": company}),
             "landing/2025-01/Socios1.zip": make_zip({"A.CSV": partner})}
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(workdir, rel)), exist_ok=True)
        with open(os.path.join(workdir, rel), "wb") as fh:
            fh.write(data)
    main(["csv-files", "--landing", f"{workdir}/cnpjs", "--silver", f"{workdir}/silver"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"] == 2
    main(["archive-files", "--landing", f"{workdir}/landing", "--out", f"{workdir}/out", "--table", "cli_files"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report == {"computed": ["2025-01-01"], "skipped": {}}
    assert spark.table("cli_files").count() == 1
