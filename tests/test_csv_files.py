"""Raw text bronze and the CSV reader give the same silver rows as the line parser."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.bronze import dataset_from_path, typed_records, with_month
from regilake.sources.csv_files import land_bronze_text, read_register_csv
from regilake.sources.lake import Lake

from test_fixture_rows import COMPANY_LINES, lines_frame


@pytest.mark.parametrize("spec", [COMPANIES, PARTNERS], ids=lambda s: s.name)
def test_text_bronze_round_trip(spark, odd_dir, workdir, spec):
    lines = with_month(Lake(spark, odd_dir).bronze(spec)).withColumn(
        "dataset", dataset_from_path("arquivo"))
    root = os.path.join(workdir, "bronze_text")
    land_bronze_text(lines, root)
    got = read_register_csv(spark, os.path.join(root, f"dataset={spec.name}"), spec)
    want = typed_records(lines, spec).select(*spec.fields, "data_arquivo")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_latin1_bytes_survive_text_landing(spark, workdir):
    lines = with_month(lines_frame(spark, COMPANY_LINES, "empresas")).withColumn(
        "dataset", F.lit("empresas"))
    root = os.path.join(workdir, "t")
    land_bronze_text(lines, root)
    files = []
    for base, _, names in os.walk(root):
        files += [os.path.join(base, n) for n in names if n.endswith(".txt")]
    data = b"".join(open(f, "rb").read() for f in files)
    assert "ALFA AÇÃO LTDA".encode("latin-1") in data
    got = read_register_csv(spark, os.path.join(root, "dataset=empresas"), COMPANIES)
    assert {r.razao_social for r in got.collect()} >= {"ALFA AÇÃO LTDA", 'GAMA "G" SA', "DELTA\\"}


def test_backslash_escaped_files_with_an_escape_argument(spark, workdir):
    folder = os.path.join(workdir, "csv", "2025-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "empresas1.csv"), "wb") as fh:
        fh.write('"00000001";"A \\"B\\" C";"2062";"49";"1,00";"03"\n'.encode("latin-1"))
    default = read_register_csv(spark, os.path.join(workdir, "csv", "*"), COMPANIES).first()
    escaped = read_register_csv(spark, os.path.join(workdir, "csv", "*"), COMPANIES, escape="\\").first()
    assert escaped.razao_social == 'A "B" C' and escaped.cod_porte == "03"
    assert default.razao_social != 'A "B" C'
