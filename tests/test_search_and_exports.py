"""Name normalization, name search, and CSV / JSON round trips.

The names are made up for the tests.
"""

from __future__ import annotations

import os

from regilake.functions.text import normalize_value
from regilake.operators.analytics import name_search
from regilake.schemas import COMPANIES, GOLD
from regilake.plans.layers import lines_to_json, text_schema
from regilake.sources.exports import export_csv, read_csv_export, read_json_lines

from test_fixture_rows import COMPANY_LINES, lines_frame


def test_normalize_value():
    assert normalize_value("  Crédito   VALE\tdo  Ibirapé ") == "credito vale do ibirape"
    assert normalize_value("CR�DITO VALE") == "cr�dito vale"
    assert normalize_value("ﬁNANÇAS") == "financas"
    assert normalize_value(None) is None


def test_name_search(spark):
    rows = [("00000001", "COOPERATIVA DE CRÉDITO  VALE DO SUL"),
            ("00000002", "cooperativa de credito vale"),
            ("00000003", "COOPERATIVA DE CR�DITO VALE"),
            ("00000004", None),
            ("00000005", "CREDITO VALEU")]
    df = spark.createDataFrame([(c, n, None) for c, n in rows],
                               "cnpj string, razao_social string, data_arquivo date")
    got = sorted(r.cnpj for r in name_search(df, "Crédito Vale").collect())
    assert got == ["00000001", "00000002", "00000005"]


def test_csv_export_round_trip(spark, workdir):
    rows = [("00000001", 2, True, False), (None, 0, False, False), ("00000001", 2, True, False)]
    df = spark.createDataFrame(rows, GOLD)
    path = os.path.join(workdir, "csv")
    export_csv(df, path)
    back = sorted(read_csv_export(spark, path, GOLD).collect(), key=repr)
    assert [tuple(r) for r in back] == sorted(rows, key=repr)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "cnpj,qtde_socios,flag_socio_estrangeiro,doc_alvo"


def test_json_lines_keep_accents_empty_strings_and_nulls(spark, workdir):
    path = os.path.join(workdir, "json")
    lines_to_json(lines_frame(spark, COMPANY_LINES, "empresas"), COMPANIES, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert "ALFA AÇÃO LTDA" in text and "\\u00" not in text
    assert '"qualificacao_responsavel":null' in text
    back = {(r.cnpj, r.razao_social): r for r in read_json_lines(spark, path, text_schema(COMPANIES)).collect()}
    assert back[("00000006", "ZETA")].capital_social == ""
    assert back[("00000007", "ETA")].cod_porte is None
    assert len(back) == len(COMPANY_LINES)


def test_search_treats_plain_and_accented_names_alike(spark):
    from regilake.functions.text import normalize_text, normalize_value

    names = ["  A \t\x1c b\n", "CREDITO  VALE", "CR\u00c9DITO\u00a0VALE", "", " ", "\u0130x", None]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in frame.select(normalize_text("name")).collect()]
    assert got == [normalize_value(n) for n in names]


def test_preview_rows_and_order(spark):
    from regilake.sources.catalog import preview

    frame = spark.range(100).selectExpr("100 - id as n")
    assert preview(frame).count() == 40
    assert [r.n for r in preview(frame, 3, order_by="n").collect()] == [1, 2, 3]


def test_capital_text_becomes_a_float(spark):
    from regilake.plans.layers import normalize_capital

    frame = spark.createDataFrame([("1000,50",), ("1.234,56",), ("x",), (None,)], "capital_social string")
    out = normalize_capital(frame)
    assert out.dtypes == [("capital_social", "float")]
    assert [r[0] for r in out.collect()] == [1000.5, None, None, None]
