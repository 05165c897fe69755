"""Hand-written register lines covering the parsing and profile edge cases.

All names and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from regilake.operators.profile import company_profile
from regilake.plans.layers import capital_decimal
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.bronze import text_records, typed_records

COMPANY_LINES = [
    '"00000001";"ALFA AÇÃO LTDA";"2062";"49";"1000,50";"03"',
    '"00000002";"BETA; FILHOS";"2062";"49";"000000002000,00";"03"',
    '"00000003";"GAMA ""G"" SA";"2054";"10";"123456789,12";"05";"extra"',
    '"00000004";"DELTA\\";"2135";"50";"0,00";"03"',
    '"00000005";"EPSILON";"abc";"49";"1.234,56";"3"',
    '"00000006";"ZETA";"2062";"49";"";"03"',
    '"00000007";"ETA";"2062"',
    '"00000001";"ALFA DUPLICADA";"2062";"49";"1,00";"01"',
    '"";"SEM CHAVE";"2062";"49";"5,00";"03"',
]
PARTNER_LINES = [
    '"00000001";"2";"JOSÉ";"***000001**";"49"',
    '"00000001";"2";"ANA";"***000002**";"23"',
    '"00000002";"2";"RUI";"***000003**";"49"',
    '"00000002";"2";"RUI OUTRO";"***000003**";"22"',
    '"00000003";"1";"HOLDING";"00000000000100";"023";"x";"y"',
    '"00000003";"2";"EVA";"***000004**";"49"',
    '"00000005";"2";"LIA";"***000005**";"2x"',
    '"00000005";"2";"IVO";"***000006**";""',
    '"00000006";"3";"SEM DOC";"";"23"',
    '"00000007";"3";"TOM";"***000007**";"49"',
    '"00000007";"2";"BIA";"***000008**";"49"',
    '"00000099";"2";"ÓRFÃO";"***000009**";"23"',
    '"";"2";"SEM CHAVE";"***000010**";"23"',
]

EXPECTED_COMPANIES = [
    ("00000001", "ALFA AÇÃO LTDA", 2062, 49, 1000.5, "03"),
    ("00000002", "BETA; FILHOS", 2062, 49, 2000.0, "03"),
    ("00000003", 'GAMA "G" SA', 2054, 10, 123456792.0, "05"),
    ("00000004", "DELTA\\", 2135, 50, 0.0, "03"),
    ("00000005", "EPSILON", None, 49, None, "3"),
    ("00000006", "ZETA", 2062, 49, None, "03"),
    ("00000007", "ETA", 2062, None, None, None),
    ("00000001", "ALFA DUPLICADA", 2062, 49, 1.0, "01"),
    (None, "SEM CHAVE", 2062, 49, 5.0, "03"),
]
EXPECTED_GOLD = [
    ("00000001", 2, True, True),
    ("00000002", 1, False, False),
    ("00000003", 2, True, False),
    ("00000004", 0, False, False),
    ("00000005", 2, False, False),
    ("00000006", 0, True, False),
    ("00000007", 2, False, False),
    ("00000001", 2, True, False),
    (None, 0, False, False),
]
MONTH = "cnpjs/{d}/2025-01-01/{d}1.csv"


def lines_frame(spark, lines, dataset, crlf=False):
    rows = [
        (MONTH.format(d=dataset), i + 1, (text + ("\r" if crlf else "")).encode("latin-1"))
        for i, text in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(request.param).lower())
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("crlf", [False, True])
def test_companies_are_typed(spark, ansi, crlf):
    df = typed_records(lines_frame(spark, COMPANY_LINES + [""], "empresas", crlf), COMPANIES)
    got = sorted(
        [tuple(r)[:6] for r in df.orderBy("linha").collect()] if "linha" in df.columns
        else [tuple(r)[:6] for r in df.collect()],
        key=repr,
    )
    assert got == sorted(EXPECTED_COMPANIES, key=repr)
    assert {r.data_arquivo for r in df.collect()} == {dt.date(2025, 1, 1)}


def test_partner_codes_stay_as_written(spark, ansi):
    df = typed_records(lines_frame(spark, PARTNER_LINES, "socios"), PARTNERS)
    codes = [r.codigo_qualificacao_socio for r in df.collect()]
    assert "023" in codes and "2x" in codes
    assert None in codes  # the quoted empty code
    assert df.count() == len(PARTNER_LINES)


def test_gold_profile_of_hand_rows(spark, ansi):
    companies = typed_records(lines_frame(spark, COMPANY_LINES, "empresas"), COMPANIES)
    partners = typed_records(lines_frame(spark, PARTNER_LINES, "socios"), PARTNERS)
    got = sorted((tuple(r) for r in company_profile(companies, partners).collect()), key=repr)
    assert got == sorted(EXPECTED_GOLD, key=repr)


def test_capital_as_decimal(spark):
    df = capital_decimal(lines_frame(spark, COMPANY_LINES, "empresas"))
    by_line = {r.linha: r for r in df.collect()}
    assert by_line[3].capital_decimal == Decimal("123456789.12")
    assert by_line[3].capital_social == pytest.approx(123456792.0)
    assert by_line[2].capital_decimal == Decimal("2000.00")
    assert by_line[5].capital_decimal is None and by_line[5].capital_text == "1.234,56"
    assert by_line[6].capital_text is None
    assert by_line[7].capital_text is None


def test_text_records_keep_empty_strings_and_nulls(spark):
    df = text_records(lines_frame(spark, COMPANY_LINES, "empresas"), COMPANIES)
    rows = {(r.cnpj, r.razao_social): r for r in df.collect()}
    zeta = rows[("00000006", "ZETA")]
    assert zeta.capital_social == ""
    eta = rows[("00000007", "ETA")]
    assert eta.qualificacao_responsavel is None and eta.cod_porte is None
    assert rows[("", "SEM CHAVE")].cnpj == ""
    assert ("00000001", "ALFA AÇÃO LTDA") in rows


def test_unquoted_fields_and_backslash(spark):
    lines = ['00000010;NOME SEM ASPAS;2062;49;10,5;03', '"00000011";"A\\";"B";"1";"2";"3";"01"']
    df = typed_records(lines_frame(spark, lines, "empresas"), COMPANIES)
    rows = sorted(tuple(r)[:6] for r in df.collect())
    assert rows[0] == ("00000010", "NOME SEM ASPAS", 2062, 49, 10.5, "03")
    assert rows[1][:3] == ("00000011", "A\\", None)


def test_multi_month_profile_rejects_a_month_without_partners(spark):
    from regilake.operators.profile import MissingPartnersError, multi_month_profile

    companies = spark.createDataFrame(
        [("00000001", "03", dt.date(2025, 1, 1)), ("00000001", "03", dt.date(2025, 2, 1))],
        "cnpj string, cod_porte string, data_arquivo date")
    partners = spark.createDataFrame(
        [("00000001", "***000001**", "49", dt.date(2025, 1, 1))],
        "cnpj string, documento_socio string, codigo_qualificacao_socio string, data_arquivo date")
    with pytest.raises(MissingPartnersError, match="2025-02-01"):
        multi_month_profile(companies, partners)
    rows = multi_month_profile(companies, partners, check=False).collect()
    assert sorted((r.data_arquivo.month, r.qtde_socios) for r in rows) == [(1, 1), (2, 0)]


def test_foreign_code_rule(spark):
    from regilake.functions.rules import is_foreign

    codes = ["23", "023", "+23", "+0023", " 23", "23 ", "23.0", "23.9", "-23", "2x", "22", "", None,
             "\t23", "0000000000000000000000023"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: r.f for r in df.select("code", is_foreign("code").alias("f")).collect()}
    assert {c for c, f in got.items() if f} == {"23", "023", "+23", "+0023", " 23", "23 ",
                                               "0000000000000000000000023"}
    assert all(f is not None for f in got.values())
