"""Bronze typing against an independent, line-by-line Python parser."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from regilake.functions.parsing import csv_field, csv_fields, csv_record
from regilake.plans.layers import companies_to_silver_job, partners_to_silver_job
from regilake.schemas import COMPANIES, PARTNERS

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def split_fields(line: str) -> list[str | None]:
    """Character-level CSV split: ';' outside quotes, '""' inside quotes."""
    fields, cur, quoted, in_quotes, i = [], [], False, False, 0
    at_start = True
    while i < len(line):
        ch = line[i]
        if at_start and ch == '"':
            quoted, in_quotes, at_start = True, True, False
        elif in_quotes:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == ";":
            fields.append("".join(cur))
            cur, quoted, at_start = [], False, True
        else:
            if not quoted:
                cur.append(ch)
            at_start = False
        i += 1
    fields.append("".join(cur))
    return fields


def to_int(v):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def to_capital(v):
    if v is None:
        return None
    t = v.replace(",", ".")
    return float(np.float32(t)) if DEC.fullmatch(t) else None


def expected_rows(path: str, spec) -> Counter:
    out = Counter()
    for r in pq.read_table(path).to_pylist():
        line = r["conteudo"].decode("latin-1")
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        raw = split_fields(line)
        vals = [(raw[i] if i < len(raw) and raw[i] != "" else None) for i in range(spec.width)]
        typed = []
        for name, v in zip(spec.fields, vals):
            if name in ("natureza_juridica", "qualificacao_responsavel", "tipo_socio"):
                typed.append(to_int(v))
            elif name == "capital_social":
                typed.append(to_capital(v))
            else:
                typed.append(v)
        month = re.search(r"/([0-9]{4}-[0-9]{2})-[0-9]{2}/[^/]*$", r["arquivo"]).group(1)
        out[tuple(typed) + (month,)] += 1
    return out


def got_rows(df) -> Counter:
    out = Counter()
    for r in df.collect():
        vals = list(r)
        vals = [float(np.float32(v)) if isinstance(v, float) else v for v in vals]
        vals[-1] = vals[-1].strftime("%Y-%m")
        out[tuple(vals)] += 1
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_companies_to_silver_matches_line_parser(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = expected_rows(os.path.join(root, "empresas_bronze.parquet"), COMPANIES)
    got = got_rows(companies_to_silver_job(spark, root))
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_partners_to_silver_matches_line_parser(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = expected_rows(os.path.join(root, "socios_bronze.parquet"), PARTNERS)
    got = got_rows(partners_to_silver_job(spark, root))
    assert got == want


def test_split_fields_examples():
    assert split_fields('"a;b";"c""d";e') == ["a;b", 'c"d', "e"]
    assert split_fields('"x\\";"y"') == ["x\\", "y"]
    assert split_fields("a;;b") == ["a", "", "b"]


def test_white_space_after_a_closing_quote_is_dropped_by_both_parsers(spark):
    line = '"12345678" ;"a""b"\t;" c ";"" ;d ;"e'
    names = list("abcdef")
    df = spark.createDataFrame([(line,)], "line string")
    record = df.select(csv_record("line", names).alias("r")).first().r
    fields = df.select(*[csv_field(csv_fields("line"), i).alias(n) for i, n in enumerate(names, 1)]).first()
    assert tuple(record) == tuple(fields) == ("12345678", 'a"b', " c ", None, "d ", "e")
