"""Queries without an SQL equivalent, checked against plain-Python versions
over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from regilake.functions.text import normalize_value
from regilake.operators.analytics import name_search_job
from regilake.operators.inventory import lake_months_job, month_completeness_job
from regilake.operators.quality import (
    bronze_file_control_job,
    bronze_parse_quarantine_job,
    bronze_repeated_lines_job,
)
from regilake.plans.layers import capital_decimal_job, companies_to_json_job, partners_to_json_job
from regilake.plans.pipeline import backfill_job, run_month_job

PATH_MONTH = re.compile(r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$")


def rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def path_month(p):
    return dt.date.fromisoformat(PATH_MONTH.search(p).group(1))


@pytest.fixture(params=["sf0.001", "odd"])
def lake_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,table,fields", [
    (companies_to_json_job, "empresas_bronze", brute.COMPANY_FIELDS),
    (partners_to_json_job, "socios_bronze", brute.PARTNER_FIELDS),
])
def test_json_records(spark, lake_dir, job, table, fields):
    want = Counter()
    for r in rows(lake_dir, table):
        line = brute.decode(r["conteudo"])
        if line:
            want[tuple(brute.text_record(line, len(fields))) + (path_month(r["arquivo"]),)] += 1
    got = Counter(tuple(r) for r in job(spark, lake_dir).collect())
    assert got == want


def test_capital_decimal(spark, lake_dir):
    want = {}
    for r in rows(lake_dir, "empresas_bronze"):
        line = brute.decode(r["conteudo"])
        if line:
            text = brute.text_record(line, 6)[4] or None
            want[(r["arquivo"], r["linha"])] = (text, brute.to_float32(text) if text else None,
                                                brute.to_decimal(text) if text else None)
    got = {(r.arquivo, r.linha): (r.capital_text, r.capital_social, r.capital_decimal)
           for r in capital_decimal_job(spark, lake_dir).collect()}
    assert got == want


def test_lake_months_and_completeness(spark, lake_dir):
    want = Counter()
    for ds in ("empresas", "socios"):
        for r in rows(lake_dir, ds):
            want[("silver", ds, r["data_arquivo"])] += 1
        for r in rows(lake_dir, f"{ds}_bronze"):
            if brute.decode(r["conteudo"]):
                want[("bronze", ds, path_month(r["arquivo"]))] += 1
    for r in rows(lake_dir, "arquivos_zip"):
        key = brute.archive_key(r["path"])
        if key:
            want[("archive", key[0], key[1])] += 1
    got = {(r.layer, r.dataset, r.data_arquivo): r.units for r in lake_months_job(spark, lake_dir).collect()}
    assert got == dict(want)
    has = defaultdict(set)
    for (_, ds, m) in want:
        has[m].add(ds)
    comp = {r.data_arquivo: (r.has_companies, r.has_partners, r.complete)
            for r in month_completeness_job(spark, lake_dir).collect()}
    lo, hi = min(has), max(has)
    assert min(comp) == lo and max(comp) == hi
    for m, flags in comp.items():
        c, p = "empresas" in has.get(m, ()), "socios" in has.get(m, ())
        assert flags == (c, p, c and p)


def test_bronze_reports(spark, lake_dir):
    files = defaultdict(list)
    for t in ("empresas_bronze", "socios_bronze"):
        for r in rows(lake_dir, t):
            files[r["arquivo"]].append(r)
    control, repeated = {}, {}
    for path, lines in files.items():
        width = 6 if "/empresas/" in path else 5
        blank = [r for r in lines if brute.decode(r["conteudo"]) == ""]
        recs = [r for r in lines if brute.decode(r["conteudo"]) != ""]
        counts = [len(brute.split_fields(brute.decode(r["conteudo"]))) for r in recs]
        control[path] = (len(lines), len(blank), len(recs),
                         sum(1 for r in lines if r["conteudo"].endswith(b"\r")),
                         sum(1 for c in counts if c < width), sum(1 for c in counts if c > width))
        seen = defaultdict(list)
        for r in recs:
            seen[brute.decode(r["conteudo"])].append(r["linha"])
        for content, ls in seen.items():
            if len(ls) > 1:
                repeated[(path, content)] = (len(ls), min(ls))
    got = {r.arquivo: (r.lines, r.blank_lines, r.records, r.crlf_lines, r.short_records, r.long_records)
           for r in bronze_file_control_job(spark, lake_dir).collect()}
    assert got == control
    got_rep = {(r.arquivo, r.content): (r.occurrences, r.first_linha)
               for r in bronze_repeated_lines_job(spark, lake_dir).collect()}
    assert got_rep == repeated


def test_bronze_parse_quarantine(spark, lake_dir):
    want = set()
    for r in rows(lake_dir, "empresas_bronze"):
        line = brute.decode(r["conteudo"])
        if not line:
            continue
        f = brute.split_fields(line)
        vals = [v if v != "" else None for v in brute.text_record(line, 6)]
        reasons = []
        if len(f) != 6:
            reasons.append("field_count")
        if vals[0] is None:
            reasons.append("null_key")
        elif not re.fullmatch(r"[0-9]{8}", vals[0]):
            reasons.append("key_format")
        if any(v is not None and not brute.INT.fullmatch(v) for v in vals[2:4]):
            reasons.append("bad_integer")
        if vals[4] is not None and not brute.capital_text_ok(vals[4]):
            reasons.append("bad_capital")
        if vals[5] not in ("00", "01", "03", "05"):
            reasons.append("bad_size")
        want |= {(r["arquivo"], r["linha"], reason, line) for reason in reasons}
    got = {tuple(r) for r in bronze_parse_quarantine_job(spark, lake_dir).collect()}
    assert got == want


def test_name_search(spark, lake_dir):
    needle = normalize_value("credito vale")
    want = Counter((r["data_arquivo"], r["cnpj"], r["razao_social"]) for r in rows(lake_dir, "empresas")
                   if r["razao_social"] is not None and needle in normalize_value(r["razao_social"]))
    got = Counter(tuple(r) for r in name_search_job(spark, lake_dir).collect())
    assert got == want


def _archive_records(lake_dir, month):
    comp, part = [], []
    for r in rows(lake_dir, "arquivos_zip"):
        key = brute.archive_key(r["path"])
        if not key or key[1] != month:
            continue
        for _, _, raw in brute.zip_lines(r["content"]):
            line = brute.decode(raw)
            if not line:
                continue
            fields = brute.COMPANY_FIELDS if key[0] == "empresas" else brute.PARTNER_FIELDS
            rec = brute.typed_record(line, fields)
            rec["data_arquivo"] = month
            (comp if key[0] == "empresas" else part).append(rec)
    return comp, part


def test_run_month_against_python(spark, lake_dir):
    month = dt.date(2025, 10, 1)
    comp, part = _archive_records(lake_dir, month)
    want = Counter(brute.profile(comp, part))
    got = Counter(tuple(r) for r in run_month_job(spark, lake_dir, month="2025-10").collect())
    assert got == want


def test_backfill_against_python(spark, lake_dir):
    comp, part = [], []
    comp += rows(lake_dir, "empresas")
    part += rows(lake_dir, "socios")
    silver_months = {r["data_arquivo"] for r in comp}
    for table, fields, out in (("empresas_bronze", brute.COMPANY_FIELDS, comp),
                               ("socios_bronze", brute.PARTNER_FIELDS, part)):
        for r in rows(lake_dir, table):
            line = brute.decode(r["conteudo"])
            if line and path_month(r["arquivo"]) not in silver_months:
                rec = brute.typed_record(line, fields)
                rec["data_arquivo"] = path_month(r["arquivo"])
                out.append(rec)
    for m in (dt.date(2025, 9, 1), dt.date(2025, 10, 1), dt.date(2025, 11, 1)):
        c, p = _archive_records(lake_dir, m)
        comp += c
        part += p
    complete = {r["data_arquivo"] for r in comp} & {r["data_arquivo"] for r in part}
    want = Counter(brute.profile([c for c in comp if c["data_arquivo"] in complete], part))
    got = Counter(tuple(r) for r in backfill_job(spark, lake_dir).collect())
    assert got == want
