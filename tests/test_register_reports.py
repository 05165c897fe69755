"""Name repair, restated profiles, look-through profiles and family capital
against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from regilake.operators.names import repair_damaged_names, repair_damaged_names_job
from regilake.plans.pipeline import run_month
from regilake.plans.restatements import restated_profiles_job
from regilake.schemas import COMPANIES_SILVER
from regilake.sources.lake import Lake

LAKES = pytest.mark.parametrize("which", ["sf0.01", "odd"])


@pytest.fixture()
def root():
    return lambda which: os.path.join(os.environ["TEST_DATA_DIR"], which)


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _fits(damaged: str, name: str) -> bool:
    return len(damaged) == len(name) and all(
        ord(n) > 127 if d == "�" else d == n for d, n in zip(damaged, name))


@LAKES
def test_damaged_names(spark, root, which):
    companies = _rows(root(which), "empresas")
    whole = defaultdict(set)
    for r in companies:
        if r["cnpj"] is not None and r["razao_social"] is not None and "�" not in r["razao_social"]:
            whole[r["cnpj"]].add(r["razao_social"])
    months = {r["data_arquivo"] for r in companies if "�" in (r["razao_social"] or "")}
    want = Counter()
    for r in companies:
        if r["data_arquivo"] in months:
            name = r["razao_social"]
            found = [w for w in whole[r["cnpj"]] if _fits(name, w)] if "�" in (name or "") else []
            repaired = len(found) == 1
            want[(r["data_arquivo"], r["cnpj"], found[0] if repaired else name, r["cod_porte"], repaired)] += 1
    got = repair_damaged_names_job(spark, root(which)).select(
        "data_arquivo", "cnpj", "razao_social", "cod_porte", "repaired")
    assert as_bag(got.collect()) == want


def test_partly_damaged_names(spark):
    # Names made up for the test.
    names = [("1", "A�É"), ("1", "AÇÉ"), ("1", "AÇÃ"), ("2", "�B"), ("2", "ÁB"), ("2", "ÀB"),
             ("3", "�"), ("3", "\U0001d538"), (None, "�"), (None, "Á"), ("4", None), ("5", "X�")]
    rows = [(k, n, 1, 1, 1.0, "03", None) for k, n in names]
    month = F.lit("2025-03-01").cast("date")
    companies = spark.createDataFrame(rows, COMPANIES_SILVER).withColumn("data_arquivo", month)
    repaired = repair_damaged_names(companies)
    got = {(r.cnpj, r.razao_social) for r in repaired.where("repaired").collect()}
    assert got == {("1", "AÇÉ"), ("3", "\U0001d538")}
    assert repaired.count() == len(names)
    assert repair_damaged_names(repaired.drop("repaired")).where("repaired").count() == 0


def _owner_links(companies, partners, month):
    """(owner, owned) pairs of a month, without self-links."""
    return {
        (r["documento_socio"][:8], r["cnpj"]) for r in partners
        if r["data_arquivo"] == month and r["cnpj"] is not None and _company_number(r["documento_socio"])
        and r["documento_socio"][:8] != r["cnpj"]
    }


def _company_number(document) -> bool:
    return document is not None and len(document) == 14 and document.isascii() and document.isdigit()


def _groups(links) -> dict[str, str]:
    """Smallest member of each node's connected component."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    group: dict[str, str] = {}
    for start in sorted(near):
        todo = [start] if start not in group else []
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = start
                todo.extend(near[node])
    return group


@LAKES
def test_restated_profiles_compare_two_runs(spark, root, which, workdir):
    """Each edition is what the monthly job publishes from that edition's archives."""
    archives = Lake(spark, root(which)).archives()
    landed = defaultdict(dict)
    for r in archives.select("path", "modification_time").collect():
        kind, month = ("Empresas" in r.path), r.path.split("/")[-2]
        at = landed[month].get(kind, r.modification_time)
        landed[month][kind] = min(at, r.modification_time)

    def profile(chosen, month, name):
        out: dict = {}
        for r in run_month(spark, chosen, f"{workdir}/{name}", month, table="cnpjs_edition",
                           relocate_table=True).collect():
            if r.cnpj is not None:
                target = r.doc_alvo or out.get((r.data_arquivo, r.cnpj), (0, 0, False))[2]
                out[r.data_arquivo, r.cnpj] = (r.qtde_socios, r.flag_socio_estrangeiro, target)
        return out

    want = set()
    for month, times in landed.items():
        if len(times) == 2:
            first = profile(archives.where(F.col("modification_time") <= max(times.values())), month, "first")
            final = profile(archives, month, "final")
            for key, now in final.items():
                then = first.get(key, (None, None, None))
                if then != now:
                    want.add((*key, *(v for pair in zip(then, now) for v in pair)))
    got = [tuple(r) for r in restated_profiles_job(spark, root(which)).collect()]
    assert len(got) == len(want) and set(got) == want
