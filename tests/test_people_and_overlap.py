"""People behind shared documents, overlap of months and single lookups, against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import as_bag
from regilake.functions.text import normalize_value
from regilake.operators.overlap import partner_overlap_job, partner_overlap, store_sketches
from regilake.operators.people import people_behind_documents, similar_names
from regilake.operators.profile import multi_month_profile
from regilake.schemas import PARTNERS
from regilake.sources.catalog import register_table
from regilake.sources.lake import Lake
from regilake.sources.lookup import find_company, publish_sorted


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _people(names: set[str]) -> int:
    classes: list[set[str]] = []
    for name in names:
        near = [c for c in classes if any(_edits(name, other) <= 2 for other in c)]
        classes = [c for c in classes if c not in near] + [{name}.union(*near)]
    return max(len(classes), 1)


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(8)
    names = {"".join(rng.choices("abé ", k=rng.randint(1, 12))) for _ in range(250)}
    rows = [(i % 2, i, name) for i, name in enumerate(sorted(names))]
    got = {frozenset(r) for r in similar_names(spark.createDataFrame(rows, "g int, id int, name string"), "g").collect()}
    want = {frozenset((i, j)) for g, i, a in rows for h, j, b in rows if i < j and g == h and _edits(a, b) <= 2}
    assert got == want


def test_people_equal_a_comparison_of_all_names(spark, small_dir):
    month = dt.date(2025, 1, 1)
    made_up = [("1", 2, name, "***1**", "49", month) for name in ("ANA  LIMA", "ana lima", "Aná Lina", "ANNA LINNA", "RUI", " ", None)]
    made_up += [("2", 2, None, "***1**", "49", month), ("2", 2, "X", None, "49", month), ("2", 1, "A", "77", "49", month),
                ("2", 1, "BBBBBB", "77", "49", month), ("3", 3, "Y", None, "23", month), (None, 2, "Z", "1", "49", month)]
    partners = Lake(spark, small_dir).partners().select(*PARTNERS.fields, "data_arquivo")
    for table in (spark.createDataFrame(made_up, PARTNERS.silver_schema), partners):
        found: dict = {}
        for r in table.collect():
            if r.cnpj is not None:
                documents = found.setdefault((r.data_arquivo, r.cnpj), {})
                if r.documento_socio is not None:
                    names = documents.setdefault(r.documento_socio, set())
                    name = normalize_value(r.nome_socio)
                    if "*" in r.documento_socio and name:
                        names.add(name)
        want = {key: (len(d), sum(map(_people, d.values()))) for key, d in found.items()}
        rows = people_behind_documents(table).collect()
        assert {(r.data_arquivo, r.cnpj): (r.qtde_socios, r.people) for r in rows} == want and len(rows) == len(want)


def test_overlap_is_close_to_the_exact_count(spark, medium_dir, workdir):
    exact: dict = {}
    for r in Lake(spark, medium_dir).partners().collect():
        pairs = exact.setdefault(r.data_arquivo, set())
        if r.cnpj is not None and r.documento_socio is not None:
            pairs.add((r.cnpj, r.documento_socio))
    rows = partner_overlap_job(spark, medium_dir, f"{workdir}/sketches").collect()
    assert len(rows) == len(exact) * (len(exact) - 1) // 2
    for r in rows:
        a, b = exact[r.month_a], exact[r.month_b]
        assert r.month_a < r.month_b
        for got, want in zip(r[2:], (len(a & b), len(a - b), len(b - a), len(a | b))):
            assert got == pytest.approx(want, abs=max(0.02 * max(len(a), len(b)), 1))

    later = spark.createDataFrame([(None, 2, "A", "1", "49", dt.date(2026, 1, 1))], PARTNERS.silver_schema)
    store_sketches(later, f"{workdir}/sketches")
    again = partner_overlap(spark, f"{workdir}/sketches").collect()
    assert as_bag(r for r in again if r.month_b.year == 2025) == as_bag(rows)
    assert all(r.in_both == r.only_b == 0 for r in again if r.month_b.year == 2026)


def test_lookup_reads_few_rows(spark, medium_dir, workdir):
    lake = Lake(spark, medium_dir)
    gold = multi_month_profile(lake.companies(), lake.partners())
    publish_sorted(gold, f"{workdir}/gold", row_group_bytes=2048)
    register_table(spark, f"{workdir}/gold", "sorted_gold", relocate=True)
    for key in ("00000905", "905", "", "99999999"):
        found = find_company(spark, "sorted_gold", key)
        assert as_bag(found.collect()) == as_bag(gold.where(gold.cnpj == key).collect())
    plan = found._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [IsNotNull(cnpj), EqualTo(cnpj,99999999)]" in found._jdf.queryExecution().toString()
    scanned = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert scanned < gold.count() / 10
