"""Months profiled with earlier partners, and reruns that leave nothing behind."""

from __future__ import annotations

import datetime as dt

from helpers import as_bag
from regilake.operators.quality import orphan_partners_job
from regilake.plans.carried_partners import (
    latest_partner_months,
    profile_incomplete_months,
    publish_with_latest_partners,
)
from regilake.plans.layers import lines_to_silver
from regilake.plans.pipeline import backfill, month_sources
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.lake import Lake
from regilake.sources.snapshots import read_snapshots


def _months(*numbers):
    return [(dt.date(2025, n, 1),) for n in numbers]


def test_latest_partner_month_equals_a_plain_search(spark):
    for asked, held in (((1, 2, 5, 6), (2, 4, 9)), ((3, 4), ()), ((), (1,)), ((1, 7, 12), (1, 7, 12))):
        got = latest_partner_months(
            spark.createDataFrame(_months(*asked) * 2, "data_arquivo date"),
            spark.createDataFrame(_months(*held) * 3, "data_arquivo date"),
        ).collect()
        want = {(dt.date(2025, m, 1), max((dt.date(2025, h, 1) for h in held if h <= m), default=None)) for m in asked}
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_incomplete_month_uses_the_month_before(spark, small_dir, workdir):
    gold = profile_incomplete_months(spark, small_dir, f"{workdir}/gold").collect()
    lake = Lake(spark, small_dir)
    backfill(spark, lake, f"{workdir}/full", table=None)
    full = read_snapshots(spark, f"{workdir}/full").select("data_arquivo", "cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo")
    own = [(r[0], *r[2:]) for r in gold if r.partner_month == r.data_arquivo]
    assert as_bag(own) == as_bag(full.collect())

    sources = month_sources(lake)
    partners = {}
    for r in sources.records(PARTNERS, [dt.date(2025, 10, 1)]).collect():
        partners.setdefault(r.cnpj, []).append(r)
    want = []
    for r in sources.records(COMPANIES, [dt.date(2025, 11, 1)]).collect():
        mine = partners.get(r.cnpj, []) if r.cnpj is not None else []
        count = len({p.documento_socio for p in mine} - {None})
        codes = [(p.codigo_qualificacao_socio or "").strip(" ").removeprefix("+") for p in mine]
        want.append((r.cnpj, count, any(c.isdigit() and int(c) == 23 for c in codes), r.cod_porte == "03" and count > 1))
    carried = [r for r in gold if r.partner_month != r.data_arquivo]
    assert {(r.data_arquivo, r.partner_month) for r in carried} == {(dt.date(2025, 11, 1), dt.date(2025, 10, 1))}
    assert as_bag([tuple(r[2:]) for r in carried]) == as_bag(want)


def test_own_partners_replace_carried_ones(spark, workdir):
    def lake(number, partner_months):
        root = f"{workdir}/lake{number}"
        companies = [("1", "A", 1, 1, 1.0, "03", m) for (m,) in _months(1, 2, 3)]
        partners = [("1", 2, f"P{i}", f"{i}", "49", m) for (m,) in _months(*partner_months) for i in range(m.month)]
        for name, rows, spec in (("empresas", companies, COMPANIES), ("socios", partners, PARTNERS)):
            spark.createDataFrame(rows, spec.silver_schema).write.parquet(f"{root}/{name}")
            spark.createDataFrame([], "arquivo string, linha bigint, conteudo binary").write.parquet(f"{root}/{name}_bronze")
        spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary").write.parquet(
            f"{root}/arquivos_zip")
        return Lake(spark, root)

    (first,), (second,), (third,) = _months(1, 2, 3)
    gold = f"{workdir}/gold"
    report = publish_with_latest_partners(spark, lake(1, [2]), gold)
    assert (report.without_partners, report.own, report.carried) == ([first], [second], {third: second})
    assert {r.data_arquivo: r.qtde_socios for r in spark.read.parquet(gold).collect()} == {second: 2, third: 2}
    publish_with_latest_partners(spark, lake(2, [2, 3]), gold)
    assert {r.data_arquivo: r.qtde_socios for r in spark.read.parquet(gold).collect()} == {second: 2, third: 3}


def test_rerun_with_blank_lines_leaves_no_old_row(spark, workdir):
    schema, silver = "arquivo string, linha bigint, conteudo binary", f"{workdir}/silver"
    path = "cnpjs/socios/2025-0{}-01/socios0.csv"
    line = b'"1";"2";"ANA";"***1**";"49"'
    lines_to_silver(spark.createDataFrame([(path.format(m), 1, line) for m in (7, 8)], schema), PARTNERS, silver)
    lines_to_silver(spark.createDataFrame([(path.format(8), 1, b"\r"), (path.format(8), 2, b"")], schema), PARTNERS, silver)
    assert [r.data_arquivo.month for r in read_snapshots(spark, silver, PARTNERS.silver_schema).collect()] == [7]


def test_mended_orphans_are_not_reported_again(spark, workdir):
    (month,), = _months(1)
    spark.createDataFrame([("1", 2, "ANA", "1", "49", month)], PARTNERS.silver_schema).write.parquet(f"{workdir}/lake/socios")
    companies = spark.createDataFrame([("1", "A", 1, 1, 1.0, "03", month)], COMPANIES.silver_schema)
    companies.limit(0).write.parquet(f"{workdir}/lake/empresas")
    assert orphan_partners_job(spark, f"{workdir}/lake", f"{workdir}/orphans").count() == 1
    companies.write.mode("overwrite").parquet(f"{workdir}/lake/empresas")
    assert orphan_partners_job(spark, f"{workdir}/lake", f"{workdir}/orphans").count() == 0
