"""Physical plan checks: scans, pruning, pushdown, and no Python in the gold path."""

from __future__ import annotations

from regilake.operators.profile import company_profile, multi_month_profile
from regilake.sources.lake import Lake, latest_month


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scans_partners_once_with_pruned_columns(spark, medium_dir):
    lake = Lake(spark, medium_dir)
    companies = lake.companies()
    text = plan_text(company_profile(companies, lake.partners(), month=latest_month(companies)))
    assert text.count("socios.parquet") == 1
    assert text.count("empresas.parquet") == 1
    assert "ReadSchema: struct<cnpj:string,cod_porte:string,data_arquivo:date>" in text
    assert "nome_socio" not in text and "tipo_socio" not in text
    assert "PushedFilters: [IsNotNull(data_arquivo), EqualTo(data_arquivo" in text
    assert "Python" not in text


def test_multi_month_profile_has_one_join(spark, medium_dir):
    lake = Lake(spark, medium_dir)
    text = plan_text(multi_month_profile(lake.companies(), lake.partners()))
    joins = sum(text.count(k) for k in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    assert joins == 1
    assert "Python" not in text


def test_top_k_limits_groups_before_the_shuffle(spark, medium_dir):
    from regilake.operators.analytics import top_companies_by_partners

    lake = Lake(spark, medium_dir)
    text = plan_text(top_companies_by_partners(lake.companies(), lake.partners()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_silver_typing_stays_in_the_jvm(spark, medium_dir):
    from regilake.schemas import COMPANIES, PARTNERS
    from regilake.sources.bronze import typed_records

    lake = Lake(spark, medium_dir)
    for spec in (COMPANIES, PARTNERS):
        text = plan_text(typed_records(lake.bronze(spec), spec))
        assert "Python" not in text and "Exchange" not in text


def test_one_month_read_prunes_partitions(spark, medium_dir, workdir):
    import os

    from regilake.sources.snapshots import read_month, write_months

    root = os.path.join(workdir, "silver")
    write_months(Lake(spark, medium_dir).companies(), root)
    df = read_month(spark, root, "2025-03-01")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(data_arquivo" in text and "2025-03-01" in text
    assert df.count() == df.where("data_arquivo = date'2025-03-01'").count() > 0


def test_partner_aggregate_spreads_a_hot_company(spark):
    import datetime as dt

    from regilake.operators.profile import profile_rows

    month = dt.date(2025, 1, 1)
    # Made-up partner table where one company holds most rows.
    hot = [("00000417", f"***{i:06d}**", "22", month) for i in range(3000)]
    rest = [(f"{i:08d}", f"***{i:06d}**", "49", month) for i in range(1000, 2500)]
    partners = spark.createDataFrame(
        hot + rest, "cnpj string, documento_socio string, codigo_qualificacao_socio string, data_arquivo date")
    companies = spark.createDataFrame([("00000417", "05", month), ("00001000", "03", month)],
                                      "cnpj string, cod_porte string, data_arquivo date")
    df = profile_rows(companies, partners)
    text = plan_text(df)
    import re

    assert re.search(r"hashpartitioning\(data_arquivo#\d+, cnpj#\d+, documento_socio#\d+", text)
    got = {r.cnpj: r.qtde_socios for r in df.collect()}
    assert got == {"00000417": 3000, "00001000": 1}


def test_reports_scan_partners_once(spark, medium_dir):
    from regilake.operators.analytics import hot_key_profile
    from regilake.operators.quality import orphan_partners

    lake = Lake(spark, medium_dir)
    for report in (hot_key_profile, orphan_partners):
        text = plan_text(report(lake.companies(), lake.partners()))
        assert text.count("socios.parquet") == 1 and text.count("empresas.parquet") == 1


def test_completeness_reads_no_line_or_archive_content(spark, medium_dir):
    from regilake.operators.inventory import month_completeness_job

    text = plan_text(month_completeness_job(spark, medium_dir))
    assert "arquivo:string" in text and "conteudo" not in text and "content" not in text
