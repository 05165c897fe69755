"""Reports over the gold profile and the silver snapshots.

Every report is an aggregation keyed on the month plus its own dimension;
partial aggregation runs before each shuffle.  Rankings use
``top_k_per_group``, whose partial group limit keeps a month from being
ranked whole inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.rules import (
    MIN_TARGET_PARTNERS,
    TARGET_SIZE_CODE,
    canonical_size_code,
    is_foreign,
)
from regilake.functions.text import normalize_text, normalize_value
from regilake.operators.profile import partner_summary, profile_rows
from regilake.operators.topk import top_k_per_group
from regilake.sources.lake import Lake

MONEY = "decimal(38,2)"


def _cents(col: str) -> F.Column:
    """A 32-bit float capital as decimal, rounded half up to cents."""
    return F.col(col).try_cast(MONEY)


def profile_by_legal_form(companies: DataFrame, partners: DataFrame) -> DataFrame:
    rows = profile_rows(companies, partners)
    return (
        rows.groupBy("data_arquivo", "natureza_juridica")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.count_if("flag_socio_estrangeiro").alias("foreign"),
            F.count_if("doc_alvo").alias("targets"),
            F.sum("qtde_socios").alias("partner_sum"),
        )
        .withColumn("foreign_share", F.col("foreign") / F.col("companies"))
    )


def capital_by_size(companies: DataFrame) -> DataFrame:
    return companies.groupBy("data_arquivo", "cod_porte").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("capital_social").alias("with_capital"),
        F.sum(_cents("capital_social")).cast(MONEY).alias("capital_sum"),
        F.min("capital_social").alias("capital_min"),
        F.max("capital_social").alias("capital_max"),
    )


def partner_count_histogram(companies: DataFrame, partners: DataFrame) -> DataFrame:
    return (
        profile_rows(companies, partners)
        .groupBy("data_arquivo", "qtde_socios")
        .agg(F.count(F.lit(1)).alias("company_rows"))
    )


def gold_control_totals(companies: DataFrame, partners: DataFrame) -> DataFrame:
    rows = profile_rows(companies, partners)
    return rows.groupBy("data_arquivo").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("qtde_socios").alias("partner_sum"),
        F.count_if(F.col("qtde_socios") == 0).alias("zero_partners"),
        F.count_if(F.col("qtde_socios") == 1).alias("one_partner"),
        F.count_if("flag_socio_estrangeiro").alias("foreign"),
        F.count_if("doc_alvo").alias("targets"),
        F.sum(_cents("capital_social")).cast(MONEY).alias("capital_sum"),
    )


def top_companies_by_partners(companies: DataFrame, partners: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most distinct partner documents per month."""
    keys = companies.where(F.col("cnpj").isNotNull()).select("data_arquivo", "cnpj").distinct()
    counts = partner_summary(partners).select("data_arquivo", "cnpj", "qtde_socios")
    ranked = keys.join(counts, ["data_arquivo", "cnpj"], "left").select(
        "data_arquivo", "cnpj", F.coalesce("qtde_socios", F.lit(0).cast("bigint")).alias("qtde_socios")
    )
    top = top_k_per_group(
        ranked, ["data_arquivo"], [F.col("qtde_socios").desc(), F.col("cnpj").asc()], k
    )
    return top.select("data_arquivo", F.col("rank").cast("int"), "cnpj", "qtde_socios")


def shared_documents(partners: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that appear with most distinct companies per month."""
    per_doc = (
        partners.where(F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
        .groupBy("data_arquivo", "documento_socio")
        .agg(F.count_distinct("cnpj").alias("companies"))
    )
    top = top_k_per_group(
        per_doc,
        ["data_arquivo"],
        [F.col("companies").desc(), F.col("documento_socio").asc()],
        k,
    )
    return top.select("data_arquivo", F.col("rank").cast("int"), "documento_socio", "companies")


def partner_role_summary(partners: DataFrame) -> DataFrame:
    return partners.groupBy("data_arquivo", "tipo_socio", "codigo_qualificacao_socio").agg(
        F.count(F.lit(1)).alias("partner_rows"), F.count_distinct("cnpj").alias("companies")
    )


def hot_key_profile(companies: DataFrame, partners: DataFrame, k: int = 3) -> DataFrame:
    """Profile of the ``k`` companies with most partner rows per month.

    The per-company aggregate runs over the whole partner table with partial
    aggregation, so the largest companies are summed in parallel; only the
    ranked keys are joined to their company row counts.
    """
    per_key = (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy("data_arquivo", "cnpj")
        .agg(
            F.count(F.lit(1)).alias("partner_rows"),
            F.count_distinct("documento_socio").alias("qtde_socios"),
            F.bool_or(is_foreign("codigo_qualificacao_socio")).alias("flag_socio_estrangeiro"),
        )
    )
    top = top_k_per_group(
        per_key, ["data_arquivo"], [F.col("partner_rows").desc(), F.col("cnpj").asc()], k
    )
    held = companies.select("data_arquivo", "cnpj", F.lit(1).alias("held"))
    columns = ["data_arquivo", "cnpj", "partner_rows", "qtde_socios", "flag_socio_estrangeiro"]
    return top.join(held, ["data_arquivo", "cnpj"], "left").groupBy(*columns).agg(
        F.count("held").alias("company_rows"))


def target_rule_sensitivity(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Company rows that are not targets only because their size code is a
    non-canonical spelling of the target size (``3``, `` 03``): they have
    more than one distinct partner and their cleaned code is ``03``."""
    rows = profile_rows(companies, partners)
    code = F.col("cod_porte")
    return rows.where(
        ~F.col("doc_alvo")
        & (code != TARGET_SIZE_CODE)
        & (canonical_size_code(code) == TARGET_SIZE_CODE)
        & (F.col("qtde_socios") > MIN_TARGET_PARTNERS)
    ).select("data_arquivo", "cnpj", "cod_porte", "qtde_socios")


def partner_concentration(partners: DataFrame, tops: tuple[int, ...] = (1, 10, 100)) -> DataFrame:
    """Per month: partner rows with a company key, and the rows and share
    held by the companies with most partner rows (top 1, 10 and 100 by
    default; ties broken by key)."""
    keyed = partners.where(F.col("cnpj").isNotNull())
    per_key = keyed.groupBy("data_arquivo", "cnpj").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(
        per_key, ["data_arquivo"], [F.col("n").desc(), F.col("cnpj").asc()], max(tops)
    )
    top_rows = ranked.groupBy("data_arquivo").agg(
        *[F.sum(F.when(F.col("rank") <= t, F.col("n")).otherwise(0)).alias(f"top{t}_rows") for t in tops]
    )
    totals = per_key.groupBy("data_arquivo").agg(F.sum("n").alias("partner_rows"))
    joined = totals.join(top_rows, "data_arquivo")
    return joined.select(
        "data_arquivo",
        "partner_rows",
        *[F.col(f"top{t}_rows") for t in tops],
        *[(F.col(f"top{t}_rows") / F.col("partner_rows")).alias(f"top{t}_share") for t in tops],
    )


def name_search(companies: DataFrame, term: str) -> DataFrame:
    """Company rows whose normalized legal name contains the normalized term."""
    needle = normalize_value(term) or ""
    return companies.where(normalize_text("razao_social").contains(needle)).select(
        "data_arquivo", "cnpj", "razao_social"
    )


# ---------------------------------------------------------------- lake jobs


def _both(spark, lake_root):
    lake = Lake(spark, lake_root)
    return lake.companies(), lake.partners()


def profile_by_legal_form_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company rows, foreign-partner rows, targets and partner sums per month and legal form."""
    return profile_by_legal_form(*_both(spark, lake_root))


def capital_by_size_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Share-capital statistics per month and size code, summed in decimal."""
    return capital_by_size(Lake(spark, lake_root).companies())


def partner_count_histogram_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """How many gold rows have each distinct-partner count, per month."""
    return partner_count_histogram(*_both(spark, lake_root))


def gold_control_totals_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Control totals of the gold profile per month."""
    return gold_control_totals(*_both(spark, lake_root))


def top_companies_by_partners_job(spark: SparkSession, lake_root: str, k: int = 20) -> DataFrame:
    """The companies with most distinct partner documents in each month (default 20)."""
    return top_companies_by_partners(*_both(spark, lake_root), k=k)


def shared_documents_job(spark: SparkSession, lake_root: str, k: int = 50) -> DataFrame:
    """The partner documents that appear with most companies in each month (default 50)."""
    return shared_documents(Lake(spark, lake_root).partners(), k=k)


def partner_role_summary_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Partner rows and distinct companies per month, partner type and qualification code."""
    return partner_role_summary(Lake(spark, lake_root).partners())


def hot_key_profile_job(spark: SparkSession, lake_root: str, k: int = 3) -> DataFrame:
    """Profile of the companies with most partner rows in each month (default 3)."""
    return hot_key_profile(*_both(spark, lake_root), k=k)


def target_rule_sensitivity_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company rows kept out of the target list only by a non-canonical size code."""
    return target_rule_sensitivity(*_both(spark, lake_root))


def partner_concentration_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Share of partner rows held by the top 1, 10 and 100 companies, per month."""
    return partner_concentration(Lake(spark, lake_root).partners())


def name_search_job(spark: SparkSession, lake_root: str, term: str = "credito vale") -> DataFrame:
    """Company rows whose normalized legal name contains a term (default 'credito vale')."""
    return name_search(Lake(spark, lake_root).companies(), term)


# ------------------------------------- equivalent SQL, used by the tests

_PROFILE = """
WITH s AS (
  SELECT data_arquivo, cnpj, count(DISTINCT documento_socio) AS n,
         bool_or(coalesce(regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23'), false)) AS f
  FROM socios WHERE cnpj IS NOT NULL GROUP BY data_arquivo, cnpj),
p AS (
  SELECT e.*, CAST(coalesce(s.n, 0) AS BIGINT) AS qtde_socios, coalesce(s.f, false) AS flag_socio_estrangeiro,
         coalesce(e.cod_porte = '03' AND coalesce(s.n, 0) > 1, false) AS doc_alvo
  FROM empresas e LEFT JOIN s ON e.data_arquivo = s.data_arquivo AND e.cnpj = s.cnpj)
"""

PROFILE_BY_LEGAL_FORM_SQL = _PROFILE + """
SELECT data_arquivo, natureza_juridica, CAST(count(*) AS BIGINT) AS companies,
       CAST(count_if(flag_socio_estrangeiro) AS BIGINT) AS foreign,
       CAST(count_if(doc_alvo) AS BIGINT) AS targets, CAST(sum(qtde_socios) AS BIGINT) AS partner_sum,
       count_if(flag_socio_estrangeiro) / count(*) AS foreign_share
FROM p GROUP BY data_arquivo, natureza_juridica
"""

CAPITAL_BY_SIZE_SQL = """
SELECT data_arquivo, cod_porte, CAST(count(*) AS BIGINT) AS companies,
       CAST(count(capital_social) AS BIGINT) AS with_capital,
       CAST(sum(CAST(capital_social AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS capital_sum,
       min(capital_social) AS capital_min, max(capital_social) AS capital_max
FROM empresas GROUP BY data_arquivo, cod_porte
"""

PARTNER_COUNT_HISTOGRAM_SQL = _PROFILE + """
SELECT data_arquivo, qtde_socios, CAST(count(*) AS BIGINT) AS company_rows FROM p GROUP BY ALL
"""

GOLD_CONTROL_TOTALS_SQL = _PROFILE + """
SELECT data_arquivo, CAST(count(*) AS BIGINT) AS companies, CAST(sum(qtde_socios) AS BIGINT) AS partner_sum,
       CAST(count_if(qtde_socios = 0) AS BIGINT) AS zero_partners,
       CAST(count_if(qtde_socios = 1) AS BIGINT) AS one_partner,
       CAST(count_if(flag_socio_estrangeiro) AS BIGINT) AS foreign,
       CAST(count_if(doc_alvo) AS BIGINT) AS targets,
       CAST(sum(CAST(capital_social AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS capital_sum
FROM p GROUP BY data_arquivo
"""

TOP_COMPANIES_BY_PARTNERS_SQL = """
WITH k AS (SELECT DISTINCT data_arquivo, cnpj FROM empresas WHERE cnpj IS NOT NULL),
s AS (SELECT data_arquivo, cnpj, count(DISTINCT documento_socio) AS n FROM socios
      WHERE cnpj IS NOT NULL GROUP BY ALL),
r AS (SELECT k.data_arquivo, k.cnpj, CAST(coalesce(s.n, 0) AS BIGINT) AS qtde_socios,
             row_number() OVER (PARTITION BY k.data_arquivo ORDER BY coalesce(s.n, 0) DESC, k.cnpj) AS rank
      FROM k LEFT JOIN s USING (data_arquivo, cnpj))
SELECT data_arquivo, CAST(rank AS INTEGER) AS rank, cnpj, qtde_socios FROM r WHERE rank <= 20
"""

SHARED_DOCUMENTS_SQL = """
WITH d AS (SELECT data_arquivo, documento_socio, CAST(count(DISTINCT cnpj) AS BIGINT) AS companies
           FROM socios WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY data_arquivo ORDER BY companies DESC, documento_socio) AS rank
      FROM d)
SELECT data_arquivo, CAST(rank AS INTEGER) AS rank, documento_socio, companies FROM r WHERE rank <= 50
"""

PARTNER_ROLE_SUMMARY_SQL = """
SELECT data_arquivo, tipo_socio, codigo_qualificacao_socio, CAST(count(*) AS BIGINT) AS partner_rows,
       CAST(count(DISTINCT cnpj) AS BIGINT) AS companies
FROM socios GROUP BY ALL
"""

HOT_KEY_PROFILE_SQL = """
WITH s AS (
  SELECT data_arquivo, cnpj, CAST(count(*) AS BIGINT) AS partner_rows,
         CAST(count(DISTINCT documento_socio) AS BIGINT) AS qtde_socios,
         bool_or(coalesce(regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23'), false))
           AS flag_socio_estrangeiro
  FROM socios WHERE cnpj IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY data_arquivo ORDER BY partner_rows DESC, cnpj) AS r FROM s),
c AS (SELECT data_arquivo, cnpj, count(*) AS n FROM empresas WHERE cnpj IS NOT NULL GROUP BY ALL)
SELECT t.data_arquivo, t.cnpj, partner_rows, qtde_socios, flag_socio_estrangeiro,
       CAST(coalesce(c.n, 0) AS BIGINT) AS company_rows
FROM t LEFT JOIN c USING (data_arquivo, cnpj) WHERE r <= 3
"""

TARGET_RULE_SENSITIVITY_SQL = _PROFILE + """
SELECT data_arquivo, cnpj, cod_porte, qtde_socios FROM p
WHERE NOT doc_alvo AND cod_porte <> '03' AND qtde_socios > 1
  AND (CASE WHEN length(replace(cod_porte, ' ', '')) < 2 THEN lpad(replace(cod_porte, ' ', ''), 2, '0')
            ELSE replace(cod_porte, ' ', '') END) = '03'
"""

PARTNER_CONCENTRATION_SQL = """
WITH k AS (SELECT data_arquivo, cnpj, count(*) AS n FROM socios WHERE cnpj IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY data_arquivo ORDER BY n DESC, cnpj) AS rank FROM k)
SELECT data_arquivo, CAST(sum(n) AS BIGINT) AS partner_rows,
       CAST(sum(CASE WHEN rank <= 1 THEN n ELSE 0 END) AS BIGINT) AS top1_rows,
       CAST(sum(CASE WHEN rank <= 10 THEN n ELSE 0 END) AS BIGINT) AS top10_rows,
       CAST(sum(CASE WHEN rank <= 100 THEN n ELSE 0 END) AS BIGINT) AS top100_rows,
       sum(CASE WHEN rank <= 1 THEN n ELSE 0 END) / sum(n) AS top1_share,
       sum(CASE WHEN rank <= 10 THEN n ELSE 0 END) / sum(n) AS top10_share,
       sum(CASE WHEN rank <= 100 THEN n ELSE 0 END) / sum(n) AS top100_share
FROM r GROUP BY data_arquivo
"""
