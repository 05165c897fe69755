"""The gold profile: distinct partners, foreign flag and target rule per company.

Plan shape (see ``company_profile``): the partner table is scanned once and
aggregated once -- the distinct count and the foreign flag share one
``groupBy`` -- and the result is left-joined once to the companies.  The
distinct count is planned by Spark as a two-level aggregation whose first
shuffle is keyed on (month, company, document), so a company that holds a
large share of all partner rows is spread over many tasks and reaches the
join as a single pre-aggregated row.  No broadcast hint is given: the
aggregate grows with the company table, and adaptive execution converts the
join to a broadcast only when the runtime size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.rules import (
    FOREIGN_CODE,
    MIN_TARGET_PARTNERS,
    TARGET_SIZE_CODE,
    is_foreign,
    is_target,
)
from regilake.schemas import GOLD_COLUMNS
from regilake.sources.lake import Lake, latest_month

KEYS = ("data_arquivo", "cnpj")


def foreign_partner_rows(partners: DataFrame, foreign_code: int = FOREIGN_CODE) -> DataFrame:
    """Every partner row with ``is_foreign``; no grouping or filtering."""
    return partners.select(
        "cnpj",
        "codigo_qualificacao_socio",
        "data_arquivo",
        is_foreign("codigo_qualificacao_socio", foreign_code).alias("is_foreign"),
    )


def partner_summary(
    partners: DataFrame,
    keys: Sequence[str] = KEYS,
    foreign_code: int = FOREIGN_CODE,
) -> DataFrame:
    """Per key: exact count of distinct non-null documents and any-foreign flag.

    Both aggregates run in one ``agg`` so the partner table is grouped once.
    Rows with a null company key are dropped: a null key never matches.
    """
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("documento_socio").alias("qtde_socios"),
            F.bool_or(is_foreign("codigo_qualificacao_socio", foreign_code)).alias(
                "flag_socio_estrangeiro"
            ),
        )
    )


def partner_counts(partners: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per (month, company): exact number of distinct non-null documents."""
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("documento_socio").alias("qtde_socios"))
    )


def foreign_flags(
    partners: DataFrame, keys: Sequence[str] = KEYS, foreign_code: int = FOREIGN_CODE
) -> DataFrame:
    """Per (month, company): whether any partner row has the foreign code."""
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy(*keys)
        .agg(
            F.bool_or(is_foreign("codigo_qualificacao_socio", foreign_code)).alias(
                "flag_socio_estrangeiro"
            )
        )
    )


def attach_counts(companies: DataFrame, counts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Left-join per-key partner counts to company rows; no partners gives 0."""
    joined = companies.join(counts.select(*keys, "qtde_socios"), on=list(keys), how="left")
    return joined.withColumn("qtde_socios", F.coalesce("qtde_socios", F.lit(0).cast("bigint")))


def attach_flags(df: DataFrame, flags: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Left-join per-key foreign flags to company rows; no partners gives false."""
    joined = df.join(flags.select(*keys, "flag_socio_estrangeiro"), on=list(keys), how="left")
    return joined.withColumn(
        "flag_socio_estrangeiro", F.coalesce("flag_socio_estrangeiro", F.lit(False))
    )


def profile_rows(
    companies: DataFrame,
    partners: DataFrame,
    keys: Sequence[str] = KEYS,
    foreign_code: int = FOREIGN_CODE,
    target_size: str = TARGET_SIZE_CODE,
    min_partners: int = MIN_TARGET_PARTNERS,
) -> DataFrame:
    """Every company row with its profile columns appended.

    One output row per company row: repeated keys and null keys stay, and
    partners without a company give no row.  Partners match on all of
    ``keys`` together, so with the default keys a partner of another month
    never counts.
    """
    summary = partner_summary(partners, keys, foreign_code)
    return summarized_rows(companies, summary, keys, target_size, min_partners)


def summarized_rows(
    companies: DataFrame,
    summary: DataFrame,
    keys: Sequence[str] = KEYS,
    target_size: str = TARGET_SIZE_CODE,
    min_partners: int = MIN_TARGET_PARTNERS,
) -> DataFrame:
    """Every company row with the profile that follows from its ``partner_summary`` row."""
    joined = companies.join(summary, on=list(keys), how="left")
    count = F.coalesce(F.col("qtde_socios"), F.lit(0).cast("bigint"))
    return joined.select(
        *[c for c in companies.columns],
        count.alias("qtde_socios"),
        F.coalesce(F.col("flag_socio_estrangeiro"), F.lit(False)).alias(
            "flag_socio_estrangeiro"
        ),
        is_target("cod_porte", count, target_size, min_partners).alias("doc_alvo"),
    )


def company_profile(
    companies: DataFrame,
    partners: DataFrame,
    month=None,
    **rules,
) -> DataFrame:
    """Gold profile of one month: ``cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo``.

    With ``month`` given, both inputs are first restricted to it (the filter
    reaches the Parquet scans); otherwise the inputs must already hold a
    single month.
    """
    if month is not None:
        m = F.lit(month).cast("date")
        companies = companies.where(F.col("data_arquivo") == m)
        partners = partners.where(F.col("data_arquivo") == m)
    return profile_rows(companies, partners, **rules).select(*GOLD_COLUMNS)


class MissingPartnersError(ValueError):
    """A month has company rows but no partner rows at all."""


def months_without_partners(companies: DataFrame, partners: DataFrame) -> list:
    """Months present in ``companies`` that have no partner row."""
    c = companies.select("data_arquivo").distinct()
    p = partners.select("data_arquivo").distinct()
    return sorted(r[0] for r in c.join(p, "data_arquivo", "left_anti").collect())


def multi_month_profile(
    companies: DataFrame, partners: DataFrame, check: bool = True, **rules
) -> DataFrame:
    """Gold profile of every month in one job, keyed on (month, company).

    Equal to each month profiled alone.  A month with companies but no
    partner rows is an error rather than a month of zero counts.
    """
    if check:
        missing = months_without_partners(companies, partners)
        if missing:
            raise MissingPartnersError(
                "no partner data for month(s): " + ", ".join(str(m) for m in missing)
            )
    return profile_rows(companies, partners, **rules).select(
        "data_arquivo", *GOLD_COLUMNS
    )


def target_companies(companies: DataFrame, partners: DataFrame, **rules) -> DataFrame:
    """Company rows the target rule selects, per month."""
    return (
        profile_rows(companies, partners, **rules)
        .where("doc_alvo")
        .select("data_arquivo", "cnpj", "cod_porte", "qtde_socios")
    )


# ---------------------------------------------------------------- lake jobs


def company_profile_job(spark: SparkSession, lake_root: str, month=None,
                        gold_root: str | None = None) -> DataFrame:
    """Publish the gold profile of ``month`` (default: the latest silver
    month), replacing that month only; returns the published rows."""
    from regilake.sources.snapshots import read_month, write_month
    from regilake.sources.storage import fresh_folder

    lake = Lake(spark, lake_root)
    companies = lake.companies()
    if month is None:
        month = latest_month(companies)
    gold_root = gold_root or fresh_folder(spark, "gold")
    write_month(company_profile(companies, lake.partners(), month=month), gold_root, month)
    return read_month(spark, gold_root, month).select(*GOLD_COLUMNS)


def partner_counts_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Distinct non-null partner documents per (month, company key) over the whole partner table."""
    return partner_counts(Lake(spark, lake_root).partners())


def foreign_flags_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Whether any partner row of a (month, company key) carries the foreign qualification code."""
    return foreign_flags(Lake(spark, lake_root).partners())


def foreign_partner_rows_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every partner row with its foreign flag, without grouping or filtering."""
    return foreign_partner_rows(Lake(spark, lake_root).partners())


def target_companies_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company rows the target rule selects, for every silver month."""
    lake = Lake(spark, lake_root)
    return target_companies(lake.companies(), lake.partners())


def multi_month_profile_job(spark: SparkSession, lake_root: str,
                            gold_root: str | None = None) -> DataFrame:
    """Publish the gold profile of every silver month in one job, partitioned
    by month; returns the published rows."""
    from regilake.sources.snapshots import read_snapshots, write_months
    from regilake.sources.storage import fresh_folder

    lake = Lake(spark, lake_root)
    gold_root = gold_root or fresh_folder(spark, "gold")
    write_months(multi_month_profile(lake.companies(), lake.partners()), gold_root,
                 gather=True)
    return read_snapshots(spark, gold_root).select("data_arquivo", *GOLD_COLUMNS)


# ------------------------------------- equivalent SQL, used by the tests

# A code is foreign when, trimmed of spaces, it is an optional plus sign and
# digits whose value is 23.
_FOREIGN = "coalesce(regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23'), false)"

PARTNER_COUNTS_SQL = """
SELECT data_arquivo, cnpj, CAST(count(DISTINCT documento_socio) AS BIGINT) AS qtde_socios
FROM socios WHERE cnpj IS NOT NULL GROUP BY data_arquivo, cnpj
"""

FOREIGN_FLAGS_SQL = f"""
SELECT data_arquivo, cnpj, bool_or({_FOREIGN}) AS flag_socio_estrangeiro
FROM socios WHERE cnpj IS NOT NULL GROUP BY data_arquivo, cnpj
"""

FOREIGN_PARTNER_ROWS_SQL = f"""
SELECT cnpj, codigo_qualificacao_socio, data_arquivo, {_FOREIGN} AS is_foreign FROM socios
"""

PROFILE_ROWS_SQL = f"""
WITH s AS (
  SELECT data_arquivo, cnpj,
         count(DISTINCT documento_socio) AS n,
         bool_or({_FOREIGN}) AS f
  FROM socios WHERE cnpj IS NOT NULL GROUP BY data_arquivo, cnpj
)
SELECT e.*, CAST(coalesce(s.n, 0) AS BIGINT) AS qtde_socios,
       coalesce(s.f, false) AS flag_socio_estrangeiro,
       coalesce(e.cod_porte = '03' AND coalesce(s.n, 0) > 1, false) AS doc_alvo
FROM empresas e LEFT JOIN s ON e.data_arquivo = s.data_arquivo AND e.cnpj = s.cnpj
"""

COMPANY_PROFILE_SQL = f"""
SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM ({PROFILE_ROWS_SQL}) p
WHERE data_arquivo = (SELECT max(data_arquivo) FROM empresas)
"""

MULTI_MONTH_PROFILE_SQL = f"""
SELECT data_arquivo, cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM ({PROFILE_ROWS_SQL}) p
"""

TARGET_COMPANIES_SQL = f"""
SELECT data_arquivo, cnpj, cod_porte, qtde_socios FROM ({PROFILE_ROWS_SQL}) p WHERE doc_alvo
"""
