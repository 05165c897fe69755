"""Data-quality reports over the silver snapshots and the landed bronze lines.

All reports are aggregations or anti-joins keyed on (month, company) or on
the landed file; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.parsing import (
    csv_field,
    csv_fields,
    field_count,
    is_plain_decimal,
    is_signed_integer,
)
from regilake.functions.rules import (
    CANONICAL_SIZE_CODES,
    TARGET_SIZE_CODE,
    canonical_size_code,
    is_foreign,
)
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.bronze import dataset_from_path, split_lines, with_month
from regilake.functions.parsing import decode_line, is_blank_line
from regilake.sources.lake import Lake, months_of
from regilake.sources.snapshots import read_snapshots, replace_months
from regilake.sources.storage import fresh_folder

#: Columns of the quarantine folder, which has no files while all lines are sound.
QUARANTINED = "arquivo string, linha bigint, raw string, reason string"

KEYS = ["data_arquivo", "cnpj"]
COMPANY_COLUMNS = list(COMPANIES.fields) + ["data_arquivo"]
PARTNER_COLUMNS = list(PARTNERS.fields) + ["data_arquivo"]


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# --------------------------------------------------------------- silver


def companies_without_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Company rows with no partner row of the same month and key.

    Null keys never match, so null-key companies always appear.  The partner
    side is reduced to its distinct keys before the anti-join, so a company
    with very many partner rows costs one row.
    """
    partner_keys = partners.where(F.col("cnpj").isNotNull()).select(*KEYS).distinct()
    return companies.join(partner_keys, KEYS, "left_anti").select(
        "data_arquivo", "cnpj", "razao_social", "cod_porte"
    )


def orphan_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner rows the profile drops: null key, or no company that month.

    The partner table is read once and joined to the distinct company keys; a
    null key finds none.
    """
    known = companies.where(F.col("cnpj").isNotNull()).select(*KEYS).distinct().withColumn("known", F.lit(True))
    reason = F.when(F.col("cnpj").isNull(), "null_key").otherwise("no_company")
    return partners.join(known, KEYS, "left").where("known is null").select(
        "data_arquivo", *PARTNERS.fields, reason.alias("reason"))


def duplicate_company_keys(companies: DataFrame) -> DataFrame:
    """Keys with more than one row in a month, and whether their rows differ.

    Rows are first grouped on all columns (nulls equal, floats by value), so
    a key's repeated rows collapse before the per-key count.
    """
    rows = (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy(*COMPANY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        rows.groupBy(*KEYS)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("row_count") > 1)
        .select(*KEYS, "row_count", "variants", (F.col("variants") > 1).alias("conflicting"))
    )


def dedup_companies(companies: DataFrame) -> DataFrame:
    """Each distinct company row once (all columns compared, nulls equal)."""
    return companies.select(*COMPANY_COLUMNS).distinct()


def size_code_anomalies(companies: DataFrame) -> DataFrame:
    """Counts of size codes that are null or not one of the canonical codes."""
    code = F.col("cod_porte")
    padded = canonical_size_code(code)
    return (
        companies.where(code.isNull() | ~code.isin(*CANONICAL_SIZE_CODES))
        .groupBy("data_arquivo", "cod_porte")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "data_arquivo",
            "cod_porte",
            "rows",
            F.coalesce(padded == TARGET_SIZE_CODE, F.lit(False)).alias("would_be_target_code"),
        )
    )


def qualification_code_anomalies(partners: DataFrame) -> DataFrame:
    """Counts of qualification codes that are null or not two ASCII digits."""
    code = F.col("codigo_qualificacao_socio")
    return (
        partners.where(code.isNull() | ~code.rlike(r"^[0-9]{2}\z"))
        .groupBy("data_arquivo", "codigo_qualificacao_socio")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("data_arquivo", "codigo_qualificacao_socio", "rows",
                is_foreign("codigo_qualificacao_socio").alias("counts_as_foreign"))
    )


def encoding_damage(companies: DataFrame) -> DataFrame:
    """Per month, names with replacement characters versus names with accents."""
    name = F.col("razao_social")
    return (
        companies.groupBy("data_arquivo")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(name.contains("�")).alias("damaged_rows"),
            _count_if(name.rlike("[^\\x00-\\x7F\\x{FFFD}]")).alias("accented_rows"),
        )
        .withColumn("damaged_share", F.col("damaged_rows") / F.col("rows"))
    )


def _quality_summary(df: DataFrame, table: str, columns: list[str], code_col: str,
                     document_col: str | None) -> DataFrame:
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(*KEYS).agg(
        F.sum("n").alias("kn"),
        F.count(F.lit(1)).alias("kd"),
        F.sum(F.when(F.col(code_col).isNull(), F.col("n")).otherwise(0)).alias("kcode"),
        (F.sum(F.when(F.col(document_col).isNull(), F.col("n")).otherwise(0))
         if document_col else F.lit(0).cast("bigint")).alias("kdoc"),
    )
    return per_key.groupBy("data_arquivo").agg(
        F.lit(table).alias("table_name"),
        F.sum("kn").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("cnpj").isNull(), F.col("kn")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("cnpj").isNotNull() & (F.col("kn") > 1)).alias("repeated_keys"),
        (F.sum("kn") - F.sum("kd")).cast("bigint").alias("exact_repeats"),
        F.sum("kcode").cast("bigint").alias("null_code"),
        F.sum("kdoc").cast("bigint").alias("null_document"),
    ).select("table_name", "data_arquivo", "rows", "null_keys", "repeated_keys",
             "exact_repeats", "null_code", "null_document")


def snapshot_quality_summary(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Per table and month: rows, null keys, repeated keys, exact repeats and
    null counts of the columns the profile uses.

    Each table is grouped once on all its columns (collapsing exact repeats
    where they are) and then once per key, so a hot company is reduced by
    partial aggregation before any per-key shuffle.
    """
    c = _quality_summary(companies, "empresas", COMPANY_COLUMNS, "cod_porte", None)
    p = _quality_summary(partners, "socios", PARTNER_COLUMNS, "codigo_qualificacao_socio",
                         "documento_socio")
    return c.unionByName(p)


# --------------------------------------------------------------- bronze


def bronze_parse_quarantine(lines: DataFrame) -> DataFrame:
    """Company lines that break a field rule, one row per (line, broken rule).

    Rules: ``field_count`` (not exactly six fields), ``null_key`` (key missing
    or empty), ``key_format`` (key not eight ASCII digits), ``bad_integer``
    (a present legal-form or qualification field that is not a signed
    integer), ``bad_capital`` (present capital that is not a plain decimal
    after commas become points) and ``bad_size`` (size code missing or not
    canonical).
    """
    parsed = split_lines(lines)
    f = F.col("fields")
    key = csv_field(f, 1)
    ints = [csv_field(f, 3), csv_field(f, 4)]
    capital = csv_field(f, 5)
    size = csv_field(f, 6)
    rules = [
        ("field_count", field_count(f) != COMPANIES.width),
        ("null_key", key.isNull()),
        ("key_format", key.isNotNull() & ~key.rlike(r"^[0-9]{8}\z")),
        ("bad_integer", (ints[0].isNotNull() & ~is_signed_integer(ints[0]))
         | (ints[1].isNotNull() & ~is_signed_integer(ints[1]))),
        ("bad_capital", capital.isNotNull() & ~is_plain_decimal(capital)),
        ("bad_size", size.isNull() | ~size.isin(*CANONICAL_SIZE_CODES)),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )
    return parsed.select(
        "arquivo", "linha", F.explode(reasons).alias("reason"), F.col("line").alias("raw")
    )


def bronze_file_control(company_lines: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Control totals per landed file."""
    def per_file(lines: DataFrame, width: int) -> DataFrame:
        text = F.decode("conteudo", "ISO-8859-1")
        line = decode_line("conteudo")
        blank = is_blank_line("conteudo")
        fields = field_count(csv_fields(line))
        return (
            with_month(lines)
            .groupBy("arquivo", "data_arquivo")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(blank).alias("blank_lines"),
                F.count_if(~blank).alias("records"),
                F.count_if(text.endswith("\r")).alias("crlf_lines"),
                F.count_if(~blank & (fields < width)).alias("short_records"),
                F.count_if(~blank & (fields > width)).alias("long_records"),
            )
            .select("arquivo", dataset_from_path("arquivo").alias("dataset"), "data_arquivo",
                    "lines", "blank_lines", "records", "crlf_lines", "short_records",
                    "long_records")
        )

    return per_file(company_lines, COMPANIES.width).unionByName(
        per_file(partner_lines, PARTNERS.width)
    )


def bronze_repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once in the same file (compared without the CR)."""
    content = decode_line("conteudo")
    return (
        lines.select("arquivo", "linha", content.alias("content"))
        .where(F.col("content") != "")
        .groupBy("arquivo", "content")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("linha").alias("first_linha"))
        .where(F.col("occurrences") > 1)
    )


# ---------------------------------------------------------------- lake jobs


def companies_without_partners_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company rows of each silver month without any partner row of the same key."""
    lake = Lake(spark, lake_root)
    return companies_without_partners(lake.companies(), lake.partners())


def orphan_partners_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Write the orphan partner rows to a quarantine folder by month; read them back."""
    lake = Lake(spark, lake_root)
    out_root = out_root or fresh_folder(spark, "quarantine") + "/orphan_partners"
    partners = lake.partners()
    orphans = orphan_partners(lake.companies(), partners)
    replace_months(orphans, out_root, months_of(partners))
    return read_snapshots(spark, out_root, orphans.schema).select(
        "data_arquivo", "cnpj", "tipo_socio", "nome_socio", "documento_socio",
        "codigo_qualificacao_socio", "reason")


def duplicate_company_keys_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company keys with several rows in a month, and whether those rows differ."""
    return duplicate_company_keys(Lake(spark, lake_root).companies())


def dedup_companies_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """The silver company snapshots with exact repeated rows removed."""
    return dedup_companies(Lake(spark, lake_root).companies())


def size_code_anomalies_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Counts of non-canonical size codes per month, with whether each would be the target code."""
    return size_code_anomalies(Lake(spark, lake_root).companies())


def qualification_code_anomalies_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Counts of non-two-digit qualification codes per month, with whether each counts as foreign."""
    return qualification_code_anomalies(Lake(spark, lake_root).partners())


def encoding_damage_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per month, company names with replacement characters versus names with accents."""
    return encoding_damage(Lake(spark, lake_root).companies())


def snapshot_quality_summary_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows, null keys, repeated keys, exact repeats and null counts per table and month."""
    lake = Lake(spark, lake_root)
    return snapshot_quality_summary(lake.companies(), lake.partners())


def load_companies_with_quarantine(lines: DataFrame, silver_root: str, quarantine_root: str) -> None:
    """Load every company line into silver and write the lines that break a
    field rule to a quarantine folder by reason.

    Validation never filters the load: silver receives all lines, typed as
    ``companies_to_silver`` types them.
    """
    from regilake.plans.layers import lines_to_silver

    lines_to_silver(lines, COMPANIES, silver_root)
    rejected = bronze_parse_quarantine(lines)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(quarantine_root)


def bronze_parse_quarantine_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Load company lines into silver with a quarantine of rule-breaking
    lines; returns the quarantined rows."""
    out_root = out_root or fresh_folder(spark, "load-companies")
    quarantine = f"{out_root}/quarantine/company_lines"
    load_companies_with_quarantine(
        Lake(spark, lake_root).company_lines(), f"{out_root}/silver/empresas", quarantine
    )
    return spark.read.schema(QUARANTINED).parquet(quarantine).select("arquivo", "linha", "reason", "raw")


def bronze_file_control_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Control totals per landed file: lines, blank lines, records, CRLF lines, field-count errors."""
    lake = Lake(spark, lake_root)
    return bronze_file_control(lake.company_lines(), lake.partner_lines())


def bronze_repeated_lines_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Lines repeated verbatim within one landed file."""
    lake = Lake(spark, lake_root)
    return bronze_repeated_lines(lake.company_lines().unionByName(lake.partner_lines()))


# ------------------------------------- equivalent SQL, used by the tests

COMPANIES_WITHOUT_PARTNERS_SQL = """
SELECT e.data_arquivo, e.cnpj, e.razao_social, e.cod_porte FROM empresas e
WHERE NOT EXISTS (SELECT 1 FROM socios s WHERE s.data_arquivo = e.data_arquivo AND s.cnpj = e.cnpj)
"""

ORPHAN_PARTNERS_SQL = """
SELECT data_arquivo, cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio,
       CASE WHEN cnpj IS NULL THEN 'null_key' ELSE 'no_company' END AS reason
FROM socios s
WHERE cnpj IS NULL OR NOT EXISTS (
  SELECT 1 FROM empresas e WHERE e.data_arquivo = s.data_arquivo AND e.cnpj = s.cnpj)
"""

DUPLICATE_COMPANY_KEYS_SQL = """
SELECT data_arquivo, cnpj, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS variants,
       count(*) > 1 AS conflicting
FROM (SELECT data_arquivo, cnpj, razao_social, natureza_juridica, qualificacao_responsavel,
             capital_social, cod_porte, count(*) AS n
      FROM empresas WHERE cnpj IS NOT NULL GROUP BY ALL) r
GROUP BY data_arquivo, cnpj HAVING sum(n) > 1
"""

DEDUP_COMPANIES_SQL = """
SELECT DISTINCT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social,
       cod_porte, data_arquivo FROM empresas
"""

SIZE_CODE_ANOMALIES_SQL = """
SELECT data_arquivo, cod_porte, CAST(count(*) AS BIGINT) AS rows,
       coalesce(CASE WHEN length(replace(cod_porte, ' ', '')) < 2
                     THEN lpad(replace(cod_porte, ' ', ''), 2, '0')
                     ELSE replace(cod_porte, ' ', '') END = '03', false) AS would_be_target_code
FROM empresas WHERE cod_porte IS NULL OR cod_porte NOT IN ('00', '01', '03', '05')
GROUP BY data_arquivo, cod_porte
"""

QUALIFICATION_CODE_ANOMALIES_SQL = """
SELECT data_arquivo, codigo_qualificacao_socio, CAST(count(*) AS BIGINT) AS rows,
       coalesce(regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23'), false) AS counts_as_foreign
FROM socios
WHERE codigo_qualificacao_socio IS NULL OR NOT regexp_full_match(codigo_qualificacao_socio, '[0-9]{2}')
GROUP BY data_arquivo, codigo_qualificacao_socio
"""

ENCODING_DAMAGE_SQL = """
SELECT data_arquivo, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(contains(razao_social, chr(65533))) AS BIGINT) AS damaged_rows,
       CAST(count_if(regexp_matches(replace(razao_social, chr(65533), ''), '[^\\x00-\\x7F]')) AS BIGINT)
         AS accented_rows,
       count_if(contains(razao_social, chr(65533))) / count(*) AS damaged_share
FROM empresas GROUP BY data_arquivo
"""

SNAPSHOT_QUALITY_SUMMARY_SQL = """
WITH e AS (SELECT * FROM empresas), s AS (SELECT * FROM socios),
ek AS (SELECT data_arquivo, count(*) AS k FROM (SELECT data_arquivo, cnpj FROM e WHERE cnpj IS NOT NULL
       GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
sk AS (SELECT data_arquivo, count(*) AS k FROM (SELECT data_arquivo, cnpj FROM s WHERE cnpj IS NOT NULL
       GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
ed AS (SELECT data_arquivo, count(*) AS d FROM (SELECT DISTINCT * FROM e) GROUP BY ALL),
sd AS (SELECT data_arquivo, count(*) AS d FROM (SELECT DISTINCT * FROM s) GROUP BY ALL)
SELECT 'empresas' AS table_name, t.data_arquivo, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(cnpj IS NULL) AS BIGINT) AS null_keys,
       CAST(coalesce(any_value(ek.k), 0) AS BIGINT) AS repeated_keys,
       CAST(count(*) - any_value(ed.d) AS BIGINT) AS exact_repeats,
       CAST(count_if(cod_porte IS NULL) AS BIGINT) AS null_code, CAST(0 AS BIGINT) AS null_document
FROM e t LEFT JOIN ek USING (data_arquivo) LEFT JOIN ed USING (data_arquivo) GROUP BY t.data_arquivo
UNION ALL
SELECT 'socios', t.data_arquivo, count(*), count_if(cnpj IS NULL), coalesce(any_value(sk.k), 0),
       count(*) - any_value(sd.d), count_if(codigo_qualificacao_socio IS NULL),
       count_if(documento_socio IS NULL)
FROM s t LEFT JOIN sk USING (data_arquivo) LEFT JOIN sd USING (data_arquivo) GROUP BY t.data_arquivo
"""
