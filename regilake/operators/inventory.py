"""Inventory of the lake: which months each dataset has in each layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.dates import month_from_path, month_text
from regilake.functions.parsing import is_blank_line
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.archives import archive_index
from regilake.sources.lake import Lake


def lake_months(lake: Lake) -> DataFrame:
    """One row per (layer, dataset, month) with data, and its unit count.

    Units are silver rows, non-blank bronze lines, or archives.  Every part
    reads only the columns it needs (the month or path and, for bronze, the
    line bytes), and each count is a partial aggregate before one small
    shuffle.
    """
    parts = []
    for spec in (COMPANIES, PARTNERS):
        silver = (
            lake.silver(spec)
            .groupBy("data_arquivo")
            .agg(F.count(F.lit(1)).alias("units"))
            .select(F.lit("silver").alias("layer"), F.lit(spec.name).alias("dataset"),
                    "data_arquivo", "units")
        )
        bronze = (
            lake.bronze(spec)
            .where(~is_blank_line("conteudo"))
            .groupBy(month_from_path("arquivo").alias("data_arquivo"))
            .agg(F.count(F.lit(1)).alias("units"))
            .select(F.lit("bronze").alias("layer"), F.lit(spec.name).alias("dataset"),
                    "data_arquivo", "units")
        )
        parts += [silver, bronze]
    archives = (
        archive_index(lake.archives().select("path"))
        .where(F.col("dataset").isNotNull())
        .groupBy("dataset", "data_arquivo")
        .agg(F.count(F.lit(1)).alias("units"))
        .select(F.lit("archive").alias("layer"), "dataset", "data_arquivo", "units")
    )
    parts.append(archives)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("data_arquivo").isNotNull()).select(
        "layer", "dataset", "data_arquivo", month_text("data_arquivo").alias("month"), "units"
    )


def months_held(lake: Lake) -> DataFrame:
    """Distinct (dataset, layer, month) held by the lake.

    Only months and paths are read, never the content of lines or archives.
    """
    parts = [archive_index(lake.archives().select("path")).select(
        "dataset", F.lit("archive").alias("layer"), "data_arquivo")]
    for spec in (COMPANIES, PARTNERS):
        for layer, months in (
            ("silver", lake.silver(spec).select("data_arquivo")),
            ("bronze", lake.bronze(spec).select(month_from_path("arquivo").alias("data_arquivo"))),
        ):
            parts.append(months.select(F.lit(spec.name).alias("dataset"), F.lit(layer).alias("layer"), "data_arquivo"))
    return reduce(DataFrame.unionByName, parts).dropna().distinct()


def month_completeness(inventory: DataFrame) -> DataFrame:
    """Per month in the lake's range: whether each dataset exists in any layer.

    Months between the first and last month that have no data at all are
    still listed, with false flags.
    """
    flags = inventory.groupBy("data_arquivo").agg(
        F.bool_or(F.col("dataset") == "empresas").alias("has_companies"),
        F.bool_or(F.col("dataset") == "socios").alias("has_partners"),
    )
    span = inventory.agg(F.min("data_arquivo").alias("lo"), F.max("data_arquivo").alias("hi"))
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("data_arquivo")
    )
    has_c = F.coalesce(F.col("has_companies"), F.lit(False))
    has_p = F.coalesce(F.col("has_partners"), F.lit(False))
    return months.join(flags, "data_arquivo", "left").select(
        "data_arquivo",
        has_c.alias("has_companies"),
        has_p.alias("has_partners"),
        (has_c & has_p).alias("complete"),
    )


def lake_months_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Which months each dataset has in each layer of the lake, with unit counts."""
    return lake_months(Lake(spark, lake_root))


def month_completeness_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Whether both datasets exist for every month in the lake's range."""
    return month_completeness(months_held(Lake(spark, lake_root)))


# ------------------------------------- equivalent SQL, used by the tests

_RECORDS = "WHERE octet_length(conteudo) > 0 AND conteudo <> '\\x0D'::BLOB"

_LAYER_ROWS = """
WITH r AS (
  SELECT 'silver' AS layer, 'empresas' AS dataset, data_arquivo FROM empresas
  UNION ALL SELECT 'silver', 'socios', data_arquivo FROM socios
  UNION ALL SELECT 'bronze', 'empresas',
    CAST(regexp_extract(arquivo, '([0-9]{{4}}-[0-9]{{2}})-[0-9]{{2}}/[^/]*$', 1) || '-01' AS DATE)
    FROM empresas_bronze {lines}
  UNION ALL SELECT 'bronze', 'socios',
    CAST(regexp_extract(arquivo, '([0-9]{{4}}-[0-9]{{2}})-[0-9]{{2}}/[^/]*$', 1) || '-01' AS DATE)
    FROM socios_bronze {lines}
  UNION ALL SELECT 'archive',
    CASE regexp_extract(path, '(?:^|/)([A-Za-z]+)[0-9]+\\.zip$', 1)
      WHEN 'Empresas' THEN 'empresas' WHEN 'Socios' THEN 'socios' END,
    CAST(regexp_extract(path, '(?:^|/)([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) || '-01' AS DATE)
    FROM arquivos_zip WHERE regexp_matches(path, '(?:^|/)[0-9]{{4}}-[0-9]{{2}}/(Empresas|Socios)[0-9]+\\.zip$'))
"""

LAKE_MONTHS_SQL = _LAYER_ROWS.format(lines=_RECORDS) + """
SELECT layer, dataset, data_arquivo, strftime(data_arquivo, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS units
FROM r WHERE data_arquivo IS NOT NULL AND dataset IS NOT NULL GROUP BY ALL
"""

MONTH_COMPLETENESS_SQL = _LAYER_ROWS.format(lines="") + """,
f AS (SELECT data_arquivo, bool_or(dataset = 'empresas') AS c, bool_or(dataset = 'socios') AS p
      FROM r WHERE data_arquivo IS NOT NULL AND dataset IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(min(data_arquivo), max(data_arquivo), INTERVAL 1 MONTH)) AS DATE)
        AS data_arquivo FROM f)
SELECT m.data_arquivo, coalesce(f.c, false) AS has_companies, coalesce(f.p, false) AS has_partners,
       coalesce(f.c, false) AND coalesce(f.p, false) AS complete
FROM m LEFT JOIN f USING (data_arquivo)
"""
