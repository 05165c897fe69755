"""Published profiles that archives landing late had to correct."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.rules import TARGET_SIZE_CODE, is_foreign, is_target
from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec
from regilake.sources.archives import select_archives, unpack_lines
from regilake.sources.bronze import typed_records
from regilake.sources.lake import Lake
from regilake.sources.storage import written

KEYS = ["data_arquivo", "cnpj"]
PROFILE = ("qtde_socios", "flag_socio_estrangeiro", "doc_alvo")


def first_editions(archives: DataFrame) -> DataFrame:
    """Per month with both datasets, ``edition_time``: when the second of them landed."""
    landed = select_archives(archives).groupBy("data_arquivo", "dataset").agg(
        F.min("modification_time").alias("landed"))
    return landed.groupBy("data_arquivo").agg(
        F.max("landed").alias("edition_time"), F.count("*").alias("datasets")
    ).where("datasets = 2").drop("datasets")


def _records(archives: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Typed records of a dataset with ``early``: whether their archive made the first edition."""
    chosen = select_archives(archives, [spec.name], with_content=True).join(
        F.broadcast(first_editions(archives)), "data_arquivo")
    early = F.col("modification_time") <= F.col("edition_time")
    parts = [
        typed_records(unpack_lines(chosen.where(early if first else ~early)), spec)
        .withColumn("early", F.lit(first))
        for first in (True, False)
    ]
    return written(reduce(DataFrame.unionByName, parts), f"editions-{spec.name}")


def restated_profiles(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Companies whose profile differs between a month's first and final edition.

    Both inputs mark the records of the first edition as ``early``.  The two
    editions are profiled in one pass; partners are first grouped by document,
    which spreads the partners of a large company over many tasks.
    """
    early = F.col("early")
    foreign = is_foreign("codigo_qualificacao_socio")
    documents = partners.where("cnpj is not null").groupBy(*KEYS, "documento_socio").agg(
        F.bool_or(early).alias("early"),
        F.bool_or(foreign).alias("foreign"),
        F.bool_or(foreign & early).alias("first_foreign"),
    )
    counts = documents.groupBy(*KEYS).agg(
        F.count("documento_socio").alias("n"),
        F.count(F.when(early, F.col("documento_socio"))).alias("first_n"),
        F.bool_or("foreign").alias("foreign"),
        F.bool_or("first_foreign").alias("first_foreign"),
    )
    sized = F.coalesce(F.col("cod_porte") == TARGET_SIZE_CODE, F.lit(False))
    keys = companies.where("cnpj is not null").groupBy(*KEYS).agg(
        F.bool_or(early).alias("known"),
        F.max(F.when(sized, F.col("cod_porte"))).alias("size"),
        F.max(F.when(sized & early, F.col("cod_porte"))).alias("first_size"),
    )
    rows = keys.join(counts, KEYS, "left")

    def edition(prefix: str) -> dict:
        n = F.coalesce(f"{prefix}n", F.lit(0).cast("bigint"))
        return dict(zip(PROFILE, (
            n, F.coalesce(f"{prefix}foreign", F.lit(False)), is_target(f"{prefix}size", n))))

    first, final = edition("first_"), edition("")
    columns = [
        column for name in PROFILE
        for column in (F.when(F.col("known"), first[name]).alias(f"first_{name}"), final[name].alias(name))
    ]
    differs = [~F.col(name).eqNullSafe(F.col(f"first_{name}")) for name in PROFILE]
    return rows.select(*KEYS, *columns).where(reduce(lambda a, b: a | b, differs))


def restated_profiles_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Companies whose published profile changed because archives of their month landed late."""
    archives = Lake(spark, lake_root).archives()
    return restated_profiles(_records(archives, COMPANIES), _records(archives, PARTNERS))
