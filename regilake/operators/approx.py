"""Approximate monitors for very large partner and company tables.

Per-company distinct counts use DataSketches HLL sketches
(``hll_sketch_agg``): a sketch starts as a short exact list of hashed
values and only grows into a fixed-size register array for companies with
many distinct documents, so memory per group follows the group's size.
Per-month counts use the same sketches with ``lg_k = 16`` (relative standard
error about 0.4%, so the 2% budget is five standard errors).  Unlike
``approx_count_distinct`` at that precision, whose fixed 65,536-register
buffer makes the generated aggregation code very large, a sketch is one
binary buffer per group.
Quantiles use ``percentile_approx`` whose rank error is at most
``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.rules import CANONICAL_SIZE_CODES
from regilake.sources.lake import Lake

SKETCH_LG_K = 14
MONTH_LG_K = 16
QUANTILE_ACCURACY = 10000


def _counted(column: str) -> Column:
    """Text as a sketch should see it: sketches ignore empty strings, so every value gets a prefix."""
    return F.concat(F.lit("="), F.col(column))


def approx_partner_counts(partners: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-null documents per (month, company)."""
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy("data_arquivo", "cnpj")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("documento_socio"), lg_k)).alias("qtde_socios_approx"))
    )


def approx_distinct_documents(partners: DataFrame, lg_k: int = MONTH_LG_K) -> DataFrame:
    """Estimated distinct documents and distinct companies per month."""
    return partners.groupBy("data_arquivo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_counted("documento_socio"), lg_k)).alias("documents"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_counted("cnpj"), lg_k)).alias("companies"),
    )


def capital_quantiles(companies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of capital per month and canonical size."""
    rows = companies.where(
        F.col("capital_social").isNotNull() & F.col("cod_porte").isin(*CANONICAL_SIZE_CODES)
    )
    q = F.percentile_approx("capital_social", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("data_arquivo", "cod_porte")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("data_arquivo", "cod_porte", "n",
                F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90"))
    )


def approx_partner_counts_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct partner documents per (month, company), for cheap monitoring."""
    return approx_partner_counts(Lake(spark, lake_root).partners())


def approx_distinct_documents_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct documents and companies with partners per month."""
    return approx_distinct_documents(Lake(spark, lake_root).partners())


def capital_quantiles_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Approximate median and 90th percentile of capital per month and canonical size code."""
    return capital_quantiles(Lake(spark, lake_root).companies())
