"""How many partners two months share, from a small stored summary of each month.

A summary is a theta sketch: the smallest hashes of a month's partners.  Sketches
can be united, intersected and subtracted, so any pair of months is answered without
reading partner rows again, and a month added later changes nothing between others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.sources.lake import Lake, months_of
from regilake.sources.snapshots import read_snapshots, replace_months
from regilake.sources.storage import fresh_folder

#: A sketch holds 2**LG_SIZE hashes (half a megabyte); months with fewer partners are exact.
LG_SIZE = 16
PAIRS = "month_a date, month_b date, in_both bigint, only_a bigint, only_b bigint, in_either bigint"


def month_sketches(partners: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """(data_arquivo, partners): a sketch of each month's distinct (company, document) pairs.

    Rows without a company key or document name no partner; a month of such rows
    only has an empty sketch.
    """
    pair = F.when(
        F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull(),
        F.concat(F.length("cnpj").cast("string"), F.lit(":"), "cnpj", "documento_socio"),
    )
    return partners.groupBy("data_arquivo").agg(F.theta_sketch_agg(pair, F.lit(lg_size)).alias("partners"))


def store_sketches(partners: DataFrame, root: str) -> None:
    """Store the sketches of the months in ``partners``, replacing only those months."""
    replace_months(month_sketches(partners), root, months_of(partners))


def partner_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of stored months with the partners estimated in both, only one, or either."""
    sketches = read_snapshots(spark, root, "partners binary, data_arquivo date")
    pairs = spark.createDataFrame(list(combinations(months_of(sketches), 2)), "month_a date, month_b date")
    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"month_{side}"), f"month_{side}")
    estimate = F.theta_sketch_estimate
    return pairs.select(
        "month_a",
        "month_b",
        estimate(F.theta_intersection("a", "b")).alias("in_both"),
        estimate(F.theta_difference("a", "b")).alias("only_a"),
        estimate(F.theta_difference("b", "a")).alias("only_b"),
        estimate(F.theta_union("a", "b", LG_SIZE)).alias("in_either"),
    )


def partner_overlap_job(spark: SparkSession, lake_root: str, sketch_root: str | None = None) -> DataFrame:
    """Store a sketch of every silver month's partners and compare all months by them."""
    sketch_root = sketch_root or fresh_folder(spark, "partner-sketches")
    store_sketches(Lake(spark, lake_root).partners(), sketch_root)
    return partner_overlap(spark, sketch_root)
