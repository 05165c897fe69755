"""Company names whose accented letters were lost, restored from other months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.schemas import COMPANIES, COMPANIES_SILVER
from regilake.sources.lake import Lake
from regilake.sources.snapshots import read_snapshots, write_months
from regilake.sources.storage import fresh_folder

#: Stands where a letter could not be decoded.
LOST = "\ufffd"
_NON_ASCII = r"[^\x00-\x7F]"


def _outline(name: str) -> Column:
    """The name with every non-ASCII character marked as lost."""
    return F.regexp_replace(name, _NON_ASCII, LOST)


def _fits(damaged: str, candidate: str) -> Column:
    """Whether two names of equal outline agree wherever no letter was lost."""
    letters = [F.regexp_extract_all(F.col(c), F.lit("(?s)(.)"), 1) for c in (damaged, candidate)]
    agree = F.zip_with(*letters, lambda d, c: (d == LOST) | (d == c))
    return (F.col(damaged) == _outline(candidate)) | F.forall(agree, lambda same: same)


def repair_damaged_names(companies: DataFrame) -> DataFrame:
    """All rows of the months that hold a damaged name, with ``repaired``.

    A damaged name is replaced when exactly one undamaged name of the same
    company, in any month, fits it: as long, a non-ASCII character at every lost
    letter and the same character elsewhere.  Names are matched by company and
    outline, so only names that can fit meet in the join.
    """
    lost = F.col("razao_social").contains(LOST)
    keyed = companies.where(F.col("cnpj").isNotNull() & F.col("razao_social").rlike(_NON_ASCII))
    names = keyed.select("cnpj", "razao_social", _outline("razao_social").alias("outline")).distinct()
    whole = names.where(~lost).select("cnpj", "outline", F.col("razao_social").alias("whole"))
    repairs = (
        names.where(lost).join(whole, ["cnpj", "outline"]).where(_fits("razao_social", "whole"))
        .groupBy("cnpj", "razao_social")
        .agg(F.count("*").alias("found"), F.min("whole").alias("whole"))
        .where("found = 1").drop("found")
    )
    months = companies.where(lost).select("data_arquivo").distinct()
    rows = companies.join(months, "data_arquivo", "left_semi").join(repairs, ["cnpj", "razao_social"], "left")
    name = F.coalesce("whole", "razao_social").alias("razao_social")
    fields = [name if c == "razao_social" else F.col(c) for c in COMPANIES.fields]
    return rows.select(*fields, "data_arquivo", F.col("whole").isNotNull().alias("repaired"))


def repair_damaged_names_job(spark: SparkSession, lake_root: str, out_root: str | None = None) -> DataFrame:
    """Write the months with damaged names again, names restored; returns their rows."""
    out_root = out_root or fresh_folder(spark, "repaired") + "/empresas"
    repaired = repair_damaged_names(Lake(spark, lake_root).companies())
    write_months(repaired, out_root, gather=True)
    return read_snapshots(spark, out_root, repaired.schema).select(
        *COMPANIES_SILVER.fieldNames(), "repaired")
