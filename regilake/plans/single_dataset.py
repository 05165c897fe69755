"""One dataset from its landed archives to silver, whatever state the other is in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.plans.pipeline import LakeLayout
from regilake.schemas import BRONZE_LINES, dataset
from regilake.sources.archive_files import archive_file_listing
from regilake.sources.archive_source import archive_file_lines
from regilake.sources.archives import select_archives
from regilake.sources.bronze import typed_records
from regilake.sources.lake import months_of
from regilake.sources.snapshots import read_snapshots, replace_months


def archives_to_silver(
    spark: SparkSession, landing: str, out_root: str, name: str, months: Sequence | None = None
) -> DataFrame:
    """Land and type the archives of dataset ``name`` under ``landing``; returns the silver rows.

    Only its bronze and silver months that have archives are replaced (``months``
    limits them).  Archives of the other dataset and other months are never opened.
    """
    spec, layout = dataset(name), LakeLayout(out_root)
    found = months_of(select_archives(archive_file_listing(spark, landing, recursive=True), [name], months))
    bronze = f"{layout.bronze}/dataset={name}"
    lines = archive_file_lines(spark, landing, [name], found)
    replace_months(lines.drop("dataset"), bronze, found)
    landed = read_snapshots(spark, bronze, BRONZE_LINES).where(F.col("data_arquivo").isin(found))
    silver = layout.silver(name)
    replace_months(typed_records(landed, spec), silver, found)
    rows = read_snapshots(spark, silver, spec.silver_schema).where(F.col("data_arquivo").isin(found))
    return rows.select(*spec.fields, "data_arquivo")
