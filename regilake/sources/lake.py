"""Access to the tables of a register lake.

A lake folder holds one Parquet table per layer and dataset:

* ``empresas`` / ``socios`` -- typed silver snapshots with ``data_arquivo``;
* ``empresas_bronze`` / ``socios_bronze`` -- landed CSV lines
  (``arquivo``, ``linha``, ``conteudo``), the month only in the path;
* ``arquivos_zip`` -- landed archives as a binary file listing
  (``path``, ``modification_time``, ``length``, ``content``).

A table may be stored as ``{name}.parquet`` (file or folder) or as a folder
``{name}``.  Readers only declare scans, so Catalyst prunes columns and pushes
filters into them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec

SILVER_TABLES = {"empresas": "empresas", "socios": "socios"}
BRONZE_TABLES = {"empresas": "empresas_bronze", "socios": "socios_bronze"}
ARCHIVE_TABLE = "arquivos_zip"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``.

    Prefers ``{name}.parquet`` and falls back to a folder named ``name``.
    Remote URIs are used as given, with the ``.parquet`` suffix.
    """
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root and not root.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    if os.path.exists(local):
        return candidate
    return f"{root.rstrip('/')}/{name}"


@dataclass
class Lake:
    """The tables of one lake folder, read lazily."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def silver(self, spec: DatasetSpec) -> DataFrame:
        return self.table(SILVER_TABLES[spec.name])

    def companies(self) -> DataFrame:
        return self.silver(COMPANIES)

    def partners(self) -> DataFrame:
        return self.silver(PARTNERS)

    def bronze(self, spec: DatasetSpec) -> DataFrame:
        return self.table(BRONZE_TABLES[spec.name])

    def company_lines(self) -> DataFrame:
        return self.bronze(COMPANIES)

    def partner_lines(self) -> DataFrame:
        return self.bronze(PARTNERS)

    def archives(self) -> DataFrame:
        return self.table(ARCHIVE_TABLE)


def months_of(df: DataFrame, column: str = "data_arquivo") -> list:
    """Distinct snapshot months of a frame, sorted.

    The result is one value per month, so it is small by construction; it is
    used to plan per-month work such as completeness checks.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def latest_month(df: DataFrame, column: str = "data_arquivo"):
    """Greatest snapshot month of a frame (one aggregate row)."""
    return df.agg(F.max(column)).first()[0]
