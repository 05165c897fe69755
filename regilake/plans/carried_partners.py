"""Profiles of months whose partners have not landed yet.

Such a month is profiled with the partners of the latest earlier month that has
some, and says so in a column.  Once its own partners land, a rerun replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regilake.operators.profile import profile_rows
from regilake.plans.pipeline import month_sources, prepared_records
from regilake.schemas import COMPANIES, GOLD, GOLD_COLUMNS, PARTNERS
from regilake.sources.lake import Lake
from regilake.sources.snapshots import read_snapshots, replace_months
from regilake.sources.storage import fresh_folder


def latest_partner_months(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """(data_arquivo, partner_month) for every month of ``companies``.

    ``partner_month`` is the latest month of ``partners`` that is not after it, or
    null if there is none: an as-of join, done as one pass over the months in order.
    Both inputs are first reduced to their distinct months.
    """
    marks = companies.select("data_arquivo", F.lit(True).alias("asked")).distinct().unionByName(
        partners.select("data_arquivo", F.lit(False).alias("asked")).distinct()
    ).dropna()
    # Partner months sort before company months of the same date, so they count for them.
    so_far = Window.orderBy("data_arquivo", "asked").rowsBetween(Window.unboundedPreceding, 0)
    partner_month = F.last(F.when(~F.col("asked"), F.col("data_arquivo")), ignorenulls=True).over(so_far)
    return marks.select("*", partner_month.alias("partner_month")).where("asked").drop("asked")


def profile_with_latest_partners(companies: DataFrame, partners: DataFrame, **rules) -> DataFrame:
    """Gold profile of every month that has own or earlier partners, with ``partner_month``.

    Partners are aggregated once per month, also where two months use them, and
    joined on (partner_month, company).
    """
    months = latest_partner_months(companies, partners).dropna()
    matched = companies.join(months, "data_arquivo")
    renamed = partners.withColumnRenamed("data_arquivo", "partner_month")
    return profile_rows(matched, renamed, keys=("partner_month", "cnpj"), **rules).select(
        "data_arquivo", "partner_month", *GOLD_COLUMNS
    )


@dataclass
class CarriedReport:
    """Months profiled with their own partners, with those of an earlier month
    (month: earlier month), and months that had neither."""

    own: list = field(default_factory=list)
    carried: dict = field(default_factory=dict)
    without_partners: list = field(default_factory=list)


def publish_with_latest_partners(spark: SparkSession, lake: Lake, gold_root: str,
                                 staging_root: str | None = None) -> CarriedReport:
    """Profile every month of the lake that has companies, replacing only months computed.

    Each month is read from the most refined layer that holds it.
    """
    sources = month_sources(lake)
    asked = set(sources.months(COMPANIES.name))
    records = prepared_records(spark, sources, sorted(asked | set(sources.months(PARTNERS.name))),
                               staging_root or f"{gold_root}/_silver")
    companies, partners = records[COMPANIES.name], records[PARTNERS.name]
    report = CarriedReport()
    for month, used in latest_partner_months(companies, partners).orderBy("data_arquivo").collect():
        if used is None:
            report.without_partners.append(month)
        elif used == month:
            report.own.append(month)
        else:
            report.carried[month] = used
    computed = sorted([*report.own, *report.carried])
    replace_months(profile_with_latest_partners(companies, partners), gold_root, computed, gather=True)
    return report


def profile_incomplete_months(spark: SparkSession, lake_root: str, gold_root: str | None = None) -> DataFrame:
    """Profile of every month with companies, with the month its partners are from."""
    gold_root = gold_root or fresh_folder(spark, "carried-partners") + "/gold"
    publish_with_latest_partners(spark, Lake(spark, lake_root), gold_root)
    schema = "data_arquivo date, partner_month date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD)
    return read_snapshots(spark, gold_root, schema).select("data_arquivo", "partner_month", *GOLD_COLUMNS)
