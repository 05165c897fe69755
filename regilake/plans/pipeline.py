"""End-to-end jobs: one month from archives to the published table, and
backfills over every month of the lake.

Output layout under a lake output root::

    bronze/dataset={d}/data_arquivo={m}/   landed lines (bytes unchanged)
    silver/{d}/data_arquivo={m}/           typed snapshots
    gold/data_arquivo={m}/                 published profile
    gold/_published/                       months completely published
    gold/_silver/                          backfill staging: bronze and typed
                                           records of months not yet silver
    results/                               previews and exports

Every write replaces only its own months.  Month lists are the only values
brought to the driver; they hold one entry per month.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.functions.dates import month_from_path
from regilake.operators.inventory import months_held
from regilake.operators.profile import company_profile, multi_month_profile
from regilake.schemas import BRONZE_LINES, COMPANIES, GOLD, GOLD_COLUMNS, PARTNERS, DatasetSpec
from regilake.sources.archive_files import archive_file_listing, unpack_archive_files
from regilake.sources.archives import archive_index, select_archives, unpack_lines
from regilake.sources.bronze import typed_records, with_month
from regilake.sources.catalog import GOLD_TABLE, preview, register_table
from regilake.sources.exports import export_csv
from regilake.sources.jobs import ingest
from regilake.sources.lake import Lake, months_of
from regilake.sources.snapshots import (
    read_month,
    read_snapshots,
    replace_months,
    write_month,
)
from regilake.sources.storage import checkpoint_root, fresh_folder

log = logging.getLogger("regilake.pipeline")

DATASET_SPECS = (COMPANIES, PARTNERS)
PUBLISHED_LOG = "_published"


class IncompleteMonthError(ValueError):
    """A month lacks company or partner data and cannot be profiled."""


@dataclass(frozen=True)
class LakeLayout:
    """Folders of a lake output root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def silver(self, dataset: str) -> str:
        return f"{self.root}/silver/{dataset}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def results(self) -> str:
        return f"{self.root}/results"


def _date(month) -> dt.date:
    if isinstance(month, dt.datetime):
        return month.date()
    if isinstance(month, dt.date):
        return month
    text = str(month)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def _gold_frame(df: DataFrame) -> DataFrame:
    return df.select("data_arquivo", *GOLD_COLUMNS)


# ------------------------------------------------------------- one month


def run_month(
    spark: SparkSession,
    archives: DataFrame,
    out_root: str,
    month,
    table: str = GOLD_TABLE,
    relocate_table: bool = False,
    preview_rows: int = 40,
) -> DataFrame:
    """Take one month from landed archives to a published gold partition.

    Lands the bronze lines of both datasets, writes their silver snapshots,
    profiles the month, replaces its gold partition, registers or refreshes
    the catalog table, previews it and exports the preview as CSV.  A month
    lacking company or partner archives fails before anything is written.
    Returns the month's published gold rows.
    """
    m = _date(month)
    layout = LakeLayout(out_root)
    selected = select_archives(archives, months=[m], with_content=True)
    present = {r[0] for r in selected.select("dataset").distinct().collect()}
    missing = [s.name for s in DATASET_SPECS if s.name not in present]
    if missing:
        raise IncompleteMonthError(f"month {m} has no archives of: {', '.join(missing)}")

    _publish_unpacked(
        spark, lambda spec: unpack_lines(selected.where(F.col("dataset") == spec.name)), layout, m
    )
    register_table(spark, layout.gold, table, relocate=relocate_table)
    shown = preview(spark.table(table), preview_rows)
    export_csv(shown, f"{layout.results}/preview/data_arquivo={m}")
    return _gold_frame(read_month(spark, layout.gold, m))


def _publish_unpacked(spark: SparkSession, lines_of: Callable[[DatasetSpec], DataFrame],
                      layout: LakeLayout, m: dt.date) -> None:
    """Land, type and profile the unpacked lines of one month.

    Each folder is replaced as a whole, so archives that are now empty leave no
    old rows.
    """
    for spec in DATASET_SPECS:
        unpacked = lines_of(spec)
        folder = f"{layout.bronze}/dataset={spec.name}/data_arquivo={m}"
        unpacked.drop("dataset", "data_arquivo").write.mode("overwrite").parquet(folder)
    bronze = read_snapshots(spark, layout.bronze, BRONZE_LINES).where(F.col("data_arquivo") == F.lit(m))
    for spec in DATASET_SPECS:
        lines = bronze.where(F.col("dataset") == spec.name)
        write_month(typed_records(lines, spec), layout.silver(spec.name), m)

    companies = read_month(spark, layout.silver(COMPANIES.name), m)
    partners = read_month(spark, layout.silver(PARTNERS.name), m)
    write_month(company_profile(companies, partners), layout.gold, m)


def publish_month(
    spark: SparkSession,
    companies: DataFrame,
    partners: DataFrame,
    gold_root: str,
    month,
    table: str | None = None,
    relocate_table: bool = False,
) -> None:
    """Profile one month and replace its gold partition whole.

    The partition is replaced even when the month's result is empty, so a
    rerun never leaves old rows behind; other months are untouched.
    """
    m = _date(month)
    write_month(company_profile(companies, partners, month=m), gold_root, m)
    if table:
        register_table(spark, gold_root, table, relocate=relocate_table)


# --------------------------------------------------------------- backfill


def lake_month_sets(lake: Lake) -> dict[tuple[str, str], set]:
    """Months held by each (dataset, layer) of the lake, found in one job.

    The result has one entry per (dataset, layer, month), so it is small however
    large the lake is.
    """
    rows = months_held(lake).collect()
    out: dict[tuple[str, str], set] = {}
    for r in rows:
        out.setdefault((r.dataset, r.layer), set()).add(r.data_arquivo)
    return out


@dataclass
class MonthSources:
    """Where each month of each dataset comes from: the most refined layer
    that holds it (silver, then bronze, then archives)."""

    lake: Lake
    layers: dict[str, dict[str, list]]

    def months(self, dataset: str) -> list:
        return sorted(m for months in self.layers[dataset].values() for m in months)

    def records(self, spec: DatasetSpec, months=None) -> DataFrame:
        """Typed records of ``spec`` for ``months`` (default: all), parsed from
        the layer each month comes from."""
        wanted = set(self.months(spec.name) if months is None else months)
        by_layer = {layer: sorted(set(ms) & wanted) for layer, ms in self.layers[spec.name].items()}
        cols = list(spec.fields) + ["data_arquivo"]
        parts = [self.lake.silver(spec).select(*cols).where(F.col("data_arquivo").isin(by_layer["silver"]))]
        if by_layer["bronze"]:
            lines = self.lake.bronze(spec).withColumn("data_arquivo", month_from_path("arquivo"))
            lines = lines.where(F.col("data_arquivo").isin(by_layer["bronze"]))
            parts.append(typed_records(lines, spec).select(*cols))
        if by_layer["archive"]:
            selected = select_archives(self.lake.archives(), datasets=[spec.name],
                                       months=by_layer["archive"], with_content=True)
            parts.append(typed_records(unpack_lines(selected), spec).select(*cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @property
    def companies(self) -> DataFrame:
        return self.records(COMPANIES)

    @property
    def partners(self) -> DataFrame:
        return self.records(PARTNERS)


def month_sources(lake: Lake) -> MonthSources:
    found = lake_month_sets(lake)
    layers = {}
    for spec in DATASET_SPECS:
        silver = found.get((spec.name, "silver"), set())
        bronze = found.get((spec.name, "bronze"), set()) - silver
        archive = found.get((spec.name, "archive"), set()) - silver - bronze
        layers[spec.name] = {"silver": sorted(silver), "bronze": sorted(bronze), "archive": sorted(archive)}
    return MonthSources(lake, layers)


@dataclass
class BackfillReport:
    """What a backfill did: months computed now, skipped, or already done."""

    gold_root: str
    computed: list = field(default_factory=list)
    skipped: dict = field(default_factory=dict)
    already_published: list = field(default_factory=list)
    remaining: list = field(default_factory=list)


def published_months(spark: SparkSession, gold_root: str) -> list:
    """Months recorded as completely published under ``gold_root``."""
    path = f"{gold_root}/{PUBLISHED_LOG}"
    try:
        return months_of(spark.read.parquet(path))
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _record_published(spark: SparkSession, gold_root: str, months: list) -> None:
    """Append the months just committed to the published-months log."""
    stamp = F.current_timestamp()
    dates = F.array(*[F.lit(m) for m in months])
    (
        spark.range(1)
        .select(F.explode(dates).alias("data_arquivo"), stamp.alias("published_at"))
        .write.mode("append")
        .parquet(f"{gold_root}/{PUBLISHED_LOG}")
    )


def prepared_records(spark: SparkSession, sources: MonthSources, months: list, staging_root: str) -> dict[str, DataFrame]:
    """Records of ``months`` by dataset: silver months as they are, others typed
    into ``staging_root`` first.

    However many months there are, archives are unpacked in one pass, into bronze
    lines that are then read in parallel, and each line is typed once.  Months
    staged before are replaced whole.
    """
    wanted, bronze_root = set(months), f"{staging_root}/bronze"
    zipped = sorted({m for s in DATASET_SPECS for m in sources.layers[s.name]["archive"]} & wanted)
    if zipped:
        ingest(sources.lake.archives(), bronze_root, months=zipped)
    prepared = {}
    for spec in DATASET_SPECS:
        given, from_bronze, from_archives = (
            sorted(wanted & set(sources.layers[spec.name][layer])) for layer in ("silver", "bronze", "archive")
        )
        columns, month = [*spec.fields, "data_arquivo"], F.col("data_arquivo")
        records = sources.lake.silver(spec).select(*columns).where(month.isin(given))
        if from_bronze or from_archives:
            lines = with_month(sources.lake.bronze(spec)).where(month.isin(from_bronze)).select("data_arquivo", "conteudo")
            if from_archives:
                landed = read_snapshots(spark, bronze_root, BRONZE_LINES)
                landed = landed.where((F.col("dataset") == spec.name) & month.isin(from_archives))
                lines = lines.unionByName(landed.select("data_arquivo", "conteudo"))
            target = f"{staging_root}/{spec.name}"
            replace_months(typed_records(lines, spec), target, from_bronze + from_archives)
            staged = read_snapshots(spark, target, spec.silver_schema).select(*columns)
            records = records.unionByName(staged.where(month.isin(from_bronze + from_archives)))
        prepared[spec.name] = records
    return prepared


def backfill(
    spark: SparkSession,
    lake: Lake,
    gold_root: str,
    start=None,
    end=None,
    resume: bool = True,
    months_per_job: int = 6,
    max_jobs: int | None = None,
    table: str | None = GOLD_TABLE,
    relocate_table: bool = False,
    staging_root: str | None = None,
) -> BackfillReport:
    """Profile every month between ``start`` and ``end`` that has both datasets.

    Months with only one dataset are skipped and reported.  Months that are
    not yet silver are typed once from bronze lines or archives into a
    staging silver folder (default ``{gold_root}/_silver``, which table reads
    ignore).  Months are then profiled in jobs of ``months_per_job`` months,
    each keyed on (month, company) and written with dynamic partition
    overwrite, after which the months are recorded as published.  With
    ``resume`` set, months already recorded are not recomputed, and any
    partly written month (never recorded) is recomputed and replaced whole,
    so a stopped backfill restarted with the same arguments ends exactly as
    an uninterrupted one.  ``max_jobs`` bounds how many jobs this call runs.
    """
    sources = month_sources(lake)
    company_months = set(sources.months(COMPANIES.name))
    partner_months = set(sources.months(PARTNERS.name))
    lo = _date(start) if start else None
    hi = _date(end) if end else None
    in_range = sorted(
        m for m in company_months | partner_months
        if (lo is None or m >= lo) and (hi is None or m <= hi)
    )
    report = BackfillReport(gold_root)
    complete = []
    for m in in_range:
        if m in company_months and m in partner_months:
            complete.append(m)
        else:
            report.skipped[m] = "missing partners" if m in company_months else "missing companies"
            log.warning("skipping month %s: %s", m, report.skipped[m])
    done = set(published_months(spark, gold_root)) if resume else set()
    report.already_published = [m for m in complete if m in done]
    todo = [m for m in complete if m not in done]
    staging_root = staging_root or f"{gold_root}/_silver"

    jobs = 0
    first = todo if max_jobs is None else todo[: max_jobs * months_per_job]
    records = prepared_records(spark, sources, first, staging_root) if first else {}
    for i in range(0, len(todo), months_per_job):
        if max_jobs is not None and jobs >= max_jobs:
            report.remaining = todo[i:]
            break
        batch = todo[i : i + months_per_job]
        c, p = (records[s.name].where(F.col("data_arquivo").isin(batch)) for s in DATASET_SPECS)
        replace_months(multi_month_profile(c, p, check=False), gold_root, batch, gather=True)
        _record_published(spark, gold_root, batch)
        report.computed += batch
        jobs += 1
    if table:
        register_table(spark, gold_root, table, relocate=relocate_table)
    return report


def archive_files_to_gold(spark: SparkSession, landing: str, out_root: str,
                          table: str = GOLD_TABLE, relocate_table: bool = False) -> BackfillReport:
    """Publish every month whose archive files lie anywhere under ``landing``.

    Only paths go through Spark; the members of an archive are unpacked by
    different tasks, so an archive may have any size.  Months that lack a
    dataset are skipped and reported.  Running it again changes nothing.
    """
    layout = LakeLayout(out_root)
    index = archive_index(archive_file_listing(spark, landing, recursive=True)).where(
        "dataset is not null and data_arquivo is not null and page is not null"
    )
    datasets: dict[dt.date, set] = {}
    for r in index.select("data_arquivo", "dataset").distinct().collect():
        datasets.setdefault(r.data_arquivo, set()).add(r.dataset)
    report = BackfillReport(layout.gold)
    for m in sorted(datasets):
        missing = {s.name for s in DATASET_SPECS} - datasets[m]
        if missing:
            report.skipped[m] = f"no archives of: {', '.join(missing)}"
            log.warning("skipping month %s: %s", m, report.skipped[m])
            continue
        month = index.where(F.col("data_arquivo") == F.lit(m))
        _publish_unpacked(
            spark, lambda spec: unpack_archive_files(month.where(F.col("dataset") == spec.name)), layout, m
        )
        report.computed.append(m)
    if report.computed:
        register_table(spark, layout.gold, table, relocate=relocate_table)
    return report


def published_gold(spark: SparkSession, report: BackfillReport) -> DataFrame:
    """Gold rows of the months that a run computed; none if it computed none."""
    schema = T.StructType([T.StructField("data_arquivo", T.DateType()), *GOLD])
    if not report.computed:
        return spark.createDataFrame([], schema)
    rows = read_snapshots(spark, report.gold_root, schema)
    return _gold_frame(rows.where(F.col("data_arquivo").isin(report.computed)))


# ---------------------------------------------------------------- lake jobs


def _fresh(spark: SparkSession, name: str) -> str:
    return fresh_folder(spark, name)


def run_month_job(spark: SparkSession, lake_root: str, month=None, out_root: str | None = None,
                  table: str = "cnpjs_month"):
    """Run the latest archive month that has both datasets (or ``month``).

    The job registers a table of its own, so a published table keeps its place.
    """
    lake = Lake(spark, lake_root)
    if month is None:
        idx = archive_index(lake.archives().select("path")).where(F.col("dataset").isNotNull())
        per = idx.groupBy("data_arquivo").agg(F.countDistinct("dataset").alias("n"))
        month = per.where(F.col("n") == 2).agg(F.max("data_arquivo")).first()[0]
    out_root = out_root or _fresh(spark, "run-month")
    return run_month(spark, lake.archives(), out_root, month, table=table, relocate_table=True)


def backfill_job(spark: SparkSession, lake_root: str, gold_root: str | None = None,
                 table: str = "cnpjs_backfill") -> DataFrame:
    """Backfill every complete month of the lake; returns the published table."""
    gold_root = gold_root or _fresh(spark, "backfill") + "/gold"
    backfill(spark, Lake(spark, lake_root), gold_root, table=table, relocate_table=True)
    return _gold_frame(spark.table(table))


def publish_silver_months(spark: SparkSession, lake: Lake, gold_root: str,
                          table: str = GOLD_TABLE) -> list:
    """Publish every silver month one by one, refreshing the table after each."""
    companies, partners = lake.companies(), lake.partners()
    months = months_of(companies)
    for i, m in enumerate(months):
        publish_month(spark, companies, partners, gold_root, m, table=table,
                      relocate_table=(i == 0))
    return months


def publish_gold_table_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Publish every silver month and read all of them through the catalog table.

    A lake keeps its gold folder, so publishing it again leaves the table where it is.
    """
    gold_root = f"{checkpoint_root(spark)}/regilake/published-{crc32(lake_root.encode()):08x}/gold"
    publish_silver_months(spark, Lake(spark, lake_root), gold_root)
    return spark.table(GOLD_TABLE)


def preview_gold_job(spark: SparkSession, lake_root: str, n: int = 40,
                     table: str = "cnpjs_preview") -> DataFrame:
    """Publish every silver month and show 40 rows of the catalog table."""
    gold_root = _fresh(spark, "preview") + "/gold"
    publish_silver_months(spark, Lake(spark, lake_root), gold_root, table)
    return preview(spark.table(table), n)


def rerun_month_job(spark: SparkSession, lake_root: str, month=None, reruns: int = 2,
                    table: str = "cnpjs_rerun") -> DataFrame:
    """Publish every silver month, then rerun one month; returns the table."""
    lake = Lake(spark, lake_root)
    gold_root = _fresh(spark, "rerun") + "/gold"
    months = publish_silver_months(spark, lake, gold_root, table)
    target = _date(month) if month else months[len(months) // 2]
    for _ in range(reruns):
        publish_month(spark, lake.companies(), lake.partners(), gold_root, target, table=table)
    return _gold_frame(spark.table(table))


def export_gold_csv_job(spark: SparkSession, lake_root: str, month=None) -> DataFrame:
    """Export the gold profile of ``month`` (default: latest) as CSV; read it back."""
    from regilake.operators.profile import company_profile_job
    from regilake.sources.exports import read_csv_export

    path = _fresh(spark, "export") + "/results/gold_csv"
    export_csv(company_profile_job(spark, lake_root, month), path)
    return read_csv_export(spark, path, GOLD)
