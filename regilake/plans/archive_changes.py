"""Gold kept current from changes to the landed archives.

Adding, replacing or withdrawing an archive changes the profile of the companies in
it only.  The store under one root remembers, by batch of changes::

    changes/      the archives found, beside those known before
    archives/     which archives are in, and the batch that loaded each
    empresas/, socios/   typed records by archive
    references/   how many partner rows name a document, as differences
    touched/      companies whose records or partners changed
    gold/         profiles of the months that changed
    months/       the batch that holds each month's profile

A document keeps counting while any remaining row names it, so its references are
summed over all batches.  A batch counts once its ``archives`` are written, which
happens last; one that stopped before that is done again whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.rules import is_foreign
from regilake.operators.profile import KEYS, summarized_rows
from regilake.schemas import COMPANIES, GOLD, GOLD_COLUMNS, PARTNERS
from regilake.sources.archive_files import archive_file_listing, unpack_archive_files
from regilake.sources.archives import select_archives
from regilake.sources.bronze import typed_records

ARCHIVE = ("dataset", "data_arquivo", "page")
_FILES = "array<struct<path:string,length:bigint,modification_time:timestamp>>"
_TABLES = {
    "archives": f"dataset string, data_arquivo date, page int, files {_FILES}, loaded int",
    "changes": f"dataset string, data_arquivo date, page int, files {_FILES}, old {_FILES}, loaded int, changed boolean",
    "references": "cnpj string, documento_socio string, rows bigint, foreign_rows bigint, data_arquivo date",
    "touched": "data_arquivo date, cnpj string",
    "gold": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD) + ", data_arquivo date",
    "months": "data_arquivo date, held int",
}


@dataclass
class ChangeReport:
    """What a batch of changes did: archives changed and companies recomputed by month."""

    batch: int
    archives: int = 0
    recomputed: dict = field(default_factory=dict)


@dataclass
class _Store:
    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        spec = {s.name: s for s in (COMPANIES, PARTNERS)}.get(name)
        if spec:
            typed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.silver_schema)
            schema = f"page int, {typed}"
        else:
            schema = _TABLES[name]
        try:
            return self.spark.read.schema(f"{schema}, batch int").parquet(f"{self.root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, batch int")

    def write(self, rows: DataFrame, name: str, batch: int, by_month: bool = True) -> DataFrame:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy("data_arquivo") if by_month else writer).parquet(f"{self.root}/{name}/batch={batch}")
        return self.read(name).where(F.col("batch") == batch).drop("batch")


def _signed(loaded: DataFrame, withdrawn: DataFrame) -> DataFrame:
    return loaded.withColumn("sign", F.lit(1)).unionByName(withdrawn.withColumn("sign", F.lit(-1)))


def _found_archives(spark: SparkSession, landing: str) -> DataFrame:
    """The files of every dataset, month and page under ``landing``."""
    files = F.sort_array(F.collect_list(F.struct("path", "length", "modification_time")))
    listing = archive_file_listing(spark, landing, recursive=True)
    return select_archives(listing).groupBy(*ARCHIVE).agg(files.alias("files"))


def _changed_references(partners: DataFrame) -> DataFrame:
    """Differences in how many rows, and foreign ones, name a document of a company."""
    foreign = F.when(is_foreign("codigo_qualificacao_socio"), F.col("sign")).otherwise(0)
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy(*KEYS, "documento_socio")
        .agg(F.sum("sign").alias("rows"), F.sum(foreign).alias("foreign_rows"))
        .where("rows != 0 or foreign_rows != 0")
    )


def _summary(references: DataFrame) -> DataFrame:
    """Partner summary of the companies whose references are given."""
    held = references.groupBy(*KEYS, "documento_socio").agg(
        F.sum("rows").alias("rows"), F.sum("foreign_rows").alias("foreign_rows")
    )
    return held.where("rows > 0").groupBy(*KEYS).agg(
        F.count("documento_socio").alias("qtde_socios"),
        (F.sum("foreign_rows") > 0).alias("flag_socio_estrangeiro"),
    )


def apply_archive_changes(spark: SparkSession, landing: str, root: str) -> ChangeReport:
    """Bring the store under ``root`` up to date with the archives under ``landing``.

    Archives are compared by path, size and time of modification.  Only changed ones
    are read.  The companies whose profile they can alter are computed anew, and the
    other rows of those months are copied.  A month that lacks a dataset has no
    profile.  Without changes the store stays as it is.
    """
    store, month = _Store(spark, root), F.col("data_arquivo")
    archives = store.read("archives")
    last = archives.agg(F.max("batch")).first()[0]
    batch = 0 if last is None else last + 1
    known = archives.where(F.col("batch") == F.lit(last)).select(*ARCHIVE, F.col("files").alias("old"), "loaded")
    found = _found_archives(spark, landing).join(known, list(ARCHIVE), "full")
    now = store.write(
        found.select(*ARCHIVE, "files", "old", "loaded", (~F.col("files").eqNullSafe(F.col("old"))).alias("changed")),
        "changes", batch, by_month=False,
    )
    changed = now.where("changed")
    report = ChangeReport(batch, changed.count())
    if not report.archives:
        return ChangeReport(batch - 1)

    records = {}
    for spec in (COMPANIES, PARTNERS):
        mine = changed.where(F.col("dataset") == spec.name)
        lines = unpack_archive_files(mine.select(F.explode("files.path").alias("path")))
        loaded = store.write(typed_records(lines, spec, keep=("page",)), spec.name, batch)
        replaced = mine.where("old is not null").select("data_arquivo", "page", F.col("loaded").alias("batch"))
        withdrawn = store.read(spec.name).join(replaced, ["data_arquivo", "page", "batch"], "left_semi").drop("batch")
        records[spec.name] = _signed(loaded, withdrawn)

    references = store.write(_changed_references(records[PARTNERS.name]), "references", batch)
    rows = records[COMPANIES.name].groupBy(*KEYS, "cod_porte").agg(F.sum("sign").alias("rows")).where("rows != 0")
    present = now.where("files is not null").groupBy("data_arquivo").agg(F.countDistinct("dataset").alias("n"))
    complete = {r.data_arquivo for r in present.where("n = 2").collect()}
    months = store.read("months").where(F.col("batch") == F.lit(last)).drop("batch")
    held = {r.data_arquivo: r.held for r in months.collect()}
    current = now.where((F.col("dataset") == COMPANIES.name) & F.col("files").isNotNull()).select(
        "data_arquivo", "page", F.when(F.col("changed"), F.lit(batch)).otherwise(F.col("loaded")).alias("batch")
    )
    companies = store.read(COMPANIES.name).join(current, ["data_arquivo", "page", "batch"], "left_semi")
    parts = [references.select(*KEYS), rows.select(*KEYS), companies.where(month.isin(complete - set(held))).select(*KEYS)]
    touched = store.write(
        reduce(DataFrame.union, parts).where(month.isin(complete)).distinct(), "touched", batch, by_month=False
    )
    report.recomputed = {r[0]: r[1] for r in touched.groupBy("data_arquivo").agg(F.count("cnpj")).collect()}

    altered = month.isin(list(report.recomputed))
    keyed = F.col("cnpj").isNotNull()
    references = store.read("references").where(altered & (F.col("batch") <= batch)).join(touched, list(KEYS), "left_semi")
    # Rows without a key have no partners, so they need no search among the companies touched.
    chosen = companies.where(altered & keyed).join(touched, list(KEYS), "left_semi").unionByName(companies.where(altered & ~keyed))
    computed = summarized_rows(chosen, _summary(references)).select(*GOLD_COLUMNS, "data_arquivo")
    copied = _held_gold(store, months).where(altered & keyed).join(touched, list(KEYS), "left_anti")
    store.write(computed.unionByName(copied), "gold", batch)

    held = [(m, batch if m in report.recomputed else held.get(m, batch)) for m in sorted(complete)]
    store.write(spark.createDataFrame(held, _TABLES["months"]), "months", batch, by_month=False)
    loaded = F.when(F.col("changed"), F.lit(batch)).otherwise(F.col("loaded"))
    store.write(now.select(*ARCHIVE, "files", loaded.alias("loaded")), "archives", batch, by_month=False)
    return report


def _held_gold(store: _Store, months: DataFrame) -> DataFrame:
    gold = store.read("gold").withColumnRenamed("batch", "held")
    return gold.join(months, ["data_arquivo", "held"], "left_semi").drop("held")


def current_gold(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every complete month, as of the last batch of changes."""
    store = _Store(spark, root)
    last = store.read("archives").agg(F.max("batch")).first()[0]
    months = store.read("months").where(F.col("batch") == F.lit(last)).drop("batch")
    return _held_gold(store, months).select("data_arquivo", *GOLD_COLUMNS)
