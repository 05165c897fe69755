"""Layer conversions: bronze lines to silver snapshots and to JSON Lines.

Each conversion is a single narrow stage (scan, parse, write) with no
shuffle; the write replaces only the months present in its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.functions.parsing import capital_decimal as capital_decimal_expr
from regilake.functions.parsing import capital_float, csv_record, csv_values, decode_line
from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec
from regilake.sources.bronze import text_records, typed_records, with_month
from regilake.sources.csv_files import landed_file_lines
from regilake.sources.exports import export_json_lines, read_json_lines
from regilake.sources.lake import Lake, months_of
from regilake.sources.snapshots import read_snapshots, replace_months
from regilake.sources.storage import fresh_folder


def normalize_capital(companies: DataFrame) -> DataFrame:
    """Replace the capital text of company records with its 32-bit float value."""
    return companies.withColumn("capital_social", capital_float(F.col("capital_social").cast("string")))


def lines_to_silver(lines: DataFrame, spec: DatasetSpec, silver_root: str) -> None:
    """Type landed lines of ``spec`` and write them as silver snapshots.

    Every month of the lines is replaced, also one that now has only blank lines.
    """
    lines = with_month(lines)
    replace_months(typed_records(lines, spec), silver_root, months_of(lines))


def lines_to_json(lines: DataFrame, spec: DatasetSpec, path: str) -> None:
    """Write landed lines as JSON Lines records with named text fields."""
    export_json_lines(text_records(lines, spec), path)


def csv_files_to_silver(spark: SparkSession, landing: str, silver_root: str) -> DataFrame:
    """Type landed CSV files and write them as silver snapshots of both datasets.

    Files lie under ``{landing}/{dataset}/{yyyy-MM-dd}/``; a dataset's snapshots
    go to ``{silver_root}/{dataset}``, replacing only the months read.  Returns
    the snapshots' rows of both datasets together, with ``dataset`` in front and
    nulls in the columns that a dataset lacks.
    """
    parts = []
    for spec in (COMPANIES, PARTNERS):
        lines = with_month(landed_file_lines(spark, f"{landing}/{spec.name}"))
        months = months_of(lines)
        target = f"{silver_root}/{spec.name}"
        replace_months(typed_records(lines, spec), target, months)
        rows = read_snapshots(spark, target, spec.silver_schema).where(F.col("data_arquivo").isin(months))
        parts.append(rows.select(F.lit(spec.name).alias("dataset"), "data_arquivo", *spec.fields))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def named_records(lines: DataFrame, names: Sequence[str], surplus: str = "surplus") -> DataFrame:
    """Every field of landed lines as text, under names that the caller chooses.

    Fields bind to ``names`` by position: an empty field is the empty string and
    a name without a field is null.  Fields beyond the last name are kept in
    order as the list ``surplus``, null when there are none.  Blank lines give
    no record.  ``arquivo`` is kept in front.
    """
    columns = ["arquivo", *names, surplus]
    if len({c.lower() for c in columns}) < len(columns):
        raise ValueError(f"field names must differ from each other: {columns}")
    n = len(names)
    values = F.col("_values")
    line = decode_line("conteudo")
    split = lines.select("arquivo", line.alias("_line")).where(F.col("_line") != "").select(
        "arquivo", csv_values("_line").alias("_values")
    )
    rest = F.when(F.size(values) > n, F.slice(values, F.lit(n + 1), F.greatest(F.size(values) - n, F.lit(0))))
    return split.select(
        "arquivo", *[F.get(values, F.lit(i)).alias(name) for i, name in enumerate(names)], rest.alias(surplus)
    )


def text_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in spec.fields]
        + [T.StructField("data_arquivo", T.DateType())]
    )


def capital_decimal(lines: DataFrame) -> DataFrame:
    """Share capital of landed company lines as text, float and decimal(18,2)."""
    line = decode_line("conteudo")
    parsed = lines.withColumn("line", line).where(F.col("line") != "")
    text = csv_record("line", COMPANIES.fields)["capital_social"]
    return parsed.select(
        "arquivo",
        "linha",
        text.alias("capital_text"),
        capital_float(text).alias("capital_social"),
        capital_decimal_expr(text).alias("capital_decimal"),
    )


# ---------------------------------------------------------------- lake jobs


def _to_silver_job(spark: SparkSession, lake_root: str, spec: DatasetSpec, out_root):
    out_root = out_root or fresh_folder(spark, f"silver-{spec.name}")
    lines_to_silver(Lake(spark, lake_root).bronze(spec), spec, out_root)
    cols = list(spec.fields) + ["data_arquivo"]
    return read_snapshots(spark, out_root).select(*cols)


def companies_to_silver_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Type every landed company line into silver; returns the written snapshots."""
    return _to_silver_job(spark, lake_root, COMPANIES, out_root)


def partners_to_silver_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Type every landed partner line into silver; returns the written snapshots."""
    return _to_silver_job(spark, lake_root, PARTNERS, out_root)


def _to_json_job(spark: SparkSession, lake_root: str, spec: DatasetSpec, out_root):
    out_root = out_root or fresh_folder(spark, f"json-{spec.name}")
    lines_to_json(Lake(spark, lake_root).bronze(spec), spec, out_root)
    return read_json_lines(spark, out_root, text_schema(spec))


def companies_to_json_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Landed company lines as JSON Lines records of text fields; returns the records written."""
    return _to_json_job(spark, lake_root, COMPANIES, out_root)


def partners_to_json_job(spark: SparkSession, lake_root: str, out_root: str | None = None):
    """Landed partner lines as JSON Lines records of text fields; returns the records written."""
    return _to_json_job(spark, lake_root, PARTNERS, out_root)


def records_to_named_json_job(
    spark: SparkSession, lake_root: str,
    names: Sequence[str] = ("raiz", "tipo", "nome", "documento", "qualificacao"),
    surplus: str = "surplus", out_root: str | None = None,
) -> DataFrame:
    """Landed partner lines as JSON Lines under chosen field names; returns the records written."""
    out_root = out_root or fresh_folder(spark, "json-named")
    records = named_records(Lake(spark, lake_root).partner_lines(), names, surplus)
    export_json_lines(records, out_root)
    return read_json_lines(spark, out_root, records.schema)


def capital_decimal_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Share capital of every landed company line as text, 32-bit float and exact decimal."""
    return capital_decimal(Lake(spark, lake_root).company_lines())
