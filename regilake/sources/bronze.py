"""Bronze lines -> typed records.

Bronze keeps every landed line as bytes (``conteudo``), one row per physical
line.  Parsing decodes ISO-8859-1, drops one trailing carriage return, skips
lines that are then empty and binds the ``;``-separated fields by position to
the dataset's fields: extra fields are dropped, missing and empty ones are
null.  Everything is a narrow projection: no shuffle, one pass, and each line
is parsed independently, so the work splits with the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regilake.functions.dates import month_from_path
from regilake.functions.parsing import (
    capital_float,
    csv_fields,
    csv_record,
    decode_line,
    parse_int,
)
from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec

INTEGER_FIELDS = {"natureza_juridica", "qualificacao_responsavel", "tipo_socio"}


def with_month(lines: DataFrame, path_column: str = "arquivo") -> DataFrame:
    """Add ``data_arquivo`` from the landed file's path when it is missing."""
    if "data_arquivo" in lines.columns:
        return lines
    return lines.withColumn("data_arquivo", month_from_path(path_column))


def dataset_from_path(path: str = "arquivo"):
    """Dataset name of a landed file ``.../{dataset}/{date}/{file}``."""
    return F.regexp_extract(F.col(path), r"([^/]+)/[^/]+/[^/]+$", 1)


def split_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Decoded, non-empty lines with their raw fields.

    Adds ``line`` (decoded text without one trailing CR) and ``fields``
    (see ``regilake.functions.csv_fields``); blank lines are dropped.
    """
    decoded = lines.withColumn("line", decode_line("conteudo", encoding))
    return decoded.where(F.col("line") != "").withColumn("fields", csv_fields("line"))


def _typed(name: str, value):
    if name in INTEGER_FIELDS:
        return parse_int(value)
    if name == "capital_social":
        return capital_float(value)
    return value


def _records(lines: DataFrame, spec: DatasetSpec, keep_empty: bool, encoding: str) -> DataFrame:
    decoded = with_month(lines).withColumn("line", decode_line("conteudo", encoding))
    return decoded.where(F.col("line") != "").withColumn(
        "record", csv_record("line", spec.fields, keep_empty)
    )


def typed_records(
    lines: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = (), encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Silver records of a dataset: its typed fields plus ``data_arquivo``.

    ``keep`` names extra input columns (for instance ``arquivo`` and
    ``linha``) carried to the output in front of the fields.
    """
    parsed = _records(lines, spec, False, encoding)
    cols = [_typed(name, F.col(f"record.{name}")).alias(name) for name in spec.fields]
    return parsed.select(*keep, *cols, "data_arquivo")


def text_records(
    lines: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = (), encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Records with every field as text, as written.

    A quoted empty field is the empty string, a missing field null; values
    are untrimmed and surplus fields are dropped.
    """
    parsed = _records(lines, spec, True, encoding)
    cols = [F.col(f"record.{name}").alias(name) for name in spec.fields]
    return parsed.select(*keep, *cols, "data_arquivo")


def companies_from_lines(lines: DataFrame, **kw) -> DataFrame:
    return typed_records(lines, COMPANIES, **kw)


def partners_from_lines(lines: DataFrame, **kw) -> DataFrame:
    return typed_records(lines, PARTNERS, **kw)
