"""Landed CSV files: bronze as raw text files and Spark's CSV reader over them.

``land_bronze_text`` stores landed lines as text files under
``{root}/dataset={d}/data_arquivo={m}/`` with their bytes unchanged
(ISO-8859-1 stays ISO-8859-1).  ``read_register_csv`` reads such files (or
any headerless ``;``-separated register export) with a fixed schema,
``escape='"'`` so that a backslash is an ordinary character and a doubled
quote is one quote, and the encoding given (ISO-8859-1 by default).  Every
field is read as text and typed with the same expressions as the bronze
line parser, so both paths give the same silver rows; rows with extra
fields keep their first fields and short rows get nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regilake.functions.dates import month_from_path
from regilake.functions.parsing import capital_float, parse_int
from regilake.schemas import DatasetSpec
from regilake.sources.bronze import INTEGER_FIELDS

# Marks a field as missing in the CSV reader; it never occurs in register data.
_NO_NULL_TOKEN = "\u0000<null>\u0000"


def land_bronze_text(lines: DataFrame, root: str) -> None:
    """Write landed lines (``dataset``, ``data_arquivo``, ``conteudo``) as
    text files, replacing only the (dataset, month) folders written."""
    (
        lines.select("dataset", "data_arquivo", F.col("conteudo").cast("string").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "data_arquivo")
        .text(root)
    )


def landed_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder``: ``arquivo`` (its path) and ``conteudo``.

    Only a line feed ends a line, also inside quotes, and bytes are not
    decoded, so large files are split over many tasks.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("arquivo"), F.col("value").cast("binary").alias("conteudo")
    )


def text_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in spec.fields])


def read_register_text_fields(spark: SparkSession, path: str, spec: DatasetSpec,
                              encoding: str = "ISO-8859-1", keep_empty: bool = False,
                              multi_line: bool = False, escape: str = '"') -> DataFrame:
    """Every field as text; with ``keep_empty`` a quoted empty field is the
    empty string rather than null.  ``multi_line`` lets a quoted value span
    line breaks (each file is then read by one task).  ``escape`` is the
    character that escapes a quote inside quotes: the default doubles quotes
    and keeps backslashes ordinary; ``"\\"`` reads backslash-escaped files."""
    reader = (
        spark.read.schema(text_schema(spec))
        .option("header", False)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", escape)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if keep_empty:
        reader = reader.option("nullValue", _NO_NULL_TOKEN).option("emptyValue", "")
    return reader.csv(path)


def read_register_csv(spark: SparkSession, path: str, spec: DatasetSpec,
                      encoding: str = "ISO-8859-1", escape: str = '"') -> DataFrame:
    """Typed records of headerless ``;`` CSV files of dataset ``spec``.

    ``data_arquivo`` is taken from a ``data_arquivo=`` folder when the files
    are partitioned that way, otherwise from a ``{yyyy-MM[-dd]}`` folder in
    the file path.
    """
    raw = read_register_text_fields(spark, path, spec, encoding, escape=escape)
    cols = []
    for name in spec.fields:
        c = F.col(name)
        if name in INTEGER_FIELDS:
            c = parse_int(c)
        elif name == "capital_social":
            c = capital_float(c)
        cols.append(c.alias(name))
    if "data_arquivo" in raw.columns:
        month = F.col("data_arquivo").cast("date")
    else:
        month = month_from_path(F.input_file_name())
    return raw.select(*cols, month.alias("data_arquivo"))
