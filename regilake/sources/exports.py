"""Exports of query results: CSV with a header row and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8, comma-separated CSV with one header row.

    Booleans are written as ``true``/``false``, nulls as empty fields and empty
    texts as two quotes; spaces around values stay.
    """
    df.write.mode("overwrite").options(header=True, encoding="UTF-8", **_KEEP_SPACES).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Nothing equals the null value, so only fields without quotes are null.
    options = {"header": True, "nullValue": "\uffff", "emptyValue": "", **_KEEP_SPACES}
    return spark.read.options(**options).schema(schema).csv(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON Lines, one object per row.

    Every field is present in every object (nulls written as ``null``) and
    non-ASCII characters are written as themselves, not escaped.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
