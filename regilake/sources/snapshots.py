"""Month-partitioned Parquet snapshots (silver and gold layers).

A snapshot folder is partitioned by ``data_arquivo``.  Writers replace only
the months they are given:

* ``write_months`` uses dynamic partition overwrite, so several months are
  written by one job and every other month stays untouched;
* ``write_month`` replaces one month's folder whole, also when the new
  result is empty (dynamic overwrite would keep the old rows in that case).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARTITION = "data_arquivo"


def month_folder(root: str, month) -> str:
    """Folder of one snapshot month under ``root``."""
    if isinstance(month, (dt.date, dt.datetime)):
        month = month.strftime("%Y-%m-%d")
    return f"{root.rstrip('/')}/{PARTITION}={month}"


def write_months(
    df: DataFrame,
    root: str,
    partition: str | tuple[str, ...] = PARTITION,
    max_records_per_file: int = 5_000_000,
    gather: bool = False,
) -> None:
    """Write a multi-month frame, replacing exactly the partitions it contains.

    Files are capped at ``max_records_per_file`` rows so that a month that
    arrives through one task (one archive) is still read back in parallel.
    With ``gather`` the rows of a month are brought together first, so that not
    every task writes a small file for every month it holds; adaptive execution
    gives a month as many tasks as its size needs.
    """
    cols = (partition,) if isinstance(partition, str) else tuple(partition)
    if gather:
        df = df.hint("rebalance", *[F.col(c) for c in cols])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*cols)
        .parquet(root)
    )


def replace_months(df: DataFrame, root: str, months, gather: bool = False) -> None:
    """Replace the given months with ``df``, which may hold no row of some of them.

    A dynamic overwrite keeps the old rows of a month that ``df`` lacks, so such
    months are replaced by an empty folder afterwards.
    """
    replace_partitions(df, root, (PARTITION,), [(m,) for m in months], gather)


def replace_partitions(df: DataFrame, root: str, keys: Sequence[str], values: Sequence[tuple],
                       gather: bool = False) -> None:
    """Replace the partitions of these ``values`` of ``keys``; see ``replace_months``."""
    seen = Observation()
    folders = {"/".join(f"{k}={v}" for k, v in zip(keys, value)): value for value in values}
    rows = [
        F.count_if(reduce(and_, [F.col(k) == F.lit(v) for k, v in zip(keys, value)])).alias(folder)
        for folder, value in folders.items()
    ]
    write_months(df.observe(seen, *rows) if rows else df, root, partition=tuple(keys), gather=gather)
    for folder in folders:
        if not seen.get[folder]:
            df.limit(0).drop(*keys).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")


def write_month(df: DataFrame, root: str, month) -> None:
    """Replace one month's folder with ``df`` (without its month column)."""
    out = df.drop(PARTITION) if PARTITION in df.columns else df
    out.write.mode("overwrite").parquet(month_folder(root, month))


def read_snapshots(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All months of a snapshot folder; filters on the month prune folders.

    A folder that may hold no month yet needs the ``schema`` of its rows.
    """
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema is not None else reader).parquet(root)


def read_month(spark: SparkSession, root: str, month) -> DataFrame:
    """One month of a snapshot folder."""
    m = F.lit(str(month)).cast("date")
    return read_snapshots(spark, root).where(F.col(PARTITION) == m)
