"""The published gold table in the session catalog, its preview and export.

The table is an external Parquet table over the gold root, partitioned by
``data_arquivo`` with ``qtde_socios`` as ``BIGINT`` (the type the files
hold).  Registration is idempotent; partitions written after registration
become visible through ``refresh_partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GOLD_TABLE = "cnpjs"
GOLD_DDL = (
    "cnpj STRING, qtde_socios BIGINT, flag_socio_estrangeiro BOOLEAN, "
    "doc_alvo BOOLEAN, data_arquivo DATE"
)
PREVIEW_ROWS = 40


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


def refresh_partitions(spark: SparkSession, name: str = GOLD_TABLE) -> None:
    """Make months written after registration visible in the table."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_table(
    spark: SparkSession,
    location: str,
    name: str = GOLD_TABLE,
    relocate: bool = False,
) -> None:
    """Create the gold table over ``location`` if absent, then refresh partitions.

    Registering again over the same location changes nothing.  When a table
    of that name already points elsewhere, it is an error unless
    ``relocate`` is set, in which case the table definition (only metadata;
    the table is external) is dropped and created again over ``location``.
    """
    current = table_location(spark, name)
    if current is not None and not _same_location(current, location):
        if not relocate:
            raise ValueError(f"table {name} already exists over {current}, not {location}")
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({GOLD_DDL}) USING parquet "
        f"PARTITIONED BY (data_arquivo) LOCATION '{location}'"
    )
    refresh_partitions(spark, name)


def read_table(spark: SparkSession, name: str = GOLD_TABLE) -> DataFrame:
    return spark.table(name)


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by: str | None = None) -> DataFrame:
    """``n`` rows of a table as a smoke check.

    Without ``order_by`` any ``n`` rows are returned and no order is
    promised; with it the first ``n`` rows in that order (planned as a
    top-k, not a full sort).
    """
    if order_by is not None:
        df = df.orderBy(F.col(order_by).asc_nulls_first())
    return df.limit(n)
