"""Gold laid out so that one company is found without reading whole months.

Rows of a month are sorted by key over its files, so a row group holds a narrow range
of keys, and Parquet Bloom filters rule out groups whose range fits by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.operators.profile import multi_month_profile
from regilake.schemas import GOLD_COLUMNS
from regilake.sources.catalog import register_table
from regilake.sources.lake import Lake
from regilake.sources.snapshots import PARTITION
from regilake.sources.storage import fresh_folder

ROWS_PER_FILE = 5_000_000
ROW_GROUP_BYTES = 4 << 20


def publish_sorted(gold: DataFrame, root: str, key: str = "cnpj", row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write gold by month, sorted by ``key``; only the months in ``gold`` are replaced.

    Rows without a key may be many; they are spread over ranges like any others.
    """
    order = [PARTITION, key, "_row"]
    placed = gold.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order)
    options = {
        "parquet.block.size": row_group_bytes,
        f"parquet.bloom.filter.enabled#{key}": "true",
        "partitionOverwriteMode": "dynamic",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    placed.sortWithinPartitions(*order).drop("_row").write.mode("overwrite").options(**options).partitionBy(PARTITION).parquet(root)


def find_company(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Every published row of the company whose key is exactly ``key``, in all months."""
    return spark.table(table).where(F.col("cnpj") == F.lit(str(key))).select(PARTITION, *GOLD_COLUMNS)


def gold_lookup_job(spark: SparkSession, lake_root: str, key: str = "00000905", table: str = "cnpjs_lookup") -> DataFrame:
    """Publish every silver month sorted by key, then look one company up in the table."""
    lake = Lake(spark, lake_root)
    root = fresh_folder(spark, "lookup") + "/gold"
    publish_sorted(multi_month_profile(lake.companies(), lake.partners()), root)
    register_table(spark, root, table, relocate=True)
    return find_company(spark, table, key)
