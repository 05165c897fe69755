"""Exact duplicates by distributed most-significant-digit radix partitioning.

A text is read as its length followed by its bytes.  Each round splits the
groups that are left by a longer prefix; a group is finished when it holds one
row or when its texts have ended.  Equality follows from the bytes themselves,
no digest is compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import text_bytes
from regilake.operators.totals import with_group_totals
from regilake.sources.storage import written

FIRST_PREFIX = 64
GROWTH = 16


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``docs``: id, ``carry``, keep_id, group_size, kept.

    Of equal texts the row with the largest id stays.  A null text equals an
    empty one.  Null ids lose against any other id; rows that share the id that
    stays are all marked as kept.  Columns that are not named here are ignored,
    so their names cannot clash.

    A round shuffles only the rows whose groups are still open.  The prefix
    grows by a constant factor, so the number of rounds follows the logarithm of
    the longest repeated text, and all prefixes together weigh little more than
    the texts.
    """
    rows = docs.select(F.col(id_col).alias("_id"), text_bytes(text_col).alias("_text"), *carry)
    rows = rows.withColumn("_length", F.octet_length("_text"))
    finished, width = [], FIRST_PREFIX
    while True:
        counted = with_group_totals(
            rows.withColumn("_prefix", F.substring("_text", 1, width)),
            ["_length", "_prefix"],
            {"_size": ("sum", F.lit(1)), "_keep": ("max", F.col("_id"))},
            spread_by="_id",
        )
        is_open = (F.col("_size") > 1) & (F.col("_length") > width)
        stage = written(
            counted.withColumn("_open", is_open)
            .withColumn("_text", F.when(F.col("_open"), F.col("_text")))
            .drop("_prefix"),
            "exact-dedup",
        )
        finished.append(stage.filter(~F.col("_open")))
        rows = stage.filter("_open").drop("_size", "_keep", "_open")
        if rows.isEmpty():
            break
        width *= GROWTH
    return reduce(DataFrame.unionByName, finished).select(
        F.col("_id").alias(id_col),
        *carry,
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
    )


#: What exact_document_copies computes, for comparison on small tables.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of identical documents: which row stays, group size and text digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.sha2(text_bytes("text"), 256).alias("text_sha256")
    )
    return exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
