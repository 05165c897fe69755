"""Where jobs write when the caller gives no explicit folder.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, never into a machine-local temporary folder, so
that every executor sees the same files and lost executors can be replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job output"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/regilake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` at the checkpoint root so ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage: a lost executor costs no more than the tasks that read it.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
