"""Top-k rows per group without sending a whole group to one task.

A ``row_number() <= k`` filter over a window partitioned by a coarse key
(such as the month) is planned by Spark with a partial group limit before
the shuffle (``WindowGroupLimit ... Partial``): every map task sorts its own
rows and keeps at most k per group, so the final window of a group receives
at most ``k`` rows per map task instead of the whole group.  The order must
be total for the ranking to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be total)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
