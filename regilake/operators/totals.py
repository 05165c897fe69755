"""Group totals beside every row, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: dict[str, tuple[str, Column]],
    spread_by: str,
    spread: int = 32,
) -> DataFrame:
    """Every row of ``df`` with totals of its group; rows with a null key are left out.

    ``totals`` maps a result column to a function (``sum``, ``min`` or ``max``)
    and its argument.  Rows of one group go to up to ``spread`` join keys by a
    hash of ``spread_by``; the totals are copied only to the keys that the
    group uses, so there are never more copies than rows.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(spread)))
    parts = salted.groupBy(*keys, "_salt").agg(
        *[_MERGE[how](arg).alias(name) for name, (how, arg) in totals.items()]
    )
    groups = parts.groupBy(*keys).agg(
        *[_MERGE[how](name).alias(name) for name, (how, _) in totals.items()],
        F.collect_list("_salt").alias("_salts"),
    )
    copies = groups.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(copies, [*keys, "_salt"]).drop("_salt")
