"""Companies that close and open again at once under a new key, found by the partners they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regilake.sources.lake import months_of

#: Share of the closed company's partners that the new one must have.
KEPT_SHARE = 0.5


def company_successions(companies: DataFrame, partners: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Pairs of a company and one that starts in the month after it ends and keeps enough of its partners.

    A company lasts from its first to its last month in ``companies``.  Its partners
    are the distinct pairs of document and name, both filled, of ``partners`` in its
    last month, or in the first for the new one.  ``data_arquivo`` is the month of the
    start, ``partners`` counts those of the old company and ``shared`` those found again.

    Only partners of companies that end or start within the months at hand are
    compared, so companies that exist throughout, the largest ones among them, drop
    out before anything is grouped by person.
    """
    months = months_of(companies) or [None]
    lasting = companies.where("cnpj is not null").groupBy("cnpj").agg(
        F.min("data_arquivo").alias("start"), F.max("data_arquivo").alias("end")
    )
    people = partners.select("cnpj", "data_arquivo", "documento_socio", "nome_socio").dropna()

    def at(month: str, never: object, name: str) -> DataFrame:
        chosen = lasting.where(F.col(month) != F.lit(never).cast("date")).select("cnpj", F.col(month).alias("data_arquivo"))
        return people.join(chosen, ["cnpj", "data_arquivo"]).distinct().withColumnRenamed("cnpj", name)

    old = at("end", max(months), "old_cnpj").withColumn("data_arquivo", F.add_months("data_arquivo", 1))
    new = at("start", min(months), "new_cnpj")
    sizes = old.groupBy("old_cnpj").agg(F.count("*").alias("partners"))
    shared = (
        old.join(new, ["data_arquivo", "documento_socio", "nome_socio"])
        .groupBy("data_arquivo", "old_cnpj", "new_cnpj")
        .agg(F.count("*").alias("shared"))
    )
    return (
        shared.join(sizes, "old_cnpj")
        .where(F.col("shared") >= F.col("partners") * kept_share)
        .select("data_arquivo", "old_cnpj", "new_cnpj", "partners", "shared")
    )
