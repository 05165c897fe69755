"""The people behind partner documents.

Documents of people are masked, so two partners of a company can share one.  Their
names tell them apart: names at most two edits from each other, directly or through
others, are taken for one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.functions.text import normalize_text
from regilake.operators.components import connected_components
from regilake.operators.profile import KEYS
from regilake.sources.lake import Lake
from regilake.sources.storage import written

MOST_EDITS = 2
DOCUMENT = [*KEYS, "documento_socio"]


def similar_names(names: DataFrame, group: str, most_edits: int = MOST_EDITS) -> DataFrame:
    """Pairs (a, b) of ``id`` whose ``name`` differs by at most ``most_edits`` edits in one ``group``.

    A name is cut into one part more than there may be edits, so one part at least is
    unchanged in the other name and at most that many places away.  Only names that
    share such a part are compared; no group is compared as a whole.
    """
    parts = most_edits + 1
    size = F.length("name")
    begin = [F.floor(size * i / parts).cast("int") for i in range(parts + 1)]
    held = names.select(
        F.col(group).alias("g"), F.col("id").alias("a"), F.col("name").alias("left"), size.alias("n"),
        F.posexplode(F.array(*[F.substring("name", begin[i] + 1, begin[i + 1] - begin[i]) for i in range(parts)])).alias("part", "text"),
    )
    # The other name is at least as long; it is searched for the parts of every shorter length.
    shorter = names.select("*", F.explode(F.sequence(F.greatest(size - most_edits, F.lit(0)), size)).alias("n"))
    shorter = shorter.select("*", F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("part"))
    first = F.floor(F.col("n") * F.col("part") / parts).cast("int")
    width = F.floor(F.col("n") * (F.col("part") + 1) / parts).cast("int") - first
    shifts = F.sequence(F.greatest(first - most_edits, F.lit(0)), first + most_edits)
    sought = shorter.select(
        F.col(group).alias("g"), F.col("id").alias("b"), F.col("name").alias("right"), "n", "part",
        F.explode(F.array_distinct(F.transform(shifts, lambda at: F.substring("name", at + 1, width)))).alias("text"),
    )
    met = held.join(sought, ["g", "n", "part", "text"]).where("a != b")
    return met.where(F.levenshtein("left", "right", most_edits) >= 0).select("a", "b").distinct()


def people_behind_documents(partners: DataFrame) -> DataFrame:
    """Per (month, company): distinct documents, and the people behind them.

    A document without an asterisk is one person, and so is a masked one without any
    name.  Rows without a company key are left out.
    """
    rows = partners.where(F.col("cnpj").isNotNull())
    masked = F.col("documento_socio").contains("*")
    name = normalize_text(F.when(masked, F.col("nome_socio")))
    named = rows.select(*DOCUMENT, name.alias("name")).distinct()
    # The number of names decides which documents need a comparison; most have one.
    documents = written(named.groupBy(*DOCUMENT).agg(F.count_if(F.col("name") != "").alias("names")), "people-documents")
    several = documents.where("names > 1").drop("names")
    group = F.concat_ws("\0", *DOCUMENT)
    names = written(
        named.where("name != ''").join(several, DOCUMENT, "left_semi")
        .select(*DOCUMENT, "name", group.alias("document"), F.monotonically_increasing_id().alias("id")),
        "people-names",
    )
    classes = connected_components(similar_names(names, "document"), "a", "b")
    # Every name is a person, unless it belongs to one already counted.
    repeated = names.join(classes.where("node != component"), F.col("id") == F.col("node"), "left_semi")
    fewer = repeated.groupBy(*KEYS).agg(F.count("*").alias("repeated"))
    counted = documents.groupBy(*KEYS).agg(
        F.count("documento_socio").alias("qtde_socios"),
        F.coalesce(F.sum(F.when(F.col("documento_socio").isNotNull(), F.greatest("names", F.lit(1)))), F.lit(0)).alias("most"),
    )
    return counted.join(fewer, list(KEYS), "left").select(
        *KEYS, "qtde_socios", (F.col("most") - F.coalesce("repeated", F.lit(0))).alias("people")
    )


def people_behind_documents_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Distinct partner documents and people per silver month and company."""
    return people_behind_documents(Lake(spark, lake_root).partners())
