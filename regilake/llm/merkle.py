"""Merkle manifest of a table: a digest per row, a root per group and one for all.

Rows stand at numbered places.  At level n, the node over 2ⁿ rows is kept on the
first of them, so its sibling lies a fixed 2ⁿ rows before or after: lag and lead
columns fetch it, and the first child of each pair hashes their parent.  Windows
hold BLOCK rows; the nodes that are left become the rows of the next tier, so no
task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regilake.sources.storage import written

LEVELS = 10
BLOCK = 1 << LEVELS


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' text, one after another."""
    return F.sha2(F.concat(*parts), 256)


def field_text(value: Column | str) -> Column:
    """A field as its byte count, a colon and its text, so that fields cannot run
    into each other; a null is a dash."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column | str) -> Column:
    """The leaf of a row with these fields."""
    return digest(*[field_text(f) for f in fields])


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` (_group, ...) with ``_place`` in their group, from 0, and its ``_size``.

    Rows are sorted in ranges, and the ranges counted, so a group may span many tasks.
    Rows that are equal in ``order`` may be numbered either way.
    """
    keys = ["_group", *order, "_row"]
    ranges = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys)
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stored = written(
        ranges.sortWithinPartitions(*keys).drop("_row").select("*", F.spark_partition_id().alias("_range"), index.alias("_index")),
        "merkle-rows",
    )
    group = Window.partitionBy("_group")
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy("_group", "_range").agg(F.count("*").alias("_rows"), F.min("_index").alias("_first"))
    starts = ranges.select(
        "_group",
        "_range",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(group).alias("_size"),
    )
    placed = stored.join(starts, ["_group", "_range"]).withColumn("_place", F.col("_index") + F.col("_shift"))
    return placed.drop("_range", "_index", "_shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_group, _place, _size, _node) after up to LEVELS levels.

    ``_path`` lists the siblings on the way up, each marked ``<`` if it stands on
    the left and ``>`` on the right, or ``-`` for a level without one.  ``_top`` of
    a block's first row is the block's node.
    """
    block = F.shiftright("_place", LEVELS)
    rows = nodes.withColumn("_block", block).withColumn("_top", F.col("_node"))
    window = Window.partitionBy("_group", "_block").orderBy("_place")

    def heads_node(level: int) -> Column:
        return F.col("_place").bitwiseAND(F.lit((1 << level) - 1)) == 0

    def is_second(level: int) -> Column:
        return F.col("_place").bitwiseAND(F.lit(1 << level)) != 0

    for level in range(LEVELS):
        apart, several = 1 << level, F.col("_size") > (1 << level)
        rows = rows.select(
            "*", F.lag("_top", apart).over(window).alias("_left"), F.lead("_top", apart).over(window).alias("_right")
        )
        sibling = F.when(is_second(level), F.concat(F.lit("<"), "_left")).otherwise(
            F.coalesce(F.concat(F.lit(">"), "_right"), F.lit("-"))
        )
        parent = digest(F.col("_top"), F.coalesce("_right", F.lit("")))
        rows = rows.select(
            *[c for c in rows.columns if c not in ("_top", "_left", "_right")],
            F.when(heads_node(level) & several, sibling).alias(f"_sibling{level}"),
            F.when(heads_node(level + 1) & several, parent).otherwise(F.col("_top")).alias("_top"),
        )
    rows = rows.withColumn("_path", F.array().cast("array<string>"))
    for level in reversed(range(LEVELS)):
        above = F.when(is_second(level), F.lag("_path", 1 << level).over(window)).otherwise(F.col("_path"))
        own = F.when(F.col(f"_sibling{level}").isNull(), F.array().cast("array<string>")).otherwise(F.array(f"_sibling{level}"))
        rows = rows.withColumn("_path", F.when(heads_node(level), F.concat(own, above))).drop(f"_sibling{level}")
    return rows


def _rooted(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their whole ``_path`` and the ``_root`` of their group."""
    tier = written(_climbed(nodes), "merkle-tier")
    heads = tier.filter(F.col("_place") == F.shiftleft("_block", LEVELS)).select(
        "_group", F.col("_block").alias("_place"), F.ceil(F.col("_size") / BLOCK).alias("_size"), F.col("_top").alias("_node")
    )
    if heads.filter("_size > 1").isEmpty():
        above = heads.select("_group", F.col("_place").alias("_block"), F.col("_node").alias("_root"))
        return tier.drop("_top").join(above, ["_group", "_block"]).drop("_block")
    above = _rooted(heads).select("_group", F.col("_place").alias("_block"), F.col("_path").alias("_above"), "_root")
    joined = tier.drop("_top").join(above, ["_group", "_block"])
    return joined.withColumn("_path", F.concat("_path", "_above")).drop("_above", "_block")


def merkle_manifest(
    rows: DataFrame, leaf: Column, group_col: str, order_col: str, carry: dict[str, Column] | None = None
) -> DataFrame:
    """Per row: ``order_col``, ``carry``, leaf, siblings, subroot and root.

    Leaves of a group stand in rising order of ``order_col``; rows that share it
    (null comes first) stand in the order of their leaves.  Pairs are hashed level by level, a last node without
    a partner on its own, down to one subroot.  The subroots, in byte order of their
    group with the null group first, give the root in the same way.  ``siblings``
    leads from the leaf to the root: see ``folded``.  An empty table has no rows.
    Other columns are ignored, so their names cannot clash.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    named = {name: value.alias(name) for name, value in (carry or {}).items()}
    leaves = rows.select(key.alias("_group"), F.col(order_col), leaf.alias("_node"), *named.values())
    grouped = written(_rooted(_numbered(leaves, [order_col, "_node"])), "merkle-groups")
    subroots = grouped.filter("_place = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_root").alias("_node"))
    whole = _rooted(_numbered(subroots, ["_name"])).select(
        F.col("_name").alias("_group"), F.col("_path").alias("_above"), F.col("_root").alias("_whole")
    )
    return grouped.join(whole, "_group").select(
        order_col,
        *named,
        F.col("_node").alias("leaf"),
        F.concat("_path", "_above").alias("siblings"),
        F.col("_root").alias("subroot"),
        F.col("_whole").alias("root"),
    )


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to when hashed with its siblings."""

    def up(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.when(sibling.startswith("<"), digest(other, node)).otherwise(digest(node, other))

    return F.aggregate(siblings, leaf, up)


def siblings_digest(siblings: Column) -> Column:
    """One digest of all siblings, from the leaf's up to the root's."""
    return F.sha2(F.translate(F.array_join(siblings, ""), "<>-", ""), 256)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of the documents, with a trial of whether it shows tampering.

    For a seventh of the documents, chosen by a checksum of their id, the trial
    folds the leaf of a copy that claims one character more.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col("n_chars") + 1 if f == "n_chars" else F.col(f) for f in fields]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    manifest = merkle_manifest(
        docs, row_digest(*[F.col(f) for f in fields]), "lang", "doc_id",
        carry={"tampered": F.when(chosen, row_digest(*changed))},
    )
    found = folded(F.coalesce("tampered", "leaf"), F.col("siblings"))
    return manifest.withColumn("folded_root", found).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("siblings")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
