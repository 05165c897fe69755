"""The Merkle manifest against a plain construction of the trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from regilake.llm import merkle


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the siblings on its way there."""
    proofs, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for k in range(0, len(leaves) - 1, 2):
            for i in members[k]:
                proofs[i].append(leaves[k + 1])
            for i in members[k + 1]:
                proofs[i].append(leaves[k])
        members = [sum(members[k : k + 2], []) for k in range(0, len(leaves), 2)]
        leaves = [_sha(*leaves[k : k + 2]) for k in range(0, len(leaves), 2)]
    return leaves[0], proofs


def _expected(rows):
    def leaf(values):
        return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    found, trees = {}, {}
    for name, nodes in groups.items():
        nodes.sort()
        trees[name] = _tree([node for _, node in nodes])
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    root, above = _tree([trees[name][0] for name in names])
    for name, higher in zip(names, above):
        for (number, node), proof in zip(groups[name], trees[name][1]):
            found[number] = (node, trees[name][0], root, _sha(*proof, *higher))
    return found


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_a_plain_construction(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    sizes = {None: 7, "": 1, "en": 70, "é": 2, "z": 16, "zz": 33}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(3 * i, name, None if i % 5 == 0 else "ü" * (i % 4)) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows[::-1], "number bigint, lang string, text string").withColumn("_group", F.lit(0))
    manifest = merkle.merkle_manifest(table, merkle.row_digest("number", "lang", "text"), "lang", "number")
    got = manifest.select(
        "*", merkle.siblings_digest(F.col("siblings")).alias("proof"), merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded"),
        merkle.folded(F.col("subroot"), F.col("siblings")).alias("wrong"),
    ).collect()
    assert {r.number: (r.leaf, r.subroot, r.root, r.proof) for r in got} == _expected(rows)
    assert all(r.folded == r.root for r in got)
    assert all(r.wrong != r.root for r in got if r.leaf != r.subroot)


def test_repeated_null_and_missing_rows(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (1, "b")]
    table = spark.createDataFrame(rows, "number bigint, lang string")
    got = merkle.merkle_manifest(table, merkle.row_digest("number", "lang"), "lang", "number").select(
        "number", "root", merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded")
    ).collect()
    assert len(got) == 5 and all(r.folded == r.root for r in got)
    assert merkle.merkle_manifest(table.limit(0), merkle.row_digest("number"), "lang", "number").isEmpty()
    alone = merkle.merkle_manifest(table.limit(1), merkle.row_digest("number"), "lang", "number").first()
    assert alone.leaf == alone.subroot == alone.root and alone.siblings == []
