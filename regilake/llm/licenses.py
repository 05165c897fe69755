"""Licence statements in texts, found by ordered signature rules.

A rule is tried only on texts that have its keyword.  Where detections overlap,
the one of the earlier rule wins over those that lie inside it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regilake.llm.common import split_words, text_bytes
from regilake.llm.license_rules import Rule, ordered_rules


class Detection(NamedTuple):
    """A rule's match from word ``first`` up to, not including, word ``end``."""

    label: str
    first: int
    end: int
    weight: float
    base: bool


class Intervals:
    """The outermost of the intervals added so far: both their starts and their ends ascend."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add an interval, unless it lies inside an earlier one."""
        after = bisect_right(self.starts, start)
        if after and self.ends[after - 1] >= end:
            return False
        # Those that lie inside the new one are next to each other.
        a, b = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[a:b], self.ends[a:b] = [start], [end]
        return True


@lru_cache(maxsize=1)
def _rules_by_word() -> dict[bytes, list[tuple[int, Rule]]]:
    found: dict[bytes, list[tuple[int, Rule]]] = {}
    for order, rule in enumerate(ordered_rules()):
        found.setdefault(rule.word, []).append((order, rule))
    return found


def detect(words: list[bytes]) -> list[Detection]:
    """Detections in a text's words, by place."""
    rules = _rules_by_word()
    if rules.keys().isdisjoint(words):
        return []
    text, matches = b" " + b" ".join(words) + b" ", []
    for word in rules.keys() & set(words):
        for order, rule in rules[word]:
            for m in rule.pattern.finditer(text):
                matches.append((order, m.start(), m.end(), rule))
    # The longer match of a name is the more exact one: prefer it at equal weight.
    matches.sort(key=lambda m: (not m[3].base, -m[3].weight, m[1] - m[2], m[0], m[1]))
    outermost = Intervals()
    kept = [m for m in matches if m[3].base or outermost.add(m[1], m[2])]
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    firsts, ends = (np.searchsorted(spaces, [m[k] for m in kept]).tolist() for k in (1, 2))
    places = [Detection(m[3].label, a, b, m[3].weight, m[3].base) for m, a, b in zip(kept, firsts, ends)]
    return sorted(places, key=lambda d: (d.first, d.end, d.label))


_KINDS = [("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("weight", pa.float64()), ("base", pa.bool_())]
_SCANNED = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("detections", pa.list_(pa.struct(_KINDS)))]
)


def license_detections(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words and detections, an array by place.

    Words are lower-cased runs of letters and digits.  Null and empty texts have
    no words and no detections.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = split_words(text.as_py())
                sizes.append(len(words))
                found.append([d._asdict() for d in detect(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, _SCANNED.types[2])],
                schema=_SCANNED,
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text"))
    return texts.mapInArrow(
        scan,
        "doc_id bigint, n_words bigint,"
        " detections array<struct<label:string,first:bigint,end:bigint,weight:double,base:boolean>>",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document; score: how sure it is that there is one."""
    found = license_detections(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("detections", lambda d: d["base"])
    doubt = F.aggregate("detections", F.lit(1.0), lambda p, d: p * (1 - d["weight"]))

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(detections["label"])), ",")

    return found.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("bigint").alias("n_base"),
        F.array_min(F.col("_base")["first"]).alias("first_word"),
        F.array_max(F.col("_base")["first"]).alias("last_word"),
        labels(F.col("_base")).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        (1 - doubt).alias("score"),
    )
