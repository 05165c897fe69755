"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept.  What it returns is
written to the shared checkpoint folder and read again, so a stage never runs
twice and a lost executor costs only the tasks it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regilake.llm.decontaminate import benchmark_passages, contamination
from regilake.llm.exact_dedup import exact_duplicates
from regilake.llm.near_duplicates import near_duplicates
from regilake.llm.quality import quality_scores
from regilake.llm.slack_packing import pack_documents
from regilake.llm.token_ids import tokenizer_definition
from regilake.sources.storage import written


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _only(docs, quality_scores(docs).filter("keep"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical documents, the one with the largest id."""
    return _only(docs, exact_duplicates(docs).filter("kept"))


def distinct_classes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id."""
    return _only(docs, near_duplicates(docs).filter("doc_id = class_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, contamination(benchmark_passages(docs, items)).filter("not contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_classes),
    ("benchmark decontamination", uncontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
