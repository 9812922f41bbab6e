"""From crawled documents to a training mix.

The stages run in order; each gets all documents that the one before it kept.
Documents are dropped if they are of low quality, repeat another document or
contain benchmark passages.  The rest is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm import decontaminate, mixing, near_duplicates, quality
from tierflow.llm.common import read_tables, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, *read_tables(spark, folder, ["labels"]))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.clean_documents(docs, *read_tables(spark, folder, ["benchmark"]))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixing.mixed_documents(docs)


STAGES = [("quality_rules", quality_rules), ("near_dedup", near_dedup),
          ("decontamination", decontamination), ("source_mixing", source_mixing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs, = read_tables(spark, sf_dir, ["documents"])
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
