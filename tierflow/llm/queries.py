"""Runnable jobs: each applies one operator to a folder of tables.

Tables are stored as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import (byte_model, decontaminate, licences, main_text, mixing, near_duplicates,
                          neighbours, quality, url_rules, warc, whitening)
from tierflow.llm.common import read_tables
from tierflow.session import new_run_root

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.page_texts(*read_tables(spark, folder, ["pages"]))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-model and word-frequency scores of every document."""
    return byte_model.text_scores(*read_tables(spark, folder, ["documents"]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on sets of four words."""
    return near_duplicates.near_duplicates(*read_tables(spark, folder, ["documents"]), shingle_words=4)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return licences.document_licences(*read_tables(spark, folder, ["documents"]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the training mix."""
    return mixing.document_mix(*read_tables(spark, folder, ["documents"]))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(*read_tables(spark, folder, ["documents", "benchmark"]))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    path = f"{new_run_root(spark, 'warc')}/archives"
    warc.write_archives(*read_tables(spark, folder, ["pages"]), path)
    return warc.archived_pages(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that decides about every page."""
    pages, = read_tables(spark, folder, ["pages"])
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(pages.select("page_id", "url"), rules).drop("url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality.document_quality(*read_tables(spark, folder, ["documents", "labels"])).drop("text_hash")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitening.whiten(*read_tables(spark, folder, ["embeddings"]))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(*read_tables(spark, folder, ["embeddings"]), F.col("vec_id") % 50 == 0)
