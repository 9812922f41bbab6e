"""Batch loading of landing files into bronze tables, each file once.

Every run writes its files to a folder of its own, ``load_run=N``, and then
records them.  A run that dies in between is repeated under the same number
and replaces what it left, so no file is loaded twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.sources.store import TABLE_COMPRESSION
from tierflow.streaming.ingest import (ORDER_SCHEMA, loaded_files_log, source_files,
                                       with_ingest_metadata)

CUSTOMER_SCHEMA = StructType([StructField(name, StringType()) for name in (
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
    "zip_code", "region", "date_of_birth", "registration_date", "loyalty_tier")])
PRODUCT_SCHEMA = (
    "product_id string, product_name string, category string, subcategory string, "
    "unit_price double, cost_price double, weight_kg double, supplier string, is_active boolean")

#: A file whose header differs from the schema fails instead of shifting columns.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false"}
FEEDS = {"orders": ("json", ORDER_SCHEMA, {}), "customers": ("csv", CUSTOMER_SCHEMA, CSV_OPTIONS),
         "products": ("csv", PRODUCT_SCHEMA, CSV_OPTIONS)}
LOG_SCHEMA = "path string, load_run int"


def _bronze(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/raw_{feed}"


def _log(spark: SparkSession, bronze: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(loaded_files_log(bronze))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(loaded_files_log(bronze))


def copy_new_files(spark: SparkSession, feed: str, landing_dir: str, root: str) -> int:
    """Append the files of ``landing_dir`` that no earlier run loaded to the feed's
    bronze table below ``root``; returns their number."""
    bronze = _bronze(root, feed)
    kind, schema, options = FEEDS[feed]
    log = _log(spark, bronze)
    run = (log.agg(F.max("load_run")).first()[0] or 0) + 1
    paths = [r.path for r in source_files(spark, landing_dir, f"*.{{{kind},{kind}.gz}}").join(
        log, "path", "left_anti").select("path").collect()]
    # A run without new files takes a number too.
    if paths:
        rows = spark.read.schema(schema).options(**options).format(kind).load(paths)
        with_ingest_metadata(rows, feed).write.mode("overwrite").parquet(
            f"{bronze}/load_run={run}", compression=TABLE_COMPRESSION)
    (spark.createDataFrame([(p, run) for p in paths or [None]], LOG_SCHEMA)
          .coalesce(1).write.mode("append").parquet(loaded_files_log(bronze)))
    return len(paths)


def copied_files(spark: SparkSession, feeds: Sequence[str], root: str) -> DataFrame:
    """Per loaded file: ``feed``, ``source_file``, ``load_run`` and ``row_count``."""
    tables = [spark.read.parquet(_bronze(root, feed)).groupBy(
        F.lit(feed).alias("feed"), F.col("_input_file_name").alias("source_file"), "load_run")
        .agg(F.count(F.lit(1)).alias("row_count")) for feed in feeds]
    return reduce(DataFrame.unionByName, tables)
