"""Erasing the rows of named customers from stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sources.store import TableStore

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_removed bigint"


def erase_customers(spark: SparkSession, tables: Mapping[str, tuple[str, DataFrame]],
                    store: TableStore, customer_ids: Sequence[str]) -> DataFrame:
    """Write every table (name to layer and rows) to ``store`` without the rows
    of the named customers; report the rows of each table and those removed.

    Ids are compared exactly; rows without a customer id stay.  ``store`` has
    to be a new one, so that no version in it ever held the erased rows.
    """
    named = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    report = []
    for name, (layer, rows) in tables.items():
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(named).alias("named")).first()
        store.write(rows.filter(~named), layer, name, mode="errorifexists")
        report.append((name, counts["n"], counts["named"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)
