"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans import silver
from tierflow.session import new_run_root, use_utc
from tierflow.sources.store import TableStore, read_table


def prepare(spark: SparkSession) -> SparkSession:
    return use_utc(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table store for one run, in the shared checkpoint folder."""
    return TableStore(new_run_root(spark, label))


def stored_customers(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Silver customers, written and read back.

    Cleaning leaves customers partitioned by id.  A join that takes them straight from
    there can't be split, so one task gets all orders of the largest customer.  From a
    stored table, adaptive execution spreads such a customer over several tasks.
    """
    store = store or run_store(spark, "silver")
    store.write(silver.clean_customers(table(spark, folder, "raw_customers")), "silver", "cleaned_customers")
    return store.read(spark, "silver", "cleaned_customers")
