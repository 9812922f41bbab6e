"""Jobs over partner deliveries, numbered change batches, parcel scans and customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.jobs import stream_jobs
from tierflow.jobs.common import run_store, table
from tierflow.plans import change_batches, changes, customer_activity, deliveries, shipping, silver
from tierflow.plans.silver import DEFAULT_AS_OF
from tierflow.sources.store import TableStore
from tierflow.streaming import stateful


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver.orders_from_survivors(silver.surviving_raw_orders(
        table(spark, folder, "raw_orders"), DEFAULT_AS_OF, stable_lines=False))


def ingest_partner_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append partner order lines to bronze, with everything that doesn't fit beside them."""
    store = run_store(spark, "partner")
    store.write(deliveries.partner_orders(table(spark, folder, "order_file_lines")),
                "bronze", "partner_orders", "append")
    return store.read(spark, "bronze", "partner_orders")


def reload_rewritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file's last delivery to bronze; return how deliveries of a file differ."""
    lines = table(spark, folder, "order_file_lines")
    run_store(spark, "partner").write(deliveries.last_deliveries(lines), "bronze", "partner_lines")
    return deliveries.delivery_changes(lines)


def merge_deliveries(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Stage the change batches that the stream hasn't seen and merge them into the silver
    orders below ``store``.  Running it again merges only what is new."""
    feed = stateful.stage_changes(stream_jobs.read_stream(spark, folder, "order_change_batches"),
                                  store.path("bronze", "order_change_batches"),
                                  store.path("_checkpoints", "order_change_batches"))
    return change_batches.merge_new_batches(spark, feed, changes.silver_target(_orders(spark, folder)), store)


def merge_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """What every delivery of the change feed did to silver orders."""
    return merge_deliveries(spark, folder, run_store(spark, "merges")).drop("run", "state")


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders of each state were shipped and delivered, and how long it took."""
    return shipping.delivery_times(_orders(spark, folder), table(spark, folder, "shipment_scans"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention and revenue by the month of customers' first orders."""
    return customer_activity.customer_cohorts(_orders(spark, folder))


def unique_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily customer summaries; return distinct customers per day, month and overall."""
    store = run_store(spark, "gold")
    store.write(customer_activity.daily_customer_summary(_orders(spark, folder)), "gold", "daily_customers")
    return customer_activity.unique_customers_by_period(store.read(spark, "gold", "daily_customers"))


def stream_revenue_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Why the order stream's daily revenue differs from that of cleaned orders."""
    return customer_activity.revenue_gap(_orders(spark, folder), stream_jobs.stream_clean_orders(spark, folder))
