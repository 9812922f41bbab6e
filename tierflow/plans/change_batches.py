"""Merge numbered batches of order changes into silver orders, each batch once.

All batches of a run are merged in one pass: an order's changes are put in the order of
their deliveries, and each one is compared with what came before it.

The merged orders go to a fresh folder.  The record of deliveries is written last and names
that folder, so a run that dies leaves the old state valid and can simply be repeated.
Deleted orders stay in the state with a mark, because a late older change must not
bring them back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.money import money, rounded
from tierflow.sources.store import TableStore

ORDER_COLUMNS = ["customer_id", "order_date", "status", "payment_method", "total_amount", "shipping_state"]
DELIVERY = ["delivery_no", "batch_id"]
ACTIONS = ["inserted", "updated", "deleted"]


def start_state(orders: DataFrame) -> DataFrame:
    """Silver orders (with ``updated_at``) as the state that batches are merged into."""
    return orders.select("order_id", *ORDER_COLUMNS, "updated_at", F.col("updated_at").alias("last_change"),
                         F.lit(False).alias("deleted"))


def new_deliveries(feed: DataFrame, record: DataFrame | None) -> DataFrame:
    """The deliveries that ``record`` lacks, with ``rows`` and ``outcome``: ``repeated`` if
    their batch was delivered before, else ``merged``."""
    found = feed.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"))
    known = F.row_number().over(Window.partitionBy("batch_id").orderBy("delivery_no")) > 1
    if record is not None:
        found = found.join(record, DELIVERY, "left_anti").join(
            record.select("batch_id", F.lit(True).alias("known")).distinct(), "batch_id", "left")
        known = known | F.col("known").isNotNull()
    return found.select(*DELIVERY, "rows", F.when(known, "repeated").otherwise("merged").alias("outcome"))


def compared_changes(feed: DataFrame, deliveries: DataFrame, state: DataFrame) -> DataFrame:
    """The change that counts for each order and merged batch, with ``applies``, ``action`` and
    ``amount_change``."""
    merged = deliveries.filter("outcome = 'merged'").select(*DELIVERY)
    rest = [c for c in ORDER_COLUMNS if c != "total_amount"]
    counts = feed.filter(F.col("order_id").isNotNull()).join(merged, DELIVERY).groupBy(*DELIVERY, "order_id").agg(
        F.max(F.struct("updated_at", "change_type", "total_amount", *rest)).alias("c")).select(
        *DELIVERY, "order_id", "c.*")
    before = state.select("order_id", F.col("last_change").alias("_mark"), (~F.col("deleted")).alias("_there"),
                          F.col("total_amount").alias("_amount"))
    earlier = Window.partitionBy("order_id").orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest("_mark", F.max("updated_at").over(earlier))
    compared = counts.join(before, "order_id", "left").withColumn(
        "applies", F.coalesce(F.col("updated_at") > mark, F.lit(True)))
    last = F.last(F.when(F.col("applies"), F.struct(
        (F.col("change_type") == "upsert").alias("there"), F.col("total_amount").alias("amount"))),
        ignorenulls=True).over(earlier)
    now = F.when(last.isNull(), F.struct(F.coalesce("_there", F.lit(False)).alias("there"),
                                         F.col("_amount").alias("amount"))).otherwise(last)
    upsert, there = F.col("change_type") == "upsert", F.col("_now.there")
    action = F.when(F.col("applies") & upsert, F.when(there, "updated").otherwise("inserted")).when(
        F.col("applies") & there, "deleted")
    return compared.withColumn("_now", now).withColumn("action", action).withColumn(
        "amount_change", F.when(F.col("action").isNotNull(),
                                F.when(upsert, F.coalesce(money("total_amount"), F.lit(0))).otherwise(F.lit(0))
                                - F.when(there, F.coalesce(money("_now.amount"), F.lit(0))).otherwise(F.lit(0))))


def next_state(state: DataFrame, compared: DataFrame) -> DataFrame:
    """The state after all changes."""
    row = F.struct(*ORDER_COLUMNS, "updated_at", (F.col("change_type") == "delete").alias("deleted"))
    latest = compared.groupBy("order_id").agg(
        F.max_by(row, F.when(F.col("applies"), F.struct(*DELIVERY))).alias("new"), F.max("updated_at").alias("mark"))
    kept = F.col("new").isNull()
    return state.join(latest, "order_id", "full").select(
        "order_id", *[F.when(kept, F.col(c)).otherwise(F.col(f"new.{c}")).alias(c)
                      for c in [*ORDER_COLUMNS, "updated_at"]],
        F.greatest("last_change", "mark").alias("last_change"),
        F.when(kept, F.col("deleted")).otherwise(F.col("new.deleted")).alias("deleted"))


def merge_report(state: DataFrame, deliveries: DataFrame, compared: DataFrame) -> DataFrame:
    """What every delivery changed, and the number and amount of orders after it."""
    base = state.filter("not deleted").agg(F.count(F.lit(1)), F.coalesce(F.sum(money("total_amount")), F.lit(0))).first()
    changed = compared.groupBy(*DELIVERY).agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS], F.sum("amount_change").alias("amount"))
    report = deliveries.join(changed, DELIVERY, "left").fillna(0, ACTIONS)
    # One row per delivery is left.
    so_far = Window.orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, 0)
    return report.select(
        *DELIVERY, "outcome", *ACTIONS,
        (F.col("rows") - F.col("inserted") - F.col("updated") - F.col("deleted")).alias("ignored"),
        (F.lit(base[0]) + F.sum(F.col("inserted") - F.col("deleted")).over(so_far)).alias("orders_after"),
        rounded(F.lit(base[1]) + F.coalesce(F.sum("amount").over(so_far), F.lit(0))).alias("amount_after"))


def merged_orders(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """The state after the last merge that was recorded, if there was one."""
    if not store.exists(spark, "silver", "order_merges"):
        return None
    last = store.read(spark, "silver", "order_merges").agg(F.max_by("state", F.struct("run", *DELIVERY))).first()
    return spark.read.parquet(store.path("silver", last[0]))


def merge_new_batches(spark: SparkSession, feed: DataFrame, orders: DataFrame, store: TableStore) -> DataFrame:
    """Merge the deliveries of ``feed`` that no earlier run merged; return the record of all.

    ``orders`` is the silver table to start with, used by the first run only.
    """
    state = merged_orders(spark, store)
    record = None if state is None else store.read(spark, "silver", "order_merges")
    state = start_state(orders) if state is None else state
    deliveries = new_deliveries(feed, record)
    if not deliveries.isEmpty():
        run = 1 if record is None else record.agg(F.max("run")).first()[0] + 1
        folder = f"orders_{run}_{uuid.uuid4().hex[:8]}"
        compared = compared_changes(feed, deliveries, state)
        store.write(next_state(state, compared), "silver", folder)
        store.write(merge_report(state, deliveries, compared).select(
            "*", F.lit(run).alias("run"), F.lit(folder).alias("state")).coalesce(1), "silver", "order_merges", "append")
    return store.read(spark, "silver", "order_merges")
