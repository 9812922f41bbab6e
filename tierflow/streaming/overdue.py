"""Alerts for orders that no carrier had picked up in time.

Orders and parcel scans arrive as two streams, in any order and however late.  So
neither stream waits for the other or forgets rows: the scans are reduced to the first
pick-up per order, which stays in the stream's state, and the orders go to their silver
table.  Alerts follow from both once a run has read everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans import duck_sql
from tierflow.plans.silver import is_counted
from tierflow.sources.store import TableStore
from tierflow.streaming.runner import run_to_sink

#: Carrier status codes that show a parcel has been picked up: shipped, delivered.
PICKED_UP = (2, 3)


def first_pickups(spark: SparkSession, scans: DataFrame, checkpoint: str) -> DataFrame:
    """Drain the stream of ``scans``; return ``order_id`` and ``picked_up`` of all orders
    picked up so far, earlier runs on the same ``checkpoint`` included."""
    picked_up = scans.filter(F.col("status_code").isin(*PICKED_UP) & F.col("order_id").isNotNull()
                             & F.col("scanned_at").isNotNull())
    run_to_sink(picked_up.groupBy("order_id").agg(F.min("scanned_at")), "", checkpoint,
                fmt="noop", output_mode="update")
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.order_id", F.col("value.min").alias("picked_up"))


def overdue_orders(orders: DataFrame, pickups: DataFrame, as_of: str, max_hours: float) -> DataFrame:
    """``order_id``, ``order_date`` and ``ship_by`` of the orders that had to be picked up
    by ``as_of`` at the latest and weren't.

    Cancelled and refunded orders, and those without a status or an id, are never overdue.
    Copies of an order are one; the same id with another date is a further order.
    """
    ship_by = F.col("order_date") + F.make_dt_interval(secs=F.lit(max_hours * 3600))
    due = (orders.filter(F.col("order_id").isNotNull() & is_counted("status"))
                 .select("order_id", "order_date", ship_by.alias("ship_by"))
                 .filter(F.col("ship_by") <= F.to_timestamp(F.lit(as_of))).distinct())
    pickups = pickups.select(F.col("order_id").alias("_picked_order"), "picked_up")
    return due.join(pickups, (F.col("order_id") == F.col("_picked_order"))
                    & (F.col("picked_up") <= F.col("ship_by")), "left_anti")


def record_alerts(spark: SparkSession, overdue: DataFrame, store: TableStore) -> DataFrame:
    """Append the alerts that ``store`` doesn't hold yet, each once, with the time of the run.

    Returns the stored alerts that still hold: a scan that came in after its alert shows
    that the order was picked up in time after all.
    """
    new = overdue
    if store.exists(spark, "alerts", "overdue_orders/_SUCCESS"):
        new = overdue.join(store.read(spark, "alerts", "overdue_orders"), ["order_id", "order_date"], "left_anti")
    store.write(new.withColumn("alerted_at", F.current_timestamp()), "alerts", "overdue_orders", mode="append")
    return store.read(spark, "alerts", "overdue_orders").join(
        overdue.select("order_id", "order_date"), ["order_id", "order_date"], "left_semi")


# Reference SQL (DuckDB) with the default parameters.
OVERDUE_ORDERS_SQL = f"""WITH typed AS (
  SELECT *, {duck_sql.ORDER_TS_SQL.format(c="order_date")} AS ordered_at FROM raw_orders),
due AS (SELECT DISTINCT order_id, ordered_at AS order_date, ordered_at + INTERVAL 72 HOUR AS ship_by
        FROM typed WHERE order_id IS NOT NULL AND total_amount >= 0 AND {duck_sql.COUNTED})
SELECT * FROM due WHERE ship_by <= TIMESTAMP '2026-07-01' AND NOT EXISTS (
  SELECT 1 FROM shipment_scans s WHERE s.order_id = due.order_id AND s.status_code IN (2, 3)
  AND CAST(s.scanned_at AS TIMESTAMP) <= due.ship_by)"""
