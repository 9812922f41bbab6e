"""How fast orders reach their customers, from the carriers' parcel scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans.silver import CLEAN_ORDERS_CTE

LABELS = {1: "pending", 2: "shipped", 3: "delivered"}
STATUS_LABEL_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION status_label(code BIGINT) RETURNS STRING
COMMENT 'Name of a carrier status code'
RETURN CASE code {' '.join(f"WHEN {code} THEN '{label}'" for code, label in LABELS.items())} END"""


def register_status_label(spark: SparkSession) -> None:
    """Make ``status_label(code)`` callable from SQL in this session."""
    spark.sql(STATUS_LABEL_FUNCTION)


def delivery_times(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Per shipping state and status: how many orders reached it, their share, the average
    days from order to first scan, and how many took at most a week."""
    register_status_label(orders.sparkSession)
    label = F.expr("status_label(status_code)")
    # One row per order before the join, however often a parcel was scanned.
    first = scans.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.min(F.when(label == name, F.col("scanned_at"))).alias(name) for name in LABELS.values()])
    day = 86_400_000_000
    times = orders.select("order_id", "shipping_state", "order_date").join(first, "order_id", "left").select(
        "shipping_state", *[(F.unix_micros(name) - F.unix_micros("order_date")).alias(name)
                            for name in LABELS.values()])
    states = times.groupBy("shipping_state").agg(F.count(F.lit(1)).alias("orders"), *[
        F.struct(F.count(name).alias("order_count"), (F.avg(name) / day).alias("avg_days"),
                 F.count_if(F.col(name).between(0, 7 * day)).alias("within_week")).alias(name)
        for name in LABELS.values()])
    return states.select("shipping_state", "orders", F.explode(F.array(*[
        F.struct(F.lit(name).alias("status"), f"{name}.*") for name in LABELS.values()])).alias("s")).select(
        "shipping_state", "s.status", "s.order_count", (F.col("s.order_count") / F.col("orders")).alias("reached_share"),
        "s.avg_days", "s.within_week")


DELIVERY_TIMES_SQL = f"""WITH {CLEAN_ORDERS_CTE},
labels AS (SELECT * FROM (VALUES (1, 'pending'), (2, 'shipped'), (3, 'delivered')) l(status_code, status)),
reached AS (SELECT order_id, status, min(scanned_at) AS reached_at FROM shipment_scans JOIN labels USING (status_code)
            GROUP BY ALL),
times AS (SELECT o.shipping_state, l.status, r.reached_at, epoch_us(r.reached_at) - epoch_us(o.order_date) AS us
          FROM clean_orders o CROSS JOIN labels l
          LEFT JOIN reached r ON r.order_id = o.order_id AND r.status = l.status)
SELECT shipping_state, status, count(reached_at) AS order_count, count(reached_at) / count(*) AS reached_share,
       avg(us) / 86400000000 AS avg_days, count(*) FILTER (us BETWEEN 0 AND 604800000000) AS within_week
FROM times GROUP BY shipping_state, status"""
