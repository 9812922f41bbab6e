"""Who orders when: customer cohorts and distinct customers by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.money import money, rounded
from tierflow.plans import duck_sql as dq
from tierflow.plans.silver import CLEAN_ORDERS_CTE, is_counted

#: A summary's sketch has at most 2**14 registers (16 KB) and a standard error of 0.8 %; it
#: is exact for small groups.
SKETCH_BITS = 14


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and later month: active customers, their share of the cohort
    and their revenue."""
    months = orders.filter(is_counted("status")).groupBy("customer_id", _month("order_date").alias("order_month")).agg(
        F.sum(money("total_amount")).alias("amount"))
    # A customer has one row per month here, so even the largest account is a small group.
    months = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    cells = months.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount"))
    started = F.max("customers").over(Window.partitionBy("cohort_month"))
    since = F.months_between("order_month", "cohort_month").cast("int")
    return cells.select("cohort_month", "order_month", since.alias("months_since"), "customers",
                        (F.col("customers") / started).alias("retention"), rounded("amount").alias("revenue"))


CUSTOMER_COHORTS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_amount
      FROM clean_orders WHERE {dq.COUNTED}),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM o GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS size FROM f GROUP BY cohort_month)
SELECT cohort_month, order_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size) AS retention,
       {dq.sum_round('total_amount')} AS revenue
FROM o JOIN f USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, order_month"""


def daily_customer_summary(orders: DataFrame) -> DataFrame:
    """One small row per day and state: its orders and a sketch of its customers."""
    return orders.filter(is_counted("status")).groupBy(
        F.to_date("order_date").alias("order_day"), "shipping_state").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def unique_customers_by_period(summary: DataFrame) -> DataFrame:
    """Orders and distinct customers per day, month and whole period, by state and over all
    states.  Sketches are united, so nobody counts twice; orders aren't read again."""
    first = summary.agg(F.min("order_day")).first()[0]
    periods = {"day": F.col("order_day"), "month": _month("order_day"), "all": F.lit(first).cast("date")}
    groups = F.array(*[F.struct(
        F.lit(name).alias("period"), start.alias("period_start"), F.lit(everywhere).alias("all_states"),
        (F.lit(None) if everywhere else F.col("shipping_state")).cast("string").alias("shipping_state"))
        for name, start in periods.items() for everywhere in (False, True)])
    return summary.select("orders", "customers", F.inline(groups)).groupBy(
        "period", "period_start", "all_states", "shipping_state").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"))


UNIQUE_CUSTOMERS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
o AS (SELECT CAST(order_date AS DATE) AS d, shipping_state AS s, customer_id FROM clean_orders WHERE {dq.COUNTED}),
p AS (SELECT 'day' AS period, d AS period_start, s, customer_id FROM o
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), s, customer_id FROM o
      UNION ALL SELECT 'all', (SELECT min(d) FROM o), s, customer_id FROM o)
SELECT period, period_start, false AS all_states, s AS shipping_state, count(*) AS orders,
       count(DISTINCT customer_id) AS unique_customers
FROM p GROUP BY period, period_start, s
UNION ALL
SELECT period, period_start, true, NULL, count(*), count(DISTINCT customer_id) FROM p GROUP BY period, period_start"""


def revenue_gap(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per day: revenue of cleaned orders, of the order stream, and what explains the difference:
    stream rows without a key, and further copies of an order."""
    def days(orders: DataFrame, **sums: Column) -> DataFrame:
        return orders.filter(is_counted("status")).groupBy(F.to_date("order_date").alias("order_day")).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])

    no_key = F.col("order_id").isNull() | F.col("customer_id").isNull()
    joined = days(stream, stream=money("total_amount"), missing=F.when(no_key, money("total_amount"))).join(
        days(batch, batch=money("total_amount")), "order_day", "left").fillna(0, ["batch"])
    return joined.select(
        "order_day", rounded("batch").alias("batch_revenue"), rounded("stream").alias("stream_revenue"),
        rounded("missing").alias("missing_key_revenue"),
        rounded(F.col("stream") - F.col("batch") - F.col("missing")).alias("other_copy_revenue"))
