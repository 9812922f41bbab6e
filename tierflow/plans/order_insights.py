"""Order analyses that compare orders with each other: baskets, order sizes,
and what corrections changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.dates import month_start
from tierflow.functions.money import money, rounded
from tierflow.plans import changes
from tierflow.plans import duck_sql as dq
from tierflow.plans.silver import CLEAN_ORDERS_CTE, is_counted

# ------------------------------------------------------------ baskets


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct ``products`` of every counted order, sorted.  ``lines``
    carries the ``status`` of its order."""
    return (lines.filter(is_counted("status") & F.col("product_id").isNotNull())
                 .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
                 .select("products"))


def products_bought_together(stored_baskets: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with its lift: how much more
    often they meet than by chance.

    Pairs are made inside one basket, which holds the lines of one order.
    The baskets are read three times, so they should be a stored table.
    """
    total = stored_baskets.count()
    single = stored_baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    pairs = (stored_baskets
             .select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice(
                 "products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a")
                 .join(single.toDF("product_b", "orders_b"), "product_b")
                 .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                         (F.col("orders_together").cast("double") * total
                          / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


# -------------------------------------------------------- order sizes

SIZE_LABEL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION categorize_order(amount DOUBLE) RETURNS STRING
COMMENT 'Size label of an order amount'
RETURN CASE WHEN amount < 50 THEN 'Small' WHEN amount < 150 THEN 'Medium'
            WHEN amount < 500 THEN 'Large' ELSE 'Enterprise' END"""


def register_size_label(spark: SparkSession) -> None:
    """Make ``categorize_order(amount)`` callable from SQL in this session."""
    spark.sql(SIZE_LABEL_FUNCTION)


def revenue_by_order_size(orders: DataFrame) -> DataFrame:
    """Per month and size label: orders, revenue and share of the month's revenue."""
    register_size_label(orders.sparkSession)
    sums = orders.filter(is_counted("status")).groupBy(
        month_start("order_date").alias("order_month"),
        F.expr("categorize_order(total_amount)").alias("order_category")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(money("total_amount")).alias("amount"))
    # At most four rows per month remain.
    of_month = F.sum("amount").over(Window.partitionBy("order_month"))
    return sums.select("order_month", "order_category", "order_count",
                       rounded("amount").alias("revenue"),
                       F.try_divide(F.col("amount").cast("double"), of_month.cast("double"))
                       .alias("revenue_share"))


# -------------------------------------------------------- corrections

def _revenue_days(orders: DataFrame, suffix: str) -> DataFrame:
    return (orders.filter(is_counted("status") & F.col("order_date").isNotNull())
                  .groupBy(F.to_date("order_date").alias("order_day"))
                  .agg(F.count_distinct("order_id").alias(f"orders_{suffix}"),
                       F.round(F.coalesce(F.sum(money("total_amount")), F.lit(0)), 2)
                       .alias(f"amount_{suffix}")))


def restated_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue of every day before and after a correction."""
    days = _revenue_days(before, "before").join(_revenue_days(after, "after"), "order_day", "full")
    old, new = (F.coalesce(f"amount_{s}", F.lit(0)) for s in ("before", "after"))
    return days.select("order_day", *[F.coalesce(f"orders_{s}", F.lit(0)).alias(f"orders_{s}")
                                      for s in ("before", "after")],
                       old.cast("double").alias("revenue_before"),
                       new.cast("double").alias("revenue_after"),
                       (new - old).cast("double").alias("revenue_change"))


def order_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders inserted, deleted or updated between two states of a table.

    Rows match on their order id.  Rows without one match only rows that are
    equal in every column, one for one.
    """
    columns = sorted(c for c in old.columns if c != "order_id")
    sides = [df.filter("order_id is not null").select(
        "order_id", F.struct(*columns).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    keyed = sides[0].join(sides[1], "order_id", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    one_side = F.col("old").isNull() | F.col("new").isNull()

    def unkeyed(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        names = ["order_id", *columns]
        rest = left.filter("order_id is null").select(names).exceptAll(
            right.filter("order_id is null").select(names))
        return rest.select("order_id", F.struct(*columns).alias(side))

    rows = (keyed.unionByName(unkeyed(old, new, "old"), allowMissingColumns=True)
                 .unionByName(unkeyed(new, old, "new"), allowMissingColumns=True)
                 .withColumn("changed_columns", F.when(one_side, F.array().cast("array<string>"))
                             .otherwise(differing)))
    return rows.filter(one_side | (F.size("changed_columns") > 0)).select(
        "order_id", F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
        .otherwise("update").alias("change"), "changed_columns",
        F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"),
        F.col("old.total_amount").alias("old_total_amount"),
        F.col("new.total_amount").alias("new_total_amount"))


# Reference SQL (DuckDB).

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {CLEAN_ORDERS_CTE},
basket AS (
  SELECT DISTINCT order_id, product_id FROM clean_order_items
  WHERE product_id IS NOT NULL
    AND order_id IN (SELECT order_id FROM clean_orders WHERE {dq.COUNTED})),
single AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM basket)
         / (a.orders * b.orders)::DOUBLE AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b"""

REVENUE_BY_ORDER_SIZE_SQL = f"""WITH {CLEAN_ORDERS_CTE},
sized AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_amount,
         CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 150 THEN 'Medium'
              WHEN total_amount < 500 THEN 'Large' ELSE 'Enterprise' END AS order_category
  FROM clean_orders WHERE {dq.COUNTED})
SELECT order_month, order_category, count(*) AS order_count,
       {dq.sum_round('total_amount')} AS revenue,
       sum(total_amount) / nullif(sum(sum(total_amount)) OVER (PARTITION BY order_month), 0)
         AS revenue_share
FROM sized GROUP BY order_month, order_category"""


def _restated_side(source: str, suffix: str) -> str:
    return f"""SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders_{suffix},
       coalesce({dq.sum_round('total_amount')}, 0) AS revenue_{suffix}
FROM {source} WHERE {dq.COUNTED} AND order_date IS NOT NULL GROUP BY 1"""


RESTATED_REVENUE_SQL = f"""WITH {CLEAN_ORDERS_CTE},
corrected AS ({changes.APPLY_ORDER_CHANGES_SQL}),
b AS ({_restated_side('clean_orders', 'before')}),
a AS ({_restated_side('corrected', 'after')})
SELECT order_day, coalesce(orders_before, 0) AS orders_before, coalesce(orders_after, 0) AS orders_after,
       coalesce(revenue_before, 0) AS revenue_before, coalesce(revenue_after, 0) AS revenue_after,
       round(coalesce(revenue_after, 0) - coalesce(revenue_before, 0), 2) AS revenue_change
FROM b FULL JOIN a USING (order_day)"""
