"""Gold marts over the silver tables.

Only orders whose status is not ``cancelled`` or ``refunded`` count (compared
exactly, so ``Cancelled`` counts and a NULL status never does).  Money is
aggregated exactly (``tierflow.functions.money``).  Cleaned orders hold one
row per order id, so "distinct orders" over them is a plain count, which
spares the extra shuffle a distinct aggregate needs.

Large inputs are aggregated before they are joined: per-customer or
per-customer-and-state partial results are much smaller than the orders, and
partial (map-side) aggregation keeps a hot customer from overloading a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tierflow.functions.money import avg_money, money, rounded, sum_money
from tierflow.plans import duck_sql as dq
from tierflow.plans.silver import (CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, is_counted)

# Averages recombined from per-group sums keep twelve decimals before the
# final rounding.
_WIDE = DecimalType(38, 12)


def avg_from_parts(total, count, places: int = 2):
    """``round(total / count, places)`` for a decimal total and a row count."""
    return rounded(F.try_divide(total.cast(_WIDE), count.cast(DecimalType(20, 0))), places)


def counted_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status counts as revenue."""
    return orders.filter(is_counted("status"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """One row per UTC order day with a counted order."""
    return (counted_orders(orders)
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count("order_id").alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 sum_money("total_amount").alias("total_revenue"),
                 avg_money("total_amount").alias("avg_order_value"),
                 rounded(F.min(money("total_amount"))).alias("min_order_value"),
                 rounded(F.max(money("total_amount"))).alias("max_order_value")))


def rolling_revenue(daily: DataFrame, days: int = 30, span: int = 7) -> DataFrame:
    """Average of the rounded daily revenue over the day and up to ``span - 1``
    preceding order days (rows, not calendar days), for the latest ``days``.

    The window is unpartitioned, which is fine for day-level rows only.
    """
    w = Window.orderBy("order_day").rowsBetween(1 - span, 0)
    return (daily.select("order_day", "total_revenue",
                         rounded(F.avg(money("total_revenue")).over(w)).alias("rolling_7day_avg"))
                 .orderBy(F.col("order_day").desc())
                 .limit(days))


def top_products(lines: DataFrame) -> DataFrame:
    """Per product over lines of counted orders; ``lines`` carries ``status``."""
    return (lines.filter(is_counted("status"))
                 .groupBy("product_id")
                 .agg(F.count_distinct("order_id").alias("order_count"),
                      F.sum("quantity").alias("total_quantity_sold"),
                      sum_money("line_total").alias("total_revenue"),
                      avg_money("unit_price").alias("avg_selling_price"),
                      avg_money("discount_pct", 4).alias("avg_discount")))


def product_revenue_rank(products: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by revenue with rank and dense rank.  The top-k is
    taken first (per-partition top-k, then a merge), so the ranking window
    sees only ``n`` rows."""
    top = (products.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last())
                   .limit(n))
    w = Window.orderBy(F.col("total_revenue").desc())
    return top.select("product_id", "total_revenue",
                      F.rank().over(w).alias("revenue_rank"),
                      F.dense_rank().over(w).alias("dense_revenue_rank"))


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: orders, spend, average order, first and last
    order and the calendar days between them."""
    per_customer = (counted_orders(orders).groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        sum_money("total_amount").alias("lifetime_spend"),
        avg_money("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")))
    c = customers.select("customer_id", "first_name", "last_name", "region", "loyalty_tier")
    return (per_customer.join(c, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "region", "loyalty_tier", "total_orders",
        "lifetime_spend", "avg_order_value", "first_order_date", "last_order_date",
        F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date"))
         .alias("customer_tenure_days")))


def value_by_loyalty_tier(clv: DataFrame) -> DataFrame:
    """Per loyalty tier as stored (NULL is a group)."""
    return clv.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        avg_money("lifetime_spend").alias("avg_lifetime_spend"),
        avg_money("total_orders", 1).alias("avg_orders"),
        avg_money("avg_order_value").alias("avg_order_value"))


def regional_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer region, shipping state); NULL region and state are groups.

    Orders are first reduced to one row per (customer, shipping state); each
    such row is one distinct customer of its final group.
    """
    parts = (counted_orders(orders).groupBy("customer_id", "shipping_state").agg(
        F.count("order_id").alias("_n"), F.sum(money("total_amount")).alias("_sum")))
    c = customers.select("customer_id", "region")
    return (parts.join(c, "customer_id", "left")
                 .groupBy("region", "shipping_state")
                 .agg(F.sum("_n").alias("total_orders"),
                      F.count("customer_id").alias("unique_customers"),
                      rounded(F.sum("_sum")).alias("total_revenue"),
                      avg_from_parts(F.sum("_sum"), F.sum("_n")).alias("avg_order_value")))


def region_summary(regional: DataFrame) -> DataFrame:
    """Regions from their state rows: summed counts (a customer in two states
    counts twice) and the unweighted average of the state averages."""
    return (regional.filter(F.col("region").isNotNull()).groupBy("region").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
        sum_money("total_revenue").alias("total_revenue"),
        avg_money("avg_order_value").alias("avg_order_value")))


def top_states(regional: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue (region, shipping state) pairs."""
    return (regional.orderBy(F.col("total_revenue").desc(), F.col("region").asc_nulls_last(),
                             F.col("shipping_state").asc_nulls_last())
                    .limit(n)
                    .select("region", "shipping_state", "total_revenue", "total_orders"))


# Reference SQL (DuckDB).

_COUNTED_ORDERS = f"counted AS (SELECT * FROM clean_orders WHERE {dq.COUNTED})"

DAILY_REVENUE_CTE = f"""daily_revenue AS (
  SELECT CAST(order_date AS DATE) AS order_day,
         count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers,
         {dq.sum_round('total_amount')} AS total_revenue,
         {dq.avg_round('total_amount')} AS avg_order_value,
         min(total_amount) AS min_order_value,
         max(total_amount) AS max_order_value
  FROM counted GROUP BY 1)"""

DAILY_REVENUE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {_COUNTED_ORDERS}, {DAILY_REVENUE_CTE}
SELECT * FROM daily_revenue"""

ROLLING_REVENUE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {_COUNTED_ORDERS}, {DAILY_REVENUE_CTE},
r AS (
  SELECT order_day, total_revenue,
         {dq.round_units(f"sum({dq.units('total_revenue')}) OVER w", 2, "count(total_revenue) OVER w")}
           AS rolling_7day_avg
  FROM daily_revenue
  WINDOW w AS (ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM r ORDER BY order_day DESC LIMIT 30"""

TOP_PRODUCTS_CTE = f"""top_products AS (
  SELECT i.product_id,
         count(DISTINCT i.order_id) AS order_count,
         CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold,
         {dq.sum_round('i.line_total')} AS total_revenue,
         {dq.avg_round('i.unit_price')} AS avg_selling_price,
         {dq.avg_round('i.discount_pct', 4)} AS avg_discount
  FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
  WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'refunded')
  GROUP BY i.product_id)"""

TOP_PRODUCTS_SQL = f"WITH {CLEAN_ORDERS_CTE}, {TOP_PRODUCTS_CTE}\nSELECT * FROM top_products"

PRODUCT_REVENUE_RANK_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {TOP_PRODUCTS_CTE},
top AS (SELECT product_id, total_revenue FROM top_products
        ORDER BY total_revenue DESC, product_id ASC NULLS LAST LIMIT 20)
SELECT product_id, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS dense_revenue_rank
FROM top"""

CLV_CTE = f"""clv AS (
  SELECT o.customer_id, any_value(c.first_name) AS first_name,
         any_value(c.last_name) AS last_name, any_value(c.region) AS region,
         any_value(c.loyalty_tier) AS loyalty_tier,
         count(DISTINCT o.order_id) AS total_orders,
         {dq.sum_round('o.total_amount')} AS lifetime_spend,
         {dq.avg_round('o.total_amount')} AS avg_order_value,
         min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
         CAST(date_diff('day', CAST(min(o.order_date) AS DATE), CAST(max(o.order_date) AS DATE))
              AS INTEGER) AS customer_tenure_days
  FROM counted o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  GROUP BY o.customer_id)"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{CLV_CTE}
SELECT * FROM clv"""

VALUE_BY_LOYALTY_TIER_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{CLV_CTE}
SELECT loyalty_tier, count(*) AS customer_count,
       {dq.avg_round('lifetime_spend')} AS avg_lifetime_spend,
       {dq.avg_round('total_orders', 1)} AS avg_orders,
       {dq.avg_round('avg_order_value')} AS avg_order_value
FROM clv GROUP BY loyalty_tier"""

REGIONAL_SALES_CTE = f"""regional AS (
  SELECT c.region, o.shipping_state,
         count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT o.customer_id) AS unique_customers,
         {dq.sum_round('o.total_amount')} AS total_revenue,
         {dq.avg_round('o.total_amount')} AS avg_order_value
  FROM counted o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  GROUP BY c.region, o.shipping_state)"""

REGIONAL_SALES_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{REGIONAL_SALES_CTE}
SELECT * FROM regional"""

REGION_SUMMARY_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{REGIONAL_SALES_CTE}
SELECT region, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       {dq.sum_round('total_revenue')} AS total_revenue,
       {dq.avg_round('avg_order_value')} AS avg_order_value
FROM regional WHERE region IS NOT NULL GROUP BY region"""

TOP_STATES_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{REGIONAL_SALES_CTE}
SELECT region, shipping_state, total_revenue, total_orders FROM regional
ORDER BY total_revenue DESC, region ASC NULLS LAST, shipping_state ASC NULLS LAST LIMIT 5"""
