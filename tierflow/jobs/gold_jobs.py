"""Gold jobs: build each mart from the landed tables and store it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.jobs.common import run_store, table
from tierflow.plans import gold, silver
from tierflow.plans.silver import DEFAULT_AS_OF


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver.orders_from_survivors(
        silver.surviving_raw_orders(table(spark, folder, "raw_orders"), DEFAULT_AS_OF,
                                    stable_lines=False))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_customers(table(spark, folder, "raw_customers"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    store = run_store(spark, "gold")
    store.write(df, "gold", name)
    return store.read(spark, "gold", name)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily revenue, written and read back."""
    return _stored(spark, gold.daily_revenue(_orders(spark, folder)), "daily_revenue")


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row rolling average of daily revenue for the latest 30 days."""
    return gold.rolling_revenue(gold.daily_revenue(_orders(spark, folder)))


def _lines_with_status(spark: SparkSession, folder: str) -> DataFrame:
    survivors = silver.surviving_raw_orders(table(spark, folder, "raw_orders"), DEFAULT_AS_OF)
    return silver.lines_from_survivors(survivors, "status")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Gold product performance, written and read back."""
    return _stored(spark, gold.top_products(_lines_with_status(spark, folder)), "top_products")


def product_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-revenue products with rank and dense rank."""
    return gold.product_revenue_rank(gold.top_products(_lines_with_status(spark, folder)))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer lifetime value, written and read back."""
    clv = gold.customer_lifetime_value(_orders(spark, folder), _customers(spark, folder))
    return _stored(spark, clv, "customer_lifetime_value")


def value_by_loyalty_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lifetime value summarised per loyalty tier."""
    return gold.value_by_loyalty_tier(
        gold.customer_lifetime_value(_orders(spark, folder), _customers(spark, folder)))


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gold regional sales, written and read back."""
    rs = gold.regional_sales(_orders(spark, folder), _customers(spark, folder))
    return _stored(spark, rs, "regional_sales")


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Regional sales rolled up to regions."""
    return gold.region_summary(gold.regional_sales(_orders(spark, folder),
                                                   _customers(spark, folder)))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue region and shipping-state pairs."""
    return gold.top_states(gold.regional_sales(_orders(spark, folder),
                                               _customers(spark, folder)))
