"""Report jobs over the landed tables (results are returned, not stored)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.jobs.common import run_store, stored_customers, table
from tierflow.plans import customer_dimension, gold, order_insights, reports, silver
from tierflow.plans.silver import DEFAULT_AS_OF


def _survivors(spark: SparkSession, folder: str, stable_lines: bool = True) -> DataFrame:
    return silver.surviving_raw_orders(table(spark, folder, "raw_orders"), DEFAULT_AS_OF,
                                       stable_lines)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver.orders_from_survivors(_survivors(spark, folder, stable_lines=False))


def _items(spark: SparkSession, folder: str, *order_fields: str) -> DataFrame:
    return silver.lines_from_survivors(_survivors(spark, folder), *order_fields)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_customers(table(spark, folder, "raw_customers"))


def order_amount_summary(spark, folder):
    """Count, mean, sample stddev, min, approximate quartiles and max of cleaned order totals."""
    return reports.order_amount_summary(_orders(spark, folder))


def product_price_stats(spark, folder):
    """Per product: lines, orders, average and spread of price, discounted lines and orders."""
    return reports.product_price_stats(_items(spark, folder))


def payment_refund_ratio(spark, folder):
    """Per payment method: order value, refunded or returned value and their ratio."""
    return reports.payment_refund_ratio(_orders(spark, folder))


def customer_product_sets(spark, folder):
    """Per customer: products bought (sorted, with and without repeats) and the nested lines."""
    return reports.customer_product_sets(_items(spark, folder))


def daily_status_grid(spark, folder):
    """Every day by every status, with order counts and revenue (zeros filled in)."""
    return reports.daily_status_grid(_orders(spark, folder))


def orphan_orders(spark, folder):
    """Cleaned orders whose customer is missing from cleaned customers."""
    return reports.orphan_orders(_orders(spark, folder), stored_customers(spark, folder))


def customers_without_orders(spark, folder):
    """Cleaned customers with no cleaned order."""
    return reports.customers_without_orders(_customers(spark, folder), _orders(spark, folder))


def orders_vs_items_reconciliation(spark, folder):
    """Orders compared with their lines: missing sides and subtotal gaps."""
    survivors = _survivors(spark, folder)
    return reports.orders_vs_items(silver.orders_from_survivors(survivors),
                                   silver.lines_from_survivors(survivors))


def returning_customers(spark, folder):
    """Customers with counted orders in both April and June 2026."""
    return reports.returning_customers(_orders(spark, folder))


def standardize_customer_contacts(spark, folder):
    """Email validity and domain, phone digits, five-digit zip and tier spelling."""
    return reports.standardize_customer_contacts(_customers(spark, folder))


def order_calendar_features(spark, folder):
    """Calendar attributes of each cleaned order's UTC date."""
    return reports.order_calendar_features(_orders(spark, folder))


def rescued_fields(spark, folder):
    """One row per field of each landed row's rescued-data JSON."""
    return reports.rescued_fields(table(spark, folder, "raw_orders"))


def distinct_landed_orders(spark, folder):
    """Landed orders with exact duplicate rows removed."""
    return reports.distinct_landed_orders(table(spark, folder, "raw_orders"))


def current_products(spark, folder):
    """Latest record of each active product with its margin."""
    return reports.current_products(table(spark, folder, "raw_products"))


def category_revenue(spark, folder):
    """Counted revenue, units, orders and products per product category."""
    return reports.category_revenue(_items(spark, folder, "status"),
                                    table(spark, folder, "raw_products"))


def order_item_summary(spark, folder):
    """Per landed row: item count and the first item's product and quantity."""
    return reports.order_item_summary(table(spark, folder, "raw_orders"))


def unified_order_events(spark, folder):
    """Cleaned orders and the change feed stacked by column name."""
    return reports.unified_order_events(_orders(spark, folder),
                                        table(spark, folder, "order_updates"))


def categorize_orders(spark, folder):
    """Size label (Small, Medium, Large, Enterprise) of each cleaned order."""
    return reports.categorize_orders(_orders(spark, folder))


def customer_region_lookup(spark, folder):
    """Region derived from each customer's state and whether it matches the landed one."""
    return reports.customer_region_lookup(_customers(spark, folder))


def silver_validation(spark, folder):
    """Silver checks (null keys, repeated ids, bad quantities, future dates) with pass flags."""
    survivors = _survivors(spark, folder)
    return reports.silver_validation(silver.orders_from_survivors(survivors),
                                     silver.lines_from_survivors(survivors), DEFAULT_AS_OF)


def cleaning_funnel(spark, folder):
    """Landed rows counted by the first cleaning step they fail."""
    return reports.cleaning_funnel(table(spark, folder, "raw_orders"), DEFAULT_AS_OF)


def order_totals_reconciliation(spark, folder):
    """Landed orders whose stated subtotal or total disagree with their lines."""
    return reports.order_totals_reconciliation(table(spark, folder, "raw_orders"))


def customer_order_history(spark, folder):
    """Each customer's order timeline with neighbours, gaps and running spend."""
    return reports.customer_order_history(_orders(spark, folder))


def customer_spend_deciles(spark, folder):
    """Spend decile and percent rank of every ordering customer."""
    clv = gold.customer_lifetime_value(_orders(spark, folder), _customers(spark, folder))
    return reports.customer_spend_deciles(clv)


def top_products_per_state(spark, folder):
    """The three highest-revenue products of each shipping state."""
    return reports.top_products_per_state(_items(spark, folder, "status", "shipping_state"))


def state_revenue_share(spark, folder):
    """Each shipping state's share of counted revenue, with the grand total."""
    return reports.state_revenue_share(_orders(spark, folder))


def month_to_date_revenue(spark, folder):
    """Month-to-date counted revenue through each order's day."""
    return reports.month_to_date_revenue(_orders(spark, folder))


def state_moving_average(spark, folder):
    """Per state, daily counted revenue and its three-row moving average."""
    return reports.state_moving_average(_orders(spark, folder))


def latest_order_per_customer(spark, folder):
    """Each customer's most recent cleaned order."""
    return reports.latest_order_per_customer(_orders(spark, folder))


def duplicate_order_ids(spark, folder):
    """Landed order ids seen more than once, with copies, files and versions."""
    return reports.duplicate_order_ids(table(spark, folder, "raw_orders"))


def status_revenue_pivot(spark, folder):
    """Monthly revenue with one column per order status."""
    return reports.status_revenue_pivot(_orders(spark, folder))


def order_amounts_long(spark, folder):
    """Each cleaned order's four money columns as rows."""
    return reports.order_amounts_long(_orders(spark, folder))


def bronze_row_counts(spark, folder):
    """Row count of each bronze table."""
    return reports.bronze_row_counts({n: table(spark, folder, n)
                                      for n in ("raw_orders", "raw_customers", "raw_products")})


def bronze_source_file_audit(spark, folder):
    """Bronze order rows per datasource, ingest time and source file."""
    return reports.bronze_source_file_audit(table(spark, folder, "raw_orders"))


def bronze_null_profile(spark, folder):
    """Null counts and percentages per column of landed orders."""
    return reports.null_profile(table(spark, folder, "raw_orders"))


def landing_file_inventory(spark, folder):
    """Files, bytes and newest and oldest file per landing feed."""
    return reports.landing_file_inventory(table(spark, folder, "landing_files"))


def pending_landing_files(spark, folder):
    """Listed landing files not yet loaded into bronze."""
    return reports.pending_landing_files(
        table(spark, folder, "landing_files"),
        [table(spark, folder, n) for n in ("raw_orders", "raw_customers", "raw_products")])


def products_bought_together(spark, folder):
    """Pairs of products bought in the same order, with their lift."""
    store = run_store(spark, "baskets")
    store.write(order_insights.baskets(_items(spark, folder, "status")), "silver", "baskets")
    return order_insights.products_bought_together(store.read(spark, "silver", "baskets"))


def revenue_by_order_size(spark, folder):
    """Monthly orders, revenue and revenue share per order size."""
    return order_insights.revenue_by_order_size(_orders(spark, folder))


def customer_follow_ups(spark, folder, as_of_day: str = "2026-07-01"):
    """Contact list of ordering customers with follow-up and review dates."""
    return customer_dimension.customer_follow_ups(
        table(spark, folder, "raw_customers"), _orders(spark, folder), as_of_day)
