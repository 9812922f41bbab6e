"""Access-policy and lineage jobs over the landed tables."""

from __future__ import annotations

from pyspark import StorageLevel

from tierflow.jobs.common import run_store, stored_customers, table
from tierflow.operators import erasure
from tierflow.plans import gold, governance, silver
from tierflow.plans.silver import DEFAULT_AS_OF

# Callers used when a job is run without one.
DEFAULT_PII_CALLER = "user00002@corp.example"
DEFAULT_REGION_CALLER = "user00003@corp.example"
DEFAULT_STATE_CALLER = "user00008@corp.example"


def _orders(spark, folder):
    return silver.orders_from_survivors(
        silver.surviving_raw_orders(table(spark, folder, "raw_orders"), DEFAULT_AS_OF,
                                    stable_lines=False))


def _customers(spark, folder):
    return silver.clean_customers(table(spark, folder, "raw_customers"))


def masked_customers(spark, folder, caller: str = DEFAULT_PII_CALLER):
    """Customers as seen by a caller: email and phone masked outside pii_admins."""
    return governance.masked_customers(_customers(spark, folder),
                                       table(spark, folder, "group_members"), caller)


def orders_by_region_access(spark, folder, caller: str = DEFAULT_REGION_CALLER):
    """Orders a caller may see through admin or regional team membership."""
    return governance.orders_by_region_access(_orders(spark, folder), stored_customers(spark, folder),
                                              table(spark, folder, "group_members"), caller)


def orders_by_state_entitlement(spark, folder, caller: str = DEFAULT_STATE_CALLER):
    """Orders shipped to the states granted to a caller."""
    return governance.orders_by_state_entitlement(_orders(spark, folder),
                                                  table(spark, folder, "state_grants"), caller)


def effective_privileges(spark, folder):
    """Which users can read or modify each table."""
    return governance.effective_privileges(table(spark, folder, "grant_log"),
                                           table(spark, folder, "group_members"))


def lineage_impact(spark, folder):
    """Every table downstream of each table, with the fewest edges."""
    return governance.lineage_impact(table(spark, folder, "lineage_edges"))


def upstream_impact(spark, folder):
    """Every table upstream of each table, with the fewest edges."""
    return governance.upstream_impact(table(spark, folder, "lineage_edges"))


def erase_customers(spark, folder, customer_ids=("CUST-000000001",)):
    """Write all tables that hold customer ids without the rows of the named
    customers; return how many rows each lost.

    Later layers are derived before the erasure, so that no older copy of a
    removed order comes back.
    """
    raw_orders, raw_customers = (table(spark, folder, t) for t in ("raw_orders", "raw_customers"))
    survivors = silver.surviving_raw_orders(raw_orders, DEFAULT_AS_OF).persist(
        StorageLevel.MEMORY_AND_DISK)
    customers = silver.clean_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    orders = silver.orders_from_survivors(survivors)
    lines = silver.lines_from_survivors(survivors, "status", "shipping_state")
    tables = {
        "raw_customers": ("bronze", raw_customers),
        "raw_orders": ("bronze", raw_orders),
        "order_updates": ("bronze", table(spark, folder, "order_updates")),
        "cleaned_customers": ("silver", customers),
        "cleaned_orders": ("silver", orders),
        "order_items": ("silver", lines.drop("status", "shipping_state")),
        "enriched_orders": ("silver", silver.enrich_orders(orders, customers)),
        "enriched_items": ("silver", silver.enrich_lines(lines, customers)),
        "customer_lifetime_value": ("gold", gold.customer_lifetime_value(orders, customers)),
    }
    try:
        return erasure.erase_customers(spark, tables, run_store(spark, "erased"), customer_ids)
    finally:
        survivors.unpersist()
        customers.unpersist()
