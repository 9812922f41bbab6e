"""The same reports written in Spark SQL over temporary views, for teams
that work in SQL.  Catalyst plans them exactly like the DataFrame versions
(the CTE is inlined; ``IN (subquery)`` becomes a semi join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str) -> str:
    df.createOrReplaceTempView(name)
    return name


def latest_order_per_customer(spark: SparkSession, orders: DataFrame,
                              view: str = "cleaned_orders_v") -> DataFrame:
    """Each customer's most recent order, as a ranked CTE."""
    register(orders, view)
    return spark.sql(f"""
        WITH ranked AS (
          SELECT customer_id, order_id, order_date, status, total_amount,
                 ROW_NUMBER() OVER (PARTITION BY customer_id
                                    ORDER BY order_date DESC, order_id DESC) AS rn
          FROM {view})
        SELECT customer_id, order_id, order_date, status, total_amount
        FROM ranked WHERE rn = 1""")


def orders_in_granted_states(spark: SparkSession, orders: DataFrame, grants: DataFrame,
                             caller: str, prefix: str = "entitle") -> DataFrame:
    """Orders shipped to a state granted to ``caller``, via ``IN (subquery)``."""
    register(orders, f"{prefix}_orders")
    register(grants, f"{prefix}_grants")
    who = caller.replace("'", "''")
    return spark.sql(f"""
        SELECT order_id, shipping_state, order_date, total_amount
        FROM {prefix}_orders
        WHERE shipping_state IN (SELECT allowed_state FROM {prefix}_grants
                                 WHERE principal = '{who}')""")


def bronze_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, stacked with ``UNION ALL``."""
    parts = []
    for name, df in tables.items():
        register(df, f"{name}_v")
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}_v")
    return spark.sql("\nUNION ALL\n".join(parts))


def top_states(spark: SparkSession, regional: DataFrame, n: int = 5,
               view: str = "regional_sales_v") -> DataFrame:
    register(regional, view)
    return spark.sql(f"""
        SELECT region, shipping_state, total_revenue, total_orders FROM {view}
        ORDER BY total_revenue DESC, region ASC NULLS LAST, shipping_state ASC NULLS LAST
        LIMIT {int(n)}""")
