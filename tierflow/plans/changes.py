"""Applying the order change feed to silver orders.

The target is the cleaned orders with ``updated_at`` taken from their ingest
time; the source is the change feed reduced to its latest change per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators import merge as m
from tierflow.operators.dedup import latest_first

KEY = "order_id"
TABLE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "payment_method",
                 "total_amount", "shipping_state", "updated_at"]

# Which change of an order wins: latest update, then the values, descending
# with NULLs lowest.
CHANGE_ORDER = ("updated_at", "total_amount", "status", "payment_method", "customer_id",
                "shipping_state", "order_date")


def silver_target(orders: DataFrame) -> DataFrame:
    """Cleaned orders in the shape the change feed is merged into."""
    return orders.select(*TABLE_COLUMNS[:-1], F.col("_ingest_timestamp").alias("updated_at"))


def latest_changes(updates: DataFrame, change_type: str | None = "upsert") -> DataFrame:
    """The change feed (of one type, or all) reduced to one change per order id."""
    feed = updates if change_type is None else updates.filter(F.col("change_type") == change_type)
    order = latest_first(*CHANGE_ORDER, *(("change_type",) if change_type is None else ()))
    return m.reduce_changes(feed, KEY, order)


def upsert_orders(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace matched orders whole with their change; insert the rest."""
    return m.upsert(target, changes.select(*TABLE_COLUMNS), KEY)


def merge_newer_status(target: DataFrame, changes: DataFrame,
                       run_time: Column | None = None) -> DataFrame:
    """Set status and total from the change only when its order date is later."""
    stamp = F.current_timestamp() if run_time is None else run_time
    return m.merge(target, changes.select(*TABLE_COLUMNS), KEY,
                   update={"status": lambda x: x.s("status"),
                           "total_amount": lambda x: x.s("total_amount"),
                           "updated_at": lambda x: stamp},
                   update_when=lambda x: x.s("order_date") > x.t("order_date"))


def merge_changed_only(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Rewrite status and total only where they differ under SQL comparison
    (a comparison with NULL is no difference)."""
    status_diff = F.coalesce(m.Sides.s("status") != m.Sides.t("status"), F.lit(False))
    total_diff = F.coalesce(m.Sides.s("total_amount") != m.Sides.t("total_amount"),
                            F.lit(False))
    return m.merge(target, changes.select(*TABLE_COLUMNS), KEY, update={
        "status": lambda x: F.when(status_diff, x.s("status")).otherwise(x.t("status")),
        "total_amount": lambda x: F.when(total_diff, x.s("total_amount"))
                                   .otherwise(x.t("total_amount")),
        "updated_at": lambda x: F.when(status_diff | total_diff, x.s("updated_at"))
                                 .otherwise(x.t("updated_at")),
    })


def merge_newer_wins(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace a row only with a strictly newer change."""
    return m.merge(target, changes.select(*TABLE_COLUMNS), KEY, update="all",
                   update_when=lambda x: x.s("updated_at") > x.t("updated_at"))


def insert_new_orders(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Add changes for unseen order ids; leave existing orders untouched."""
    return m.insert_new(target, changes.select(*TABLE_COLUMNS), KEY)


def delete_orders(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Remove orders named by delete changes (NULL ids match nothing)."""
    return m.delete_matching(target, updates.filter(F.col("change_type") == "delete"), KEY)


def apply_order_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """One pass over the latest change per order: delete, replace or insert."""
    latest = latest_changes(updates, None).filter(
        F.col(KEY).isNotNull() | (F.col("change_type") == "upsert"))
    merged = m.merge(target, latest.select(*TABLE_COLUMNS, "change_type"), KEY,
                     update="all", delete_when=lambda x: x.s("change_type") == "delete",
                     insert=False)
    inserts = (latest.filter(F.col("change_type") == "upsert")
                     .join(target.select(KEY), KEY, "left_anti").select(*TABLE_COLUMNS))
    return merged.unionByName(inserts)


def normalize_status_and_drop_zero(target: DataFrame) -> DataFrame:
    """Lower-case and space-trim status text in place; delete zero totals."""
    clean = F.lower(F.trim(F.col("status")))
    updated = m.update_where(target, clean != F.col("status"), {"status": clean})
    return m.delete_where(updated, F.col("total_amount") == 0)


# Reference SQL (DuckDB).

def _reference_sql():
    from tierflow.plans.silver import CLEAN_ORDERS_CTE
    cols = TABLE_COLUMNS
    rank = ", ".join(f"{c} DESC NULLS LAST" for c in CHANGE_ORDER)
    base = f"""WITH {CLEAN_ORDERS_CTE},
target AS (SELECT order_id, customer_id, order_date, status, payment_method, total_amount,
                  shipping_state, _ingest_timestamp AS updated_at FROM clean_orders),
feed AS (SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
                payment_method, total_amount, shipping_state, change_type,
                CAST(updated_at AS TIMESTAMP) AS updated_at FROM order_updates),
src AS (
  SELECT {", ".join(cols)} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {rank}) AS rn
    FROM feed WHERE change_type = 'upsert' AND order_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT {", ".join(cols)} FROM feed WHERE change_type = 'upsert' AND order_id IS NULL),
new_rows AS (SELECT * FROM src s
             WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.order_id = s.order_id))"""

    def merged(values: dict[str, str]) -> str:
        sel = ", ".join(f"{values[c]} AS {c}" if c in values else f"t.{c}" for c in cols)
        return (f"{base}\nSELECT {sel} FROM target t LEFT JOIN src s ON t.order_id = s.order_id"
                f"\nUNION ALL SELECT * FROM new_rows")

    newer = "s.order_id IS NOT NULL AND s.updated_at > t.updated_at"
    newer_wins = merged({c: f"CASE WHEN {newer} THEN s.{c} ELSE t.{c} END" for c in cols})
    st = "coalesce(s.status <> t.status, false)"
    tot = "coalesce(s.total_amount <> t.total_amount, false)"
    changed_only = merged({
        "status": f"CASE WHEN {st} THEN s.status ELSE t.status END",
        "total_amount": f"CASE WHEN {tot} THEN s.total_amount ELSE t.total_amount END",
        "updated_at": f"CASE WHEN {st} OR {tot} THEN s.updated_at ELSE t.updated_at END"})
    upsert = (f"{base}\nSELECT * FROM target t WHERE NOT EXISTS "
              f"(SELECT 1 FROM src s WHERE s.order_id = t.order_id)\nUNION ALL SELECT * FROM src")
    insert_new = f"{base}\nSELECT * FROM target UNION ALL SELECT * FROM new_rows"
    delete = (f"{base}\nSELECT * FROM target WHERE order_id NOT IN (SELECT order_id FROM feed "
              f"WHERE change_type = 'delete' AND order_id IS NOT NULL)")
    apply = f"""{base},
latest AS (
  SELECT {", ".join(cols)}, change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {rank},
                                 change_type DESC NULLS LAST) AS rn
    FROM feed WHERE order_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT {", ".join(cols)}, change_type FROM feed
  WHERE order_id IS NULL AND change_type = 'upsert')
SELECT {", ".join(f"CASE WHEN l.order_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" for c in cols)}
FROM target t LEFT JOIN latest l ON t.order_id = l.order_id
WHERE l.change_type IS DISTINCT FROM 'delete'
UNION ALL
SELECT {", ".join(cols)} FROM latest l
WHERE l.change_type = 'upsert'
  AND NOT EXISTS (SELECT 1 FROM target t WHERE t.order_id = l.order_id)"""
    update_delete = f"""{base}
SELECT order_id, customer_id, order_date,
       CASE WHEN lower(trim(status, ' ')) <> status THEN lower(trim(status, ' ')) ELSE status END
         AS status,
       payment_method, total_amount, shipping_state, updated_at
FROM target WHERE NOT coalesce(total_amount = 0, false)"""
    return newer_wins, changed_only, upsert, insert_new, delete, apply, update_delete


(MERGE_NEWER_WINS_SQL, MERGE_CHANGED_ONLY_SQL, UPSERT_ORDERS_SQL, INSERT_NEW_ORDERS_SQL,
 DELETE_ORDERS_SQL, APPLY_ORDER_CHANGES_SQL, UPDATE_DELETE_WHERE_SQL) = _reference_sql()
