"""Silver layer: cleaned orders, order lines and customers, and their
enrichment.

Orders are cleaned in a fixed order: required keys, newest copy per order id,
typing, validation of date and total, flattening of the shipping address.
The deduplication precedes validation, so an invalid newest copy removes the
order even when an older copy was valid.  Order lines come from exactly the
raw rows that survive order cleaning, so the two tables always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso_date, parse_order_timestamp
from tierflow.functions.text import normalized_email, proper_name
from tierflow.operators.dedup import keep_first, keep_first_where_repeated, latest_first
from tierflow.plans.duck_sql import ORDER_TS_SQL, ISO_DATE_SQL

DEFAULT_AS_OF = "2026-07-01 00:00:00"

# Statuses whose orders do not count as revenue; a NULL status never counts.
NOT_COUNTED = ("cancelled", "refunded")

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "payment_method",
    "subtotal", "tax_amount", "shipping_cost", "total_amount",
    "shipping_street", "shipping_city", "shipping_state", "shipping_zip",
    "_ingest_timestamp", "_input_file_name",
]

ITEM_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "quantity",
                "unit_price", "discount_pct", "line_total"]

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city",
    "state", "zip_code", "region", "date_of_birth", "registration_date", "loyalty_tier",
]

# Which copy of a repeated order id wins: newest ingest, then file name, then
# the business values, all descending with NULLs lowest.
ORDER_WINNER = ("_ingest_timestamp", "_input_file_name", "order_date", "total_amount",
                "status", "payment_method")
# Further tie-breakers, so that even copies equal in all of the above resolve
# the same way on every run.
ORDER_TIE_BREAK = ("subtotal", "tax_amount", "shipping_cost", "shipping_address.street",
                   "shipping_address.city", "shipping_address.state",
                   "shipping_address.zip_code")


def winner_order(stable_lines: bool = True) -> list[Column]:
    """Ordering of the copies of one order id, newest first.

    With ``stable_lines`` a hash of the items closes the order, so every
    computation of the choice (for example a recomputation after an
    executor is lost) picks the same copy for orders and their lines.
    Jobs that use no lines leave it out and never read the items column.
    """
    order = latest_first(*ORDER_WINNER, *ORDER_TIE_BREAK)
    return order + [F.xxhash64("items").desc()] if stable_lines else order


def as_of_column(as_of: str | None) -> Column:
    """The validity cut-off: a UTC timestamp text, or the query's start time."""
    return F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(as_of))


def is_counted(status: str | Column = "status") -> Column:
    """True when an order counts as revenue (exact, case-sensitive)."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin(*NOT_COUNTED)


def surviving_raw_orders(raw_orders: DataFrame, as_of: str | None = None,
                         stable_lines: bool = True, few_repeats: bool = False) -> DataFrame:
    """The raw rows that become cleaned orders, with the parsed date in
    ``order_ts``.  Shared by orders and order lines.

    With ``few_repeats`` only orders whose id may repeat are shuffled, at the
    price of a second look at the ids; the rows are the same."""
    required = raw_orders.filter(F.col("order_id").isNotNull()
                                 & F.col("customer_id").isNotNull()
                                 & F.col("order_date").isNotNull())
    order = winner_order(stable_lines)
    newest = (keep_first_where_repeated(required, "order_id", order) if few_repeats
              else keep_first(required, ["order_id"], order))
    typed = newest.withColumns({
        "order_ts": parse_order_timestamp("order_date"),
        "subtotal": F.col("subtotal").try_cast("double"),
        "tax_amount": F.col("tax_amount").try_cast("double"),
        "shipping_cost": F.col("shipping_cost").try_cast("double"),
        "total_amount": F.col("total_amount").try_cast("double"),
    })
    return typed.filter((F.col("order_ts") <= as_of_column(as_of))
                        & (F.col("total_amount") >= 0))


def orders_from_survivors(survivors: DataFrame) -> DataFrame:
    """Project surviving raw rows to the cleaned-orders shape (no run stamp)."""
    addr = F.col("shipping_address")
    return survivors.select(
        "order_id", "customer_id", F.col("order_ts").alias("order_date"), "status",
        "payment_method", "subtotal", "tax_amount", "shipping_cost", "total_amount",
        addr.getField("street").alias("shipping_street"),
        addr.getField("city").alias("shipping_city"),
        addr.getField("state").alias("shipping_state"),
        addr.getField("zip_code").alias("shipping_zip"),
        "_ingest_timestamp", "_input_file_name")


def lines_from_survivors(survivors: DataFrame, *order_fields: str) -> DataFrame:
    """One row per item element with quantity > 0, plus chosen order fields.

    Exploding the surviving rows directly gives each line the fields of its
    own order without joining two large tables.
    """
    extra = [F.col("shipping_address").getField("state").alias(f) if f == "shipping_state"
             else F.col(f) for f in order_fields]
    exploded = survivors.select(
        "order_id", "customer_id", F.col("order_ts").alias("order_date"),
        *extra, F.inline("items"))
    return (exploded.filter(F.col("quantity") > 0)
                    .select(*ITEM_COLUMNS, *order_fields))


def with_run_stamp(df: DataFrame, name: str = "_silver_timestamp") -> DataFrame:
    """Stamp rows with the time of the run."""
    return df.withColumn(name, F.current_timestamp())


def clean_orders(raw_orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Cleaned orders: one row per surviving order id, stamped with the run time."""
    return with_run_stamp(orders_from_survivors(
        surviving_raw_orders(raw_orders, as_of, stable_lines=False)))


def clean_order_items(raw_orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Cleaned order lines of the orders that survive cleaning."""
    return with_run_stamp(lines_from_survivors(surviving_raw_orders(raw_orders, as_of)))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Newest record per customer id (NULL ids form one group), with
    standardised names and email and parsed dates.  Copies equal in ingest
    time and file are ordered by their values, so reruns pick the same one."""
    newest = keep_first(raw_customers, ["customer_id"],
                        latest_first("_ingest_timestamp", "_input_file_name",
                                     *CUSTOMER_COLUMNS[1:]))
    return with_run_stamp(standardize_customers(newest).select(*CUSTOMER_COLUMNS))


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Per-record customer clean-up shared by batch and streaming silver."""
    return customers.withColumns({
        "first_name": proper_name("first_name"),
        "last_name": proper_name("last_name"),
        "email": normalized_email("email"),
        "date_of_birth": parse_iso_date("date_of_birth"),
        "registration_date": parse_iso_date("registration_date"),
    })


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each cleaned order with its customer's name, email, region and tier;
    orders without a known customer keep NULLs."""
    c = customers.select("customer_id", "first_name", "last_name", "email", "region",
                         "loyalty_tier")
    o = orders.select("order_id", "customer_id", "order_date", "status", "payment_method",
                      "total_amount", "shipping_state")
    return with_run_stamp(o.join(c, "customer_id", "left").select(
        "order_id", "customer_id", "order_date", "status", "payment_method", "total_amount",
        "shipping_state", "first_name", "last_name", "email", "region", "loyalty_tier"))


ENRICHED_ITEM_COLUMNS = ["order_id", "product_id", "quantity", "unit_price", "line_total",
                         "customer_id", "order_date", "status", "shipping_state", "region",
                         "loyalty_tier"]


def enrich_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines that already carry status and shipping state, plus the
    customer's region and tier."""
    c = customers.select("customer_id", "region", "loyalty_tier")
    return lines.join(c, "customer_id", "left").select(*ENRICHED_ITEM_COLUMNS)


def enrich_items(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored order lines joined to their stored order and its customer."""
    o = orders.select("order_id", F.col("customer_id").alias("_o_customer"),
                      F.col("order_date").alias("_o_date"), "status", "shipping_state")
    lines = (items.select("order_id", "product_id", "quantity", "unit_price", "line_total")
                  .join(o, "order_id", "left")
                  .withColumnsRenamed({"_o_customer": "customer_id", "_o_date": "order_date"}))
    return enrich_lines(lines, customers)


def enriched_items_from_raw(raw_orders: DataFrame, customers: DataFrame,
                            as_of: str | None = None) -> DataFrame:
    """Enriched order lines computed straight from landed orders."""
    lines = lines_from_survivors(surviving_raw_orders(raw_orders, as_of),
                                 "status", "shipping_state")
    return enrich_lines(lines, customers)


# Reference SQL (DuckDB) for the silver tables, without the run stamp.  The
# other reference queries build on these as common table expressions.

def clean_orders_cte(source: str = "raw_orders", prefix: str = "") -> str:
    """Common table expressions ``{prefix}clean_orders`` and
    ``{prefix}clean_order_items`` over the landed rows of ``source``."""
    p = prefix
    return f"""
{p}_required AS (
  SELECT * FROM {source}
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
{p}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      _ingest_timestamp DESC NULLS LAST, _input_file_name DESC NULLS LAST,
      order_date DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, payment_method DESC NULLS LAST,
      subtotal DESC NULLS LAST, tax_amount DESC NULLS LAST, shipping_cost DESC NULLS LAST,
      shipping_address.street DESC NULLS LAST, shipping_address.city DESC NULLS LAST,
      shipping_address.state DESC NULLS LAST, shipping_address.zip_code DESC NULLS LAST) AS _rn
  FROM {p}_required),
{p}_survivors AS (
  SELECT * EXCLUDE (_rn), {ORDER_TS_SQL.format(c="order_date")} AS order_ts
  FROM {p}_ranked WHERE _rn = 1),
{p}_valid AS (
  SELECT * FROM {p}_survivors
  WHERE order_ts <= TIMESTAMP '2026-07-01 00:00:00' AND total_amount >= 0),
{p}clean_orders AS (
  SELECT order_id, customer_id, order_ts AS order_date, status, payment_method,
         subtotal, tax_amount, shipping_cost, total_amount,
         shipping_address.street AS shipping_street, shipping_address.city AS shipping_city,
         shipping_address.state AS shipping_state, shipping_address.zip_code AS shipping_zip,
         CAST(_ingest_timestamp AS TIMESTAMP) AS _ingest_timestamp, _input_file_name
  FROM {p}_valid),
{p}clean_order_items AS (
  SELECT order_id, customer_id, order_date, it.product_id AS product_id,
         it.quantity AS quantity, it.unit_price AS unit_price,
         it.discount_pct AS discount_pct, it.line_total AS line_total
  FROM (SELECT order_id, customer_id, order_ts AS order_date, unnest(items) AS it FROM {p}_valid)
  WHERE it.quantity > 0)"""


CLEAN_ORDERS_CTE = clean_orders_cte()

def _duck_initcap(c: str) -> str:
    # DuckDB has no initcap: split the space-trimmed text on single spaces and
    # capitalise each piece.
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split({t}, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END")


CLEAN_CUSTOMERS_CTE = f"""
_cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      _ingest_timestamp DESC NULLS LAST, _input_file_name DESC NULLS LAST,
      {", ".join(c + " DESC NULLS LAST" for c in CUSTOMER_COLUMNS[1:])}) AS _rn
  FROM raw_customers),
clean_customers AS (
  SELECT customer_id,
         {_duck_initcap("first_name")} AS first_name,
         {_duck_initcap("last_name")} AS last_name,
         lower(trim(email, ' ')) AS email, phone, address, city, state, zip_code, region,
         {ISO_DATE_SQL.format(c="date_of_birth")} AS date_of_birth,
         {ISO_DATE_SQL.format(c="registration_date")} AS registration_date,
         loyalty_tier
  FROM _cust_ranked WHERE _rn = 1)"""

CLEAN_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM clean_order_items"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}\nSELECT * FROM clean_customers"

ENRICH_ORDERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.payment_method, o.total_amount,
       o.shipping_state, c.first_name, c.last_name, c.email, c.region, c.loyalty_tier
FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id"""

ENRICH_ITEMS_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}
SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total,
       o.customer_id, o.order_date, o.status, o.shipping_state, c.region, c.loyalty_tier
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id"""
