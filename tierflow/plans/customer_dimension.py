"""Customer records over time, and a contact list for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso_date
from tierflow.functions.text import capitalized, normalized_email
from tierflow.operators.dedup import keep_first, latest_first
from tierflow.plans import duck_sql as dq
from tierflow.plans.silver import CLEAN_ORDERS_CTE, is_counted

HISTORY_VALUES = ["email", "loyalty_tier", "region"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per period in which a customer's email, loyalty tier and region
    stayed the same.  Periods of a customer follow each other without gaps;
    the last one is open.  Rows without a customer id are left out."""
    records = raw_customers.filter("customer_id is not null").select(
        "customer_id", "_ingest_timestamp", "_input_file_name",
        normalized_email("email").alias("email"),
        capitalized("loyalty_tier").alias("loyalty_tier"), "region")
    records = keep_first(records, ["customer_id", "_ingest_timestamp"],
                         latest_first("_input_file_name", *HISTORY_VALUES))
    by_time = Window.partitionBy("customer_id").orderBy("_ingest_timestamp")
    values = F.struct(*HISTORY_VALUES)
    # The lag of a struct is NULL only before the first record.
    opened = records.withColumn("_before", F.lag(values).over(by_time)).filter(
        ~values.eqNullSafe(F.col("_before")))
    valid_to = F.lead("_ingest_timestamp").over(by_time)
    return opened.select("customer_id", *HISTORY_VALUES, F.col("_ingest_timestamp").alias("valid_from"),
                         valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def customer_follow_ups(raw_customers: DataFrame, orders: DataFrame,
                        as_of_day: str = "2026-07-01") -> DataFrame:
    """Customers with a counted order: address parts, tenure in months, last order
    day, a follow-up 30 days later and a review three months later."""
    last_orders = orders.filter(is_counted("status")).groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("last_order_day"))
    fields = ["address", "zip_code", "registration_date"]
    customers = keep_first(
        raw_customers.filter("customer_id is not null").select(
            "customer_id", *fields, "_ingest_timestamp", "_input_file_name"),
        ["customer_id"], latest_first("_ingest_timestamp", "_input_file_name", *fields))
    number = F.regexp_extract("address", r"^([0-9]+) ", 1)
    zip_start = F.substring_index("zip_code", "-", 1)
    tenure = F.months_between(F.lit(as_of_day).cast("date"), parse_iso_date("registration_date"), False)
    return customers.join(last_orders, "customer_id").select(
        "customer_id", F.when(number != "", number).alias("house_number"),
        F.trim(F.regexp_replace("address", r"^[0-9]+ ", "")).alias("street"),
        F.when(zip_start.rlike(r"^[0-9]{1,5}\z"), F.lpad(zip_start, 5, "0")).alias("zip5"),
        F.round(tenure, 1).alias("tenure_months"), "last_order_day",
        F.date_add("last_order_day", 30).alias("follow_up_day"),
        F.add_months("last_order_day", 3).alias("review_day"))


# Reference SQL (DuckDB).

CUSTOMER_HISTORY_SQL = """
WITH standard AS (
  SELECT customer_id, _ingest_timestamp AS landed, _input_file_name AS file,
         lower(trim(email, ' ')) AS email,
         upper(left(loyalty_tier, 1)) || lower(substr(loyalty_tier, 2)) AS loyalty_tier, region
  FROM raw_customers WHERE customer_id IS NOT NULL),
records AS (
  SELECT * FROM standard
  QUALIFY row_number() OVER (PARTITION BY customer_id, landed ORDER BY file DESC NULLS LAST,
    email DESC NULLS LAST, loyalty_tier DESC NULLS LAST, region DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY landed)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
    OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w
    OR region IS DISTINCT FROM lag(region) OVER w)
SELECT customer_id, email, loyalty_tier, region, landed AS valid_from,
       lead(landed) OVER w AS valid_to, lead(landed) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY landed)"""

CUSTOMER_FOLLOW_UPS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
last_orders AS (
  SELECT customer_id, CAST(max(order_date) AS DATE) AS last_order_day
  FROM clean_orders WHERE {dq.COUNTED} GROUP BY customer_id),
newest AS (
  SELECT *, {dq.ISO_DATE_SQL.format(c='registration_date')} AS since,
         split_part(zip_code, '-', 1) AS zip_start, DATE '2026-07-01' AS today
  FROM raw_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC NULLS LAST,
    _input_file_name DESC NULLS LAST, address DESC NULLS LAST, zip_code DESC NULLS LAST,
    registration_date DESC NULLS LAST) = 1)
SELECT customer_id, nullif(regexp_extract(address, '^([0-9]+) ', 1), '') AS house_number,
       trim(regexp_replace(address, '^[0-9]+ ', ''), ' ') AS street,
       CASE WHEN regexp_full_match(zip_start, '[0-9]{{1,5}}') THEN lpad(zip_start, 5, '0') END AS zip5,
       round((year(today) - year(since)) * 12 + month(today) - month(since)
         + CASE WHEN today = last_day(today) AND since = last_day(since) THEN 0
                ELSE (day(today) - day(since)) / 31.0 END, 1)::DOUBLE AS tenure_months,
       last_order_day, last_order_day + 30 AS follow_up_day,
       CAST(last_order_day + INTERVAL 3 MONTH AS DATE) AS review_day
FROM newest JOIN last_orders USING (customer_id)"""
