"""Reports over the silver tables and the landed tables.

Each function maps input DataFrames to one report.  Reports over cleaned
orders and lines take the silver DataFrames; reports on landed data take the
raw tables.  ``*_SQL`` constants are the DuckDB reference queries for the
reports whose result is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from tierflow.functions.dates import month_start, parse_order_timestamp
from tierflow.functions.money import MONEY, money, ratio, rounded, sum_money
from tierflow.functions.regions import region_of_state
from tierflow.functions.text import (capitalized, digits_only, email_domain, email_is_valid,
                                     zip5)
from tierflow.operators.dedup import keep_first, latest_first
from tierflow.operators.ranking import (global_position, keyed_timeline, ntile_of_position,
                                        rank_of_position)
from tierflow.plans import duck_sql as dq
from tierflow.plans.silver import (CLEAN_CUSTOMERS_CTE, CLEAN_ORDERS_CTE, DEFAULT_AS_OF,
                                   as_of_column, is_counted)

STATUSES = ["completed", "shipped", "pending", "cancelled", "returned", "refunded"]
MONEY_COLUMNS = ["subtotal", "tax_amount", "shipping_cost", "total_amount"]


# ---------------------------------------------------------------- statistics

def order_amount_summary(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max of the
    order totals, one row per statistic.  Quartiles use Spark's streaming
    quantile sketch (rank error about ``1 / accuracy``) rather than a sort."""
    t = F.col("total_amount")
    stats = orders.agg(
        F.count(t).cast("double").alias("count"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("stddev"),
        F.min(t).alias("min"),
        F.percentile_approx(t, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(t).alias("max"))
    wide = stats.select("count", "mean", "stddev", "min",
                        F.col("_q")[0].alias("25%"), F.col("_q")[1].alias("50%"),
                        F.col("_q")[2].alias("75%"), "max")
    return wide.unpivot([], wide.columns, "statistic", "value")


def product_price_stats(items: DataFrame) -> DataFrame:
    """Per product (NULL a group) over all order lines."""
    discounted = F.col("discount_pct") > 0
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("unit_price").alias("avg_price"),
        F.stddev_samp("unit_price").alias("price_stddev"),
        F.count_if(discounted).alias("discounted_lines"),
        F.count_distinct(F.when(discounted, F.col("order_id"))).alias("discounted_orders"))


def payment_refund_ratio(orders: DataFrame) -> DataFrame:
    """Per payment method, the share of order value refunded or returned."""
    refunded = F.col("status").isin("refunded", "returned")
    return (orders.groupBy("payment_method")
                  .agg(F.sum(money("total_amount")).alias("_value"),
                       F.sum(F.when(refunded, money("total_amount"))).alias("_refunded"))
                  .select("payment_method",
                          rounded(F.col("_value")).alias("order_value"),
                          rounded(F.coalesce(F.col("_refunded"), F.lit(0).cast(MONEY)))
                          .alias("refunded_value"),
                          ratio(F.coalesce(F.col("_refunded"), F.lit(0).cast(MONEY)),
                                F.when(F.col("_value") != 0, F.col("_value")), 4)
                          .alias("refund_ratio")))


# ------------------------------------------------------------ nested values

def customer_product_sets(items: DataFrame) -> DataFrame:
    """Per customer: every product bought (sorted, repeats kept), the distinct
    products, and the order lines nested back into an array.

    The arrays grow with a customer's line count; a reseller-sized customer
    produces a correspondingly large row.
    """
    line = F.struct("order_id", "product_id", "quantity")
    return (items.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.sort_array(F.collect_list("product_id")).alias("products"),
                      F.sort_array(F.collect_set("product_id")).alias("distinct_products"),
                      F.sort_array(F.collect_list(line)).alias("lines"))
                 .select("customer_id", "products", "distinct_products",
                         F.size("distinct_products").alias("distinct_count"), "lines"))


def order_item_summary(raw_orders: DataFrame) -> DataFrame:
    """Per landed row: item count and the first item's product and quantity."""
    items = F.col("items")
    first = F.get(items, 0)
    return raw_orders.select(
        "order_id",
        F.col("shipping_address").getField("state").alias("shipping_state"),
        F.when(items.isNotNull(), F.size(items)).alias("item_count"),
        first.getField("product_id").alias("first_product_id"),
        first.getField("quantity").alias("first_quantity"))


def rescued_fields(raw_orders: DataFrame) -> DataFrame:
    """One row per top-level key of each row's rescued-data JSON object.

    Parsing into ``map<string,string>`` keeps string values unquoted and any
    other value as its compact JSON text; malformed text parses to NULL and
    gives no rows.
    """
    parsed = F.from_json("_rescued_data", "map<string,string>", {"mode": "PERMISSIVE"})
    return (raw_orders.select("order_id", "_input_file_name", parsed.alias("_m"))
                      .select("order_id", "_input_file_name",
                              F.explode("_m").alias("field", "value")))


# --------------------------------------------------------------- row sets

def distinct_landed_orders(raw_orders: DataFrame) -> DataFrame:
    """Exact duplicates over all columns removed, then the report columns."""
    return raw_orders.distinct().select("order_id", "customer_id", "order_date", "status",
                                        "total_amount", "_ingest_timestamp", "_input_file_name")


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders whose customer id matches no cleaned customer."""
    known = customers.select("customer_id")
    return (orders.join(known, "customer_id", "left_anti")
                  .select("order_id", "customer_id", "order_date", "total_amount"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned customers with no cleaned order.  Order customer ids are made
    distinct first (map-side), so a hot customer ships one row per task."""
    ordering = orders.select("customer_id").distinct()
    return (customers.filter(F.col("customer_id").isNotNull())
                     .join(ordering, "customer_id", "left_anti")
                     .select("customer_id", "first_name", "last_name", "registration_date"))


def orders_vs_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Full comparison of orders and their lines on order id."""
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_lines"),
                                          F.sum(money("line_total")).alias("_items"))
    o = orders.select("order_id", "subtotal", F.lit(True).alias("_in_orders"))
    joined = o.join(lines, "order_id", "full")
    return joined.select(
        "order_id",
        F.coalesce(F.col("_in_orders"), F.lit(False)).alias("in_orders"),
        F.coalesce(F.col("item_lines"), F.lit(0)).cast("long").alias("item_lines"),
        rounded(F.col("_items")).alias("items_total"),
        "subtotal",
        rounded(money("subtotal") - F.round(F.col("_items"), 2)).alias("gap"))


def returning_customers(orders: DataFrame, first_month: str = "2026-04",
                        second_month: str = "2026-06") -> DataFrame:
    """Customers with counted orders in both months (``YYYY-MM``, UTC)."""
    month = F.date_format("order_date", "yyyy-MM")
    return (orders.filter(is_counted("status") & F.col("customer_id").isNotNull()
                          & month.isin(first_month, second_month))
                  .groupBy("customer_id")
                  .agg(F.count_distinct(month).alias("_months"))
                  .filter(F.col("_months") == 2)
                  .select("customer_id"))


def unified_order_events(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned orders and the change feed stacked by column name."""
    silver_side = orders.select(F.lit("silver").alias("source"), "order_id", "customer_id",
                                "order_date", "status", "total_amount", "shipping_state")
    feed_side = updates.select(F.lit("feed").alias("source"), "order_id", "customer_id",
                               "order_date", "status", "total_amount", "shipping_state",
                               "change_type", "updated_at")
    return silver_side.unionByName(feed_side, allowMissingColumns=True)


def latest_order_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's order with the greatest date, ties by greater id."""
    return keep_first(orders, ["customer_id"], latest_first("order_date", "order_id")) \
        .select("customer_id", "order_id", "order_date", "status", "total_amount")


BUSINESS_COLUMNS = ["order_id", "customer_id", "order_date", "status", "payment_method",
                    "shipping_address", "items", "subtotal", "tax_amount", "shipping_cost",
                    "total_amount", "promo_code"]


def _content_digest(orders: DataFrame) -> Column:
    """SHA-256 over the business columns; NULLs count, and -0.0 equals 0.0."""
    def plain(value: Column, kind: DataType) -> Column:
        if isinstance(kind, DoubleType):
            return value + F.lit(0.0)
        if isinstance(kind, ArrayType):
            return F.transform(value, lambda element: plain(element, kind.elementType))
        if isinstance(kind, StructType):
            return F.when(value.isNotNull(), F.struct(*[
                plain(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]))
        return value

    columns = [plain(F.col(c), orders.schema[c].dataType).alias(c) for c in BUSINESS_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def duplicate_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids landed more than once: copies, files and distinct versions.

    Repeated ids are found from the id column alone.  For the other two counts, only the
    file and a digest of the business columns go along with the id, as the nested columns
    are many times larger.
    """
    keyed = raw_orders.filter(F.col("order_id").isNotNull())
    repeated = (keyed.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
                     .filter(F.col("copies") > 1))
    rows = keyed.select("order_id", "_input_file_name", _content_digest(keyed).alias("_content")).join(
        repeated.select("order_id"), "order_id", "left_semi")
    detail = rows.groupBy("order_id").agg(F.count_distinct("_input_file_name").alias("files"),
                                          F.count_distinct("_content").alias("versions"))
    return repeated.join(detail, "order_id").select("order_id", "copies", "files", "versions")


# ------------------------------------------------------------ calendar

def daily_status_grid(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date times the six
    statuses, with order count and revenue (zeros where nothing happened).
    The grid has one row per day and status, so it is small."""
    day = F.to_date("order_date")
    bounds = orders.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("order_day"))
    grid = days.select("order_day", F.explode(F.array(*[F.lit(s) for s in STATUSES]))
                       .alias("status"))
    actual = (orders.filter(F.col("status").isin(*STATUSES))
                    .groupBy(day.alias("order_day"), "status")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum(money("total_amount")).alias("_r")))
    return (grid.join(actual, ["order_day", "status"], "left")
                .select("order_day", "status",
                        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("orders"),
                        rounded(F.coalesce(F.col("_r"), F.lit(0).cast(MONEY))).alias("revenue")))


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Calendar attributes of each order's UTC date."""
    day = F.to_date("order_date")
    return orders.select(
        "order_id", day.alias("order_day"), F.year(day).alias("year"),
        F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"), F.dayofweek(day).alias("day_of_week"),
        F.date_trunc("month", F.col("order_date")).alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.datediff(F.last_day(day), day).alias("days_to_month_end"),
        F.date_format(day, "MM/dd/yyyy").alias("order_day_text"))


def status_revenue_pivot(orders: DataFrame) -> DataFrame:
    """Monthly revenue with one column per status (NULL when none)."""
    return (orders.groupBy(month_start("order_date").alias("order_month"))
                  .pivot("status", STATUSES)
                  .agg(sum_money("total_amount")))


def order_amounts_long(orders: DataFrame) -> DataFrame:
    """Four rows per order, one per money column; NULL amounts keep their row."""
    return orders.select("order_id", *MONEY_COLUMNS).unpivot(
        ["order_id"], MONEY_COLUMNS, "amount_type", "amount")


# ------------------------------------------------------------ windows

def customer_order_history(orders: DataFrame) -> DataFrame:
    """Each customer's orders in date order with neighbours, gaps and running
    spend.  Computed over range partitions of (customer, date, id), so a
    customer holding a large share of all orders is split over many tasks
    (``operators.ranking.keyed_timeline``)."""
    t = keyed_timeline(orders.select("customer_id", "order_id", "order_date", "total_amount"),
                       "customer_id", ["order_date", "order_id"], "total_amount", "order_date")
    return t.select(
        "customer_id", "order_id", "order_date",
        F.col("_seq").cast("int").alias("order_seq"),
        F.col("_prev").alias("prev_order_date"),
        F.col("_next").alias("next_order_date"),
        F.datediff(F.to_date("order_date"), F.to_date("_prev")).alias("days_since_prev"),
        F.col("_seq").cast("long").alias("running_orders"),
        rounded("_running").alias("running_spend"))


def customer_spend_deciles(clv: DataFrame, buckets: int = 10) -> DataFrame:
    """Spend decile and percent rank of every customer by lifetime spend.

    Positions come from a range-partitioned sort, not an unpartitioned
    window, so no single task holds every customer.
    """
    order = [F.col("lifetime_spend").desc(), F.col("customer_id").asc()]
    placed = global_position(clv.select("customer_id", "lifetime_spend"), order,
                             total_col="_n")
    ranked = rank_of_position(placed, ["lifetime_spend"])
    return ranked.select(
        "customer_id", "lifetime_spend",
        ntile_of_position(F.col("position"), F.col("_n"), buckets).alias("spend_decile"),
        F.when(F.col("_n") > 1, (F.col("rank") - 1) / (F.col("_n") - 1))
         .otherwise(F.lit(0.0)).alias("percent_rank"))


def top_products_per_state(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products of each shipping state."""
    per = (lines.filter(is_counted("status") & F.col("product_id").isNotNull())
                .groupBy("shipping_state", "product_id")
                .agg(F.sum(money("line_total")).alias("_rev"), F.sum("quantity").alias("units")))
    w = Window.partitionBy("shipping_state").orderBy(F.col("_rev").desc(), "product_id")
    return (per.withColumn("position", F.row_number().over(w))
               .filter(F.col("position") <= n)
               .select("shipping_state", "product_id", rounded("_rev").alias("revenue"),
                       "units", "position"))


def state_revenue_share(orders: DataFrame) -> DataFrame:
    """Each shipping state's share of counted revenue.  The grand total is a
    window over the per-state rows (one per state), not over the orders."""
    per = (orders.filter(is_counted("status")).groupBy("shipping_state")
                 .agg(F.sum(money("total_amount")).alias("_s")))
    grand = F.sum("_s").over(Window.partitionBy())
    return per.select(
        "shipping_state", rounded("_s").alias("revenue"), rounded(grand).alias("grand_total"),
        ratio(F.col("_s") * 100, F.when(grand != 0, grand), 2).alias("share_pct"))


def month_to_date_revenue(orders: DataFrame) -> DataFrame:
    """Month-to-date counted revenue through each order's day.  Daily sums
    (one row per day) carry the running total, then join back to orders."""
    counted = orders.filter(is_counted("status")).select(
        "order_id", F.to_date("order_date").alias("order_day"), "total_amount")
    counted = counted.withColumn("order_month", month_start("order_day"))
    daily = counted.groupBy("order_month", "order_day").agg(
        F.sum(money("total_amount")).alias("_d"))
    w = (Window.partitionBy("order_month").orderBy("order_day")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    mtd = daily.select("order_month", "order_day",
                       rounded(F.sum("_d").over(w)).alias("month_to_date_revenue"))
    return (counted.join(mtd, ["order_month", "order_day"], "left")
                   .select("order_id", "order_month", "order_day", "month_to_date_revenue"))


def state_moving_average(orders: DataFrame, span: int = 3) -> DataFrame:
    """Per state, daily counted revenue and its ``span``-row moving average."""
    daily = (orders.filter(is_counted("status"))
                   .groupBy("shipping_state", F.to_date("order_date").alias("order_day"))
                   .agg(F.sum(money("total_amount")).alias("_d")))
    w = Window.partitionBy("shipping_state").orderBy("order_day").rowsBetween(1 - span, 0)
    return daily.select("shipping_state", "order_day", rounded("_d").alias("daily_revenue"),
                        rounded(F.avg("_d").over(w)).alias("moving_avg_3"))


# ------------------------------------------------------------ products

def latest_products(raw_products: DataFrame) -> DataFrame:
    """Newest record per product id (ties by greater file, then values)."""
    return keep_first(raw_products, ["product_id"],
                      latest_first("_ingest_timestamp", "_input_file_name", "unit_price",
                                   "cost_price", "product_name", "category", "is_active"))


def current_products(raw_products: DataFrame) -> DataFrame:
    """Active products at their latest record, with margin percentage."""
    p = latest_products(raw_products).filter(F.col("is_active"))
    margin = ratio((money("unit_price") - money("cost_price")) * 100,
                   F.when(F.col("unit_price") != 0, money("unit_price")), 2)
    return p.select("product_id", "product_name", "category", "unit_price", "cost_price",
                    margin.alias("margin_pct"))


def category_revenue(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Counted revenue, units, orders and products per product category.

    Lines are pre-aggregated per (product, order) before meeting the product
    table, so the join input shrinks and a hot product is combined map-side.
    """
    per_product_order = (lines.filter(is_counted("status"))
                              .groupBy("product_id", "order_id")
                              .agg(F.sum(money("line_total")).alias("_rev"),
                                   F.sum("quantity").alias("_units")))
    cats = latest_products(raw_products).select("product_id", "category")
    joined = per_product_order.join(cats, "product_id", "left")
    return joined.groupBy("category").agg(
        rounded(F.sum("_rev")).alias("revenue"),
        F.sum("_units").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"))


# ------------------------------------------------------------ customers

def standardize_customer_contacts(customers: DataFrame) -> DataFrame:
    """Email validity and domain, phone digits, five-digit zip and tier spelling
    (missing tiers become ``Unknown``)."""
    return customers.select(
        "customer_id",
        email_is_valid("email").alias("email_valid"),
        email_domain("email").alias("email_domain"),
        digits_only("phone").alias("phone_digits"),
        zip5("zip_code").alias("zip5"),
        F.coalesce(capitalized("loyalty_tier"), F.lit("Unknown")).alias("loyalty_tier"))


def customer_region_lookup(customers: DataFrame) -> DataFrame:
    """Region derived from the state code, and whether it equals the landed one."""
    derived = region_of_state("state")
    return customers.select("customer_id", "state", derived.alias("derived_region"),
                            F.coalesce(derived == F.col("region"), F.lit(False))
                            .alias("region_matches"))


def categorize_amount(amount: str | Column = "total_amount") -> Column:
    """Small below 50, Medium below 150, Large below 500, else Enterprise
    (NULL included)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a < 50, "Small").when(a < 150, "Medium").when(a < 500, "Large")
             .otherwise("Enterprise"))


def categorize_orders(orders: DataFrame) -> DataFrame:
    """Size label of each order's total."""
    return orders.select("order_id", "total_amount",
                         categorize_amount("total_amount").alias("order_category"))


# ------------------------------------------------------------ checks

def silver_validation(orders: DataFrame, items: DataFrame,
                      as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Silver checks, each expected to find zero violations."""
    o = orders.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(F.col("order_date") > as_of_column(as_of)).alias("future_order_date"))
    dup = (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").count()
                 .agg(F.count_if(F.col("count") > 1).alias("duplicate_order_ids")))
    q = items.agg(F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"))
    checks = [o.unpivot([], o.columns, "check_name", "violations"),
              dup.unpivot([], dup.columns, "check_name", "violations"),
              q.unpivot([], q.columns, "check_name", "violations")]
    out = checks[0].unionByName(checks[1]).unionByName(checks[2])
    return out.select("check_name", F.col("violations").cast("long").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


FUNNEL_STEPS = ["missing_required", "duplicate", "invalid", "kept"]


def cleaning_funnel(raw_orders: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows by the first cleaning step they fail."""
    from tierflow.plans.silver import winner_order
    required = (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                & F.col("order_date").isNotNull())
    w = Window.partitionBy("order_id", "_req").orderBy(*winner_order())
    ts = parse_order_timestamp("order_date")
    valid = F.coalesce((ts <= as_of_column(as_of)) & (F.col("total_amount") >= 0), F.lit(False))
    tagged = (raw_orders.withColumn("_req", required)
                        .withColumn("_rn", F.when(F.col("_req"), F.row_number().over(w))))
    step = (F.when(~F.col("_req"), "missing_required").when(F.col("_rn") > 1, "duplicate")
             .when(~valid, "invalid").otherwise("kept"))
    counts = tagged.select(step.alias("step")).agg(
        *[F.count_if(F.col("step") == s).alias(s) for s in FUNNEL_STEPS])
    return counts.unpivot([], FUNNEL_STEPS, "step", "rows").select(
        "step", F.col("rows").cast("long").alias("rows"))


def _differs(stated: str, computed: str) -> Column:
    """More than half a cent apart; a NULL on either side counts as differing."""
    return F.coalesce(F.abs(money(stated) - F.col(computed)) > 0.005, F.lit(True))


def order_totals_reconciliation(raw_orders: DataFrame) -> DataFrame:
    """Landed orders whose stated subtotal or total disagree with their lines."""
    zero = F.lit(0).cast(MONEY)
    line_sum = F.aggregate(
        F.col("items"), zero,
        lambda acc, x: (acc + F.coalesce(money(x.getField("line_total")), zero)).cast(MONEY))
    sub = F.round(F.coalesce(line_sum, zero), 2)
    tot = F.round(sub + money("tax_amount") + money("shipping_cost"), 2)
    rows = raw_orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "_input_file_name", "subtotal", sub.alias("_sub"), "total_amount",
        tot.alias("_tot"))
    return (rows.filter(_differs("subtotal", "_sub") | _differs("total_amount", "_tot"))
                .select("order_id", "_input_file_name", "subtotal",
                        F.col("_sub").cast("double").alias("computed_subtotal"),
                        "total_amount", F.col("_tot").cast("double").alias("computed_total"))
                .distinct())


# ------------------------------------------------------------ bronze checks

def bronze_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_source_file_audit(raw_orders: DataFrame) -> DataFrame:
    """Rows per datasource, ingest time and source file."""
    return (raw_orders.groupBy("_datasource", "_ingest_timestamp", "_input_file_name")
                      .agg(F.count(F.lit(1)).alias("record_count")))


def null_profile(df: DataFrame) -> DataFrame:
    """Total rows and NULL count and percentage per top-level column, from one
    aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot(["_total"], df.columns, "column_name", "null_count")
    return long.select(
        "column_name", F.col("_total").alias("total_rows"), "null_count",
        ratio(F.col("null_count") * 100, F.when(F.col("_total") > 0, F.col("_total")), 2)
        .alias("null_pct"))


# ------------------------------------------------------------ landing zone

def latest_listing(landing_files: DataFrame) -> DataFrame:
    """The newest listing of every path."""
    return keep_first(landing_files, ["path"], latest_first("modification_time", "length"))


def landing_file_inventory(landing_files: DataFrame) -> DataFrame:
    """Files, bytes and newest and oldest modification per feed, over the
    latest listing of each path."""
    return latest_listing(landing_files).groupBy("feed").agg(
        F.count_distinct("path").alias("files"),
        F.sum("length").alias("total_bytes"),
        F.max("modification_time").alias("newest_modification"),
        F.min("modification_time").alias("oldest_modification"))


def pending_landing_files(landing_files: DataFrame, loaded: Sequence[DataFrame]) -> DataFrame:
    """Listed files whose path is no ``_input_file_name`` of the loaded tables."""
    names = None
    for df in loaded:
        part = df.select(F.col("_input_file_name").alias("path")).distinct()
        names = part if names is None else names.unionByName(part)
    return (latest_listing(landing_files).join(names.distinct(), "path", "left_anti")
            .select("path", "feed", "length", "modification_time"))


# ============================================================ reference SQL

_WITH_ORDERS = f"WITH {CLEAN_ORDERS_CTE}"
_WITH_ALL = f"WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}"

PRODUCT_PRICE_STATS_SQL = f"""{_WITH_ORDERS}
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       avg(unit_price) AS avg_price, stddev_samp(unit_price) AS price_stddev,
       count(*) FILTER (WHERE discount_pct > 0) AS discounted_lines,
       count(DISTINCT CASE WHEN discount_pct > 0 THEN order_id END) AS discounted_orders
FROM clean_order_items GROUP BY product_id"""

PAYMENT_REFUND_RATIO_SQL = f"""{_WITH_ORDERS},
s AS (SELECT payment_method, sum({dq.units('total_amount')}) AS v,
             coalesce(sum(CASE WHEN status IN ('refunded', 'returned')
                          THEN {dq.units('total_amount')} END), 0) AS r
      FROM clean_orders GROUP BY payment_method)
SELECT payment_method, {dq.round_units('v')} AS order_value,
       {dq.round_units('r')} AS refunded_value,
       CASE WHEN v = 0 THEN NULL ELSE
         CAST(sign(r) * sign(v) * ((2 * abs(r) * 10000 + abs(v)) // (2 * abs(v))) AS DOUBLE) / 10000.0
       END AS refund_ratio
FROM s"""

CUSTOMER_PRODUCT_SETS_SQL = f"""{_WITH_ORDERS}
SELECT customer_id,
       coalesce(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), [])
         AS products,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), [])
         AS distinct_products,
       CAST(count(DISTINCT product_id) AS INTEGER) AS distinct_count,
       list({{'order_id': order_id, 'product_id': product_id, 'quantity': quantity}}
            ORDER BY order_id, product_id NULLS FIRST, quantity NULLS FIRST) AS lines
FROM clean_order_items WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ORDER_ITEM_SUMMARY_SQL = """
SELECT order_id, shipping_address.state AS shipping_state,
       CAST(len(items) AS INTEGER) AS item_count,
       items[1].product_id AS first_product_id, items[1].quantity AS first_quantity
FROM raw_orders"""

RESCUED_FIELDS_SQL = """
SELECT order_id, _input_file_name, j.key AS field,
       CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' WHEN j.type = 'NULL' THEN NULL
            ELSE CAST(j.value AS VARCHAR) END AS value
FROM raw_orders, json_each(_rescued_data) AS j
WHERE _rescued_data IS NOT NULL AND json_valid(_rescued_data)
  AND json_type(_rescued_data) = 'OBJECT'"""

DISTINCT_LANDED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount,
       CAST(_ingest_timestamp AS TIMESTAMP) AS _ingest_timestamp, _input_file_name
FROM (SELECT DISTINCT * FROM raw_orders)"""

ORPHAN_ORDERS_SQL = f"""{_WITH_ALL}
SELECT order_id, customer_id, order_date, total_amount FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""{_WITH_ALL}
SELECT customer_id, first_name, last_name, registration_date FROM clean_customers c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id = c.customer_id)"""

ORDERS_VS_ITEMS_RECONCILIATION_SQL = f"""{_WITH_ORDERS},
l AS (SELECT order_id, count(*) AS item_lines, sum({dq.units('line_total')}) AS s
      FROM clean_order_items GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id, o.order_id IS NOT NULL AS in_orders,
       CAST(coalesce(l.item_lines, 0) AS BIGINT) AS item_lines,
       {dq.round_units('l.s')} AS items_total, o.subtotal,
       CASE WHEN o.subtotal IS NULL OR l.s IS NULL THEN NULL ELSE
         {dq.round_units(f"({dq.units('o.subtotal')} - 10000 * (sign(l.s) * ((2 * abs(l.s) + 10000) // 20000)))")}
       END AS gap
FROM clean_orders o FULL JOIN l ON o.order_id = l.order_id"""

RETURNING_CUSTOMERS_SQL = f"""{_WITH_ORDERS}
SELECT customer_id FROM clean_orders
WHERE {dq.COUNTED} AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) FILTER (WHERE strftime(order_date, '%Y-%m') = '2026-04') > 0
   AND count(*) FILTER (WHERE strftime(order_date, '%Y-%m') = '2026-06') > 0"""

UNIFIED_ORDER_EVENTS_SQL = f"""{_WITH_ORDERS}
SELECT 'silver' AS source, order_id, customer_id, order_date, status, total_amount,
       shipping_state, CAST(NULL AS VARCHAR) AS change_type,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM clean_orders
UNION ALL
SELECT 'feed', order_id, customer_id, CAST(order_date AS TIMESTAMP), status, total_amount,
       shipping_state, change_type, CAST(updated_at AS TIMESTAMP)
FROM order_updates"""

LATEST_ORDER_PER_CUSTOMER_SQL = f"""{_WITH_ORDERS}
SELECT customer_id, order_id, order_date, status, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_date DESC, order_id DESC) AS rn
  FROM clean_orders) WHERE rn = 1"""

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT _input_file_name) AS files,
       count(DISTINCT ({", ".join(BUSINESS_COLUMNS)})) AS versions
FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1"""

DAILY_STATUS_GRID_SQL = f"""{_WITH_ORDERS},
b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi
      FROM clean_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_day
         FROM b),
st AS (SELECT unnest({STATUSES!r}) AS status),
a AS (SELECT CAST(order_date AS DATE) AS order_day, status, count(*) AS n,
             sum({dq.units('total_amount')}) AS s
      FROM clean_orders GROUP BY 1, 2)
SELECT d.order_day, st.status, CAST(coalesce(a.n, 0) AS BIGINT) AS orders,
       coalesce({dq.round_units('a.s')}, 0.0) AS revenue
FROM days d CROSS JOIN st
LEFT JOIN a ON a.order_day = d.order_day AND a.status = st.status"""

ORDER_CALENDAR_FEATURES_SQL = f"""{_WITH_ORDERS}
SELECT order_id, CAST(order_date AS DATE) AS order_day,
       CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day_of_month,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       date_trunc('month', order_date) AS month_start,
       last_day(CAST(order_date AS DATE)) AS month_end,
       CAST(date_diff('day', CAST(order_date AS DATE), last_day(CAST(order_date AS DATE)))
            AS INTEGER) AS days_to_month_end,
       strftime(CAST(order_date AS DATE), '%m/%d/%Y') AS order_day_text
FROM clean_orders"""

def _pivot_cell(status: str) -> str:
    amount = dq.units("total_amount")
    return f"{dq.round_units(f'sum(CASE WHEN status = {status!r} THEN {amount} END)')} AS {status}"


_PIVOT_CELLS = ", ".join(_pivot_cell(s) for s in STATUSES)

STATUS_REVENUE_PIVOT_SQL = f"""{_WITH_ORDERS}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, {_PIVOT_CELLS}
FROM clean_orders GROUP BY 1"""

ORDER_AMOUNTS_LONG_SQL = f"""{_WITH_ORDERS}
""" + "\nUNION ALL\n".join(f"SELECT order_id, '{c}' AS amount_type, {c} AS amount FROM clean_orders"
                          for c in MONEY_COLUMNS)

CUSTOMER_ORDER_HISTORY_SQL = f"""{_WITH_ORDERS}
SELECT customer_id, order_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(order_date) OVER w AS prev_order_date,
       lead(order_date) OVER w AS next_order_date,
       CAST(date_diff('day', CAST(lag(order_date) OVER w AS DATE), CAST(order_date AS DATE))
            AS INTEGER) AS days_since_prev,
       row_number() OVER w AS running_orders,
       {dq.round_units(f"sum({dq.units('total_amount')}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS running_spend
FROM clean_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

TOP_PRODUCTS_PER_STATE_SQL = f"""{_WITH_ORDERS},
p AS (SELECT o.shipping_state, i.product_id, sum({dq.units('i.line_total')}) AS s,
             CAST(sum(i.quantity) AS BIGINT) AS units
      FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
      WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'refunded')
        AND i.product_id IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY shipping_state
                                   ORDER BY s DESC, product_id) AS position FROM p)
SELECT shipping_state, product_id, {dq.round_units('s')} AS revenue, units,
       CAST(position AS INTEGER) AS position
FROM r WHERE position <= 3"""

STATE_REVENUE_SHARE_SQL = f"""{_WITH_ORDERS},
p AS (SELECT shipping_state, sum({dq.units('total_amount')}) AS s FROM clean_orders
      WHERE {dq.COUNTED} GROUP BY 1),
g AS (SELECT sum(s) AS t FROM p)
SELECT shipping_state, {dq.round_units('s')} AS revenue, {dq.round_units('t')} AS grand_total,
       CASE WHEN t = 0 THEN NULL ELSE
         CAST(sign(s) * sign(t) * ((2 * abs(s) * 10000 + abs(t)) // (2 * abs(t))) AS DOUBLE) / 100.0
       END AS share_pct
FROM p, g"""

MONTH_TO_DATE_REVENUE_SQL = f"""{_WITH_ORDERS},
c AS (SELECT order_id, CAST(order_date AS DATE) AS order_day,
             CAST(date_trunc('month', order_date) AS DATE) AS order_month, total_amount
      FROM clean_orders WHERE {dq.COUNTED}),
d AS (SELECT order_month, order_day, sum({dq.units('total_amount')}) AS s FROM c GROUP BY 1, 2),
m AS (SELECT order_month, order_day,
             sum(s) OVER (PARTITION BY order_month ORDER BY order_day
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM d)
SELECT c.order_id, c.order_month, c.order_day, {dq.round_units('m.r')} AS month_to_date_revenue
FROM c JOIN m ON c.order_month = m.order_month AND c.order_day = m.order_day"""

STATE_MOVING_AVERAGE_SQL = f"""{_WITH_ORDERS},
d AS (SELECT shipping_state, CAST(order_date AS DATE) AS order_day,
             sum({dq.units('total_amount')}) AS s
      FROM clean_orders WHERE {dq.COUNTED} GROUP BY 1, 2)
SELECT shipping_state, order_day, {dq.round_units('s')} AS daily_revenue,
       {dq.round_units('sum(s) OVER w', 2, 'count(s) OVER w')} AS moving_avg_3
FROM d
WINDOW w AS (PARTITION BY shipping_state ORDER BY order_day
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

_LATEST_PRODUCTS_CTE = """latest_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        _ingest_timestamp DESC NULLS LAST, _input_file_name DESC NULLS LAST,
        unit_price DESC NULLS LAST, cost_price DESC NULLS LAST,
        product_name DESC NULLS LAST, category DESC NULLS LAST,
        is_active DESC NULLS LAST) AS rn
    FROM raw_products) WHERE rn = 1)"""

CURRENT_PRODUCTS_SQL = f"""WITH {_LATEST_PRODUCTS_CTE}
SELECT product_id, product_name, category, unit_price, cost_price,
       CASE WHEN cost_price IS NULL OR unit_price IS NULL OR unit_price = 0 THEN NULL ELSE
         CAST(sign({dq.units('unit_price - cost_price')}) * sign({dq.units('unit_price')})
              * ((2 * abs({dq.units('unit_price')} - {dq.units('cost_price')}) * 10000
                  + abs({dq.units('unit_price')}))
                 // (2 * abs({dq.units('unit_price')}))) AS DOUBLE) / 100.0
       END AS margin_pct
FROM latest_products WHERE is_active"""

CATEGORY_REVENUE_SQL = f"""{_WITH_ORDERS}, {_LATEST_PRODUCTS_CTE}
SELECT p.category, {dq.sum_round('i.line_total')} AS revenue,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       count(DISTINCT i.order_id) AS orders, count(DISTINCT i.product_id) AS products
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN latest_products p ON i.product_id = p.product_id
WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'refunded')
GROUP BY p.category"""

STANDARDIZE_CUSTOMER_CONTACTS_SQL = f"""{_WITH_ALL}
SELECT customer_id,
       coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+')
                AND contains(split_part(email, '@', 2), '.'), false) AS email_valid,
       CASE WHEN regexp_full_match(email, '[^@\\s]+@[^@\\s]+')
                 AND contains(split_part(email, '@', 2), '.')
            THEN split_part(email, '@', 2) END AS email_domain,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       CASE WHEN regexp_full_match(zip_code, '\\d{{5}}(-\\d{{4}})?') THEN substr(zip_code, 1, 5)
       END AS zip5,
       coalesce(upper(substr(loyalty_tier, 1, 1)) || lower(substr(loyalty_tier, 2)), 'Unknown')
         AS loyalty_tier
FROM clean_customers"""

CATEGORIZE_ORDERS_SQL = f"""{_WITH_ORDERS}
SELECT order_id, total_amount,
       CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 150 THEN 'Medium'
            WHEN total_amount < 500 THEN 'Large' ELSE 'Enterprise' END AS order_category
FROM clean_orders"""


def _region_case(col: str) -> str:
    from tierflow.functions.regions import REGION_STATES
    whens = " ".join(f"WHEN {col} IN ({', '.join(repr(s) for s in states)}) THEN '{region}'"
                     for region, states in REGION_STATES.items())
    return f"CASE {whens} ELSE 'Unknown' END"


CUSTOMER_REGION_LOOKUP_SQL = f"""{_WITH_ALL}
SELECT customer_id, state, {_region_case('state')} AS derived_region,
       coalesce({_region_case('state')} = region, false) AS region_matches
FROM clean_customers"""

SILVER_VALIDATION_SQL = f"""{_WITH_ORDERS}
SELECT check_name, violations, violations = 0 AS passed FROM (
  SELECT 'null_order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS violations
  FROM clean_orders
  UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM clean_orders
  UNION ALL SELECT 'null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM clean_orders
  UNION ALL SELECT 'future_order_date',
         count(*) FILTER (WHERE order_date > TIMESTAMP '2026-07-01 00:00:00') FROM clean_orders
  UNION ALL SELECT 'duplicate_order_ids', count(*) FROM (
         SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL
         GROUP BY order_id HAVING count(*) > 1)
  UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0)
         FROM clean_order_items)"""

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_ORDERS_CTE},
tagged AS (
  SELECT r.*, (order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL)
              AS req
  FROM raw_orders r),
steps AS (
  SELECT CASE WHEN NOT req THEN 'missing_required' END AS step FROM tagged WHERE NOT req
  UNION ALL SELECT 'duplicate' FROM _ranked WHERE _rn > 1
  UNION ALL SELECT 'invalid' FROM _survivors
            WHERE NOT coalesce(order_ts <= TIMESTAMP '2026-07-01 00:00:00'
                               AND total_amount >= 0, false)
  UNION ALL SELECT 'kept' FROM _valid),
names AS (SELECT unnest(['missing_required', 'duplicate', 'invalid', 'kept']) AS step)
SELECT n.step, CAST(count(s.step) AS BIGINT) AS rows
FROM names n LEFT JOIN steps s ON s.step = n.step GROUP BY n.step"""

ORDER_TOTALS_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT order_id, _input_file_name, subtotal, total_amount, tax_amount, shipping_cost,
         coalesce(list_sum(list_transform(items, lambda x: coalesce({dq.units('x.line_total')}, 0))),
                  0) AS su
  FROM raw_orders WHERE order_id IS NOT NULL),
r AS (
  SELECT *, sign(su) * ((2 * abs(su) + 10000) // 20000) AS sub_cents FROM c),
t AS (
  SELECT *, sub_cents * 10000 + {dq.units('tax_amount')} + {dq.units('shipping_cost')} AS tu
  FROM r),
f AS (
  SELECT order_id, _input_file_name, subtotal, CAST(sub_cents AS DOUBLE) / 100.0 AS computed_subtotal,
         total_amount, {dq.round_units('tu')} AS computed_total, tu, sub_cents
  FROM t)
SELECT DISTINCT order_id, _input_file_name, subtotal, computed_subtotal, total_amount,
       computed_total
FROM f
WHERE coalesce(abs({dq.units('subtotal')} - sub_cents * 10000) > 5000, true)
   OR coalesce(abs({dq.units('total_amount')} - 10000 * (sign(tu) * ((2 * abs(tu) + 10000) // 20000))) > 5000, true)"""

BRONZE_ROW_COUNTS_SQL = """
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products"""

BRONZE_SOURCE_FILE_AUDIT_SQL = """
SELECT _datasource, CAST(_ingest_timestamp AS TIMESTAMP) AS _ingest_timestamp,
       _input_file_name, count(*) AS record_count
FROM raw_orders GROUP BY ALL"""

RAW_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "payment_method",
                     "shipping_address", "items", "subtotal", "tax_amount", "shipping_cost",
                     "total_amount", "promo_code", "_ingest_timestamp", "_input_file_name",
                     "_datasource", "_rescued_data"]

BRONZE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST((2 * count(*) FILTER (WHERE {c} IS NULL) * 10000 + count(*)) // (2 * count(*))
              AS DOUBLE) / 100.0 END AS null_pct
FROM raw_orders""" for c in RAW_ORDER_COLUMNS)

_LATEST_LISTING_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC,
                                 length DESC) AS rn
    FROM landing_files) WHERE rn = 1)"""

LANDING_FILE_INVENTORY_SQL = f"""WITH {_LATEST_LISTING_CTE}
SELECT feed, count(DISTINCT path) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
       CAST(max(modification_time) AS TIMESTAMP) AS newest_modification,
       CAST(min(modification_time) AS TIMESTAMP) AS oldest_modification
FROM latest GROUP BY feed"""

PENDING_LANDING_FILES_SQL = f"""WITH {_LATEST_LISTING_CTE}
SELECT path, feed, length, CAST(modification_time AS TIMESTAMP) AS modification_time FROM latest
WHERE path NOT IN (SELECT _input_file_name FROM raw_orders WHERE _input_file_name IS NOT NULL
                   UNION SELECT _input_file_name FROM raw_customers
                         WHERE _input_file_name IS NOT NULL
                   UNION SELECT _input_file_name FROM raw_products
                         WHERE _input_file_name IS NOT NULL)"""


def _spend_deciles_sql() -> str:
    from tierflow.plans.gold import _COUNTED_ORDERS, CLV_CTE
    return f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {_COUNTED_ORDERS},
{CLV_CTE}
SELECT customer_id, lifetime_spend,
       CAST(ntile(10) OVER (ORDER BY lifetime_spend DESC, customer_id) AS INTEGER) AS spend_decile,
       CASE WHEN count(*) OVER () > 1
            THEN CAST(rank() OVER (ORDER BY lifetime_spend DESC) - 1 AS DOUBLE)
                 / (count(*) OVER () - 1)
            ELSE 0.0 END AS percent_rank
FROM clv"""


CUSTOMER_SPEND_DECILES_SQL = _spend_deciles_sql()
