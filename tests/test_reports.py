import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches
from tierflow.jobs import report_jobs as rj
from tierflow.plans import reports as r

SCALES = ["sf0.001", "odd"]

CASES = [
    (rj.product_price_stats, r.PRODUCT_PRICE_STATS_SQL),
    (rj.payment_refund_ratio, r.PAYMENT_REFUND_RATIO_SQL),
    (rj.customer_product_sets, r.CUSTOMER_PRODUCT_SETS_SQL),
    (rj.daily_status_grid, r.DAILY_STATUS_GRID_SQL),
    (rj.orphan_orders, r.ORPHAN_ORDERS_SQL),
    (rj.customers_without_orders, r.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (rj.orders_vs_items_reconciliation, r.ORDERS_VS_ITEMS_RECONCILIATION_SQL),
    (rj.returning_customers, r.RETURNING_CUSTOMERS_SQL),
    (rj.standardize_customer_contacts, r.STANDARDIZE_CUSTOMER_CONTACTS_SQL),
    (rj.order_calendar_features, r.ORDER_CALENDAR_FEATURES_SQL),
    (rj.rescued_fields, r.RESCUED_FIELDS_SQL),
    (rj.distinct_landed_orders, r.DISTINCT_LANDED_ORDERS_SQL),
    (rj.current_products, r.CURRENT_PRODUCTS_SQL),
    (rj.category_revenue, r.CATEGORY_REVENUE_SQL),
    (rj.order_item_summary, r.ORDER_ITEM_SUMMARY_SQL),
    (rj.unified_order_events, r.UNIFIED_ORDER_EVENTS_SQL),
    (rj.categorize_orders, r.CATEGORIZE_ORDERS_SQL),
    (rj.customer_region_lookup, r.CUSTOMER_REGION_LOOKUP_SQL),
    (rj.silver_validation, r.SILVER_VALIDATION_SQL),
    (rj.cleaning_funnel, r.CLEANING_FUNNEL_SQL),
    (rj.order_totals_reconciliation, r.ORDER_TOTALS_RECONCILIATION_SQL),
    (rj.customer_order_history, r.CUSTOMER_ORDER_HISTORY_SQL),
    (rj.top_products_per_state, r.TOP_PRODUCTS_PER_STATE_SQL),
    (rj.state_revenue_share, r.STATE_REVENUE_SHARE_SQL),
    (rj.month_to_date_revenue, r.MONTH_TO_DATE_REVENUE_SQL),
    (rj.state_moving_average, r.STATE_MOVING_AVERAGE_SQL),
    (rj.latest_order_per_customer, r.LATEST_ORDER_PER_CUSTOMER_SQL),
    (rj.duplicate_order_ids, r.DUPLICATE_ORDER_IDS_SQL),
    (rj.status_revenue_pivot, r.STATUS_REVENUE_PIVOT_SQL),
    (rj.order_amounts_long, r.ORDER_AMOUNTS_LONG_SQL),
    (rj.bronze_row_counts, r.BRONZE_ROW_COUNTS_SQL),
    (rj.bronze_source_file_audit, r.BRONZE_SOURCE_FILE_AUDIT_SQL),
    (rj.bronze_null_profile, r.BRONZE_NULL_PROFILE_SQL),
    (rj.landing_file_inventory, r.LANDING_FILE_INVENTORY_SQL),
    (rj.pending_landing_files, r.PENDING_LANDING_FILES_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches(job(spark, folder), folder, sql)


def test_duplicate_ids_compare_digests(spark):
    """NULLs and the places they stand in count; 0.0 and -0.0 are one value."""
    schema = ("order_id string, customer_id string, order_date string, status string, payment_method string, "
              "shipping_address struct<city:string,state:string>, items array<struct<product_id:string,"
              "unit_price:double>>, subtotal double, tax_amount double, shipping_cost double, "
              "total_amount double, promo_code string, _input_file_name string")

    def order(key, address=("X", None), items=(("P", 0.0),), status="s", payment=None, total=0.0, file="f"):
        return key, "C", "d", status, payment, address, items, 1.0, None, 0.0, total, None, file

    rows = spark.createDataFrame([
        order("zero"), order("zero", items=[("P", -0.0)], total=-0.0, file="g"),
        order("null"), order("null", status=None, payment="s"), order("null", address=(None, "X")),
        order("empty", address=None), order("empty", address=(None, None)), order("empty", items=None),
        order("empty", items=[]), order("empty", items=[None]), order("once"), order(None), order(None)], schema)
    found = r.duplicate_order_ids(rows)
    assert sorted(map(tuple, found.collect())) == [("empty", 5, 1, 5), ("null", 3, 1, 3), ("zero", 2, 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join LeftSemi" in line)
    assert "sha2" in plan[join + 1]
