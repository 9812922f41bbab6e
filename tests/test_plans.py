"""Plan properties: filters reach the scan, unused nested columns are not
read, and no Python evaluation or Cartesian product appears."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tierflow.jobs import gold_jobs, report_jobs
from tierflow.jobs.common import table
from tierflow.plans import gold, reports, silver


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _orders(spark, folder):
    return silver.orders_from_survivors(silver.surviving_raw_orders(
        table(spark, folder, "raw_orders"), "2026-07-01 00:00:00", stable_lines=False))


def test_daily_revenue_prunes_and_pushes_down(spark):
    p = plan(gold.daily_revenue(_orders(spark, data_dir("sf0.01"))))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_date)]" in p
    scan = p.split("ReadSchema:")[1].splitlines()[0]
    assert "items" not in scan and "_rescued_data" not in scan and "promo_code" not in scan
    assert "WindowGroupLimit" in p  # partial top-1 before the shuffle


@pytest.mark.parametrize("job", [
    gold_jobs.top_products, gold_jobs.customer_lifetime_value, gold_jobs.regional_sales,
    report_jobs.category_revenue, report_jobs.customer_order_history,
    report_jobs.customer_spend_deciles, report_jobs.daily_status_grid,
    report_jobs.state_revenue_share, report_jobs.month_to_date_revenue,
], ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in p, bad


def test_marts_aggregate_before_joining_customers(spark):
    folder = data_dir("sf0.01")
    orders = _orders(spark, folder)
    customers = silver.clean_customers(table(spark, folder, "raw_customers"))
    p = plan(gold.regional_sales(orders, customers))
    join_at = p.index("Join")
    assert "HashAggregate" in p[join_at:]  # partial aggregates feed the join
    p = plan(reports.duplicate_order_ids(table(spark, folder, "raw_orders")))
    assert "LeftSemi" in p


@pytest.mark.parametrize("job", [gold_jobs.daily_revenue, gold_jobs.customer_lifetime_value,
                                 gold_jobs.regional_sales, report_jobs.state_revenue_share,
                                 report_jobs.payment_refund_ratio],
                         ids=lambda f: f.__name__)
def test_order_only_jobs_skip_nested_items(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for schema in p.split("ReadSchema:")[1:]:
        assert "items:array" not in schema.splitlines()[0]
