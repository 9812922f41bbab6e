"""Order and customer analyses against reference SQL, and on rows made up for
these tests with the expected answers written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierflow.jobs import governance_jobs, stream_jobs, table_jobs
from tierflow.operators.erasure import erase_customers
from tierflow.plans import customer_dimension as cd
from tierflow.plans import order_insights as oi
from tierflow.sources import file_copy
from tierflow.sources.store import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _day(month, day):
    return dt.datetime(2026, month, day)


def test_history_opens_a_period_per_change(spark):
    rows = [("a", "X@y.z ", "gold", "West", _day(1, 1), "f1"),
            ("a", "x@y.z", "GOLD", "West", _day(2, 1), "f2"),    # the same after standardizing
            ("a", "x@y.z", None, "West", _day(3, 1), "f3"),
            ("a", "x@y.z", "Gold", "West", _day(4, 1), "f4"),    # returns: a new period
            ("b", None, None, None, _day(1, 1), "f1"),
            (None, "n@y.z", "Gold", "West", _day(1, 1), "f1")]
    raw = spark.createDataFrame(rows, "customer_id string, email string, loyalty_tier string, "
                                "region string, _ingest_timestamp timestamp, _input_file_name string")
    assert _rows(cd.customer_history(raw.union(raw))) == sorted([
        ("a", "x@y.z", "Gold", "West", _day(1, 1), _day(3, 1), False),
        ("a", "x@y.z", None, "West", _day(3, 1), _day(4, 1), False),
        ("a", "x@y.z", "Gold", "West", _day(4, 1), None, True),
        ("b", None, None, None, _day(1, 1), None, True)], key=str)


def test_follow_up_dates_and_address_parts(spark):
    customers = spark.createDataFrame([
        ("a", "12 High St ", "123-4567", "2026-03-31", _day(1, 1), "f"),
        ("b", "12b High St", "ABC", "03/31/2026", _day(1, 1), "f"),
        ("c", None, None, None, _day(1, 1), "f")],
        "customer_id string, address string, zip_code string, registration_date string, "
        "_ingest_timestamp timestamp, _input_file_name string")
    orders = spark.createDataFrame(
        [("a", "completed", _day(11, 30)), ("b", "shipped", _day(1, 31)), ("c", "refunded", _day(1, 1))],
        "customer_id string, status string, order_date timestamp")
    out = cd.customer_follow_ups(customers, orders, as_of_day="2026-06-30")
    assert _rows(out) == [
        ("a", "12", "High St", "00123", 3.0, dt.date(2026, 11, 30), dt.date(2026, 12, 30),
         dt.date(2027, 2, 28)),
        ("b", None, "12b High St", None, None, dt.date(2026, 1, 31), dt.date(2026, 3, 2),
         dt.date(2026, 4, 30))]


def test_pairs_count_orders_not_lines(spark):
    lines = spark.createDataFrame(
        [("1", "p", "completed"), ("1", "p", "completed"), ("1", "q", "completed"),
         ("2", "p", "shipped"), ("3", "q", "cancelled"), ("3", "p", "cancelled"),
         ("4", None, "shipped")], "order_id string, product_id string, status string")
    assert _rows(oi.products_bought_together(oi.baskets(lines))) == [("p", "q", 1, 2, 1, 1.0)]


def test_size_label_is_callable_from_sql(spark):
    oi.register_size_label(spark)
    labels = spark.sql("select categorize_order(49.99), categorize_order(50), categorize_order(500), "
                       "categorize_order(null)").first()
    assert tuple(labels) == ("Small", "Medium", "Enterprise", "Enterprise")


STATE = "order_id string, status string, total_amount double"


def test_differences_between_two_states(spark):
    old = spark.createDataFrame([("1", "new", 1.0), ("2", None, 2.0), ("3", "new", 3.0),
                                 (None, "x", 1.0), (None, "x", 1.0)], STATE)
    new = spark.createDataFrame([("1", "new", 1.0), ("2", "sent", None), ("4", "new", 4.0),
                                 (None, "x", 1.0), (None, "y", 1.0)], STATE)
    there = oi.order_differences(old, new)
    assert _rows(there) == sorted([
        ("2", "update", ["status", "total_amount"], None, "sent", 2.0, None),
        ("3", "delete", [], "new", None, 3.0, None), ("4", "insert", [], None, "new", None, 4.0),
        (None, "delete", [], "x", None, 1.0, None), (None, "insert", [], None, "y", None, 1.0)], key=str)
    swap = {"insert": "delete", "delete": "insert", "update": "update"}
    back = [(i, swap[c], d, ns, os, na, oa) for i, c, d, os, ns, oa, na in _rows(there)]
    assert _rows(oi.order_differences(new, old)) == sorted(back, key=str)
    assert oi.order_differences(old, old).isEmpty()


def test_versions_differ_as_the_change_feed_says(spark):
    folder = data_dir("sf0.001")
    versions = table_jobs.build_order_versions(spark, folder)
    changes = {c: n for c, n in oi.order_differences(versions.read(0), versions.read(2))
               .groupBy("change").count().collect()}
    grown = versions.read(2).count() - versions.read(0).count()
    assert changes["insert"] - changes["delete"] == grown and changes["update"] > 0


def test_erased_rows_are_gone_and_others_stay(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("A", 4)],
                                 "customer_id string, n int")
    store = TableStore(f"{scratch}/store")
    report = erase_customers(spark, {"t": ("silver", rows)}, store, ["a"])
    assert _rows(report) == [("t", 6, 2)]
    left = store.read(spark, "silver", "t")
    assert _rows(left) == sorted([("b", 2), ("b", 2), (None, 3), ("A", 4)], key=str)
    again = erase_customers(spark, {"t": ("silver", left)}, TableStore(f"{scratch}/again"), ["a"])
    assert _rows(again) == [("t", 4, 0)]


def test_erasure_covers_every_customer_table(spark):
    report = {r.table_name: r for r in
              governance_jobs.erase_customers(spark, data_dir("sf0.001")).collect()}
    assert len(report) == 9
    assert report["enriched_orders"].rows_removed == report["cleaned_orders"].rows_removed > 0
    assert report["customer_lifetime_value"].rows_removed == 1


def test_layers_run_reports_every_dataset_and_resumes(spark, scratch):
    folder = data_dir("sf0.001")
    report = stream_jobs.run_layers(spark, folder, scratch)
    rows = _rows(report)
    assert len(rows) == 9
    counts = {r.dataset: r.row_count for r in report.collect()}
    assert counts["bronze_raw_orders"] == spark.read.parquet(f"{folder}/raw_orders.parquet").count()
    has_unnamed = not spark.read.parquet(f"{folder}/raw_customers.parquet").filter(
        "customer_id is null").isEmpty()
    states = {r.dataset: r.status for r in report.collect()}
    assert states["silver_cleaned_customers"] == ("failed" if has_unnamed else "completed")
    assert states["gold_daily_revenue"] == ("skipped" if has_unnamed else "completed")
    assert _rows(stream_jobs.run_layers(spark, folder, scratch)) == rows


def test_a_failed_rule_keeps_gold_from_being_refreshed(spark):
    states = {r.dataset: r.status for r in
              stream_jobs.streamed_layers_run(spark, data_dir("odd")).collect()}
    assert states.pop("silver_cleaned_customers") == "failed"
    assert {d for d, s in states.items() if s == "skipped"} == {
        "gold_daily_revenue", "gold_top_products", "gold_regional_sales"}
    assert set(states.values()) == {"skipped", "completed"}


def test_files_are_copied_once_even_after_a_crash(spark, scratch):
    customers = spark.createDataFrame([("007", "02134")], "customer_id string, zip_code string")
    rows = customers.select(*[F.col(c) if c in customers.columns else F.lit("x").alias(c)
                              for c in file_copy.CUSTOMER_SCHEMA.names])
    landing, root = f"{scratch}/landing", f"{scratch}/bronze"
    rows.coalesce(1).write.option("header", True).csv(landing)
    # Left by a run that died before it recorded its files.
    rows.write.parquet(f"{root}/raw_customers/load_run=1")
    assert file_copy.copy_new_files(spark, "customers", landing, root) == 1
    assert file_copy.copy_new_files(spark, "customers", landing, root) == 0
    rows.coalesce(1).write.mode("append").option("header", True).csv(landing)
    assert file_copy.copy_new_files(spark, "customers", landing, root) == 1
    found = file_copy.copied_files(spark, ["customers"], root)
    assert sorted((r.load_run, r.row_count) for r in found.collect()) == [(1, 1), (3, 1)]
    bronze = spark.read.parquet(f"{root}/raw_customers")
    assert {(r.customer_id, r.zip_code) for r in bronze.collect()} == {("007", "02134")}
