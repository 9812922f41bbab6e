"""Merge semantics on small rows built here (made up for the test), with a
NULL key, a NULL value that must overwrite, duplicate changes and ties."""

import datetime as dt

from pyspark.sql import functions as F

from tierflow.operators import merge as m
from tierflow.plans import changes as ch

COLS = ("order_id string, customer_id string, order_date timestamp, status string, "
        "payment_method string, total_amount double, shipping_state string, updated_at timestamp")
T0 = dt.datetime(2026, 5, 1)
T1 = dt.datetime(2026, 5, 2)
T2 = dt.datetime(2026, 5, 3)


def _target(spark):
    return spark.createDataFrame([
        ("A", "C1", T0, "pending", "paypal", 10.0, "CA", T1),
        ("B", "C2", T0, "shipped", "paypal", 20.0, "NY", T1),
        ("C", "C3", T0, "completed", None, 30.0, "TX", T1),
    ], COLS)


def _feed(spark):
    return spark.createDataFrame([
        ("A", "C1", T1, "completed", "paypal", None, "CA", "upsert", T2),   # NULL overwrites
        ("A", "C1", T1, "returned", "paypal", 5.0, "CA", "upsert", T0),     # older copy
        ("B", "C2", T0, "shipped", "paypal", 25.0, "NY", "upsert", T0),     # older than target
        ("D", "C4", T1, "pending", "card", 40.0, "WA", "upsert", T1),       # new id
        (None, "C5", T1, "pending", "card", 50.0, "WA", "upsert", T1),      # NULL id
        ("C", None, None, None, None, None, None, "delete", T2),
    ], COLS.replace("updated_at timestamp", "change_type string, updated_at timestamp"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reduce_keeps_latest_and_null_keys(spark):
    s = ch.latest_changes(_feed(spark), "upsert")
    got = {r["order_id"]: r for r in s.collect() if r["order_id"]}
    assert got["A"]["status"] == "completed" and got["A"]["total_amount"] is None
    assert s.filter(F.col("order_id").isNull()).count() == 1


def test_upsert_laws(spark):
    t = _target(spark)
    s = ch.latest_changes(_feed(spark), "upsert")
    once = ch.upsert_orders(t, s)
    rows = {r["order_id"]: r for r in once.collect()}
    assert rows["A"]["total_amount"] is None  # a source NULL overwrites
    assert rows["B"]["total_amount"] == 25.0  # upsert replaces regardless of time
    assert "D" in rows and rows["C"]["status"] == "completed"
    twice = ch.upsert_orders(once, s)
    assert twice.filter(F.col("order_id").isNull()).count() == 2
    assert _rows(twice.filter(F.col("order_id").isNotNull())) == \
        _rows(once.filter(F.col("order_id").isNotNull()))


def test_newer_wins_ignores_older_changes_and_input_order(spark):
    t = _target(spark)
    feed = _feed(spark)
    a = ch.merge_newer_wins(t, ch.latest_changes(feed, "upsert"))
    b = ch.merge_newer_wins(t, ch.latest_changes(feed.orderBy(F.rand(7)), "upsert"))
    assert _rows(a) == _rows(b)
    rows = {r["order_id"]: r for r in a.collect()}
    assert rows["B"]["total_amount"] == 20.0
    assert rows["A"]["status"] == "completed"


def test_changed_only_ignores_null_comparisons(spark):
    t = _target(spark)
    out = {r["order_id"]: r for r in
           ch.merge_changed_only(t, ch.latest_changes(_feed(spark), "upsert")).collect()}
    assert out["A"]["status"] == "completed" and out["A"]["total_amount"] == 10.0
    assert out["A"]["updated_at"] == T2
    assert out["B"]["status"] == "shipped" and out["B"]["total_amount"] == 25.0


def test_apply_changes_deletes_updates_inserts(spark):
    out = ch.apply_order_changes(_target(spark), _feed(spark))
    ids = sorted((r["order_id"] or "") for r in out.collect())
    assert ids == ["", "A", "B", "D"]


def test_delete_and_insert_only(spark):
    t = _target(spark)
    assert sorted(r["order_id"] for r in ch.delete_orders(t, _feed(spark)).collect()) == ["A", "B"]
    ins = ch.insert_new_orders(t, ch.latest_changes(_feed(spark), "upsert"))
    assert ins.count() == 5
    assert {r["order_id"]: r["total_amount"] for r in ins.collect()}["A"] == 10.0


def test_update_and_delete_where(spark):
    t = _target(spark).union(spark.createDataFrame(
        [("E", "C9", T0, " Shipped ", "card", 0.0, "CA", T1),
         ("F", "C9", T0, "Pending", "card", None, "CA", T1)], COLS))
    out = {r["order_id"]: r for r in ch.normalize_status_and_drop_zero(t).collect()}
    assert "E" not in out and out["F"]["status"] == "pending"


def test_generic_merge_null_key_never_matches(spark):
    t = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    s = spark.createDataFrame([(None, 9), ("x", 3)], "k string, v int")
    out = _rows(m.merge(t, s, "k", update="all"))
    assert out == sorted([(None, 1), ("x", 3), (None, 9)], key=str)
