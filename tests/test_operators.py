"""Operators checked against brute-force versions on rows built here, with
odd rows (NULLs, ties, a hot key) included."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_matches
from tierflow.jobs import report_jobs
from tierflow.operators import dedup
from tierflow.operators.ranking import (global_position, keyed_timeline, ntile_of_position,
                                        rank_of_position)
from tierflow.plans import reports


def _orders(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One customer holds a third of the rows; some dates and amounts tie.
        cust = "HOT" if i % 3 == 0 else f"C{rnd.randint(1, 40):03d}"
        day = dt.datetime(2026, 4, 1) + dt.timedelta(hours=rnd.randint(0, 2000) // 7 * 7)
        amount = None if i % 97 == 0 else round(rnd.uniform(0, 500), 2)
        rows.append((cust, f"O{i:05d}", day, amount))
    return spark.createDataFrame(rows, "customer_id string, order_id string, "
                                       "order_date timestamp, total_amount double")


def test_keyed_timeline_matches_window(spark):
    df = _orders(spark)
    got = keyed_timeline(df, "customer_id", ["order_date", "order_id"], "total_amount",
                         "order_date", partitions=7)
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    exp = df.select(
        "*", F.row_number().over(w).alias("_seq"), F.lag("order_date").over(w).alias("_prev"),
        F.lead("order_date").over(w).alias("_next"),
        F.sum(F.col("total_amount").cast("decimal(24,6)"))
         .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"))
    cols = ["order_id", "_seq", "_prev", "_next", "_running"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in exp.select(*cols).collect())
    assert a == b


def test_positions_ntile_and_rank(spark):
    rows = [(f"K{i:03d}", float(i % 17)) for i in range(203)] + [("NULLV", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    order = [F.col("v").desc(), F.col("k").asc()]
    placed = rank_of_position(global_position(df, order, total_col="n", partitions=5), ["v"])
    got = placed.select("k", ntile_of_position(F.col("position"), F.col("n"), 10).alias("t"),
                        "rank", "position")
    w = Window.orderBy(*order)
    exp = df.select("k", F.ntile(10).over(w).alias("t"),
                    F.rank().over(Window.orderBy(F.col("v").desc())).alias("rank"),
                    F.row_number().over(w).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_customer_spend_deciles(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        assert_matches(report_jobs.customer_spend_deciles(spark, folder), folder,
                       reports.CUSTOMER_SPEND_DECILES_SQL)


def test_order_amount_summary_quartiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    stats = {r["statistic"]: r["value"] for r in
             report_jobs.order_amount_summary(spark, folder).collect()}
    orders = report_jobs._orders(spark, folder)
    values = sorted(r[0] for r in orders.select("total_amount").collect())
    n = len(values)
    assert stats["count"] == n
    assert abs(stats["mean"] - sum(values) / n) < 1e-6
    assert stats["min"] == values[0] and stats["max"] == values[-1]
    for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        lo = values[max(0, int((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((q + 0.01) * n))]
        assert lo <= stats[label] <= hi


def test_cleaning_ignores_input_order(spark):
    from tierflow.plans import silver
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_orders.parquet")
    shuffled = raw.repartition(7, F.rand(11)).orderBy(F.rand(3))
    for stable in (True, False):
        a = silver.orders_from_survivors(silver.surviving_raw_orders(raw, "2026-07-01 00:00:00",
                                                                     stable))
        b = silver.orders_from_survivors(silver.surviving_raw_orders(shuffled,
                                                                     "2026-07-01 00:00:00",
                                                                     stable))
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    la = silver.lines_from_survivors(silver.surviving_raw_orders(raw, "2026-07-01 00:00:00"))
    lb = silver.lines_from_survivors(silver.surviving_raw_orders(shuffled, "2026-07-01 00:00:00"))
    assert sorted(map(tuple, la.collect()), key=str) == sorted(map(tuple, lb.collect()), key=str)


def test_only_rows_whose_key_may_repeat_are_moved(spark, monkeypatch):
    rows = [(None if i % 50 == 0 else f"K{i if i % 10 else i // 20}", i) for i in range(1000)]
    df = (spark.createDataFrame(rows, "key string, version int").repartition(6, "version")
               .withColumn("before", F.spark_partition_id()))
    order = dedup.latest_first("version")
    expected = sorted(dedup.keep_first(df, ["key"], order).select("key", "version").collect(), key=str)
    got = dedup.keep_first_where_repeated(df, "key", order).withColumn("after", F.spark_partition_id())
    alone = got.filter("key is not null and version % 10 > 0").collect()
    assert sum(r["before"] == r["after"] for r in alone) > 0.9 * len(alone)
    monkeypatch.setattr(dedup, "_MARKS", 128)  # nearly all keys share a mark with a repeated one
    for result in (got, dedup.keep_first_where_repeated(df, "key", order)):
        assert sorted(result.select("key", "version").collect(), key=str) == expected
