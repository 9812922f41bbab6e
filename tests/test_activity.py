"""Partner deliveries, numbered change batches, parcel scans and customer activity."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_matches, duck_rows, spark_rows
from tierflow.jobs import activity_jobs as jobs
from tierflow.operators.layout import table_detail
from tierflow.operators.snapshots import VersionedTable
from tierflow.plans import change_batches, customer_activity, deliveries, shipping
from tierflow.sources.store import TableStore
from tierflow.streaming.stateful import run_status_counts

LINES = "file_name string, delivered_at timestamp, line_number bigint, line string"
DAY = datetime(2026, 5, 1)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.reload_rewritten_files, deliveries.DELIVERY_CHANGES_SQL),
    (jobs.delivery_times, shipping.DELIVERY_TIMES_SQL),
    (jobs.customer_cohorts, customer_activity.CUSTOMER_COHORTS_SQL)])
def test_jobs_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_unique_customers(spark):
    _, got = spark_rows(jobs.unique_customers_by_period(spark, data_dir("sf0.01")))
    _, exact = duck_rows(data_dir("sf0.01"), customer_activity.UNIQUE_CUSTOMERS_SQL)
    assert [r[:5] for r in got] == [r[:5] for r in exact]
    assert all(abs(g[5] - e[5]) <= (0.05 * e[5] if e[5] >= 20 else 0) for g, e in zip(got, exact))


def test_revenue_gap_adds_up(spark):
    for r in jobs.stream_revenue_gap(spark, data_dir("sf0.001")).collect():
        assert abs(r.batch_revenue + r.missing_key_revenue + r.other_copy_revenue - r.stream_revenue) < 0.03


def test_partner_orders(spark):
    lines = ['{"order_id": "A", "items": [{"quantity": "two", "product_id": "P"}, {"quantity": 3}], "subtotal": 2}',
             " \t", "", "not json", '{"order_id": null}']
    rows = spark.createDataFrame([("f", DAY, i, line) for i, line in enumerate(lines)], LINES)
    a, broken, empty = deliveries.partner_orders(rows).orderBy("line_number").collect()
    assert (a.order_id, a.subtotal, [i.quantity for i in a["items"]], a["items"][0].product_id) == ("A", 2.0, [None, 3], "P")
    assert [tuple(r) for r in a.rescued] == [("items[0].quantity", "two")] and a.broken_line is None
    assert (broken.broken_line, broken.order_id, broken.rescued) == ("not json", None, [])
    assert (empty.broken_line, empty.order_id, empty.rescued) == (None, None, [])


def test_delivery_changes(spark):
    loads = {0: ["a", "b", "b", ""], 1: ["b", "c", "a "], 2: ["c", "a ", "b"]}
    rows = [("f", DAY + timedelta(d), i, x) for d, lines in loads.items() for i, x in enumerate(lines)]
    frame = spark.createDataFrame([*rows, ("once", DAY, 1, "a")], LINES)
    got = {((r.delivered_at - DAY).days, r.line, r.change) for r in deliveries.delivery_changes(frame).collect()}
    assert got == {(1, "a", "removed"), (1, "", "removed"), (1, "b", "kept"), (1, "c", "added"), (1, "a ", "added"),
                   (2, "b", "kept"), (2, "c", "kept"), (2, "a ", "kept")}
    assert sorted(r.line for r in deliveries.last_deliveries(frame).collect()) == ["a", "a ", "b", "c"]


STATE = ("order_id string, customer_id string, order_date timestamp, status string, payment_method string, "
         "total_amount double, shipping_state string, updated_at timestamp")


def one_by_one(orders, feed):
    """Merge deliveries one after the other in plain Python."""
    silver = {o[0]: o[5] for o in orders}
    mark, seen, report = {o[0]: o[7] for o in orders}, set(), []
    for delivery in sorted({r[:2] for r in feed}):
        rows = [r for r in feed if r[:2] == delivery]
        done = {"inserted": 0, "updated": 0, "deleted": 0}
        if delivery[1] not in seen:
            latest = {}
            for r in rows:
                rank = (r[10], r[9], -1e9 if r[7] is None else r[7])
                if r[2] is not None and (r[2] not in latest or rank > latest[r[2]][0]):
                    latest[r[2]] = rank, r
            for order, ((at, kind, _), r) in latest.items():
                if order not in mark or at > mark[order]:
                    if kind == "upsert":
                        done["updated" if order in silver else "inserted"] += 1
                        silver[order] = r[7]
                    elif order in silver:
                        done["deleted"] += 1
                        del silver[order]
                    mark[order] = at
        report.append((*delivery, "repeated" if delivery[1] in seen else "merged", *done.values(),
                       len(rows) - sum(done.values()), len(silver), round(sum(v or 0 for v in silver.values()), 2)))
        seen.add(delivery[1])
    return report, silver


def test_change_batches(spark, scratch):
    rng = random.Random(4)
    orders = [(f"O{i}", "C", DAY, "new", "card", i + 0.5, "NY", DAY + timedelta(hours=5)) for i in range(12)]
    feed = []
    for delivery, batch in enumerate([1, 2, 3, 2, 4, 5, 1, 6], 1):
        for _ in range(25):
            order = rng.choice([None, *(f"O{i}" for i in range(20))])
            feed.append((delivery, batch, order, "C", DAY, "paid", "card", rng.choice([None, 1.25, 3.5, 8.0]), "NY",
                         rng.choice(["upsert", "upsert", "delete"]), DAY + timedelta(hours=delivery + rng.randint(0, 6))))
    schema = ("delivery_no bigint, batch_id bigint, " + STATE.replace("updated_at", "change_type string, updated_at"))
    start = spark.createDataFrame(orders, STATE)
    expected, silver = one_by_one(orders, feed)
    store = TableStore(scratch)
    for known in (3, 8, 8):  # two runs over a growing feed, then one with nothing new
        part = spark.createDataFrame([r for r in feed if r[0] <= known], schema)
        record = change_batches.merge_new_batches(spark, part, start, store)
        assert sorted(map(tuple, record.drop("run", "state").collect())) == expected[:known]
    left = change_batches.merged_orders(spark, store).filter("not deleted").collect()
    assert {r.order_id: r.total_amount for r in left} == silver and len(left) == len(silver)


def test_a_failed_write_does_not_hinder_the_next(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/orders")
    table.write(spark.range(3))
    with pytest.raises(Exception):
        table.write(spark.range(9).select(F.raise_error(F.lit("lost")).cast("int").alias("id")))
    assert table.write(spark.range(5)) == 1
    assert (table.read(0).count(), table.read().count()) == (3, 5)


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_running_counts_survive_a_restart(spark, scratch, mode):
    for new_rows in (True, True, False):
        if new_rows:
            spark.createDataFrame([("new", 1.25), ("new", None), (None, None)], "status string, total_amount double") \
                .coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        files = len(list(Path(scratch).glob("in/*.parquet")))
        stream = spark.readStream.schema("status string, total_amount double").parquet(f"{scratch}/in")
        got = run_status_counts(spark, stream, f"{scratch}/ck", mode)
        assert {tuple(r) for r in got.collect()} == {("new", 2 * files, 1.25 * files), (None, files, None)}


def test_table_detail_below_a_folder_with_an_underscore(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/_jobs/table")
    assert table_detail(spark, f"{scratch}/_jobs/table").first().num_files == 3
