"""Alerts for orders that weren't picked up in time, over streams that go on."""

from datetime import datetime

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches
from tierflow.jobs import stream_jobs
from tierflow.streaming.overdue import OVERDUE_ORDERS_SQL

# Made-up scans: order, status code, time.
SCANS = "order_id string, status_code bigint, scanned_at timestamp, carrier string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overdue_orders_match_reference_sql(spark, scale):
    assert_matches(stream_jobs.stream_overdue_orders(spark, data_dir(scale)), data_dir(scale), OVERDUE_ORDERS_SQL)


def test_alerts_are_written_once_and_late_scans_withdraw_them(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")

    def order(order_id, day, status="completed"):
        row = dict.fromkeys(raw.columns)
        return tuple((row | {"order_id": order_id, "customer_id": "c", "order_date": f"2026-06-{day:02}T00:00:00",
                             "status": status, "total_amount": 5.0, "_datasource": "d", "_input_file_name": "f",
                             "_ingest_timestamp": datetime(2026, 6, 30)}).values())

    def run():
        found = stream_jobs.alert_overdue_orders(spark, f"{scratch}/in", f"{scratch}/out")
        return sorted(r.order_id for r in found.collect())

    land("raw_orders", [order("a", 1), order("a", 1), order("b", 1), order("c", 1), order("d", 29),
                        order("e", 1, "cancelled"), order("f", 1, None), order(None, 1)], raw.schema)
    land("shipment_scans", [("b", 2, datetime(2026, 6, 4), "x"), ("c", 2, datetime(2026, 6, 4, 0, 0, 1), "x"),
                            ("a", 1, datetime(2026, 6, 2), "x"), (None, 2, None, "x")], SCANS)
    assert run() == ["a", "c"]  # b was scanned at the last moment, d isn't due yet
    assert run() == ["a", "c"]
    land("shipment_scans", [("c", 3, datetime(2026, 6, 3), "x")], SCANS)
    land("raw_orders", [order("g", 2)], raw.schema)
    assert run() == ["a", "g"]
    alerts = spark.read.parquet(f"{scratch}/out/alerts/overdue_orders").collect()
    assert sorted(r.order_id for r in alerts) == ["a", "c", "g"]
