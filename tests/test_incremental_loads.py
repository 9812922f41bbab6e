"""Loads of single days leave the same rows as a full rebuild."""

import datetime as dt

from pyspark.sql import functions as F

from tierflow.jobs import table_jobs
from tierflow.session import new_run_root
from tierflow.streaming.runner import observed, run_to_sink

RAW = ("order_id string, customer_id string, order_date string, status string, payment_method string, "
       "shipping_address struct<street:string,city:string,state:string,zip_code:string>, "
       "items array<struct<product_id:string,quantity:bigint,unit_price:double,discount_pct:double,"
       "line_total:double>>, subtotal double, tax_amount double, shipping_cost double, "
       "total_amount double, promo_code string, _ingest_timestamp timestamp, "
       "_input_file_name string, _datasource string, _rescued_data string")


def _order(order_id, day, landed):
    """One made-up order record of 10.00 with a single line."""
    return (order_id, "CUST-1", f"{day}T10:00:00", "completed", "paypal", ("1 Elm St", "Troy", "NY", "12180"),
            [("PROD-1", 1, 10.0, 0.0, 10.0)], 10.0, 0.0, 0.0, 10.0, None,
            dt.datetime.fromisoformat(landed), f"{landed}.json", "orders", None)


FIRST = [_order("A", "2026-06-14", "2026-06-15"), _order("B", "2026-06-13", "2026-06-15")]
#: A later record moves order A to the next day, which empties its first day.
MOVED = FIRST + [_order("A", "2026-06-15", "2026-06-16")]


def _days(df):
    return sorted((r["order_id"], str(r["order_day"])) for r in df.collect())


def test_loading_an_emptied_day_removes_its_rows(spark):
    path = f"{new_run_root(spark, 'emptied')}/orders"
    table_jobs.load_orders(spark, spark.createDataFrame(FIRST, RAW), path, "full", "2026-06-14")
    table_jobs.load_orders(spark, spark.createDataFrame(MOVED, RAW), path, "incremental", "2026-06-14")
    assert _days(spark.read.parquet(path)) == [("B", "2026-06-13")]


def test_metrics_cover_more_batches_than_spark_reports(spark):
    root = new_run_root(spark, "reports")
    spark.range(60, numPartitions=6).write.parquet(f"{root}/in")
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, 2)
    try:
        stream = (spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
                       .parquet(f"{root}/in").observe("seen", F.count(F.lit(1)).alias("rows")))
        assert observed(run_to_sink(stream, f"{root}/out", f"{root}/ck"), "seen") == {"rows": 60}
        assert spark.conf.get(key) == "2"
    finally:
        spark.conf.set(key, before)
