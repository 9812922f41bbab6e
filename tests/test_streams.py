import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_matches
from tierflow.jobs import stream_jobs as sj
from tierflow.plans import changes as ch

FOLDER = "sf0.001"


def test_stream_dedup_keeps_first_seen(spark):
    folder = data_dir("odd")
    out = sj.stream_dedup_orders(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_orders.parquet").filter(F.col("order_id").isNotNull())
    assert out.count() == raw.select("order_id").distinct().count()
    first = raw.groupBy("order_id").agg(F.min(F.struct("_ingest_timestamp", "_input_file_name"))
                                        .alias("f"))
    joined = out.join(first, "order_id")
    assert joined.filter((F.col("_ingest_timestamp") != F.col("f._ingest_timestamp"))
                         | (F.col("_input_file_name") != F.col("f._input_file_name"))).count() == 0


def test_stream_status_counts(spark):
    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/raw_orders.parquet")
    for mode in ("complete", "update"):
        got = {r["status"]: (r["orders"], r["revenue"]) for r in
               sj.stream_status_counts(spark, folder, mode).collect()}
        exp = raw.groupBy("status").agg(F.count(F.lit(1)).alias("n"),
                                        F.round(F.sum(F.col("total_amount").cast("decimal(24,6)")), 2)
                                        .cast("double").alias("r")).collect()
        assert got == {r["status"]: (r["n"], r["r"]) for r in exp}


def test_stream_upsert_equals_batch_newer_wins(spark):
    folder = data_dir(FOLDER)
    out = sj.stream_upsert_orders(spark, folder)
    assert_matches(out, folder, ch.MERGE_NEWER_WINS_SQL)


def test_stream_customers_fail_on_null_id(spark):
    with pytest.raises(Exception):
        sj.stream_clean_customers(spark, data_dir("odd")).count()
    assert sj.stream_clean_customers(spark, data_dir(FOLDER)).count() == \
        spark.read.parquet(f"{data_dir(FOLDER)}/raw_customers.parquet").count()
