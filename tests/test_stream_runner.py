"""File streams: rerun adds nothing, a new file is read once, other triggers
and table sinks work."""

import uuid

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierflow.session import new_run_root
from tierflow.streaming.runner import read_sink, run_to_sink


def test_other_triggers_and_table_sink(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").select("order_id")
    root = new_run_root(spark, "runner")
    raw.write.parquet(f"{root}/src")
    s = spark.readStream.schema(raw.schema).parquet(f"{root}/src")
    run_to_sink(s, f"{root}/timed", f"{root}/ck1", trigger={"processingTime": "1 second"})
    assert spark.read.parquet(f"{root}/timed").count() == raw.count()
    run_to_sink(s, f"{root}/once", f"{root}/ck2", trigger={"once": True})
    assert spark.read.parquet(f"{root}/once").count() == raw.count()
    name = "orders_stream_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE TABLE {name} (order_id STRING) USING parquet LOCATION '{root}/tbl'")
    run_to_sink(s, "", f"{root}/ck3", table_name=name)
    assert spark.table(name).count() == raw.count()
    spark.sql(f"DROP TABLE {name}")


def test_stateful_streams_survive_restart(spark):
    from tierflow.streaming import stateful
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_orders.parquet")
    root = new_run_root(spark, "stateful")
    cut = raw.agg(F.expr("percentile_approx(_ingest_timestamp, 0.5)")).first()[0]
    early, late = raw.filter(F.col("_ingest_timestamp") <= cut), raw.filter(F.col("_ingest_timestamp") > cut)
    early.write.parquet(f"{root}/src/1")
    src = lambda: spark.readStream.schema(raw.schema).parquet(f"{root}/src/*")

    def run():
        run_to_sink(stateful.dedup_first_seen(src()), f"{root}/dedup", f"{root}/ck_dedup")
        return stateful.run_status_counts(spark, src(), f"{root}/ck_counts")

    run()
    late.write.parquet(f"{root}/src/2")
    counts = {r["status"]: r["orders"] for r in run().collect()}
    expected = {r["status"]: r["n"] for r in raw.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == expected
    dedup = read_sink(spark, f"{root}/dedup")
    assert dedup.count() == dedup.select("order_id").distinct().count() == \
        raw.filter(F.col("order_id").isNotNull()).select("order_id").distinct().count()
