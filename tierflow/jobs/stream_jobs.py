"""Streaming jobs over the landed tables read as file streams."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs.common import prepare, table
from tierflow.operators.quality import DROP, quarantine
from tierflow.operators.snapshots import VersionedTable
from tierflow.plans import changes, silver
from tierflow.plans.silver import DEFAULT_AS_OF
from tierflow.session import new_run_root
from tierflow.sources.store import TableStore
from tierflow.streaming import silver_streams as ss
from tierflow.streaming import overdue, stateful
from tierflow.streaming.runner import observed, read_sink, run_to_sink, stream_source_path

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream (directory or single Parquet file)."""
    prepare(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _record_metrics(spark: SparkSession, root: str, dataset: str, rules, metrics: dict) -> None:
    rows = [(dataset, r.name, r.action, int(metrics.get("rows", 0)) - int(metrics.get(r.name, 0)),
             int(metrics.get(r.name, 0))) for r in rules]
    (spark.createDataFrame(rows, "dataset string, rule string, action string, passed long, "
                                 "failed long")
          .write.mode("append").parquet(f"{root}/_quality"))


def _run_orders(spark, folder, root) -> str:
    sink = f"{root}/silver/orders"
    progress = run_to_sink(ss.silver_orders(read_stream(spark, folder, "raw_orders"),
                                            DEFAULT_AS_OF),
                           sink, f"{root}/_checkpoints/silver_orders")
    _record_metrics(spark, root, ss.ORDERS_DATASET, ss.order_rules(DEFAULT_AS_OF),
                    observed(progress, ss.ORDERS_DATASET))
    return sink


def _run_items(spark, folder, root) -> str:
    sink = f"{root}/silver/items"
    progress = run_to_sink(ss.silver_items(read_stream(spark, folder, "raw_orders")),
                           sink, f"{root}/_checkpoints/silver_items")
    _record_metrics(spark, root, ss.ITEMS_DATASET, ss.item_rules(),
                    observed(progress, ss.ITEMS_DATASET))
    return sink


def _run_customers(spark, folder, root) -> str:
    sink = f"{root}/silver/customers"
    progress = run_to_sink(ss.silver_customers(read_stream(spark, folder, "raw_customers")),
                           sink, f"{root}/_checkpoints/silver_customers")
    _record_metrics(spark, root, ss.CUSTOMERS_DATASET, ss.customer_rules(),
                    observed(progress, ss.CUSTOMERS_DATASET))
    return sink


def stream_clean_orders(spark, folder):
    """Stream landed orders into streaming silver orders; return the sink."""
    return read_sink(spark, _run_orders(spark, folder, new_run_root(spark, "stream")))


def stream_order_items(spark, folder):
    """Stream every landed order's items into streaming silver lines."""
    return read_sink(spark, _run_items(spark, folder, new_run_root(spark, "stream")))


def stream_clean_customers(spark, folder):
    """Stream landed customers into streaming silver customers (fails on a NULL id)."""
    return read_sink(spark, _run_customers(spark, folder, new_run_root(spark, "stream")))


def stream_quality_metrics(spark, folder):
    """Passed and failed counts per rule of the streaming silver orders and lines."""
    root = new_run_root(spark, "stream")
    _run_orders(spark, folder, root)
    _run_items(spark, folder, root)
    return spark.read.parquet(f"{root}/_quality")


def _materialize(spark, root, name, df):
    path = f"{root}/gold/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_daily_revenue(spark, folder):
    """Daily revenue recomputed over streaming silver orders."""
    root = new_run_root(spark, "stream")
    orders = read_sink(spark, _run_orders(spark, folder, root))
    return _materialize(spark, root, "daily_revenue", ss.daily_revenue_view(orders))


def stream_top_products(spark, folder):
    """Product metrics over streaming silver lines joined to streaming silver orders."""
    root = new_run_root(spark, "stream")
    orders = read_sink(spark, _run_orders(spark, folder, root))
    items = read_sink(spark, _run_items(spark, folder, root))
    return _materialize(spark, root, "top_products", ss.top_products_view(items, orders))


def stream_regional_sales(spark, folder):
    """Regional sales over streaming silver orders and customers."""
    root = new_run_root(spark, "stream")
    orders = read_sink(spark, _run_orders(spark, folder, root))
    customers = read_sink(spark, _run_customers(spark, folder, root))
    return _materialize(spark, root, "regional_sales", ss.regional_sales_view(orders, customers))


QUARANTINE_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount",
                      "_input_file_name", "failed_rules"]


def quarantine_orders(spark, folder):
    """Valid rows to streaming silver, rejected rows with reasons to a
    quarantine table; returns the quarantine."""
    root = new_run_root(spark, "stream")
    _run_orders(spark, folder, root)
    raw = read_stream(spark, folder, "raw_orders").withColumn("_landed_date", F.col("order_date"))
    rules = [r for r in ss.order_rules(DEFAULT_AS_OF) if r.action == DROP]
    _valid, rejected = quarantine(ss.typed_orders(raw), rules)
    out = rejected.select("order_id", "customer_id", F.col("_landed_date").alias("order_date"),
                          "total_amount", "_input_file_name", "failed_rules")
    sink = f"{root}/quarantine/orders"
    run_to_sink(out, sink, f"{root}/_checkpoints/quarantine")
    return read_sink(spark, sink).select(*QUARANTINE_COLUMNS)


def stream_dedup_orders(spark, folder):
    """Stream landed orders keeping the first copy of each order id."""
    root = new_run_root(spark, "stream")
    sink = f"{root}/silver/orders_first_seen"
    run_to_sink(stateful.dedup_first_seen(read_stream(spark, folder, "raw_orders")), sink,
                f"{root}/_checkpoints/dedup")
    return read_sink(spark, sink)


def stream_status_counts(spark, folder, output_mode: str = "complete"):
    root = new_run_root(spark, "stream")
    return stateful.run_status_counts(spark, read_stream(spark, folder, "raw_orders"),
                                      f"{root}/_checkpoints/status_counts", output_mode)


def alert_overdue_orders(spark: SparkSession, folder: str, root: str, as_of: str = DEFAULT_AS_OF,
                         max_hours: float = 72) -> DataFrame:
    """Read what is new in the order and scan streams, record new alerts below ``root``
    and return all that hold.  Later runs on the same ``root`` go on where this one stopped."""
    orders = read_sink(spark, _run_orders(spark, folder, root))
    pickups = overdue.first_pickups(spark, read_stream(spark, folder, "shipment_scans"),
                                    f"{root}/_checkpoints/pickups")
    late = overdue.overdue_orders(orders, pickups, as_of, max_hours)
    return overdue.record_alerts(spark, late, TableStore(root))


def stream_overdue_orders(spark, folder):
    """Orders that no carrier had picked up within three days."""
    return alert_overdue_orders(spark, folder, new_run_root(spark, "stream")).select(
        "order_id", "order_date", "ship_by")


def stream_upsert_orders(spark, folder):
    """Stage the upsert feed micro-batch by micro-batch (exactly once), then
    merge it newer-wins into a new version of silver orders."""
    root = new_run_root(spark, "stream")
    t = VersionedTable(spark, f"{root}/silver/orders")
    orders = silver.orders_from_survivors(
        silver.surviving_raw_orders(table(spark, folder, "raw_orders"), DEFAULT_AS_OF,
                                    stable_lines=False))
    t.write(changes.silver_target(orders), "WRITE")
    feed = read_stream(spark, folder, "order_updates").filter(F.col("change_type") == "upsert")
    staged = stateful.stage_changes(feed, f"{root}/staging/order_updates",
                                    f"{root}/_checkpoints/order_updates")
    t.write(changes.merge_newer_wins(t.read(0), changes.latest_changes(staged, "upsert")),
            "MERGE")
    return t.read()


def run_layers(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring bronze, silver and gold under ``root`` up to date with the landed
    tables in one triggered run; report the outcome of every dataset.

    A layer starts when the one before it has finished.  If a dataset fails,
    the layers after it are skipped and keep their last state.  Checkpoints
    below ``root`` let a later run go on where this one stopped.
    """
    bronze = f"{root}/bronze"

    def land(name: str) -> DataFrame:
        sink = f"{bronze}/{name}.parquet"
        run_to_sink(read_stream(spark, folder, name), sink, f"{root}/_checkpoints/bronze_{name}")
        return read_sink(spark, sink)

    def silver_table(name: str) -> DataFrame:
        return read_sink(spark, f"{root}/silver/{name}")

    layers = {
        "bronze": {f"bronze_{name}": lambda name=name: land(name)
                   for name in ("raw_orders", "raw_customers", "raw_products")},
        "silver": {
            "silver_cleaned_orders": lambda: read_sink(spark, _run_orders(spark, bronze, root)),
            "silver_order_items": lambda: read_sink(spark, _run_items(spark, bronze, root)),
            "silver_cleaned_customers": lambda: read_sink(spark, _run_customers(spark, bronze, root)),
        },
        "gold": {
            "gold_daily_revenue": lambda: _materialize(
                spark, root, "daily_revenue", ss.daily_revenue_view(silver_table("orders"))),
            "gold_top_products": lambda: _materialize(
                spark, root, "top_products",
                ss.top_products_view(silver_table("items"), silver_table("orders"))),
            "gold_regional_sales": lambda: _materialize(
                spark, root, "regional_sales",
                ss.regional_sales_view(silver_table("orders"), silver_table("customers"))),
        },
    }
    report, blocked = [], False
    for layer, datasets in layers.items():
        failed = False
        for dataset, refresh in datasets.items():
            if blocked:
                report.append((layer, dataset, "skipped", None))
                continue
            try:
                report.append((layer, dataset, "completed", refresh().count()))
            except PySparkException as error:
                log.error("%s failed: %s", dataset, error)
                report.append((layer, dataset, "failed", None))
                failed = True
        blocked = blocked or failed
    return spark.createDataFrame(report, "layer string, dataset string, status string, row_count bigint")


def streamed_layers_run(spark, folder):
    """One streaming run from landed records through bronze, silver and gold."""
    return run_layers(prepare(spark), folder, new_run_root(spark, "layers"))
