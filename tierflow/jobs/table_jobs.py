"""Jobs that change stored tables: merges, versioned writes, partition
overwrites, schema-checked appends and layout maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs.common import run_store, table
from tierflow.operators import layout
from tierflow.operators.snapshots import VersionedTable
from tierflow.plans import changes, gold, order_insights, silver
from tierflow.plans.silver import DEFAULT_AS_OF
from tierflow.session import new_run_root
from tierflow.sources import sinks

SNAPSHOT_COLUMNS = changes.TABLE_COLUMNS[:-1]


def _orders(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> DataFrame:
    raw = table(spark, folder, "raw_orders") if raw is None else raw
    return silver.orders_from_survivors(
        silver.surviving_raw_orders(raw, DEFAULT_AS_OF, stable_lines=False))


def _target(spark, folder):
    return changes.silver_target(_orders(spark, folder))


def _upserts(spark, folder):
    return changes.latest_changes(table(spark, folder, "order_updates"), "upsert")


def upsert_orders(spark, folder):
    """Upsert the change feed into a versioned silver orders table."""
    t = VersionedTable(spark, new_run_root(spark, "orders"))
    t.write(_target(spark, folder), "WRITE")
    t.write(changes.upsert_orders(t.read(0), _upserts(spark, folder)), "MERGE")
    return t.read()


def merge_newer_status(spark, folder):
    """Update status and total only from changes with a later order date."""
    return changes.merge_newer_status(_target(spark, folder), _upserts(spark, folder))


def merge_changed_only(spark, folder):
    """Update status and total only where they differ."""
    return changes.merge_changed_only(_target(spark, folder), _upserts(spark, folder))


def merge_newer_wins(spark, folder):
    """Replace an order only with a strictly newer change."""
    return changes.merge_newer_wins(_target(spark, folder), _upserts(spark, folder))


def insert_new_orders(spark, folder):
    """Insert changes for unseen order ids only."""
    return changes.insert_new_orders(_target(spark, folder), _upserts(spark, folder))


def delete_orders(spark, folder):
    """Remove orders named by delete changes."""
    return changes.delete_orders(_target(spark, folder), table(spark, folder, "order_updates"))


def apply_order_changes(spark, folder):
    """Apply the latest change per order: delete, replace or insert."""
    return changes.apply_order_changes(_target(spark, folder),
                                       table(spark, folder, "order_updates"))


def update_delete_where(spark, folder):
    """Normalise status text and delete zero-total orders, as a new version."""
    t = VersionedTable(spark, new_run_root(spark, "orders"))
    t.write(_target(spark, folder), "WRITE")
    t.write(changes.normalize_status_and_drop_zero(t.read(0)), "UPDATE")
    return t.read()


# ------------------------------------------------------------- snapshots

def build_order_versions(spark: SparkSession, folder: str, restore: bool = False
                         ) -> VersionedTable:
    """Version 0: cleaned orders; 1: change feed upserted; 2: deletes applied;
    3 (``restore``): version 0 restored."""
    t = VersionedTable(spark, new_run_root(spark, "orders_versions"))
    updates = table(spark, folder, "order_updates")
    t.write(_target(spark, folder).select(*SNAPSHOT_COLUMNS), "WRITE")
    upserts = changes.latest_changes(updates, "upsert").withColumn("updated_at", F.lit(None))
    t.write(changes.upsert_orders(t.read(0).withColumn("updated_at", F.lit(None)), upserts)
            .select(*SNAPSHOT_COLUMNS), "MERGE")
    t.write(changes.delete_orders(t.read(1), updates).select(*SNAPSHOT_COLUMNS), "DELETE")
    if restore:
        t.restore(0)
    return t


def snapshot_by_version(spark, folder, version: int = 0):
    """Read a version of the versioned silver orders table."""
    return build_order_versions(spark, folder).read(version)


def snapshot_by_time(spark, folder, timestamp: str | None = None):
    """The state at ``timestamp``; by default the commit time of version 1."""
    t = build_order_versions(spark, folder)
    if timestamp is None:
        timestamp = str(t.history().filter(F.col("version") == 1)
                        .select(F.date_format("commit_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
                        .first()[0])
    return t.read_at(timestamp)


def snapshot_history(spark, folder):
    """History of the versioned silver orders table after a restore."""
    return build_order_versions(spark, folder, restore=True).history()


def snapshot_restore(spark, folder, version: int = 0):
    """Restore version 0 as a new version and read it."""
    t = build_order_versions(spark, folder)
    t.restore(version)
    return t.read()


def snapshot_retention(spark, folder, hours_after_last_commit: float = 169.0,
                       retain_hours: float = 168, dry_run: bool = False):
    """Expire superseded versions as seen ``hours_after_last_commit`` after
    the last commit."""
    t = build_order_versions(spark, folder)
    last = t.history().agg(F.max("commit_time").alias("c")).select(
        F.date_format(F.col("c") + F.make_dt_interval(
            secs=F.lit(hours_after_last_commit * 3600)), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return t.vacuum(now=last, retain_hours=retain_hours, dry_run=dry_run)


# ------------------------------------------------------------ partitions

PARTITIONED_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def write_orders_partitioned(spark, folder, since: str = "2026-06-15"):
    """Write by order day, then overwrite only the days of a later batch."""
    path = new_run_root(spark, "orders_by_day")
    orders = _orders(spark, folder).withColumn("order_day", F.to_date("order_date"))
    sinks.write_partitioned(orders.select(*PARTITIONED_COLUMNS, "order_day"), path,
                            ["order_day"])
    later = orders.filter(F.col("_ingest_timestamp") >= F.to_timestamp(F.lit(since)))
    sinks.overwrite_partitions(later.select(*PARTITIONED_COLUMNS, "order_day"), path,
                               ["order_day"])
    return spark.read.parquet(path).select(*PARTITIONED_COLUMNS, "order_day")


LOAD_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount",
                "shipping_state"]


def load_orders(spark: SparkSession, raw: DataFrame, path: str, mode: str,
                process_date: str, as_of: str | None = DEFAULT_AS_OF) -> None:
    """Full refresh, or replace one processing day's partition (rerunnable)."""
    orders = (silver.orders_from_survivors(
                  silver.surviving_raw_orders(raw, as_of, stable_lines=False))
              .withColumn("order_day", F.to_date("order_date"))
              .select(*LOAD_COLUMNS, "order_day"))
    if mode == "full":
        sinks.write_partitioned(orders, path, ["order_day"])
    elif mode == "incremental":
        day = orders.filter(F.col("order_day") == F.to_date(F.lit(process_date)))
        sinks.overwrite_partition(day, path, "order_day", process_date)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def load_by_mode(spark, folder, process_date: str = "2026-06-15", runs: int = 2):
    """Start from the orders landed before ``process_date``, then run the
    incremental load of that day ``runs`` times."""
    raw = table(spark, folder, "raw_orders")
    path = new_run_root(spark, "orders_load")
    load_orders(spark, raw.filter(F.col("_ingest_timestamp") < F.to_timestamp(F.lit(process_date))),
                path, "full", process_date)
    for _ in range(runs):
        load_orders(spark, raw, path, "incremental", process_date)
    return spark.read.parquet(path).select(*LOAD_COLUMNS, "order_day")


def append_with_schema_check(spark, folder):
    """Refuse the change feed without schema merging, then append it with."""
    path = new_run_root(spark, "orders_append")
    _target(spark, folder).select(*SNAPSHOT_COLUMNS).write.parquet(path)
    batch = table(spark, folder, "order_updates")
    try:
        sinks.append_checked(spark, path, batch, ["order_id"], merge_schema=False)
        raise AssertionError("append without schema merging should have been refused")
    except sinks.SchemaMismatch:
        pass
    merged, _rejected = sinks.append_checked(spark, path, batch, ["order_id"], merge_schema=True)
    return merged.select(*SNAPSHOT_COLUMNS, "change_type", "updated_at")


# ---------------------------------------------------------------- layout

#: About 128 MB of the clustered columns.
ROWS_PER_FILE = 4_000_000


def cluster_zorder(spark, folder, n_files: int = 16):
    """Rewrite cleaned orders clustered on order date and customer, into at least
    ``n_files`` files, and record the ranges of each file."""
    path = new_run_root(spark, "orders_zorder")
    orders = _orders(spark, folder).select("order_id", "customer_id", "order_date",
                                           "total_amount").persist()
    try:
        n_files = max(n_files, -(-orders.count() // ROWS_PER_FILE))
        layout.write_clustered(orders, path, ["order_date", "customer_id"], n_files)
    finally:
        orders.unpersist()
    return spark.read.parquet(path)


def table_detail(spark, folder):
    """Write silver orders and describe the stored table."""
    store = run_store(spark, "silver")
    store.write(_orders(spark, folder), "silver", "cleaned_orders")
    return layout.table_detail(spark, store.path("silver", "cleaned_orders"), "cleaned_orders")


def file_skipping_stats(spark, folder, lo: str = "2026-05-01", hi: str = "2026-05-08"):
    """Per source file date range and whether it can hold dates of a range."""
    from tierflow.plans.layout_reports import file_skipping_stats as stats
    return stats(table(spark, folder, "raw_orders"), lo, hi)


def create_layer_tables(spark, folder):
    """Create the layer schemas and tables, load them from the landed tables
    (bronze orders as an external table), and list them."""
    from tierflow.plans.catalog import LayerCatalog
    root = new_run_root(spark, "catalog")
    cat = LayerCatalog(spark, root, prefix="shop_" + root.rsplit("-", 1)[-1])
    cat.create_schemas()
    cat.create_managed_tables()
    external = f"{root}/external/raw_orders"
    table(spark, folder, "raw_orders").write.parquet(external)
    cat.register_external("bronze", "raw_orders", external, "Landed order records")
    orders = silver.with_run_stamp(_orders(spark, folder))
    cat.load("silver", "cleaned_orders", orders)
    cat.load("silver", "cleaned_customers",
             silver.clean_customers(table(spark, folder, "raw_customers")))
    cat.load("gold", "daily_revenue", gold.daily_revenue(_orders(spark, folder)))
    return cat.tables()


def ingest_lag_profile(spark, folder):
    """Per landed file: rows ingested late, rows dated after their ingestion,
    and the largest and average lag in days."""
    from tierflow.plans.layout_reports import ingest_lag_profile as profile
    return profile(table(spark, folder, "raw_orders"))


# ----------------------------------------------------------- corrections

def snapshot_diff(spark, folder, from_version: int = 0, to_version: int = 2):
    """Orders that differ between two versions of the silver orders table."""
    versions = build_order_versions(spark, folder)
    return order_insights.order_differences(versions.read(from_version), versions.read(to_version))


def restate_daily_revenue(spark, folder):
    """Correct silver orders from the change feed, refresh gold daily revenue
    and report how each day changed."""
    store = run_store(spark, "restated")
    store.write(_target(spark, folder), "silver", "orders_before")
    before = store.read(spark, "silver", "orders_before")
    store.write(changes.apply_order_changes(before, table(spark, folder, "order_updates")),
                "silver", "cleaned_orders")
    after = store.read(spark, "silver", "cleaned_orders")
    store.write(gold.daily_revenue(after.filter("order_date is not null")), "gold", "daily_revenue")
    return order_insights.restated_revenue(before, after)
