import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierflow.jobs import table_jobs as tj
from tierflow.operators import layout
from tierflow.operators.snapshots import VersionNotAvailable
from tierflow.plans import changes as ch

SCALES = ["sf0.001", "odd"]


def test_snapshot_history_and_retention(spark):
    folder = data_dir("sf0.001")
    t = tj.build_order_versions(spark, folder, restore=True)
    hist = t.history().orderBy("version").collect()
    assert [r["operation"] for r in hist] == ["WRITE", "MERGE", "DELETE", "RESTORE"]
    assert [r["version"] for r in hist] == [0, 1, 2, 3]
    times = [r["commit_time"] for r in hist]
    assert times == sorted(times)
    assert hist[3]["row_count"] == hist[0]["row_count"] == t.read(0).count()
    with pytest.raises(ValueError):
        t.expired_versions(retain_hours=1)
    # With the override a short retention is allowed; right after the commits
    # nothing is older than one hour yet.
    assert t.expired_versions(retain_hours=1, allow_short_retention=True).count() == 0
    with pytest.raises(VersionNotAvailable):
        t.read(7)
    with pytest.raises(VersionNotAvailable):
        t.read_at("2000-01-01 00:00:00")
    later = "2100-01-01 00:00:00"
    listed = t.vacuum(now=later, dry_run=True).orderBy("version").collect()
    assert [r["version"] for r in listed] == [0, 1, 2]
    assert t.read(0).count() == hist[0]["row_count"]
    t.vacuum(now=later, dry_run=False)
    for v in (0, 1, 2):
        with pytest.raises(VersionNotAvailable):
            t.read(v)
    assert t.read(3).count() == hist[3]["row_count"]
    assert t.history().count() == 4


def test_merge_newer_status_updates_only_later_dates(spark):
    folder = data_dir("sf0.001")
    target = tj._target(spark, folder)
    changes = tj._upserts(spark, folder)
    stamp = F.to_timestamp(F.lit("2030-01-01 00:00:00"))
    out = ch.merge_newer_status(target, changes, stamp)
    assert out.count() == target.count() + changes.join(target, "order_id", "left_anti").count()
    t = target.alias("t")
    s = changes.alias("s")
    later = (t.join(s, "order_id").filter(F.col("s.order_date") > F.col("t.order_date"))
              .select("order_id", F.col("s.status").alias("es"), F.col("s.total_amount").alias("et")))
    got = out.join(later, "order_id")
    assert got.filter((F.col("updated_at") != stamp) | ~F.col("status").eqNullSafe(F.col("es"))
                      | ~F.col("total_amount").eqNullSafe(F.col("et"))).count() == 0
    assert out.filter(F.col("updated_at") == stamp).count() == later.count()


def test_layer_catalog_managed_and_external(spark):
    import os
    from tierflow.plans.catalog import LayerCatalog
    from tierflow.session import new_run_root
    listing = {r["table_name"]: r for r in tj.create_layer_tables(spark, data_dir("sf0.001")).collect()}
    assert set(listing) == {"raw_orders", "cleaned_orders", "cleaned_customers", "daily_revenue"}
    assert listing["raw_orders"]["table_type"] == "EXTERNAL"
    assert listing["cleaned_orders"]["table_type"] == "MANAGED"
    assert listing["cleaned_orders"]["num_rows"] > 0
    root = new_run_root(spark, "catalog_drop")
    cat = LayerCatalog(spark, root, prefix="droptest_" + root.rsplit("-", 1)[-1])
    cat.create_schemas()
    cat.create_managed_tables()
    ext = f"{root}/ext"
    spark.range(5).write.parquet(ext)
    cat.register_external("bronze", "numbers", ext)
    cat.drop("bronze", "numbers")
    assert spark.read.parquet(ext).count() == 5
    import datetime as dt
    schema = spark.table(f"{cat.schema('gold')}.daily_revenue").schema
    cat.load("gold", "daily_revenue",
             spark.createDataFrame([(dt.date(2026, 4, 1), 1, 1, 10.0, 10.0, 10.0, 10.0)], schema))
    assert spark.table(f"{cat.schema('gold')}.daily_revenue").count() == 1
    managed_loc = f"{root}/gold/daily_revenue"
    cat.drop("gold", "daily_revenue")
    assert not os.path.exists(managed_loc.replace("file:", ""))
    cat.drop_schemas()


def test_zorder_narrows_file_ranges(spark):
    from tierflow.operators import layout
    from tierflow.session import new_run_root
    folder = data_dir("sf0.01")
    clustered = tj.cluster_zorder(spark, folder, n_files=16)
    orders = tj._orders(spark, folder).select("order_id", "customer_id", "order_date",
                                              "total_amount")
    assert sorted(map(tuple, clustered.collect())) == sorted(map(tuple, orders.collect()))
    plain_path = new_run_root(spark, "plain")
    orders.repartition(16).write.parquet(plain_path)
    zpath = clustered.inputFiles()[0].rsplit("/", 1)[0]
    cols = ["order_date", "customer_id"]
    z = layout.file_ranges(spark, zpath, cols)
    p = layout.file_ranges(spark, plain_path, cols)
    lo, hi = "CUST-000000100", "CUST-000000120"
    assert layout.files_touched(z, "customer_id", lo, hi) < layout.files_touched(p, "customer_id", lo, hi)
    d_lo, d_hi = "2026-05-01 00:00:00", "2026-05-03 00:00:00"
    assert layout.files_touched(z, "order_date", d_lo, d_hi) < \
        layout.files_touched(p, "order_date", d_lo, d_hi)


def test_compaction_file_count_law(spark):
    import math
    from tierflow.operators import layout
    from tierflow.session import new_run_root
    root = new_run_root(spark, "compact_law")
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_orders.parquet")
    raw.repartition(40).write.parquet(f"{root}/small")
    target = 256 * 1024
    stats = layout.compact(spark, f"{root}/small", f"{root}/big", target_bytes=target)
    assert stats["files_before"] == 40
    assert stats["files_after"] <= math.ceil(stats["total_bytes"] / target)
    assert stats["files_after"] < stats["files_before"]
    cols = ["order_id", "_input_file_name", "total_amount", "order_date"]
    a = sorted(map(tuple, spark.read.parquet(f"{root}/big").select(*cols).collect()), key=str)
    b = sorted(map(tuple, raw.select(*cols).collect()), key=str)
    assert a == b


def test_clustered_reads_open_only_files_in_range(spark, scratch):
    rows = spark.range(4000).select("id", (F.col("id") % 97).alias("customer"),
                                    F.when(F.col("id") % 50 > 0, F.col("id") * 7 % 1000).alias("day"))
    path = f"{scratch}/clustered"
    layout.write_clustered(rows, path, ["day", "customer"], 16)
    found = layout.read_clustered(spark, path, "day", 100, 120)
    assert sorted(found.collect()) == sorted(rows.filter("day >= 100 and day <= 120").collect())
    assert len(found.inputFiles()) < len(spark.read.parquet(path).inputFiles())
    assert layout.read_clustered(spark, path, "day", 5000, 6000).count() == 0
    assert spark.read.parquet(path).count() == 4000


def test_compaction_merges_whole_files(spark, tmp_path):
    """Rows that lie together stay together, as they are not shuffled."""
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.range(0, 3200, 1, 32).write.parquet(f"{tmp_path}/small")
    size = sum(r["file_size"] for r in layout.file_sizes(spark, f"{tmp_path}/small").collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", size // 16)
    try:
        stats = layout.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large", target_bytes=size // 2 + 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert stats["files_before"] == 32 and stats["files_after"] == 2
    ids = [r["id"] for r in spark.read.parquet(f"{tmp_path}/large").collect()]
    assert sorted(ids) == list(range(3200))
    assert sum(b != a + 1 for a, b in zip(ids, ids[1:])) < 32
