"""Physical layout of stored tables: file statistics, compaction, Z-order
clustering and small-file control on append.

File-level facts come from the ``_metadata`` columns of the Parquet source
(``file_path``, ``file_size``), aggregated on the executors; only one row
per file, or per table, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GIB = 1 << 30


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of the table at ``path``: file path and bytes.

    Built from the file listing (the ``binaryFile`` source with its content
    column pruned), so no data page is read.  Folders below ``path`` that start
    with ``_`` (job metadata, staging) are not part of the table.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                    .option("recursiveFileLookup", "true").load(path))
    return (listing.select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))
                   .filter(~F.substr("file_path", F.lit(len(full) + 1)).rlike(r"/_[^/]*/")))


def table_detail(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Format, location, file count and total bytes of a stored table, plus its
    partition columns."""
    df = spark.read.parquet(path)
    part_cols = _partition_columns(spark, path)
    files = file_sizes(spark, path)
    return files.agg(F.count(F.lit(1)).alias("num_files"),
                     F.sum("file_size").alias("size_in_bytes")).select(
        F.lit(name or path.rstrip("/").rsplit("/", 1)[-1]).alias("name"),
        F.lit("parquet").alias("format"), F.lit(path).alias("location"),
        F.col("num_files").cast("long").alias("num_files"),
        F.coalesce(F.col("size_in_bytes"), F.lit(0)).cast("long").alias("size_in_bytes"),
        F.array(*[F.lit(c) for c in part_cols]).cast("array<string>").alias("partition_columns"),
        F.lit(len(df.columns)).alias("num_columns"))


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    cols: list[str] = []
    current = hpath
    while True:
        dirs = [s for s in fs.listStatus(current) if s.isDirectory()
                and "=" in s.getPath().getName() and not s.getPath().getName().startswith("_")]
        if not dirs:
            return cols
        cols.append(dirs[0].getPath().getName().split("=", 1)[0])
        current = dirs[0].getPath()


def compact(spark: SparkSession, source_path: str, target_path: str,
            target_bytes: int = GIB, partition_by: Sequence[str] = ()) -> dict:
    """Rewrite a table into about ``ceil(total bytes / target_bytes)`` files
    at a new location, rows unchanged.  Returns file counts before and after.

    A table is never rewritten in place: Spark refuses to overwrite what it
    reads, and readers of the old location stay consistent.  Whole ranges of files
    are merged without a shuffle where the table has enough of them, so a task reads
    about ``target_bytes``, however large the table is.
    """
    before = file_sizes(spark, source_path).agg(
        F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("b")).first()
    n_before, total = int(before["n"]), int(before["b"] or 0)
    n_files = max(1, min(n_before, math.ceil(total / target_bytes)))
    df = spark.read.parquet(source_path)
    if partition_by:
        out = df.repartition(n_files, *partition_by)
    elif df.rdd.getNumPartitions() >= 8 * n_files:
        out = df.coalesce(n_files)
    else:
        out = df.repartition(n_files)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
    after = file_sizes(spark, target_path).count()
    return {"files_before": n_before, "files_after": int(after), "total_bytes": total,
            "target_files": n_files}


# ----------------------------------------------------------------- Z-order

def _bucket_bounds(sample: list, buckets: int) -> list:
    """``buckets``-quantile boundaries of sorted sample values."""
    values = sorted(v for v in sample if v is not None)
    if not values:
        return []
    bounds = [values[min(len(values) - 1, (i * len(values)) // buckets)]
              for i in range(1, buckets)]
    return sorted(set(bounds))


def _sample(df: DataFrame, cols: Sequence[str], sample_rows: int) -> list:
    """A random sample of the clustering columns (about ``sample_rows`` rows
    reach the driver, from all parts of the table)."""
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    return df.select(*cols).sample(fraction=fraction, seed=17).collect()


def _bucket(col: str, bounds: list) -> Column:
    """Order-preserving bucket id: how many boundaries are <= the value
    (NULLs go to bucket 0)."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.coalesce(F.size(F.filter(arr, lambda b: b <= F.col(col))), F.lit(0))


def z_value(bucket_cols: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket id (Morton order)."""
    k = len(bucket_cols)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(bucket_cols):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + j))
    return z


def zorder(df: DataFrame, cols: Sequence[str], n_files: int, bits: int = 8,
           sample_rows: int = 20_000) -> DataFrame:
    """Arrange rows so that each of ``n_files`` output partitions covers a
    narrow range of every column in ``cols``: order-preserving buckets per
    column (quantiles of one bounded sample), interleaved into a Z-value,
    then range-partitioned and sorted within partitions."""
    buckets = 1 << bits
    sample = _sample(df, cols, sample_rows)
    bucketed = df
    names = []
    for i, c in enumerate(cols):
        name = f"_zb_{c}"
        bucketed = bucketed.withColumn(name, _bucket(c, _bucket_bounds([r[i] for r in sample],
                                                                       buckets)))
        names.append(name)
    z = bucketed.withColumn("_z", z_value([F.col(n) for n in names], bits))
    return (z.repartitionByRange(n_files, "_z").sortWithinPartitions("_z")
             .drop("_z", *names))


def file_ranges(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Per stored file, the min and max of each column (what a reader can use
    to skip files)."""
    df = spark.read.parquet(path)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), *aggs)


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], n_files: int) -> None:
    """Write ``df`` in Z-order, and the ranges of every file beside it in
    ``_ranges``, which readers of the table skip."""
    spark = df.sparkSession
    zorder(df, cols, n_files).write.parquet(path)
    file_ranges(spark, path, cols).write.parquet(f"{path}/_ranges")


def read_clustered(spark: SparkSession, path: str, col: str, lo, hi) -> DataFrame:
    """Rows of a clustered table with ``col`` from ``lo`` to ``hi``, both included.

    Only files whose recorded range meets these bounds are opened, or even listed;
    their names, one per file, pass through the driver.
    """
    ranges = spark.read.parquet(f"{path}/_ranges")
    files = [r["file_path"] for r in ranges.filter(
        (F.col(f"min_{col}") <= F.lit(hi)) & (F.col(f"max_{col}") >= F.lit(lo))).collect()]
    schema = spark.read.parquet(path).schema
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def files_touched(ranges: DataFrame, col: str, lo, hi) -> int:
    """How many files may hold values of ``col`` in ``[lo, hi]``."""
    return ranges.filter((F.col(f"min_{col}") <= F.lit(hi))
                         & (F.col(f"max_{col}") >= F.lit(lo))).count()


# ------------------------------------------------------------ small files

def small_files(spark: SparkSession, path: str, threshold_bytes: int) -> DataFrame:
    return file_sizes(spark, path).filter(F.col("file_size") < threshold_bytes)


def optimized_write(df: DataFrame, path: str, mode: str = "append",
                    max_records_per_file: int | None = None) -> None:
    """Write with a rebalance: adaptive execution merges small shuffle
    partitions into files of about its advisory size instead of one file per
    input partition."""
    writer = df.hint("rebalance").write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def compact_small_files(spark: SparkSession, path: str, threshold_bytes: int,
                        min_files: int) -> int:
    """If at least ``min_files`` files are below ``threshold_bytes``, rewrite
    those files into one and delete them.  Returns the number of files
    compacted (0 when below the trigger).  Only the files read here, which
    this job wrote, are removed."""
    small = [r["file_path"] for r in small_files(spark, path, threshold_bytes).collect()]
    if len(small) < min_files:
        return 0
    staging = f"{path.rstrip('/')}/_compacting"
    spark.read.parquet(*small).coalesce(1).write.mode("overwrite").parquet(staging)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    stage = jvm.org.apache.hadoop.fs.Path(staging)
    fs = stage.getFileSystem(conf)
    for status in fs.listStatus(stage):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{path}/compacted-{name}"))
    for f in small:
        p = jvm.org.apache.hadoop.fs.Path(f)
        p.getFileSystem(conf).delete(p, False)
    fs.delete(stage, True)
    return len(small)


# ------------------------------------------------------- table properties

OPTIMIZE_WRITE = "tierflow.optimizeWrite"
AUTO_COMPACT = "tierflow.autoCompact"
SMALL_FILE_BYTES = "tierflow.autoCompact.smallFileBytes"
MIN_SMALL_FILES = "tierflow.autoCompact.minFiles"


def create_layout_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                        properties: dict[str, str]) -> None:
    """Register an external Parquet table with layout properties."""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{path}'"
              + (f" TBLPROPERTIES ({props})" if props else ""))


def table_properties(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SHOW TBLPROPERTIES {name}")


def append_with_layout(spark: SparkSession, name: str, df: DataFrame) -> int:
    """Append ``df`` to table ``name`` following its layout properties:
    rebalanced (optimized) writing, then compaction once enough small files
    accumulate.  Returns how many files were compacted."""
    props = {r["key"]: r["value"] for r in table_properties(spark, name).collect()}
    path = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(
        F.col("col_name") == "Location").first()["data_type"]
    if props.get(OPTIMIZE_WRITE, "false") == "true":
        optimized_write(df.select(*spark.table(name).columns), path)
    else:
        df.select(*spark.table(name).columns).write.mode("append").parquet(path)
    spark.catalog.refreshTable(name)
    if props.get(AUTO_COMPACT, "false") != "true":
        return 0
    compacted = compact_small_files(spark, path, int(props.get(SMALL_FILE_BYTES, 1 << 20)),
                                    int(props.get(MIN_SMALL_FILES, 4)))
    spark.catalog.refreshTable(name)
    return compacted
