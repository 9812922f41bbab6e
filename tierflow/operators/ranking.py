"""Whole-table positions and ranks without a single-partition window.

An unpartitioned window (``Window.orderBy``) moves every row into one task.
Here the table is range-partitioned on the sort key instead: each partition
numbers its own rows, the per-partition row counts (one row per partition,
a bounded table) give each partition its starting offset, and adding the
two yields the global position.  Ranks with ties come from the first
position of each tie group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "position",
                    total_col: str = "total_rows", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row under a total ``order``, and the
    table's row count in ``total_col``."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = _ranged(df, order, n)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part")
                            .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias(total_col))
    # One row per partition: a bounded table, safe to broadcast.
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(pos_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
                             .cast("long"))
                 .drop("_part", "_local", "_off"))


def _ranged(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Range-partition on ``order`` and record each row's partition number.

    The result is checkpointed to the shared checkpoint folder: partition
    numbers must stay the same for every later use of the rows, even if
    executors are lost and work is recomputed.
    """
    from tierflow.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))


def ntile_of_position(pos: Column, n: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based position among ``n`` rows: buckets
    are consecutive, sizes differ by at most one, larger buckets first."""
    q = F.floor(n / buckets).cast("long")
    r = (n % buckets).cast("long")
    big = (q + 1) * r
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((pos - big - 1) / q) + 1).cast("int")


def rank_of_position(df: DataFrame, value_cols: Sequence[str], pos_col: str = "position",
                     rank_col: str = "rank") -> DataFrame:
    """``rank()``: the first position among rows with equal ``value_cols``
    (NULLs equal).  The per-value minimum is aggregated map-side before it is
    joined back."""
    first = df.groupBy(*value_cols).agg(F.min(pos_col).alias(rank_col))
    renamed = first.select(*[F.col(c).alias(f"_v_{c}") for c in value_cols], rank_col)
    cond = [df[c].eqNullSafe(renamed[f"_v_{c}"]) for c in value_cols]
    return df.join(renamed, cond, "left").drop(*[f"_v_{c}" for c in value_cols])


def keyed_timeline(df: DataFrame, key: str, order: Sequence[str], value: str, when: str,
                   partitions: int | None = None) -> DataFrame:
    """Per ``key``, rows in ``order`` with: ``_seq`` (1-based position),
    ``_prev`` and ``_next`` (the ``when`` value of the neighbouring rows)
    and ``_running`` (decimal running sum of ``value``).

    A window partitioned by ``key`` would put a hot key (say a reseller with
    a third of all rows) into one task.  Instead the rows are range-
    partitioned on (key, order), which splits a hot key over many tasks;
    each task computes local positions and sums, and keys that span several
    partitions get offsets from a small table (at most two keys per
    partition can span a boundary), joined back by broadcast.
    """
    from tierflow.functions.money import money
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sort_cols = [F.col(key)] + [F.col(c) for c in order]
    ranged = _ranged(df, sort_cols, n)
    w = Window.partitionBy("_part", key).orderBy(*[F.col(c) for c in order])
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_lseq"),
        F.lag(when).over(w).alias("_lprev"),
        F.lead(when).over(w).alias("_lnext"),
        F.sum(money(value)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_lsum"))
    per_part = ranged.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(money(value)).alias("_sum"),
        F.min(_ordered(order, when)).getField("_w").alias("_first"),
        F.max(_ordered(order, when)).getField("_w").alias("_last"))
    spanning = (per_part.groupBy(key).agg(F.count(F.lit(1)).alias("_np"))
                        .filter(F.col("_np") > 1).select(key))
    span_parts = per_part.join(spanning, key, "left_semi")
    wk = Window.partitionBy(key).orderBy("_part")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = span_parts.select(
        "_part", key,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_ocnt"),
        F.sum("_sum").over(before).alias("_osum"),
        F.lag("_last").over(wk).alias("_pprev"),
        F.lead("_first").over(wk).alias("_pnext"),
        F.lead("_part").over(wk).isNotNull().alias("_has_next"))
    joined = local.join(F.broadcast(offsets), ["_part", key], "left")
    last_local = F.col("_lnext").isNull() & F.coalesce(F.col("_has_next"), F.lit(False))
    return joined.select(
        *df.columns,
        (F.col("_lseq") + F.coalesce(F.col("_ocnt"), F.lit(0))).alias("_seq"),
        F.when(F.col("_lseq") == 1, F.col("_pprev")).otherwise(F.col("_lprev")).alias("_prev"),
        F.when(last_local, F.col("_pnext")).otherwise(F.col("_lnext")).alias("_next"),
        (F.col("_lsum") + F.coalesce(F.col("_osum"), F.lit(0))).alias("_running"))


def _ordered(order: Sequence[str], when: str) -> Column:
    """A struct that compares by ``order`` and carries ``when``."""
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    F.col(when).alias("_w"))
