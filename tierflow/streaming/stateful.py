"""Stateful streaming: first-seen de-duplication, running aggregates and a
replay-safe micro-batch upsert."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierflow.functions.money import money, rounded
from tierflow.streaming.runner import read_sink, run_to_sink

# The Python state function runs in Spark's Python workers; shipping this
# module's functions by value means the workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUP_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount",
                 "_ingest_timestamp", "_input_file_name"]
DEDUP_SCHEMA = ("order_id string, customer_id string, order_date string, status string, "
                "total_amount double, _ingest_timestamp timestamp, _input_file_name string")


def _first_unseen(key: tuple, batches: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """For one bucket of order ids: emit the earliest row of every id not
    seen in earlier micro-batches, and remember the ids."""
    frame = pd.concat(list(batches), ignore_index=True)
    seen = set(state.get[0]) if state.exists else set()
    first = (frame.sort_values(["order_id", "_ingest_timestamp", "_input_file_name"],
                               kind="stable")
                  .drop_duplicates("order_id", keep="first"))
    new = first[~first["order_id"].isin(seen)]
    if len(new):
        state.update((sorted(seen.union(new["order_id"])),))
        yield new[DEDUP_COLUMNS]


def dedup_first_seen(stream: DataFrame, buckets: int = 1024) -> DataFrame:
    """Keep the first row per non-NULL order id across all micro-batches:
    earliest ingest time, then smaller file name.

    Ids are hashed into ``buckets`` groups; each group's state is the set of
    ids it has emitted, kept in the checkpoint so it survives restarts.
    Grouping by bucket rather than by id lets one Python call handle many
    ids (per-id groups cost about half a millisecond each).  A bucket's state
    grows with its share of distinct ids, so ``buckets`` should grow with
    the number of ids (about 10^5 ids per bucket keeps each state small).
    """
    keyed = (stream.filter(F.col("order_id").isNotNull()).select(*DEDUP_COLUMNS)
                   .withColumn("_bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets))))
    return keyed.groupBy("_bucket").applyInPandasWithState(
        _first_unseen, DEDUP_SCHEMA, "ids array<string>", "append",
        GroupStateTimeout.NoTimeout)


def status_counts(stream: DataFrame) -> DataFrame:
    """Running orders and revenue per landed status (NULL is a group)."""
    return stream.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("total_amount")).alias("_revenue"))


def run_status_counts(spark: SparkSession, stream: DataFrame, checkpoint: str,
                      output_mode: str = "complete") -> DataFrame:
    """Drain the stream in ``complete`` or ``update`` mode and return the running totals.

    The totals are read from the checkpoint's state, so both modes go on after a restart
    and nothing has to be emitted.
    """
    run_to_sink(status_counts(stream), "", checkpoint, fmt="noop", output_mode=output_mode)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.status", F.col("value.count").alias("orders"),
                        rounded(F.when(~F.col("value.isEmpty"), F.col("value.sum"))).alias("revenue"))


def stage_changes(stream: DataFrame, staging_path: str, checkpoint: str) -> DataFrame:
    """Append each micro-batch of changes to a staging table.  The file sink
    commits each batch id once, so a replayed batch adds nothing."""
    run_to_sink(stream, staging_path, checkpoint)
    return read_sink(stream.sparkSession, staging_path)
