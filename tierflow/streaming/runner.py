"""Running a streaming query to completion over the available input.

Jobs here are triggered, not continuous: ``availableNow`` drains the backlog
in one or more micro-batches and stops, and a rerun resumes from the
checkpoint, so each input file is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for a table stored as a directory or as a
    single file (a one-file glob, since a stream source must name a folder
    or a pattern)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = path.rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def run_to_sink(df: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet",
                output_mode: str = "append", partition_by: list[str] | None = None,
                query_name: str | None = None, table_name: str | None = None,
                trigger: dict | None = None, timeout_seconds: float | None = None,
                compression: str | None = None
                ) -> list[dict]:
    """Drain the available input into ``sink_path`` (or the catalog table
    ``table_name``); returns the progress reports of the micro-batches that
    ran (they carry observed metrics).

    The default trigger, ``availableNow``, stops by itself once the backlog
    is processed.  With another trigger (``{"processingTime": "1 minute"}``,
    ``{"once": True}``) the query runs until the available input has been
    processed, then is stopped.
    """
    # Spark forgets all but the latest reports, and with them the older metrics.
    conf = df.sparkSession.conf
    kept_reports = conf.get(KEPT_REPORTS)
    conf.set(KEPT_REPORTS, 2**31 - 1)
    try:
        writer = (df.writeStream.format(fmt).outputMode(output_mode)
                    .option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"availableNow": True})))
        if compression:
            writer = writer.option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if query_name:
            writer = writer.queryName(query_name)
        if table_name:
            query = writer.toTable(table_name)
        else:
            query = writer.start(sink_path) if fmt != "memory" else writer.start()
        if trigger and "availableNow" not in trigger and "once" not in trigger:
            query.processAllAvailable()
            query.stop()
        elif timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            query.stop()
            raise TimeoutError(f"the stream did not finish within {timeout_seconds} seconds")
        if query.exception() is not None:
            raise query.exception()
        return [p for p in query.recentProgress]
    finally:
        conf.set(KEPT_REPORTS, kept_reports)


def observed(progress: list[dict], name: str) -> dict[str, int]:
    """Sum one observation's metrics over the micro-batches that ran."""
    totals: dict[str, int] = {}
    for p in progress:
        om = p.observedMetrics if hasattr(p, "observedMetrics") else p.get("observedMetrics")
        metrics = (om or {}).get(name)
        if not metrics:
            continue
        values = metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics)
        for key, value in values.items():
            totals[key] = totals.get(key, 0) + int(value)
    return totals


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)
