"""Session settings and shared storage locations.

Calendar days, month boundaries and timestamp parsing in this library are
defined in UTC, so jobs pin the session time zone.  Intermediate and output
tables of a job live under a root folder; by default that folder is created
inside the cluster's shared ``spark.checkpoint.dir`` so that every executor
can read it and lineage can be cut by writing a table there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet timestamps as TIMESTAMP_MICROS carry min/max statistics, which
    # file skipping relies on (INT96 exposes none).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "tierflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings every job here depends on, on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session.  ``DataFrame.checkpoint`` needs it to be
    registered with the SparkContext as well, which is done here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for it")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one job run inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tierflow/{label}-{uuid.uuid4().hex[:12]}"
