"""Versioned tables on plain Parquet.

A versioned table has one immutable Parquet folder for each version and a
history table that gains one row (version, commit time, operation, row count
and folder) after each successful write.  Reading a version that was never
committed, or whose data retention removed, raises instead of returning an
empty or different table.  There is one writer at a time and no transaction
log: a failed write leaves a directory without a history row, which readers
ignore.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

DEFAULT_RETAIN_HOURS = 168

HISTORY_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("commit_time", TimestampType(), False),
    StructField("operation", StringType(), False),
    StructField("row_count", LongType(), False),
])
#: A commit also names the folder of its data.
COMMIT_SCHEMA = StructType([*HISTORY_SCHEMA.fields, StructField("folder", StringType(), False)])

REMOVED_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("removed", BooleanType(), False),
])


class VersionNotAvailable(LookupError):
    """The requested version does not exist or its data was removed."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


@dataclass
class VersionedTable:
    spark: SparkSession
    path: str

    def _data(self, version: int) -> str | None:
        row = self._commits().filter(F.col("version") == version).select("folder").first()
        return row and f"{self.path}/{row['folder']}"

    @property
    def _history_path(self) -> str:
        return f"{self.path}/_history"

    @property
    def _removed_path(self) -> str:
        return f"{self.path}/_removed"

    def _exists(self, path: str) -> bool:
        fs, hpath = _fs(self.spark, path)
        return fs.exists(hpath)

    def _commits(self) -> DataFrame:
        if not self._exists(self._history_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._history_path)

    def history(self) -> DataFrame:
        """One row per committed version."""
        return self._commits().select(*HISTORY_SCHEMA.names)

    def _removed(self) -> DataFrame:
        if not self._exists(self._removed_path):
            return self.spark.createDataFrame([], REMOVED_SCHEMA)
        return self.spark.read.schema(REMOVED_SCHEMA).parquet(self._removed_path)

    def current_version(self) -> int | None:
        row = self.history().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def write(self, df: DataFrame, operation: str = "WRITE") -> int:
        """Commit ``df`` as the next version; returns its number.

        Every attempt has a folder of its own, which counts once the history names
        it.  What a failed attempt leaves behind is never read and doesn't hinder
        the next one.
        """
        current = self.current_version()
        version = 0 if current is None else current + 1
        folder = f"version_{version}_{uuid.uuid4().hex[:12]}"
        target = f"{self.path}/{folder}"
        df.write.parquet(target)
        rows = self.spark.read.parquet(target).count()
        commit = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            F.current_timestamp().alias("commit_time"),
            F.lit(operation).alias("operation"),
            F.lit(rows).cast("long").alias("row_count"), F.lit(folder).alias("folder"))
        commit.write.mode("append").parquet(self._history_path)
        return version

    def _check(self, version: int) -> None:
        data = self._data(version)
        removed = self._removed().filter(F.col("version") == version).limit(1).count() > 0
        if data is None or removed or not self._exists(data):
            raise VersionNotAvailable(f"version {version} of {self.path} is not available")

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the current one)."""
        v = self.current_version() if version is None else version
        if v is None:
            raise VersionNotAvailable(f"{self.path} has no committed version")
        self._check(v)
        return self.spark.read.parquet(self._data(v))

    def version_at(self, timestamp: str) -> int:
        """The latest version committed at or before ``timestamp``."""
        row = (self.history().filter(F.col("commit_time") <= F.to_timestamp(F.lit(timestamp)))
                   .agg(F.max("version").alias("v")).first())
        if row is None or row["v"] is None:
            raise VersionNotAvailable(f"no version of {self.path} at or before {timestamp}")
        return int(row["v"])

    def read_at(self, timestamp: str) -> DataFrame:
        return self.read(self.version_at(timestamp))

    def restore(self, version: int) -> int:
        """Publish the state of an earlier version as a new version."""
        return self.write(self.read(version), "RESTORE")

    def expired_versions(self, now: str | None = None,
                         retain_hours: float = DEFAULT_RETAIN_HOURS,
                         allow_short_retention: bool = False) -> DataFrame:
        """Versions that are not current and were superseded more than
        ``retain_hours`` before ``now``, with the time they were superseded."""
        if retain_hours < DEFAULT_RETAIN_HOURS and not allow_short_retention:
            raise ValueError(
                f"retention below {DEFAULT_RETAIN_HOURS} hours needs allow_short_retention")
        from pyspark.sql import Window
        now_col = F.current_timestamp() if now is None else F.to_timestamp(F.lit(now))
        h = self.history().select(
            "version", F.lead("commit_time").over(Window.orderBy("version"))
            .alias("superseded_at"))
        cutoff = now_col - F.make_dt_interval(secs=F.lit(float(retain_hours * 3600)))
        return (h.filter(F.col("superseded_at").isNotNull()
                         & (F.col("superseded_at") < cutoff))
                 .join(self._removed(), "version", "left_anti")
                 .select("version", "superseded_at"))

    def vacuum(self, now: str | None = None, retain_hours: float = DEFAULT_RETAIN_HOURS,
               dry_run: bool = True, allow_short_retention: bool = False) -> DataFrame:
        """List (``dry_run``) or remove the data of expired versions.  History
        rows stay; reading a removed version fails afterwards.  Only version
        directories this table committed are ever removed."""
        expired = self.expired_versions(now, retain_hours, allow_short_retention).cache()
        listed = expired.collect()  # one row per version: bounded metadata
        result = self.spark.createDataFrame(listed, "version long, superseded_at timestamp")
        if not dry_run and listed:
            self.spark.createDataFrame([(r["version"], True) for r in listed], REMOVED_SCHEMA) \
                .write.mode("append").parquet(self._removed_path)
            for r in listed:
                fs, hpath = _fs(self.spark, self._data(int(r["version"])))
                fs.delete(hpath, True)
        expired.unpersist()
        return result
