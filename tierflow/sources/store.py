"""Where layer tables live.

A ``TableStore`` maps ``(layer, name)`` to a Parquet directory under one root
folder (for example ``<root>/silver/cleaned_orders``).  Writes replace or add
to a directory; reads return a lazy DataFrame over it.  Files are compressed
with ``compression``, or as the session says.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


#: For large tables that jobs keep: a third smaller than Spark's default.
TABLE_COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableStore:
    root: str
    compression: str | None = None

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None) -> str:
        path = self.path(layer, name)
        writer = df.write.mode(mode)
        if self.compression:
            writer = writer.option("compression", self.compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, name))

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
