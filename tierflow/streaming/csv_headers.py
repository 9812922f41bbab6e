"""Incremental ingestion of CSV files whose header changes over time.

Spark gives CSV values to columns by position, so a column that moves or is added
would shift all others.  Here files are read by position, and every file's values are
then put under the names of its own header.

A stream's columns are fixed while it runs.  If a file brings a new column, the stream stops
before it writes anything of that batch; the column is added to the stored schema, and the
stream starts again on the same checkpoint, where it left off.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.streaming.ingest import SchemaLocation, evolve
from tierflow.streaming.runner import read_sink

# The renaming function travels to the executors with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Files may have so many columns; a wider one fails.
MOST_COLUMNS = 100
#: Quotes inside values are doubled; values may hold line breaks and outer spaces.
CSV_OPTIONS = {"header": "false", "multiLine": "true", "quote": '"', "escape": '"'}
NEW_COLUMNS = "new CSV columns: "


def _renamed(batches: Iterator[pd.DataFrame], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Put positional values under the names in their file's first line.

    A file with multi-line values is read by one task in order, so its header comes first.
    """
    file, header = None, []
    for batch in batches:
        runs = (batch["_file"] != batch["_file"].shift()).cumsum()
        for _, rows in batch.groupby(runs):
            if rows["_file"].iloc[0] != file:
                file = rows["_file"].iloc[0]
                header = rows.drop(columns="_file").iloc[0].tolist()
                if header[-1] is not None:
                    raise ValueError(f"{file} has more than {MOST_COLUMNS - 1} columns")
                rows = rows.iloc[1:]
                new = [name for name in header if name and name not in columns]
                if new:
                    raise ValueError(f"{NEW_COLUMNS}{json.dumps(new)}")
            place = {name: f"c{i}" for i, name in enumerate(header) if name}
            yield pd.DataFrame({name: rows[place[name]] if name in place else None for name in columns}
                               | {"_file": rows["_file"]}, columns=[*columns, "_file"], index=rows.index)


def start_csv_stream(spark: SparkSession, source_dir: str, bronze_path: str, checkpoint: str, schema_location: str,
                     datasource: str, first_columns: Sequence[str], trigger: dict | None = None) -> StreamingQuery:
    """Start to append new CSV files to bronze, all values as text, empty ones as NULL.

    ``first_columns`` are used until a schema is stored.
    """
    schema = SchemaLocation(spark, schema_location).load()
    columns = schema.names if schema else list(first_columns)
    positions = StructType([StructField(f"c{i}", StringType()) for i in range(MOST_COLUMNS)])
    lines = (spark.readStream.schema(positions).options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv")
             .csv(source_dir).select("*", F.col("_metadata.file_path").alias("_file")))
    text = StructType([StructField(name, StringType()) for name in [*columns, "_file"]])
    named = lines.mapInPandas(lambda batches: _renamed(batches, columns), text)
    values = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in columns]
    stamped = named.select(*values, F.current_timestamp().alias("_ingest_timestamp"),
                           F.col("_file").alias("_input_file_name"), F.lit(datasource).alias("_datasource"))
    return (stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(bronze_path))


def adopt_new_columns(spark: SparkSession, error: StreamingQueryException, schema_location: str,
                      first_columns: Sequence[str]) -> bool:
    """Add the columns that stopped a stream to its stored schema; False if it stopped for
    another reason."""
    found = re.search(re.escape(NEW_COLUMNS) + r"(\[.*?\])", str(error))
    if not found:
        return False
    store = SchemaLocation(spark, schema_location)
    known = store.load() or StructType([StructField(name, StringType()) for name in first_columns])
    store.save(evolve(known, StructType([StructField(n, StringType()) for n in json.loads(found[1])])), None)
    return True


def ingest_csv(spark: SparkSession, source_dir: str, bronze_path: str, checkpoint: str, schema_location: str,
               datasource: str, first_columns: Sequence[str]) -> DataFrame:
    """Ingest all new files, whatever their headers; returns the bronze table."""
    while True:
        query = start_csv_stream(spark, source_dir, bronze_path, checkpoint, schema_location, datasource,
                                 first_columns)
        try:
            query.awaitTermination()
            return read_sink(spark, bronze_path)
        except StreamingQueryException as error:
            if not adopt_new_columns(spark, error, schema_location, first_columns):
                raise
