"""Text expressions and table helpers shared by the text operators.

All expressions are built-in Spark functions, so they run inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import new_run_root

#: Characters that separate words: the space and the ASCII controls 9 to 13.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Everything in ASCII that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Largest table (in rows) that is sent to every executor.  Rows here hold a
#: few numbers, so the bound is about 100 MB; larger tables are joined by
#: shuffling both sides.
BROADCAST_ROWS = 2_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def windows(word_array: Column, n: int) -> Column:
    """A 64-bit hash for every run of ``n`` words, in order; empty if there
    are fewer words."""
    size = F.size(word_array)
    return F.when(size >= n, F.transform(
        F.sequence(F.lit(1), size - (n - 1)),
        lambda i: F.xxhash64(F.slice(word_array, i, n)))
    ).otherwise(F.array().cast("array<bigint>"))


def word_hashes(word_array: Column) -> Column:
    """A 64-bit hash for every word."""
    return F.transform(word_array, lambda word: F.xxhash64(word))


def joined_hashes(hashes: str, n: int, step: int = 1) -> Column:
    """Hash every run of ``n`` elements of the column ``hashes`` that lie ``step``
    places apart; empty if there are fewer.

    Cheaper than ``windows``, as no words are copied.  ``hashes`` has to be a
    column: an expression would be computed again for every element.
    """
    last = F.size(hashes) - (n - 1) * step - 1
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(hashes, i + k * step) for k in range(n)]))).otherwise(F.array().cast("array<bigint>"))


def row_of(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, whatever their names.  Steps that add
    columns carry the row this way, so that no name can clash."""
    return F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in df.columns])


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later stages read the files, so lost executors don't repeat the work
    that made them.
    """
    path = f"{new_run_root(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    ``df`` should be a stored table: its rows are counted.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def without_rows(docs: DataFrame, rejected: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``docs`` without the rows whose ``keys`` (column of ``rejected`` to
    expression over ``docs``) occur in ``rejected``; NULL keys compare equal."""
    rejected = sized_broadcast(stored(rejected.select(*keys).distinct(), "rejected"))
    names = {key: free_name(f"_rejected_{key}", docs) for key in keys}
    rejected = rejected.select(*[F.col(key).alias(name) for key, name in names.items()])
    match = F.lit(True)
    for key, expression in keys.items():
        match = match & expression.eqNullSafe(F.col(names[key]))
    return docs.join(rejected, match, "left_anti")


def read_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> list[DataFrame]:
    """Tables stored as ``<folder>/<name>.parquet``."""
    return [spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in names]
