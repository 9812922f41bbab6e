"""Keeping one row per key.

``keep_first`` ranks the rows of each key with ``row_number`` and keeps rank 1.
Catalyst plans this as a ``WindowGroupLimit``: a partial limit runs before the
shuffle, so even a key that holds a large share of the table sends at most
one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               rank_col: str = "_rank") -> DataFrame:
    """One row per ``keys``: the first under ``order``.  NULL keys form one
    group, like any other value."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) == 1)
              .drop(rank_col))


#: Marks for repeated keys; eight megabytes of bits, however many keys there are.
_MARKS = 1 << 26


def keep_first_where_repeated(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The rows of ``keep_first``, for wide rows whose keys seldom repeat.

    The keys alone are counted first, and each repeated one sets a mark chosen by its hash.
    Rows without a mark are the only ones of their key and stay where they are; all others,
    among them the few that share a mark by chance, go through ``keep_first``.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(_MARKS))

    repeated = df.groupBy(key).count().filter(F.col("count") > 1)
    marks = repeated.groupBy(F.shiftright(place(key), 6).alias("_word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), (place(key) % 64).cast("int"))).alias("_marks"))
    marked = df.withColumn("_word", F.shiftright(place(key), 6)).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.getbit("_marks", (place(key) % 64).cast("int")) == 1, F.lit(False))
    return marked.filter(~may_repeat).select(*df.columns).unionByName(
        keep_first(marked.filter(may_repeat).select(*df.columns), [key], order))


def latest_first(*cols: str) -> list[Column]:
    """Descending order on each column with NULLs lowest (last)."""
    return [F.col(c).desc_nulls_last() for c in cols]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate removal over every column (nested values compared
    element by element, NULLs equal)."""
    return df.distinct()
