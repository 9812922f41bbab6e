"""Embedding columns: which vectors count, and their means and covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector, read as doubles, has only finite numbers.

    Vectors need equal lengths: the length that most rows have counts (of equally
    common ones the longest), and other rows are left out, empty vectors too.
    """
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = table.withColumn(vector, F.col(vector).cast("array<double>")).filter(finite & (F.size(vector) > 0))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector) == length["length"]) if length else rows


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as a matrix."""
    return np.stack(column.to_numpy())


def _summed(table: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix that ``part`` makes from a batch."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})

    sums = table.mapInPandas(partial, f"i int, row array<{kind}>").select("i", F.posexplode("row").alias("j", "v"))
    cells = sums.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    result = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), dtype=cells["v"].dtype)
    result[cells["i"], cells["j"]] = cells["v"]
    return result


def covariance(table: DataFrame, vector: str, weight: str, kind: str = "double") -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sums and their covariance (divisor: the number).

    A row counts ``weight`` times.  Vectors are centred before they are multiplied.
    Sums of whole numbers (``kind`` bigint) are exact.  Only the sums reach the
    driver: their size is the square of the vectors' length, however many there are.
    """
    table = table.select(vector, weight)
    n = table.agg(F.sum(weight)).first()[0]
    sums = _summed(table, lambda b: b[weight].to_numpy() @ matrix(b[vector])[None], kind)[0]

    def products(batch: pd.DataFrame) -> np.ndarray:
        centred = matrix(batch[vector]) - sums / n
        return (centred * batch[weight].to_numpy()[:, None]).T @ centred

    return n, sums, _summed(table, products, "double") / n
