"""Whiten embeddings: uncorrelated components of variance 1.

Entries are first put on a grid (``floor(scale * c) + offset``), which makes equal
vectors recognisable and sums exact.  Equal vectors are grouped and counted; the
covariance is fitted on the distinct vectors, weighted by their counts (or by one,
so that copies have no say), each distinct vector is whitened once, and the result
is joined back to all rows.

Components are the covariance's eigenvectors, numbered from 1 by falling variance;
the largest entry of each is positive.  Components without variance (to double
precision) can't be whitened and are left out.

Defined cases: vectors that are NULL, empty or of another length than most, or that
hold NULL, infinite or undefined entries, take no part; an empty table gives an empty
result; repeated rows are all returned; columns other than the id and the vector are
ignored.  ``deviation`` is NULL if it exceeds 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import sized_broadcast, stored
from tierflow.llm.vectors import covariance, matrix, usable_vectors

#: A vector with at least this share of all rows is joined back by broadcast, so there are
#: at most as many of them as shares in the whole.
HOT_SHARE = 1 / 1000

WHITENED = "h1 bigint, h2 bigint, weight bigint, deviation bigint, whitened array<double>"
RESULT = "vec_id {}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def components(covariances: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit eigenvectors (as columns), by falling variance."""
    values, vectors = np.linalg.eigh((covariances + covariances.T) / 2)
    order = np.argsort(-values)[:most]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    chosen = vectors[:, order]
    largest = np.abs(chosen).argmax(axis=0)
    return values[order], chosen * np.sign(chosen[largest, np.arange(len(order))])


def whiten(table: DataFrame, most: int = 32, scale: int = 64, offset: int = 1_000_000,
           count_copies: bool = True) -> DataFrame:
    """One row per vector of ``table`` (``vec_id``, ``embedding``) and component.

    ``n`` vectors were fitted; ``deviation`` is the exact sum over dimensions of
    ``(n*x - S)^2``, with ``S`` the sum of all fitted vectors; ``whitened`` is the
    component's value, ``explained`` its share of the variance, and ``identity_error``
    the largest deviation of the whitened vectors' covariance from the identity.
    """
    spark = table.sparkSession
    x = F.transform("embedding", lambda c: F.floor(c * scale) + offset)
    rows = usable_vectors(table.select("vec_id", "embedding")).select("vec_id", x.alias("x"))
    # 128 bits stand for a vector where only equality matters.
    key = [F.xxhash64("x").alias("h1"), F.xxhash64(F.lit(1), F.reverse("x")).alias("h2")]
    copies = F.count(F.lit(1))
    distinct = stored(rows.groupBy("x").agg(copies.alias("copies")).select(
        *key, "x", "copies", (F.col("copies") if count_copies else F.lit(1).cast("bigint")).alias("weight")), "vectors")
    if distinct.isEmpty():
        return spark.createDataFrame([], RESULT.format(table.schema["vec_id"].dataType.simpleString()))
    n, sums, fitted = covariance(distinct, "x", "weight", "bigint")
    variances, vectors = components(fitted, most)
    projection = vectors / np.sqrt(variances)

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = matrix(batch["x"])
            gaps = n * values - sums
            exact = pd.Series((gaps ** 2).sum(axis=1), batch.index, dtype="Int64")
            yield batch[["h1", "h2", "weight"]].assign(
                deviation=exact.where((gaps.astype(float) ** 2).sum(axis=1) < 2.0 ** 63),
                whitened=list((values - sums / n) @ projection))

    white = stored(distinct.select("h1", "h2", "x", "weight").mapInPandas(whitened, WHITENED), "whitened")
    error = 0.0
    if len(variances):
        error = float(np.abs(covariance(white, "whitened", "weight")[2] - np.eye(len(variances))).max())

    hot = sized_broadcast(stored(distinct.filter(F.col("copies") >= HOT_SHARE * distinct.agg(
        F.sum("copies")).first()[0]).select("h1", "h2"), "frequent"))
    ids = rows.select("vec_id", *key)
    each = ids.join(hot, ["h1", "h2"], "left_anti").join(white, ["h1", "h2"]).unionByName(
        ids.join(F.broadcast(white.join(hot, ["h1", "h2"], "left_semi")), ["h1", "h2"]))
    shares = F.array(*[F.lit(float(v / np.trace(fitted))) for v in variances]).cast("array<double>")
    return each.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))
