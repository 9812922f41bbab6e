"""Nearest neighbours by cosine, found through one-bit codes.

Every vector is scaled to length 1, padded with zeros and turned by one fixed random
rotation; the signs of the turned entries are its code.  From a packed code and
two correction scalars follow an estimate of the inner product with a query and a bound
on the estimate's error.  Only vectors whose estimate plus bound reaches the query's
``k``-th best cosine so far are compared exactly, on the original vectors.

All queries meet all vectors, in blocks: queries come in passes of bounded size, which
are broadcast, and each task goes through its own vectors.  Nothing is shuffled but
the best ``k`` of each query and task.

Defined cases: vectors that are NULL, empty, zero or of another length than most, or that
hold NULL, infinite or undefined entries, take no part, nor do rows without an id; rows
with the query's own id are no candidates; of queries with the same id, the smallest vector
counts; repeated candidates are listed as often as they occur; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import stored
from tierflow.llm.vectors import matrix, usable_vectors

#: Queries of one pass; with 1,000 dimensions they take 130 MB in each Python worker.
PASS_QUERIES = 16_384
#: Queries whose estimates are held at once.
BLOCK_QUERIES = 64
#: Bits of a code for each dimension of the vectors; more bits give closer estimates.
BITS_A_DIMENSION = 2
#: Width of the error bound in standard deviations.
BOUND = 3.0
SEED = 20


def rotation(dimensions: int) -> np.ndarray:
    """A random orthonormal map from ``dimensions`` entries to the entries of a code."""
    bits = -(-dimensions * BITS_A_DIMENSION // 8) * 8
    normal = np.random.default_rng(SEED).standard_normal((bits, dimensions))
    return np.linalg.qr(normal)[0].T


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes of unit vectors, the factor that makes estimates unbiased, and
    the estimates' error bound."""
    turned = units @ turn
    bits = turned > 0
    size = turn.shape[1]
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(size)  # inner product with the code's own vector
    error = BOUND * np.sqrt(np.maximum(1 - aligned ** 2, 0) / (size - 1)) / aligned
    return np.packbits(bits, axis=1), (1 / (aligned * np.sqrt(size))).astype(np.float32), error.astype(np.float32)


def byte_tables(turned: np.ndarray) -> np.ndarray:
    """For each query, the part of its inner product that every value of every byte
    of a code contributes."""
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    return (turned.reshape(len(turned), -1, 8) @ signs.T).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` and ``b``, in double precision."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest: highest score first, then smallest id."""
    return np.lexsort((ids, -scores))[:k]


def search(queries: pd.DataFrame, batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest vectors of the ``batches`` for each query."""
    asked, own = matrix(queries["embedding"]), queries["vec_id"].to_numpy()
    turn = rotation(asked.shape[1])
    turned = asked / np.linalg.norm(asked, axis=1)[:, None] @ turn
    best = [(own[:0], np.empty(0))] * len(own)
    reach = np.full(len(own), -np.inf)
    for batch in batches:
        if not len(batch):
            continue
        vectors, ids = matrix(batch["embedding"]), batch["vec_id"].to_numpy()
        codes, factor, error = encode(vectors / np.linalg.norm(vectors, axis=1)[:, None], turn)
        columns = np.ascontiguousarray(codes.T, dtype=np.intp)  # indices that numpy need not convert
        for start in range(0, len(own), BLOCK_QUERIES):
            tables = byte_tables(turned[start:start + BLOCK_QUERIES])
            for q, table in enumerate(tables, start):
                estimate = table[0][columns[0]]
                for part, column in zip(table[1:], columns[1:]):
                    estimate += part[column]
                chosen = np.flatnonzero((estimate * factor + error >= reach[q]) & (ids != own[q]))
                if not len(chosen):
                    continue
                found = np.concatenate([best[q][0], ids[chosen]])
                scores = np.concatenate([best[q][1], cosines(vectors[chosen], asked[q][None])])
                order = _best(found, scores, k)
                best[q] = found[order], scores[order]
                if len(order) == k:
                    reach[q] = scores[order[-1]]
    yield pd.DataFrame({"query_id": np.repeat(own, [len(b[0]) for b in best]),
                        "vec_id": np.concatenate([b[0] for b in best]),
                        "score": np.concatenate([b[1] for b in best])})


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``table`` (``vec_id``, ``embedding``) for each of its rows
    that ``is_query`` selects: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    spark = table.sparkSession
    zero = F.forall("embedding", lambda v: v == 0)
    rows = stored(usable_vectors(table.select("vec_id", "embedding")).filter(
        F.col("vec_id").isNotNull() & ~zero), "vectors")
    queries = rows.filter(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    passes = -(-queries.count() // PASS_QUERIES)
    queries = stored(queries.withColumn("pass", F.pmod(F.xxhash64("vec_id"), F.lit(max(passes, 1)))), "queries")
    kind = table.schema["vec_id"].dataType.simpleString()
    found = None
    for number in range(passes):
        asked = spark.sparkContext.broadcast(queries.filter(F.col("pass") == number).drop("pass").toPandas())
        part = rows.mapInPandas(lambda batches, asked=asked: search(asked.value, batches, k),
                                f"query_id {kind}, vec_id {kind}, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
