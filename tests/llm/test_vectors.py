"""Whitening and nearest neighbours against plain linear algebra, odd vectors included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import neighbours, whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string, x int, h1 string"
rng = np.random.default_rng(5)
ODD = [None, [], [1.0, 2.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", 1, "extra") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Vectors with copies: one of them makes up a third of all rows."""
    distinct = rng.normal(size=(300, 12)).astype(np.float32) * np.linspace(1, 3, 12, dtype=np.float32)
    return [*distinct, *distinct[:40], *[distinct[7]] * 170]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_matches_plain_linear_algebra(spark, vectors, count_copies):
    rows = [v.tolist() for v in vectors] + ODD
    got = whitening.whiten(table(spark, rows), most=5, count_copies=count_copies).toPandas()
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, components = values[::-1][:5], components[:, ::-1][:, :5]
    expected = (x - sums / n) @ components / np.sqrt(values)
    got = got.sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == [i for i in range(len(x)) for _ in range(5)]
    assert got.component.tolist() == [1, 2, 3, 4, 5] * len(x) and set(got.n) == {n}
    white = got.whitened.to_numpy().reshape(-1, 5)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-9
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 5).tolist()
    assert got.explained.to_numpy()[:5] == pytest.approx(values / np.trace(np.cov(fit.T, bias=True)))
    assert got.identity_error.max() < 1e-9


def test_whitening_leaves_out_components_without_variance(spark):
    flat = whitening.whiten(table(spark, [[1.0, i / 4, i / 4] for i in range(9)])).toPandas()
    assert set(flat.component) == {1} and flat.whitened.var(ddof=0) == pytest.approx(1)
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, ODD[:2])).count() == 0


def test_neighbours_match_all_pairs(spark, vectors):
    rows = [v.tolist() for v in vectors] + ODD + [[0.0] * 12]
    frame = table(spark, rows).unionByName(table(spark, rows[:1]).withColumn("vec_id", F.lit(None).cast("bigint")))
    got = neighbours.nearest(frame, F.col("vec_id") % 10 == 0, 5).collect()
    a = np.array(vectors, dtype=float)
    expected = []
    for q in range(0, len(a), 10):
        scores = neighbours.cosines(a, a[q][None])
        order = [i for i in np.lexsort((np.arange(len(a)), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    got = sorted(map(tuple, got))
    assert len(got) == len(expected)
    assert [r[:3] for r in got if r[3] > 0.99999999] == [r[:3] for r in expected if r[3] > 0.99999999]
    assert len({r[:3] for r in got} & {r[:3] for r in expected}) >= 0.98 * len(expected)


def test_few_or_no_neighbours(spark):
    frame = table(spark, [[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    got = neighbours.nearest(frame, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, round(r.score, 6)) for r in sorted(got)] == [(1, 1, 0.707107), (2, 2, -1.0)]
    assert neighbours.nearest(frame, F.col("vec_id") == 9).count() == 0
    assert neighbours.nearest(table(spark, ODD[:2]), F.col("vec_id") == 0).count() == 0


def test_estimates_stay_within_their_bounds():
    units = rng.normal(size=(2000, 48))
    units /= np.linalg.norm(units, axis=1)[:, None]
    turn = neighbours.rotation(48)
    codes, factor, error = neighbours.encode(units, turn)
    query = units[0] @ turn
    tables = neighbours.byte_tables(query[None])[0]
    estimates = sum(t[c] for t, c in zip(tables, codes.T)) * factor
    assert (np.abs(estimates - units @ units[0]) <= error).mean() > 0.99
