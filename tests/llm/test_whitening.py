import math

import numpy as np

from courtside.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, weight string"


def table(spark, vectors):
    """Rows with ids from 0 and two further columns whose names the operator uses."""
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA)


def plain_whitening(vectors, components, by_count=True):
    """Eigenvectors of the covariance of all rows at once."""
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors], object)
    fit = x if by_count else np.array([list(v) for v in {tuple(v) for v in x}], object)
    n, sums = len(fit), fit.sum(axis=0)
    away = ((fit * n - sums) / n).astype(float)
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, ((x * n - sums) ** 2).sum(axis=1), ((x * n - sums) / n).astype(float) @ axes / np.sqrt(values), values / np.trace(away.T @ away / n)


def check(spark, vectors, components, by_count=True):
    n, deviation, whitened, explained = plain_whitening(vectors, components, by_count)
    rows = whiten(table(spark, vectors).repartition(4), components, by_count).collect()
    assert len(rows) == len(vectors) * components
    got = np.zeros((len(vectors), components))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, deviation[r.vec_id])
        assert abs(r.explained / explained[r.component - 1] - 1) < 1e-9
        assert r.identity_error < 1e-9
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got, whitened * signs, atol=1e-7)


def test_whitening_matches_one_matrix_of_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]).round(1).tolist()
    vectors += [vectors[0]] * 150 + [[0.0] * 6] * 20  # one vector holds a third of the rows
    check(spark, vectors, 4)
    check(spark, vectors, 4, by_count=False)
    vectors[5][2] = 1e9  # its squares fit no 64-bit integer
    check(spark, vectors, 1)


def test_odd_rows_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [3.0, 5.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], [1e30, 0.0], [1.0]]
    rows = whiten(table(spark, [*odd, *good, good[0]])).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(7, 11) for c in (1, 2)]
    assert {r.n for r in rows} == {4}


def test_tables_without_variance_give_no_row(spark):
    columns = whiten(table(spark, [[1.0, 2.0], [3.0, 4.0]])).columns
    for vectors in ([[1.0, 2.0]] * 3, [None], []):
        result = whiten(table(spark, vectors))
        assert result.count() == 0
        assert result.columns == columns
