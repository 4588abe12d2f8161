"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from keyfeed.llm import whitening


def test_counts_and_vectors_of_small_matrices():
    rng = np.random.default_rng(0)
    for trial in range(150):
        d = int(rng.integers(1, 16))
        turn, _ = np.linalg.qr(rng.standard_normal((d, d)))
        # Every other matrix has equal and zero eigenvalues.
        values = rng.integers(0, 4, d).astype(float) if trial % 2 else rng.random(d) * 5
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in rng.standard_normal(4) * 3:
            assert whitening.count_above(matrix, shift) == (values > shift).sum()
        got, vectors = whitening.leading_eigenvectors(matrix, 8)
        want = np.sort(values[values > 1e-9])[::-1][:8]
        assert np.allclose(got, want, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * got, atol=1e-11)


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13)).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(3, vectors[3], "clash"), (None, vectors[4], None)]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1e30] + [1.0] * 11]
    return rows, [(1000 + i, v, None) for i, v in enumerate(odd)]


def test_whitened_vectors_equal_plain_ones(spark, rows, tmp_path):
    good, odd = rows
    spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, whitened string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(1024 * np.array([v for _, v, _ in good])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    matrix = centred.T @ centred / n
    values, vectors = np.linalg.eigh(matrix)
    assert len(got) == 8 * n and (got.n == n).all() and (got.identity_error < 1e-9).all()
    deviation = ((n * x - total) ** 2).sum(axis=1)
    for k in range(1, 9):
        own = got[got.component == k]
        assert np.allclose(own.explained, values[-k] / np.trace(matrix))
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        own = own[own.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        assert min(np.abs(own.whitened - s * want[:300]).max() for s in (1, -1)) < 1e-9
        assert (own.deviation == deviation[:300]).all()


def test_equal_vectors_and_empty_tables_have_no_components(spark, rows):
    schema = "vec_id long, embedding array<double>, whitened string"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame(rows[1][:2], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([rows[0][0]] * 3, schema)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(3, 0, [])] * 3
