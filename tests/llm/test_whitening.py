"""Whitened vectors against numpy on small rows."""

import numpy as np
import pytest

from bazaarlens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, index int, whitened string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "w") for i, v in rows], VECTORS)


def test_projection_equals_numpy_and_counts_copies_once(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK_ENTRIES", 40)
    data = np.random.default_rng(3).normal(size=(90, 6)) * [5, 3, 2, 1, .5, .2]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(100 + i, data[0].tolist()) for i in range(30)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("-inf")] * 6), (204, [])]
    projected, model, error = whitening.whiten(vectors(spark, rows + odd))
    projected = projected.withColumn("deviation", whitening.squared_deviation(projected.x, model.count, model.sums)).collect()
    assert sorted(r.vec_id for r in projected) == sorted(i for i, _ in rows)
    x = np.floor(np.asarray(data, np.float32).astype(float) * 256)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 90)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in sorted(projected, key=lambda r: r.vec_id)])
    assert np.allclose(np.abs(found[:90]), np.abs(expected)) and np.allclose(found[90:], found[0])
    assert model.count == 90 and model.sums == x.sum(axis=0).tolist() and error < 1e-9
    assert {r.vec_id: r.deviation for r in projected}[5] == int(((90 * x[5] - x.sum(axis=0)) ** 2).sum())


def test_equal_vectors_no_vectors_and_mixed_lengths(spark):
    assert [r.whitened for r in whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))[0].collect()] == [[], []]
    assert whitening.whiten(vectors(spark, []))[0].count() == 0
    line = whitening.whiten(vectors(spark, [(i, [float(i), 2.0 * i]) for i in range(5)]))[0]
    assert {len(r.whitened) for r in line.collect()} == {1}
    with pytest.raises(ValueError):
        whitening.whiten(vectors(spark, [(1, [1.0]), (2, [1.0, 2.0])]))
