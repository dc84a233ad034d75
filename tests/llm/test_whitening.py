"""Whitening against an exact eigendecomposition, with equal deviations, flat directions and odd vectors."""

import numpy as np

from planar.llm.whitening import fit, whiten

SHAPE = "id long, embedding array<double>, whitened string"


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    plain = rng.standard_normal((300, 6)) * [5, 3, 3, 2, 1, 1]
    vectors = np.hstack([plain, plain[:, :1], np.full((300, 1), 7.0)]) + 1e6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [None] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [1.0], "x"), (904, [], "x")]
    table = spark.createDataFrame(rows, SHAPE)
    model = fit(spark, table, count=8)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    # One direction repeats another and one is flat, so only six of eight vary.
    assert (model.n, len(model.deviations)) == (300, 6)
    np.testing.assert_allclose(model.deviations ** 2, values[::-1][:6], rtol=1e-6)
    np.testing.assert_allclose(np.abs(np.sum(model.components.T * axes[:, ::-1][:, :6], axis=0)), 1, atol=1e-6)
    assert model.identity_error < 1e-9
    found = {r["id"]: r["whitened"] for r in whiten(spark, table, model, "id").collect()}
    assert sorted(found) == list(range(300))
    np.testing.assert_allclose(np.cov(np.array([found[i] for i in range(300)]).T, bias=True), np.eye(6), atol=1e-9)


def test_equal_deviations_give_all_their_components(spark):
    corners = np.vstack([np.eye(4), -np.eye(4)])
    model = fit(spark, spark.createDataFrame([(i, c.tolist(), "") for i, c in enumerate(corners)], SHAPE))
    np.testing.assert_allclose(model.deviations, np.full(4, 0.5))
    np.testing.assert_allclose(model.components @ model.components.T, np.eye(4), atol=1e-12)


def test_tables_without_spread(spark):
    assert fit(spark, spark.createDataFrame([(1, None, "")], SHAPE)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SHAPE)
    model = fit(spark, same)
    assert len(model.deviations) == 0
    assert [r["whitened"] for r in whiten(spark, same, model, "id").collect()] == [[], []]
