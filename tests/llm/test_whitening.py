import numpy as np

from tidewater.llm.whitening import fit_whitening, whitened


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.1]) @ random.standard_normal((6, 6)) + 1000
    vectors = np.concatenate([vectors, vectors[:50]])  # repeated rows count
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None, ""), (901, [1.0], ""), (None, vectors[0].tolist(), "")], "vec_id long, vector array<double>, place string")
    model = fit_whitening(table.where("vec_id is not null"), 4)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.count == 450 and model.error < 1e-9
    assert np.allclose(model.deviations**2, values[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.components * axes[:, ::-1][:, :4], axis=0)), 1, atol=1e-9)
    found = {r[0]: r[1] for r in table.where("vec_id is not null").select("vec_id", whitened(model)("vector")).collect()}
    assert found[900] is None and found[901] is None
    assert np.allclose([found[i] for i in range(450)], (vectors - vectors.mean(axis=0)) @ model.components / model.deviations)


def test_equal_and_missing_variances(spark):
    square = [[1, 1, 7, 0], [1, -1, 7, 0], [-1, 1, 7, 0], [-1, -1, 7, 0]]  # two equal directions, two without variance
    table = spark.createDataFrame([(v,) for v in square], "vector array<long>")
    model = fit_whitening(table, 4)
    assert np.allclose(model.deviations, [1, 1]) and np.allclose(model.explained, [0.5, 0.5]) and model.error < 1e-12
    assert fit_whitening(table.limit(1), 4).components.shape[1] == 0
    empty = fit_whitening(table.limit(0), 4)
    assert empty.count == 0 and table.select(whitened(empty)("vector")).distinct().collect() == [(None,)]
