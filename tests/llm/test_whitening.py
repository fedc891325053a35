import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm.whitening import learn_whitening, products, whiten_vectors


@pytest.mark.parametrize("top", [1, 3, 1000, 1 << 41])
def test_products_are_exact(top):
    x = np.random.default_rng(top % 97).integers(-top, top, (300, 7))
    x[:, 3] = 5
    assert (products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_have_identity_covariance(spark):
    chance = np.random.default_rng(3)
    good = (chance.normal(size=(400, 6)) @ chance.normal(size=(6, 6))).tolist()
    good += [good[0]] * 50
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitening string").repartition(7)
    out, model, error = whiten_vectors(vectors, into="new")
    x = np.floor(64 * np.array(good)).astype(int)
    covariance = np.cov(x.T, bias=True)
    assert model.count == 450 and model.sums == x.sum(axis=0).tolist() and error < 1e-9
    assert np.allclose(model.components @ covariance @ model.components.T, np.diag(model.variances))
    assert np.isclose(model.total_variance, np.trace(covariance)) and (np.diff(model.variances) <= 0).all()
    found = {row.vec_id: row.new for row in out.select("vec_id", "new").collect()}
    assert all(found[i] is None for i in range(450, 456))
    assert [int(found[i].deviation) for i in range(450)] == ((450 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([found[i].whitened for i in range(450)], (x - x.mean(axis=0)) @ (model.components / np.sqrt(model.variances)[:, None]).T)


def test_constant_huge_and_missing_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, -1e300])], "vec_id long, embedding array<double>")
    out, model, error = whiten_vectors(vectors)
    assert error < 1e-9 and model.variances[1] < 1e-9 * model.variances[0]
    assert {(abs(round(row[0][0], 6)), row[0][1]) for row in out.select("whitening.whitened").collect()} == {(1.0, None)}
    empty = vectors.where(F.col("vec_id") > 2)
    assert learn_whitening(empty, "embedding").count == 0 and whiten_vectors(empty)[0].isEmpty()
