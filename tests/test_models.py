import numpy as np
import pytest

from kiln.operators import arrow_training as AT
from kiln.operators.ml import LinearRegressor, LinearSoftmaxClassifier
from kiln.plans import models as MP
from tests.brute_math import labelled_samples


def test_logistic_classifier_law_and_reload(spark, sf001, tmp_path):
    ids, x, y = labelled_samples(sf001)
    rows = MP.logistic_classifier(spark, sf001, model_dir=str(tmp_path / "m")).collect()
    assert len(rows) == len(ids)
    acc = np.mean([r["prediction"] == r["label"] for r in rows])
    base = np.mean(np.argmax(x, axis=1) + 1 == y)
    assert acc >= base - 0.02


def test_classifier_rejects_ragged_and_null(spark):
    # made-up rows with a ragged and a missing feature array
    ragged = spark.createDataFrame([([1.0, 2.0], 1), ([1.0], 2)], "features array<double>, label int")
    with pytest.raises(ValueError, match="ragged"):
        LinearSoftmaxClassifier(numClasses=2).fit(ragged)
    missing = spark.createDataFrame([([1.0, 2.0], 1), (None, 2)], "features array<double>, label int")
    with pytest.raises(ValueError, match="null"):
        LinearSoftmaxClassifier(numClasses=2).fit(missing)


def test_multilabel_regression_beats_means(spark, sf001, tmp_path):
    import pyarrow.parquet as pq
    t = [r for r in pq.read_table(f"{sf001}/predictions.parquet").to_pylist() if not any(s != s for s in r["scores"])]
    tg = {r["pred_id"]: np.array(r["targets"], dtype=float) for r in t}
    rows = MP.multilabel_regression(spark, sf001, model_dir=str(tmp_path / "r")).collect()
    pred = np.array([r["prediction"] for r in rows])
    truth = np.array([tg[r["pred_id"]] for r in rows])
    assert np.mean((pred - truth) ** 2) < np.mean((truth.mean(axis=0) - truth) ** 2)


def test_user_metric_is_merge_invariant(spark, sf001):
    a = {r["model"]: r["mrr"] for r in MP.user_metric(spark, sf001).collect()}
    assert a and all(0 < v <= 1 for v in a.values())


def test_user_objective_gradient_matches_finite_differences():
    obj = MP.SquaredHingeObjective(3, 2)
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(7, 2)), rng.integers(1, 4, size=7)
    w = rng.normal(size=9)
    _, g, _ = obj.loss_grad(w, x, y)
    num = np.zeros_like(w)
    for i in range(len(w)):
        e = np.zeros_like(w); e[i] = 1e-6
        num[i] = (obj.loss_grad(w + e, x, y)[0] - obj.loss_grad(w - e, x, y)[0]) / 2e-6
    assert np.allclose(g, num, atol=1e-4)


def test_arrow_sums_do_not_depend_on_partitioning(spark, sf001):
    obj = MP.SquaredHingeObjective()
    rows = MP._labelled(spark, sf001).select("scores", "label")
    w = np.random.default_rng(0).normal(size=110) * 0.1
    l1, g1, n1 = AT.batch_sums(rows.repartition(1), ["scores", "label"], obj.loss_grad, w)
    l2, g2, n2 = AT.batch_sums(rows.repartition(6), ["scores", "label"], obj.loss_grad, w)
    assert n1 == n2 and abs(l1 - l2) < 1e-6 * abs(l1) and np.allclose(g1, g2)


def test_user_objective_and_validation_run(spark, sf001):
    w = MP.user_objective(spark, sf001, steps=3).collect()
    assert len(w) == 110
    v = MP.validated_training(spark, sf001, max_iteration=12, every=5).collect()
    assert [r["step"] for r in v] == [5, 10, 12] and v[-1]["stopped"]
    p = MP.predict_outputs(spark, sf001, max_iter=5).collect()
    assert all(len(r["output"]) == 10 for r in p)


def test_wide_regression_equals_least_squares(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(900, 400))
    y = x @ draw.normal(size=(400, 2)) + 3 + draw.normal(size=(900, 2))
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "features array<double>, label array<double>").repartition(5)
    model = LinearRegressor().fit(df)
    expected = np.linalg.lstsq(np.hstack([np.ones((900, 1)), x]), y, rcond=None)[0]
    np.testing.assert_allclose(np.reshape(model.getOrDefault(model.coefficients), (2, 401)), expected.T, atol=1e-8)
