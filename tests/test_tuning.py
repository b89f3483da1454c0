import sys

import numpy as np
from pyspark import cloudpickle

from kiln.operators.network_stages import NetworkClassifier, NetworkClassifierModel
from kiln.plans.training import samples
from kiln.plans.tuning import tuned_classifier


def test_the_best_candidate_is_judged_by_held_out_rows(spark, sf001, tmp_path):
    rows = tuned_classifier(spark, sf001, hidden=(16, 0), model_dir=str(tmp_path / "m")).collect()
    held = [r.label for r in samples(spark, sf001).collect() if r.pred_id % 5 == 0]
    assert [r.hidden for r in rows] == [0, 16]
    best = max(rows, key=lambda r: r.cv_top1)
    for r in rows:
        assert r.chosen == (r is best) and (r.test_top1 is not None) == r.chosen and 0 < r.cv_top1 < 1
    assert best.test_top1 > max(held.count(c) for c in set(held)) / len(held)


class NearestMean:
    """A network of the test's own: scores are negative squared distances to one point per class."""

    def init(self, seed):
        return np.random.default_rng(seed).normal(size=6)

    def forward(self, w, x):
        return -((x[:, None, :] - w.reshape(1, 3, 2)) ** 2).sum(axis=2)

    def loss_grad(self, w, x, y):
        z = self.forward(w, x)
        z -= z.max(axis=1, keepdims=True)
        log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
        rows = np.arange(len(y))
        loss, d = -log_p[rows, y - 1].sum(), np.exp(log_p)
        d[rows, y - 1] -= 1
        return loss, (2 * d[:, :, None] * (x[:, None, :] - w.reshape(1, 3, 2))).sum(axis=0).ravel(), len(y)


def test_a_network_of_ones_own_is_a_stage(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this test
    draw = np.random.default_rng(1)
    y = draw.integers(1, 4, 300)
    x = np.array([[0, 0], [4, 0], [0, 4]])[y - 1] + draw.normal(size=(300, 2)) / 2
    df = spark.createDataFrame([(r, int(c)) for r, c in zip(x.tolist(), y)], "features array<double>, label int")
    model = NetworkClassifier(network=NearestMean()).fit(df)
    model.save(str(tmp_path / "m"))
    got = NetworkClassifierModel.load(str(tmp_path / "m")).transform(df).collect()
    assert np.mean([r.prediction == r.label for r in got]) > 0.97
