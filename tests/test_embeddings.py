import numpy as np

from kiln.operators.embeddings import RatingModel
from kiln.plans.ratings import refreshed_model

PAIRS = "user_id long, item_id long, rating double"


def _rows(model, name):
    return {r.id: (r.bias, tuple(r.vector), tuple(r.certainty), r.version) for r in model.table(name).read().collect()}


def test_refreshed_model_beats_the_mean(spark, sf001):
    r = refreshed_model(spark, sf001).first()
    assert r.n_test > 100 and r.rmse_after < r.baseline_rmse and r.rmse_after <= r.rmse_before


def test_a_refresh_changes_only_rated_ids(spark, tmp_path):
    draw, model = np.random.default_rng(0), RatingModel(spark, str(tmp_path), rank=2)
    old = [(u, i, float(draw.integers(1, 6))) for u in range(30) for i in range(20) if (u + i) % 3]
    new = [(3, 4, 1.0), (3, 99, 5.0), (77, 4, 2.0), (77, 99, 4.0)]
    model.train(spark.createDataFrame(old, PAIRS), 3.0, rounds=2)
    before = {name: _rows(model, name) for name in ("users", "items")}
    RatingModel(spark, str(tmp_path), rank=2).train(spark.createDataFrame(new, PAIRS), 3.0, rounds=2)
    after = {name: _rows(model, name) for name in ("users", "items")}
    for name, changed in (("users", {3, 77}), ("items", {4, 99})):
        assert {k for k, v in after[name].items() if before[name].get(k) != v} == changed
        assert set(after[name]) == set(before[name]) | changed

    # with the users as written, every item minimizes its squared errors and its distance from before
    weight = np.array(before["items"][4][2])
    assert (weight > np.array([model.draw[0], *[model.draw[1]] * 2])).all()  # ratings made it more certain
    bias, vector, *_ = after["items"][4]
    x = np.array([[1, *after["users"][u][1]] for u in (3, 77)])
    rest = np.array([1.0, 2.0]) - 3 - np.array([after["users"][u][0] for u in (3, 77)])
    start = np.array([before["items"][4][0], *before["items"][4][1]])
    expected = np.linalg.solve(x.T @ x + np.diag(weight), x.T @ rest + weight * start)
    np.testing.assert_allclose([bias, *vector], expected, atol=1e-9)

    seen = model.predict(spark.createDataFrame([(5, 5, 1.0), (1234, 5678, 1.0)], PAIRS), 3.0).collect()
    assert {r.user_id: r.predicted for r in seen}[1234] == 3.0
