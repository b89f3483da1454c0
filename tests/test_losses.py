import numpy as np
import pytest

from kiln.operators.losses import regular_simplex
from kiln.plans import losses as LP
from tests.oracle import check

CASES = [
    (LP.class_nll, LP.CLASS_NLL_SQL, ["model"]),
    (LP.class_weighted, LP.CLASS_WEIGHTED_SQL, ["model"]),
    (LP.dense_class, LP.DENSE_CLASS_SQL, ["model"]),
    (LP.regression, LP.REGRESSION_SQL, ["model"]),
    (LP.smooth_l1, LP.SMOOTH_L1_SQL, ["model"]),
    (LP.binary_cross_entropy, LP.BINARY_SQL, ["model"]),
    (LP.margins, LP.MARGIN_SQL, ["model"]),
    (LP.multi_margins, LP.MULTI_MARGIN_SQL, ["model"]),
    (LP.pair_hinges, LP.PAIR_SQL, ["model"]),
    (LP.cosine_losses, LP.COSINE_SQL, ["model"]),
    (LP.kl_divergence, LP.KL_SQL, ["model"]),
    (LP.dice, LP.DICE_SQL, ["model"]),
    (LP.composite, LP.COMPOSITE_SQL, ["model"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql, key):
    for folder in (sf001, odd):
        check(job(spark, folder), folder, sql, key)


def test_equal_class_weights_change_nothing(spark, sf001):
    plain = {r["model"]: r for r in LP.class_nll(spark, sf001).collect()}
    for r in LP.class_weighted(spark, sf001, weights=[1.0] * 10).collect():
        assert abs(r["nll"] - plain[r["model"]]["nll"]) < 1e-9 and r["n"] == r["total_weight"]


def test_simplex_vertices_are_regular():
    v = regular_simplex(10)
    np.testing.assert_allclose(np.linalg.norm(v, axis=1), 1.0, atol=1e-12)
    d = v @ v.T
    off = d[~np.eye(10, dtype=bool)]
    np.testing.assert_allclose(off, -1.0 / 9, atol=1e-12)


def test_pairs_do_not_depend_on_range_count(spark, sf001):
    from kiln.operators.pairs import with_next
    from kiln.plans.losses import _predictions
    rows = _predictions(spark, sf001).select("pred_id", "model", "label")
    a = {tuple(r) for r in with_next(rows, ["model"], "pred_id", ["label"], n_ranges=1).collect()}
    b = {tuple(r) for r in with_next(rows, ["model"], "pred_id", ["label"], n_ranges=13).collect()}
    assert a == b and len(a) == rows.count()
