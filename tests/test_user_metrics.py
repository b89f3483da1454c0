import duckdb
import numpy as np
import pytest

from kiln.operators import user_metrics as UM
from kiln.plans import evaluation as E


def exact(scores, positive):
    """(positives, negatives, area) from the ranks of all scores."""
    scores, positive = np.asarray(scores, dtype=float), np.asarray(positive, dtype=bool)
    p, n = int(positive.sum()), int((~positive).sum())
    if not p or not n:
        return p, n, None
    negative = np.sort(scores[~positive])
    low, high = (np.searchsorted(negative, scores[positive], side) for side in ("left", "right"))
    return p, n, float((low + high).sum() / 2 / p / n)


def close(got, expected):
    assert got[:2] == expected[:2] and (got[2] is None) == (expected[2] is None)
    assert got[2] is None or abs(got[2] - expected[2]) <= 1e-3 * expected[2] + 1e-15, (got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_areas_of_stored_outputs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT model, scores, targets FROM read_parquet('{folder}/predictions.parquet') WHERE len(list_filter(scores, lambda x: isnan(x))) = 0").fetchall()
    got = {(r[0], r[1]): r[2:] for r in E.target_areas(spark, folder).collect()}
    models = {r[0] for r in rows}
    assert set(got) == {(m, c) for m in models for c in range(1, 11)}
    for m, c in got:
        own = [(s[c - 1], t[c - 1] == 1) for model, s, t in rows if model == m]
        close(tuple(got[m, c]), exact(*zip(*own)))


def test_areas_under_hard_scores(spark):
    """Made-up scores: separated ones, with few pairs the wrong way, tied, of any size, and all of one kind."""
    draw, n = np.random.default_rng(3), 4000
    positive = draw.random((n, 6)) < 0.3
    noise = draw.normal(size=(n, 6))
    scores = np.stack([
        np.where(positive[:, 0], 1, 2) + draw.random(n) / 2,
        np.where(positive[:, 1], -1e-9, 1e-9) + noise[:, 1] * 4e-10,
        np.round(noise[:, 2] + positive[:, 2]),
        np.sign(noise[:, 3]) * np.exp(60 * noise[:, 3] + 9 * positive[:, 3]),
        1e12 + noise[:, 4] * 1e-2 + positive[:, 4] * 1e-2,
        noise[:, 5],
    ], axis=1)
    scores[0, 3], scores[1, 3], scores[2, 2], scores[3, 2] = np.inf, -np.inf, 0.0, -0.0
    positive[:, 5] = True
    df = spark.createDataFrame([("m", s, t) for s, t in zip(scores.tolist(), positive.astype(float).tolist())], "m string, scores array<double>, targets array<double>")
    for parts in (1, 9):
        for r in UM.roc_areas(df.repartition(parts), ["m"], 6):
            close(r[2:], exact(scores[:, r[1] - 1], positive[:, r[1] - 1]))
    assert UM.roc_areas(df.limit(0), ["m"], 6) == []


def test_a_metric_with_its_own_state(spark, monkeypatch):
    class Extremes:
        def start(self, group):
            return []

        def add(self, group, state, rows):
            return sorted(state + rows.column("x").to_pylist())[-3:]

        def merge(self, a, b):
            return sorted(a + b)[-3:]

    monkeypatch.setattr(UM, "FAN_IN", 2)  # several rounds of merging
    df = spark.range(1000).selectExpr("id % 3 as g", "if(id % 4 = 0, null, 'h') as h", "id as x").repartition(16)
    got = UM.states(df, ["g", "h"], ["x"], Extremes())
    assert got == {(g, h): [x for x in range(1000) if x % 3 == g and (x % 4 == 0) == (h is None)][-3:] for g in range(3) for h in (None, "h")}
