from collections import Counter

import duckdb
import numpy as np
import pytest

from kiln.plans.sentences import word_regression


@pytest.mark.parametrize("folder,n_words", [("sf001", 2000), ("sf001", 50), ("odd", 2000), ("sf001", 5000)])
def test_predictions_equal_those_of_the_exact_minimum(spark, request, folder, n_words, tmp_path):
    folder = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT tree_id, split, words, labels FROM read_parquet('{folder}/sentence_trees.parquet') WHERE len(labels) = len(parents)").fetchall()
    counts = Counter(w for _, split, words, _ in rows if split == "train" for w in words)
    place = {w: k for k, (w, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n_words])}

    def features(words):
        x = np.zeros(len(place))
        for w in words:
            if w in place:
                x[place[w]] += 1
        return x

    x = np.array([features(r[2]) for r in rows if r[1] == "train"])
    y = np.array([r[3][-1] for r in rows if r[1] == "train"], dtype=float)
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + 10 * np.eye(len(place)), centred.T @ (y - y.mean()))
    expected = {r[0]: (r[1], y.mean() + (features(r[2]) - x.mean(axis=0)) @ w) for r in rows if r[1] != "train"}
    got = {r.tree_id: (r.split, r.prediction) for r in word_regression(spark, folder, n_words, model_dir=str(tmp_path / "m")).collect()}
    assert set(got) == set(expected)
    for tree, (split, prediction) in expected.items():
        assert got[tree][0] == split and abs(got[tree][1] - prediction) < 1e-4
