"""Plain NumPy versions of the training and scoring maths, used as brute-force checks."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq


def labelled_samples(folder: str):
    t = pq.read_table(f"{folder}/predictions.parquet", columns=["pred_id", "scores", "label"]).to_pylist()
    rows = [r for r in t if r["label"] is not None and 1 <= r["label"] <= 10
            and not any(s != s for s in r["scores"])]
    ids = np.array([r["pred_id"] for r in rows])
    x = np.array([r["scores"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows])
    return ids, x, y


def softmax_loss_grad(w, x, y):
    xb = np.hstack([np.ones((len(x), 1)), x])
    z = xb @ w.T
    m = z.max(axis=1, keepdims=True)
    lse = m[:, 0] + np.log(np.exp(z - m).sum(axis=1))
    loss = np.mean(lse - z[np.arange(len(y)), y - 1])
    p = np.exp(z - lse[:, None])
    p[np.arange(len(y)), y - 1] -= 1.0
    return loss, p.T @ xb / len(y)
