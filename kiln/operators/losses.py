"""Training criteria as per-row Column builders, to be summed by a table aggregate.

Each builder returns a row-level statistic (usually a sum over the row's positions); the
caller divides totals once, so every loss is a mean over rows or over all elements, never
a mean of batch means.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions import arrays as A



def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def squared_error_sum(x: str, y: str) -> Column:
    return _sum(F.zip_with(F.col(x), F.col(y), lambda a, b: (a - b) * (a - b)))


def abs_error_sum(x: str, y: str) -> Column:
    return _sum(F.zip_with(F.col(x), F.col(y), lambda a, b: F.abs(a - b)))


def abs_sum(x: str) -> Column:
    return _sum(F.transform(F.col(x), lambda a: F.abs(a)))


def smooth_l1_sum(x: str, y: str) -> Column:
    def el(a, b):
        d = F.abs(a - b)
        return F.when(d < 1.0, 0.5 * d * d).otherwise(d - 0.5)

    return _sum(F.zip_with(F.col(x), F.col(y), el))


def smooth_l1_sigma_sum(x: str, y: str, sigma: float) -> Column:
    s2 = sigma * sigma

    def el(a, b):
        d = F.abs(a - b)
        return F.when(d < 1.0 / s2, 0.5 * s2 * d * d).otherwise(d - 0.5 / s2)

    return _sum(F.zip_with(F.col(x), F.col(y), el))


def bce_of_sigmoid_sum(x: str, t: str, eps: float = 1e-12) -> Column:
    def el(s, y):
        p = A.sigmoid(s)
        return -(y * F.log(p + eps) + (1.0 - y) * F.log(1.0 - p + eps))

    return _sum(F.zip_with(F.col(x), F.col(t), el))


def hinge_sum(x: str, t: str, margin: float) -> Column:
    """Sum of max(0, margin - x*y) with y = 2t - 1."""
    return _sum(F.zip_with(F.col(x), F.col(t), lambda s, y: F.greatest(F.lit(0.0), margin - s * (2.0 * y - 1.0))))


def soft_margin_sum(x: str, t: str) -> Column:
    """Sum of log(1 + exp(-x*y)) with y = 2t - 1, computed without overflow."""
    return _sum(F.zip_with(F.col(x), F.col(t), lambda s, y: A.softplus(-s * (2.0 * y - 1.0))))


def multi_margin_row(x: str, label: str, p: int, margin: float) -> Column:
    """Sum over positions other than the label of max(0, margin - x[l] + x[i])^p, over size."""
    xl = A.element(x, label)

    def el(v, i):
        h = F.greatest(F.lit(0.0), margin - xl + v)
        term = h if p == 1 else F.pow(h, float(p))
        return F.when(i + 1 == F.col(label), F.lit(0.0)).otherwise(term)

    return _sum(F.transform(F.col(x), el)) / F.size(F.col(x))


def multi_label_margin_row(x: str, t: str) -> Column:
    """Sum over target positions j and other positions i of max(0, 1 - (x[j] - x[i])), over size."""
    pairs = F.zip_with(F.col(x), F.col(t), lambda s, y: F.struct(s.alias("s"), y.alias("y")))

    def outer(a):
        inner = F.aggregate(
            pairs, F.lit(0.0), lambda acc, b: acc + F.when(b["y"] == 0.0, F.greatest(F.lit(0.0), 1.0 - (a["s"] - b["s"]))).otherwise(F.lit(0.0))
        )
        return F.when(a["y"] == 1.0, inner).otherwise(F.lit(0.0))

    return F.aggregate(pairs, F.lit(0.0), lambda acc, a: acc + outer(a)) / F.size(F.col(x))


def kl_row(x_log: str, y: str) -> Column:
    """Sum of y*(log y - x) over positions with y > 0 (x holds log-probabilities)."""
    return _sum(F.zip_with(F.col(x_log), F.col(y), lambda a, b: F.when(b > 0, b * (F.log(b) - a)).otherwise(F.lit(0.0))))


def dice_row(x: str, t: str, epsilon: float) -> Column:
    """1 - (2*sum(s*y) + e) / (sum(s) + sum(y) + e) with s the sigmoid of each score."""
    sig = F.transform(F.col(x), lambda v: A.sigmoid(v))
    inter = _sum(F.zip_with(sig, F.col(t), lambda a, b: a * b))
    return 1.0 - (2.0 * inter + epsilon) / (_sum(sig) + _sum(F.col(t)) + epsilon)


def regular_simplex(n_classes: int) -> np.ndarray:
    """Vertices of a regular simplex, one unit row per class, padded with a zero column.

    Any two vertices have the dot product -1 / (n_classes - 1). All products but those of the last
    vertex factor into a triangular matrix of vertices, and the vertices sum to zero."""
    n = n_classes - 1
    products = np.full((n, n), -1.0 / n) + (1.0 + 1.0 / n) * np.eye(n)
    vertices = np.linalg.cholesky(products)
    return np.pad(np.vstack([vertices, -vertices.sum(axis=0)]), ((0, 0), (0, 1)))
