"""Array maths over feature and score columns, as Catalyst expressions.

Positions are 1-based, like class labels. Every builder returns a Column, so the work
stays inside the JVM and the optimizer sees the whole expression.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(arr: str | Column) -> Column:
    return col(arr).cast("array<double>")


def has_nan(arr: str | Column) -> Column:
    """True when any element is NaN (null arrays give null)."""
    return F.exists(col(arr), lambda x: F.isnan(x))


def first_argmax(arr: str | Column) -> Column:
    """1-based position of the first maximum; NaN counts as the largest value."""
    a = col(arr)
    return F.array_position(a, F.array_max(a)).cast("int")


def element(arr: str | Column, pos: str | Column) -> Column:
    """Element at a 1-based position, null when the position is outside the array."""
    a, p = col(arr), col(pos)
    return F.when((p >= 1) & (p <= F.size(a)), F.element_at(a, p))


def positions_beating(arr: str | Column, label: str | Column) -> Column:
    """How many positions rank above the label's position: a higher score, or an equal
    score at a lower position (ties go to the lower class)."""
    a, lab = col(arr), col(label)
    target = element(a, lab)
    return F.size(F.filter(a, lambda x, i: (x > target) | ((x == target) & (i + 1 < lab))))


def in_top_k(arr: str | Column, label: str | Column, k: int) -> Column:
    a, lab = col(arr), col(label)
    return (lab >= 1) & (lab <= F.size(a)) & (positions_beating(a, lab) < k)


def array_sum(arr: str | Column) -> Column:
    return F.aggregate(col(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def logsumexp(arr: str | Column, max_value: str | Column | None = None) -> Column:
    """log(sum(exp(x))) computed around the maximum, so large scores do not overflow."""
    a = col(arr)
    m = F.array_max(a) if max_value is None else col(max_value)
    return m + F.log(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m)))


def log_softmax(arr: str | Column, lse: str | Column) -> Column:
    return F.transform(col(arr), lambda x: x - col(lse))


def softmax(arr: str | Column, lse: str | Column) -> Column:
    return F.transform(col(arr), lambda x: F.exp(x - col(lse)))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def softplus(x: Column) -> Column:
    """log(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def zip_map(a: str | Column, b: str | Column, fn) -> Column:
    return F.zip_with(col(a), col(b), fn)


def dot(a: str | Column, b: str | Column) -> Column:
    return array_sum(F.zip_with(col(a), col(b), lambda x, y: x * y))


def sum_squares(a: str | Column) -> Column:
    return F.aggregate(col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def squared_distance(a: str | Column, b: str | Column) -> Column:
    return array_sum(F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)))


def literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)).cast("double") for v in values])
