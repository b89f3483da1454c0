"""Reproducible random draws.

Every draw is a hash of (seed, purpose, keys...), so a row gets the same value however the
data is partitioned, retried or re-read, and no generator state lives in a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double in [0, 1) fixed by the seed, a purpose string and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)


def uniform_between(low: float, high: float, seed: int, purpose: str, *keys: Column | str) -> Column:
    return F.lit(float(low)) + F.lit(float(high - low)) * uniform(seed, purpose, *keys)


def uniform_int(n: Column | int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """An integer uniform on 0..n-1."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, purpose, *keys) * n_col).cast("int")


def uniform_vector(size: int, low: float, high: float, seed: int, purpose: str, *keys: Column | str) -> Column:
    """An array of ``size`` doubles, element i drawn with i as an extra key."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: uniform_between(low, high, seed, purpose, *keys, i),
    )
