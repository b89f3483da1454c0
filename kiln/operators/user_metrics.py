"""Metrics with a state of their own, defined by users.

A metric says what an empty state is, how rows change it, how two states become one, and what
the result is. Every task keeps one state per group, so what leaves it doesn't grow with its rows.
The states are merged in a tree: several at a time in each of several tasks, until one per group is left.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32


class Metric(Protocol):
    """``group`` is the tuple of a group's values, and ``rows`` holds its columns as Arrow arrays."""

    def start(self, group: tuple) -> Any: ...

    def add(self, group: tuple, state: Any, rows: pa.RecordBatch) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...


def states(df: DataFrame, by: Sequence[str], columns: Sequence[str], metric: Metric) -> dict[tuple, Any]:
    """The merged state of every group of ``df``. Groups and states must fit the driver."""
    by = list(by)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Any] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            groups: dict[tuple, list[int]] = {}
            for i, group in enumerate(zip(*(batch.column(c).to_pylist() for c in by))):
                groups.setdefault(group, []).append(i)
            for group, rows in groups.items():
                state = found[group] if group in found else metric.start(group)
                found[group] = metric.add(group, state, batch.take(pa.array(rows)))
        if found:
            keys = [pa.array([g[k] for g in found], schema.field(c).type) for k, c in enumerate(by)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array([pickle.dumps(s) for s in found.values()], pa.binary())], [*by, "state"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = pickle.loads(rows["state"].iat[0])
        for state in rows["state"].iloc[1:]:
            merged = metric.merge(merged, pickle.loads(state))
        return rows.head(1).assign(state=pickle.dumps(merged))

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in by), "state binary"])
    parts = df.select(*by, *(c for c in columns if c not in by)).mapInArrow(collect, schema)
    tasks = df.sparkSession.sparkContext.defaultParallelism
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        salted = parts.withColumn("_salt", F.pmod(F.xxhash64("state"), F.lit(tasks)))
        parts = salted.groupBy(*by, "_salt").applyInPandas(lambda rows: merge(rows.drop(columns="_salt")), schema)
    last = parts.groupBy(*by).applyInPandas(merge, schema).collect()
    return {tuple(r[c] for c in by): pickle.loads(r["state"]) for r in last}


def order_keys(scores: np.ndarray) -> np.ndarray:
    """Integers that are in the order of the numbers, and equal where those are."""
    bits = (np.asarray(scores, dtype=np.float64) + 0.0).view(np.int64)  # -0.0 becomes 0.0
    return np.where(bits < 0, bits ^ np.int64(np.iinfo(np.int64).max), bits)


class RankCounts:
    """Counts positives and negatives by range of their score. ``edges`` lists, for each group and each of its
    targets, the order keys at which ranges begin."""

    def __init__(self, targets: int, edges: dict[tuple, list[np.ndarray]]) -> None:
        self.targets, self.edges = targets, edges

    def start(self, group: tuple) -> list[np.ndarray]:
        return [np.zeros((len(own) + 1, 2), dtype=np.int64) for own in self.edges[group]]

    def add(self, group: tuple, state: list[np.ndarray], rows: pa.RecordBatch) -> list[np.ndarray]:
        keys = order_keys(rows.column("scores").flatten().to_numpy(zero_copy_only=False)).reshape(-1, self.targets)
        positive = rows.column("targets").flatten().to_numpy(zero_copy_only=False).reshape(-1, self.targets) == 1
        for c, (counts, edges) in enumerate(zip(state, self.edges[group])):
            place = 2 * np.searchsorted(edges, keys[:, c], side="right") + ~positive[:, c]
            counts += np.bincount(place, minlength=counts.size).reshape(-1, 2)
        return state

    def merge(self, a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        return [x + y for x, y in zip(a, b)]


def area(counts: np.ndarray) -> tuple[float, np.ndarray]:
    """(area under the ROC curve, largest error by range), if all pairs within a range count half."""
    positive, negative = counts.astype(float).T
    pairs = positive.sum() * negative.sum()
    below = np.cumsum(negative) - negative
    return float((positive * (below + negative / 2)).sum() / pairs), positive * negative / 2 / pairs


def _finer(edges: np.ndarray, unsure: np.ndarray, enough: float, pieces: int) -> np.ndarray:
    """Cuts the ranges with the largest errors, so that the rest have no more than ``enough`` together."""
    order = np.argsort(unsure)
    large = order[np.cumsum(unsure[order]) > enough]
    ends = [np.iinfo(np.int64).min, *edges.tolist(), np.iinfo(np.int64).max]
    share = unsure[large] / unsure[large].sum()
    new = [edges]
    for k, n in zip(large.tolist(), np.ceil(share * pieces).astype(int).tolist()):
        width = ends[k + 1] - ends[k]
        new.append(np.array(sorted({ends[k] + width * i // (n + 2) for i in range(1, n + 2)} | {ends[k], min(ends[k] + 1, ends[k + 1])}), dtype=np.int64))
    return np.unique(np.concatenate(new))


def roc_areas(df: DataFrame, by: Sequence[str], targets: int, tolerance: float = 1e-3, pieces: int = 1024) -> list[tuple]:
    """(*group, target, positives, negatives, area) for the columns ``scores`` and ``targets`` of ``df``.

    ``area`` is off by at most ``tolerance`` of its exact value: scores are counted by range, and as
    long as the pairs within ranges could matter more, the ranges that hold most of them are cut again and
    all rows counted once more. Null if there are no positives or no negatives.
    """
    groups = [tuple(r) for r in df.select(*by).distinct().collect()]
    first = order_keys(np.concatenate([-np.logspace(300, -300, 121), [0], np.logspace(-300, 300, 121)]))
    edges = {g: [first] * targets for g in groups}
    done: dict[tuple, tuple] = {}
    while edges:
        counted = states(df.where(_one_of(by, edges)), by, ["scores", "targets"], RankCounts(targets, edges))
        following = {}
        for group, own in counted.items():
            finer = []
            for c, counts in enumerate(own):
                positives, negatives = (int(n) for n in counts.sum(axis=0))
                if not positives or not negatives:
                    done[*group, c + 1] = positives, negatives, None
                    finer.append(np.zeros(0, dtype=np.int64))
                    continue
                value, unsure = area(counts)
                starts, ends = np.append(np.iinfo(np.int64).min, edges[group][c]), np.append(edges[group][c], np.iinfo(np.int64).max)
                unsure[starts + 1 == ends] = 0  # equal scores do count half
                done[*group, c + 1] = positives, negatives, value
                allowed = tolerance * max(value - unsure.sum(), 0)
                if unsure.sum() > allowed:
                    finer.append(_finer(edges[group][c], unsure, allowed / 2, pieces))
                else:
                    finer.append(edges[group][c])
            if any(len(new) > len(old) for new, old in zip(finer, edges[group])):
                following[group] = finer
        edges = following
    return [(*key, *value) for key, value in sorted(done.items(), key=str)]


def _one_of(by: Sequence[str], groups: dict[tuple, Any]):
    """Rows of these groups."""
    cond = F.lit(False)
    for group in groups:
        own = F.lit(True)
        for c, value in zip(by, group):
            own &= F.col(c).eqNullSafe(F.lit(value))
        cond |= own
    return cond
