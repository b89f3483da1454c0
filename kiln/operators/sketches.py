"""Bounded-memory summaries of large columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(counters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps at most ``counters`` values per task. When there are more, the count of the next
    one is taken off all of them, so a value loses at most 1 / (counters + 1) of the task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, int] = {}
        for batch in batches:
            found = batch.column(0).drop_null().value_counts()
            for value, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist()):
                kept[value] = kept.get(value, 0) + n
            if len(kept) > counters:
                sizes = np.fromiter(kept.values(), dtype=np.int64, count=len(kept))
                cut = int(np.partition(sizes, len(sizes) - counters - 1)[len(sizes) - counters - 1])
                kept = {value: n - cut for value, n in kept.items() if n > cut}
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string())], ["candidate"])

    return run


def frequent_items(df: DataFrame, col: str, phi: float, eps: float) -> DataFrame:
    """(``col``, est_count) for every value whose count is at least phi * N.

    Pass 1 finds candidates with one bounded summary per task, of 1 / (phi - eps) counters, or
    1 / phi where both are equal. A value at or above phi * N outlives the losses of all tasks
    in at least one of them, so none is missed. Pass 2 counts only the candidates and N in one
    aggregate, so reported counts are exact.
    """
    if not 0 < eps <= phi < 1:
        raise ValueError("need 0 < eps <= phi < 1")
    summary = _summary(math.ceil(1 / (phi - eps if eps < phi else phi)))
    candidates = df.select(F.col(col).cast("string")).mapInArrow(summary, "candidate string").distinct()
    marked = df.select(col).join(candidates, F.col(col) == F.col("candidate"), "left")
    counts = marked.groupBy(F.col("candidate").alias(col)).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("N")).collect()[0]["N"] or 0
    return counts.filter(F.col(col).isNotNull() & (F.col("est_count") >= F.lit(phi * total))).select(col, "est_count")
