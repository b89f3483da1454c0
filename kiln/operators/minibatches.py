"""Mini-batches over a cluster.

An epoch's rows get a new random order and are cut into batches. There are two ways to use them:

* ``steps`` gives every core a slice of every batch, for batches that are worth a job each. The rows
  are dealt out one by one over all partitions and cached there sorted by step. The cache keeps the
  range of steps of each of its blocks, and a block holds about one step's rows, so a step on all
  cores reads little more than its own rows.
* ``train_in_order`` is for small batches, whose updates must follow each other and take less time than a
  job. Every partition keeps a run of whole batches, and the model travels from one to the next.

An epoch reads the table once either way, however many steps it has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.training import cached

_BLOCK_ROWS = "spark.sql.inMemoryColumnarStorage.batchSize"

#: Rows that a model learns from, at most about, before it travels on.
ROWS_PER_RUN = 1 << 14


def _drawn(rows: DataFrame, key: str, seed: int, epoch: int) -> DataFrame:
    """``rows`` plus ``_draw``, by which an epoch orders them; rows that share it go by ``_order``'s other columns."""
    return rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.lit("batches"), F.lit(epoch), key))


def _order(rows: DataFrame, key: str) -> list[Column | str]:
    return ["_draw", key, F.xxhash64(*rows.columns)]


def _placed(rows: DataFrame, key: str, size: int, seed: int, epoch: int, n: int) -> tuple[DataFrame, int]:
    """``rows`` plus ``place`` and ``step``, and how many there are; ``n`` tasks put them in order."""
    # a hash spreads evenly, so equal ranges of it hold about as many rows each
    part = F.least(F.floor((F.col("_draw") / 2.0**64 + 0.5) * n), F.lit(n - 1)).cast("int")
    drawn = _drawn(rows, key, seed, epoch).withColumn("_part", part)
    counts = dict(drawn.groupBy("_part").count().collect())
    before = F.array(*(F.lit(int(x)).cast("long") for x in np.cumsum([0, *(counts.get(k, 0) for k in range(n - 1))])))
    order = Window.partitionBy("_part").orderBy(*_order(rows, key))
    placed = drawn.withColumn("place", F.get(before, F.col("_part")) + F.row_number().over(order) - 1).drop("_draw", "_part")
    return placed.withColumn("step", F.floor(F.col("place") / size).cast("int")), sum(counts.values())


def dealt(rows: DataFrame, key: str, size: int, seed: int, epoch: int, partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``step`` and ``place``: their batch of ``size`` rows in this epoch, from 0, and
    their place in the epoch's order, which depends on ``key``, ``seed`` and ``epoch`` alone.
    ``key`` names a row; rows that share it are ordered by their content."""
    spark = rows.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed, _ = _placed(rows, key, size, seed, epoch, n)
    return placed.repartitionById(n, (F.col("place") % n).cast("int")).sortWithinPartitions("place")


def steps(rows: DataFrame, key: str, size: int, seed: int, epoch: int, partitions: int | None = None) -> Iterator[DataFrame]:
    """The batches of one epoch, in order. Each is a table of its own rows, with ``place``; they
    can be read until the next epoch begins."""
    spark = rows.sparkSession
    order = dealt(rows, key, size, seed, epoch, partitions)
    before = spark.conf.get(_BLOCK_ROWS)
    spark.conf.set(_BLOCK_ROWS, str(max(1, -(-size // (partitions or spark.sparkContext.defaultParallelism)))))
    try:
        batches = cached(order)
        n = batches.agg(F.max("step")).first()[0]  # fills the cache
    finally:
        spark.conf.set(_BLOCK_ROWS, before)
    try:
        for step in range(0 if n is None else n + 1):
            yield batches.where(F.col("step") == step).drop("step")
    finally:
        batches.unpersist()


def _by_step(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by step, in one record batch for each step."""
    held, last = [], None
    for b in parts:
        own = b.column("step").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)] if len(own) else []
        for i, j in zip(bounds, bounds[1:]):
            if held and own[i] != last:
                yield pa.concat_batches(held)
                held = []
            held.append(b.slice(i, j - i))
            last = own[i]
    if held:
        yield pa.concat_batches(held)


def _visit(run: DataFrame, update: Callable, state: Any) -> tuple[Any, list[tuple[float, int]]]:
    """Takes ``state`` to the rows of one partition, which are in order."""
    sent = run.sparkSession.sparkContext.broadcast(pickle.dumps(state))

    def visit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, done = None, []
        for batch in _by_step(parts):
            own, loss, n = update(pickle.loads(sent.value) if own is None else own, batch)
            done.append((float(loss), int(n)))
        if done:
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(own)], "loss": [[x for x, _ in done]], "n": [[n for _, n in done]]})

    row = run.mapInArrow(visit, "state binary, loss array<double>, n array<long>").collect()[0]
    sent.unpersist()
    return pickle.loads(bytes(row["state"])), list(zip(row["loss"], row["n"]))


def train_in_order(rows: DataFrame, key: str, size: int, seed: int, epoch: int, update: Callable[[Any, pa.RecordBatch], tuple[Any, float, int]],
                   state: Any, partitions: int | None = None, n_rows: int | None = None) -> tuple[Any, list[tuple[float, int]]]:
    """One epoch of ``update(state, batch) -> (state, loss, n)`` over the batches that ``steps`` gives,
    in the same order. Returns the last state, and loss and n of every step.

    ``state`` is what the updates need of each other, such as weights and solver, and must be
    picklable. A job takes it to the rows of one run of batches; only the state comes back. ``partitions``
    is the number of runs, by default so many that none has more than about ``ROWS_PER_RUN`` rows.
    Given ``n_rows``, how many there are, an epoch that is one run takes one job.
    """
    spark = rows.sparkSession
    if partitions is None and n_rows and n_rows <= ROWS_PER_RUN:  # one run: its own task can put it in order
        order = _drawn(rows, key, seed, epoch).repartition(1).sortWithinPartitions(*_order(rows, key)).drop("_draw")
        placed = order.withColumn("place", F.monotonically_increasing_id())  # in one partition, this counts from 0
        return _visit(placed.withColumn("step", F.floor(F.col("place") / size).cast("int")), update, state)
    placed, total = _placed(rows, key, size, seed, epoch, partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_steps = -(-total // size)
    per_run = max(1, -(-n_steps // (partitions or -(-total // ROWS_PER_RUN) or 1)))
    n_runs = -(-n_steps // per_run)
    if not n_runs:
        return state, []
    runs = cached(placed.withColumn("_run", F.floor(F.col("step") / per_run).cast("int")).repartitionById(n_runs, "_run").sortWithinPartitions("place"))
    log = []
    try:
        for run in range(n_runs):
            state, own = _visit(runs.where(F.col("_run") == run).drop("_run"), update, state)
            log += own
    finally:
        runs.unpersist()
    return state, log
