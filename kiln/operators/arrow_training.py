"""Training steps for models whose maths is NumPy code: partial sums on Arrow batches.

A step broadcasts the weights, and every task runs the model's loss-and-gradient function
over its Arrow batches, accumulating one vector of partial sums per task. The vectors leave
the task in pieces. If those of all tasks together are small, the driver adds them up; those of
larger models are added up piece by piece in other tasks first, so that the driver receives
one vector the size of the model, however many tasks there are. Rows never reach the driver.

Rows that many steps visit can be ``packed``: kept as the Arrow batches that the steps work on.

A model here is any object with ``loss_grad(w, *arrays) -> (loss_sum, grad_sum, n)`` over
NumPy arrays of a batch; a user-defined layer or criterion plugs in the same way.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _column(b: pa.RecordBatch, name: str) -> np.ndarray:
    col = b.column(name)
    if pa.types.is_list(col.type) or pa.types.is_large_list(col.type):
        width = len(col[0]) if len(col) else 0
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        return flat.reshape(len(col), width)
    return col.to_numpy(zero_copy_only=False)


#: Partial sums of all cores' tasks that the driver adds up by itself.
DRIVER_VALUES = 1 << 14

#: Partial sums that are added up at once.
PIECE = 1 << 13

#: Rows given to a model at once, whatever the size of Spark's batches.
ROWS_AT_ONCE = 256


def in_chunks(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, none of them empty."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


#: The one column of packed rows, and how many rows one of its values has at most.
PACKED, PACKED_ROWS = "_packed", 1 << 12

#: Bytes of packed rows that are worth a task of their own.
TASK_BYTES = 1 << 20


@contextmanager
def packed(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df`` for many calls of ``record_sums`` or ``batch_sums``: cached as whole Arrow
    batches, in as many partitions as their size is worth, but no more than there are cores."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_chunks(batches, PACKED_ROWS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, b.schema) as out:
                out.write_batch(b)
            yield pa.RecordBatch.from_pydict({PACKED: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    blocks = df.mapInArrow(pack, f"{PACKED} binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = blocks.agg(F.sum(F.length(PACKED))).first()[0] or 0
        yield blocks.coalesce(max(1, min(df.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))))
    finally:
        blocks.unpersist()


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.schema.names == [PACKED]:
            for block in b.column(0):
                yield from pa.ipc.open_stream(block.as_buffer())
        else:
            yield b


def unpacked(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """The rows that are ``packed``, one by one again; ``schema`` is that of the rows."""
    return rows.mapInArrow(_unpacked, schema)


def _added(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The sum of the vectors of each piece."""
    total: dict[int, np.ndarray] = {}
    for b in batches:
        for piece, values in zip(b.column("piece").to_pylist(), b.column("sums")):
            own = np.frombuffer(values.as_buffer(), np.float64)
            total[piece] = total[piece] + own if piece in total else own.copy()
    return total


def _pieces(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"piece": pa.array(list(total), pa.int32()), "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})


def record_sums(df: DataFrame, fn: Callable, w: np.ndarray, size: int | None = None) -> tuple[float, np.ndarray, int]:
    """Sum ``fn(w, record batch) -> (loss_sum, grad_sum, n)`` over every row of ``df``, which may be
    ``packed``. ``size`` is the length of grad_sum if it is not that of ``w``."""
    sc = df.sparkSession.sparkContext
    bw = sc.broadcast(np.asarray(w, dtype=np.float64))

    def run(batches):
        acc = None
        for b in in_chunks(_unpacked(batches)):
            loss, grad, n = fn(bw.value, b)
            vec = np.concatenate([[loss, n], np.asarray(grad, dtype=np.float64).reshape(-1)])
            acc = vec if acc is None else acc + vec
        if acc is not None:
            yield _pieces({k: acc[at: at + PIECE] for k, at in enumerate(range(0, len(acc), PIECE))})

    def add(batches):
        total = _added(batches)
        if total:
            yield _pieces(total)

    parts = df.mapInArrow(run, "piece int, sums binary")
    values = size or len(w)
    if values * sc.defaultParallelism > DRIVER_VALUES:
        parts = parts.repartition(min(sc.defaultParallelism, -(-(values + 2) // PIECE)), "piece").mapInArrow(add, parts.schema)
    total = _added(parts.toArrow().to_batches())
    bw.unpersist()
    out = np.concatenate([total[k] for k in sorted(total)]) if total else np.zeros(2)
    return float(out[0]), out[2:], int(round(out[1]))


def batch_sums(df: DataFrame, cols: Sequence[str], fn: Callable, w: np.ndarray, size: int | None = None) -> tuple[float, np.ndarray, int]:
    """The same for ``fn(w, *column arrays)``."""
    cols = list(cols)
    rows = df if df.columns == [PACKED] else df.select(*cols)
    return record_sums(rows, lambda w, b: fn(w, *[_column(b, c) for c in cols]), w, size)


def train(df: DataFrame, cols: Sequence[str], fn: Callable, w0: np.ndarray, solver, steps: int,
          on_step: Callable | None = None) -> tuple[np.ndarray, list[float]]:
    """Full-batch steps of ``solver`` on the mean loss; returns weights and per-step losses."""
    w = np.asarray(w0, dtype=np.float64).copy()
    losses = []
    for n in range(steps):
        loss, g, count = batch_sums(df, cols, fn, w)
        if count == 0:
            raise ValueError("no training rows")
        w = solver.update(w, g / count, n)
        losses.append(loss / count)
        if on_step is not None:
            on_step(n + 1, w, loss / count)
    return w, losses
