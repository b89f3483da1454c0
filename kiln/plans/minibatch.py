"""A classifier with a hidden layer, trained in mini-batches.

Every epoch puts the rows in a new random order and cuts it into batches. The model travels from one
run of batches to the next, and is updated where their rows are. A step takes two passes over its
batch: the first gives the statistics that normalize the hidden values, the second the gradient.
The weights don't depend on how the rows are spread. The driver holds only weights and losses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import arrow_training as AT
from kiln.operators import training as TR
from kiln.operators.minibatches import train_in_order
from kiln.plans.training import N_CLASSES, N_FEATURES, samples
from kiln.session import new_work_dir

SMOOTH = 1e-5


@dataclass
class HiddenLayerNet:
    """Linear, batch normalization, ReLU, dropout, linear, log-softmax; weights are one vector."""

    inputs: int
    hidden: int
    classes: int
    dropout: float = 0.5

    def shapes(self) -> list[tuple[int, ...]]:
        return [(self.inputs + 1, self.hidden), (self.hidden,), (self.hidden,), (self.hidden + 1, self.classes)]

    def split(self, w: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes()])
        return [part.reshape(s) for part, s in zip(np.split(w, ends[:-1]), self.shapes())]

    def start(self, seed: int) -> np.ndarray:
        draw = np.random.default_rng(seed)
        first, scale, shift, last = (np.zeros(s) for s in self.shapes())
        first[1:] = draw.normal(size=first[1:].shape) / np.sqrt(self.inputs)
        last[1:] = draw.normal(size=last[1:].shape) / np.sqrt(self.hidden)
        return np.concatenate([first.ravel(), scale + 1, shift, last.ravel()])

    def outputs(self, w: np.ndarray, x: np.ndarray, mean: np.ndarray, var: np.ndarray) -> np.ndarray:
        """Scores without dropout, normalized by running statistics."""
        first, scale, shift, last = self.split(w)
        h = np.maximum((first[0] + x @ first[1:] - mean) / np.sqrt(var + SMOOTH) * scale + shift, 0)
        return last[0] + h @ last[1:]

    def moments(self, w: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Sums of the hidden values and of their squares."""
        first = self.split(w)[0]
        a = first[0] + x @ first[1:]
        return np.stack([a.sum(axis=0), (a * a).sum(axis=0)])

    def sums(self, w: np.ndarray, x: np.ndarray, y: np.ndarray, kept: np.ndarray, mean: np.ndarray, var: np.ndarray) -> tuple[float, np.ndarray]:
        """(summed loss, sums for ``merge``) of some rows of a batch with these statistics;
        ``kept`` marks the hidden values that dropout leaves."""
        first, scale, shift, last = self.split(w)
        x = np.hstack([np.ones((len(x), 1)), x])
        unit = (x @ first - mean) / np.sqrt(var + SMOOTH)
        active = (unit * scale + shift > 0) * kept / (1 - self.dropout)
        h = (unit * scale + shift) * active
        z = last[0] + h @ last[1:]
        z -= z.max(axis=1, keepdims=True)
        log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
        rows = np.arange(len(y))
        dz = np.exp(log_p)
        dz[rows, y - 1] -= 1
        du = (dz @ last[1:].T) * active
        parts = [x.T @ du, x.T @ unit, x.sum(axis=0), (du * unit).sum(axis=0), du.sum(axis=0), dz.sum(axis=0), h.T @ dz]
        return -log_p[rows, y - 1].sum(), np.concatenate([p.ravel() for p in parts])

    def merge(self, w: np.ndarray, sums: np.ndarray, n: int, var: np.ndarray) -> np.ndarray:
        """The mean gradient of a batch of n rows. Its statistics depend on every row, which takes
        the batch's mean change out of each hidden value, and the part that follows the value."""
        _, scale, _, _ = self.split(w)
        wide, h = self.inputs + 1, self.hidden
        sizes = [wide * h, wide * h, wide, h, h, self.classes]
        x_du, x_unit, x_sum, du_unit, du, dz, h_dz = np.split(sums / n, np.cumsum(sizes))
        first = (x_du.reshape(wide, h) - np.outer(x_sum, du) - x_unit.reshape(wide, h) * du_unit) * scale / np.sqrt(var + SMOOTH)
        return np.concatenate([first.ravel(), du_unit, du, dz, h_dz])

    def kept(self, seed: int, epoch: int, places: np.ndarray) -> np.ndarray:
        """Which hidden values of each row survive dropout, drawn for its place in the epoch."""
        return np.stack([np.random.default_rng([seed, epoch, int(p)]).random(self.hidden) for p in places]) >= self.dropout


def train_minibatches(spark: SparkSession, folder: str, batch_size: int = 128, epochs: int = 5, hidden: int = 32, rate: float = 0.01,
                      seed: int = 3, work_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """(epoch, steps, n_train, train_loss, val_top1): mini-batch training on four of five rows.

    Rows whose pred_id is a multiple of 5 are held out and scored after every epoch, without
    dropout and with running statistics. Each step's loss is appended to ``history``, and the
    weights with their statistics are written to ``model`` in ``work_dir``."""
    work = work_dir or new_work_dir(spark, "minibatch")
    net = HiddenLayerNet(N_FEATURES, hidden, N_CLASSES)
    data = TR.cached(samples(spark, folder))
    train, held = data.filter(F.col("pred_id") % 5 != 0), data.filter(F.col("pred_id") % 5 == 0)

    def update(state: tuple, batch: pa.RecordBatch) -> tuple[tuple, float, int]:
        w, solver, step, mean, var, epoch = state
        x, y, places = (AT._column(batch, c) for c in ("x", "label", "place"))
        n = len(x)
        own_mean, squares = net.moments(w, x) / n
        own_var = np.maximum(squares - own_mean**2, 0)
        loss, sums = net.sums(w, x, y, net.kept(seed, epoch, places), own_mean, own_var)
        mean, var = 0.9 * mean + 0.1 * own_mean, 0.9 * var + 0.1 * own_var * n / max(n - 1, 1)
        return (solver.update(w, net.merge(w, sums, n, own_var), step), solver, step + 1, mean, var, epoch), loss, n

    w, solver, step, mean, var, report = net.start(seed), TR.Adam(lr=rate), 0, np.zeros(hidden), np.ones(hidden), []
    for epoch in range(1, epochs + 1):
        state, log = train_in_order(train.select("pred_id", "x", "label"), "pred_id", batch_size, seed, epoch, update, (w, solver, step, mean, var, epoch), partitions)
        history = [TR.StepRecord(step + k + 1, loss / n, rate) for k, (loss, n) in enumerate(log)]
        w, solver, step, mean, var, _ = state
        if history:
            TR.write_history(spark, f"{work}/history", "minibatch", history)
        n_rows = sum(n for _, n in log)
        report.append((epoch, len(log), n_rows, sum(loss for loss, _ in log) / n_rows if n_rows else None, _top1(held, net, w, mean, var)))
    data.unpersist()
    spark.createDataFrame([(w.tolist(), mean.tolist(), var.tolist())], "weights array<double>, mean array<double>, var array<double>").write.parquet(f"{work}/model")
    return spark.createDataFrame(report, "epoch int, steps long, n_train long, train_loss double, val_top1 double")


def _top1(held: DataFrame, net: HiddenLayerNet, w: np.ndarray, mean: np.ndarray, var: np.ndarray) -> float | None:
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = b.column("x").flatten().to_numpy().reshape(b.num_rows, -1)
                right = net.outputs(w, x, mean, var).argmax(axis=1) + 1 == b.column("label").to_numpy()
                yield pa.RecordBatch.from_pydict({"n": [b.num_rows], "hits": [int(right.sum())]})

    total = held.select("x", "label").mapInArrow(hits, "n long, hits long").agg(F.sum("n"), F.sum("hits")).first()
    return total[1] / total[0] if total[0] else None
