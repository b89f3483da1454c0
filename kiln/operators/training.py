"""Full-batch training whose per-step work is one distributed aggregation.

Each step broadcasts the current weights, every task sums its rows' loss and gradient
contributions over Arrow batches with NumPy, and the per-task partial sums are merged by a
grouped sum per parameter; the plan is the same at every step, so nothing is re-planned.
Only the weights and the summed gradient (both the size of the model, never the size of
the data) pass through the driver, where the solver updates the weights. Scoring a fitted
linear model is a Catalyst projection with the weights inlined.

Models:
    LinearSoftmax  -- p = softmax(W x + b), mean negative log-likelihood
    LeastSquares   -- y_hat = b + w.x, mean squared error

Solvers follow the usual update rules: SGD (momentum, dampening, Nesterov, weight and rate
decay), Adagrad, RMSprop, Adadelta, Adam and Adamax. L-BFGS uses one full-table evaluation
per function value.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from typing import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.arrow_training import batch_sums


# ---------------------------------------------------------------------------------------
# models


class LinearSoftmax:
    """A linear softmax classifier over an array feature column.

    Weights have shape [n_classes, n_features + 1]; column 0 is the bias. Labels are 1-based.
    """

    def __init__(self, n_classes: int, n_features: int):
        self.n_classes = n_classes
        self.n_features = n_features

    @property
    def shape(self) -> tuple[int, int]:
        return (self.n_classes, self.n_features + 1)

    def zeros(self) -> np.ndarray:
        return np.zeros(self.shape)

    def logits(self, w: np.ndarray, x: str = "x") -> list[Column]:
        xs = [F.col(x)[f] for f in range(self.n_features)]
        out = []
        for c in range(self.n_classes):
            e = F.lit(float(w[c, 0]))
            for f in range(self.n_features):
                wf = float(w[c, f + 1])
                if wf != 0.0:
                    e = e + F.lit(wf) * xs[f]
            out.append(e)
        return out

    def score(self, df: DataFrame, w: np.ndarray, x: str = "x", out: str = "output") -> DataFrame:
        """Append the fitted outputs (logits) as an array column."""
        return df.withColumn(out, F.array(*self.logits(w, x)))

    def loss_and_gradient(self, df: DataFrame, w: np.ndarray, x: str = "x", label: str = "label"):
        """Mean loss and gradient over all rows of ``df``, in one job: every task sums its
        rows' contributions on Arrow batches and the partial sums are merged by parameter."""
        k, nf = self.n_classes, self.n_features
        loss, g, n = batch_sums(df, [x, label], lambda wv, xs, ys: softmax_nll_sums(wv, xs, ys, k, nf),
                                np.asarray(w, dtype=float).reshape(-1))
        if n == 0:
            raise ValueError("no training rows")
        return loss / n, g.reshape(k, nf + 1) / n


def softmax_nll_sums(w: np.ndarray, x: np.ndarray, y: np.ndarray, k: int, nf: int):
    """Sum over a batch of -log softmax(W [1, x])[y] and its gradient (labels 1-based)."""
    W = w.reshape(k, nf + 1)
    xb = np.hstack([np.ones((len(x), 1)), x])
    z = xb @ W.T
    m = z.max(axis=1, keepdims=True)
    lse = m[:, 0] + np.log(np.exp(z - m).sum(axis=1))
    yi = y.astype(np.int64) - 1
    rows = np.arange(len(yi))
    loss = float((lse - z[rows, yi]).sum())
    p = np.exp(z - lse[:, None])
    p[rows, yi] -= 1.0
    return loss, (p.T @ xb).reshape(-1), len(yi)


def squared_error_sums(w: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Sum over a batch of (b + w.x - y)^2 and its gradient."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    r = xb @ w - y.astype(np.float64)
    return float(r @ r), 2.0 * (xb.T @ r), len(r)


class LeastSquares:
    """y_hat = b + w.x fitted to a numeric label by mean squared error; weights [n_features + 1]."""

    def __init__(self, n_features: int):
        self.n_features = n_features

    @property
    def shape(self) -> tuple[int]:
        return (self.n_features + 1,)

    def zeros(self) -> np.ndarray:
        return np.zeros(self.shape)

    def prediction(self, w: np.ndarray, x: str = "x") -> Column:
        e = F.lit(float(w[0]))
        for f in range(self.n_features):
            e = e + F.lit(float(w[f + 1])) * F.col(x)[f]
        return e

    def loss_and_gradient(self, df: DataFrame, w: np.ndarray, x: str = "x", label: str = "label"):
        loss, g, n = batch_sums(df, [x, label], squared_error_sums, np.asarray(w, dtype=float))
        if n == 0:
            raise ValueError("no training rows")
        return loss / n, g / n


# ---------------------------------------------------------------------------------------
# solvers


@dataclass
class Solver:
    """Base class: holds its own state so that a run can be checkpointed and resumed exactly."""

    lr: float = 1e-3
    lr_decay: float = 0.0
    state: dict = field(default_factory=dict)

    def rate(self, n: int) -> float:
        """Learning rate at 0-based step n (the default inverse decay)."""
        return self.lr / (1.0 + n * self.lr_decay)

    def update(self, w: np.ndarray, g: np.ndarray, n: int) -> np.ndarray:
        raise NotImplementedError

    def observe(self, loss: float) -> None:
        """Told the loss before each update; schedules may follow it."""

    def state_dict(self) -> dict:
        return {k: (v.tolist() if isinstance(v, np.ndarray) else v) for k, v in self.state.items()}

    def load_state(self, d: dict) -> None:
        self.state = {k: (np.array(v) if isinstance(v, list) else v) for k, v in d.items()}


@dataclass
class SGD(Solver):
    weight_decay: float = 0.0
    momentum: float = 0.0
    dampening: float | None = None
    nesterov: bool = False
    schedule: Callable[[int], float] | None = None

    def rate(self, n: int) -> float:
        return self.schedule(n) if self.schedule is not None else super().rate(n)

    def observe(self, loss: float) -> None:
        if hasattr(self.schedule, "observe"):
            self.schedule.observe(loss)

    def update(self, w, g, n):
        rate = self.rate(n)
        if self.weight_decay:
            g = g + self.weight_decay * w
        damp = self.momentum if self.dampening is None else self.dampening
        v = self.momentum * self.state["v"] + (1.0 - damp) * g if "v" in self.state else g.copy()
        self.state["v"] = v
        return w - rate * (g + self.momentum * v if self.nesterov else v)


@dataclass
class Adam(Solver):
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8

    def update(self, w, g, n):
        t = n + 1
        rate = self.rate(n)
        m = self.beta1 * self.state.get("m", np.zeros_like(w)) + (1 - self.beta1) * g
        s = self.beta2 * self.state.get("s", np.zeros_like(w)) + (1 - self.beta2) * g * g
        self.state.update(m=m, s=s)
        step = rate * math.sqrt(1 - self.beta2**t) / (1 - self.beta1**t)
        return w - step * m / (np.sqrt(s) + self.eps)


@dataclass
class Adamax(Solver):
    lr: float = 0.002
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-38

    def update(self, w, g, n):
        t = n + 1
        m = self.beta1 * self.state.get("m", np.zeros_like(w)) + (1 - self.beta1) * g
        u = np.maximum(self.beta2 * self.state.get("u", np.zeros_like(w)), np.abs(g) + self.eps)
        self.state.update(m=m, u=u)
        return w - (self.lr / (1 - self.beta1**t)) * m / u


@dataclass
class Adagrad(Solver):
    weight_decay: float = 0.0

    def update(self, w, g, n):
        if self.weight_decay:
            g = g + self.weight_decay * w
        s = self.state.get("s", np.zeros_like(w)) + g * g
        self.state["s"] = s
        return w - self.rate(n) * g / (np.sqrt(s) + 1e-10)


@dataclass
class RMSprop(Solver):
    lr: float = 1e-2
    decay_rate: float = 0.99
    eps: float = 1e-8

    def update(self, w, g, n):
        s = self.decay_rate * self.state.get("s", np.zeros_like(w)) + (1 - self.decay_rate) * g * g
        self.state["s"] = s
        return w - self.rate(n) * g / (np.sqrt(s) + self.eps)


@dataclass
class Adadelta(Solver):
    decay_rate: float = 0.9
    eps: float = 1e-10

    def update(self, w, g, n):
        r = self.decay_rate
        s = r * self.state.get("s", np.zeros_like(w)) + (1 - r) * g * g
        a = self.state.get("a", np.zeros_like(w))
        d = g * np.sqrt(a + self.eps) / np.sqrt(s + self.eps)
        self.state.update(s=s, a=r * a + (1 - r) * d * d)
        return w - d


SOLVERS = {"sgd": SGD, "adam": Adam, "adamax": Adamax, "adagrad": Adagrad, "rmsprop": RMSprop, "adadelta": Adadelta}


@dataclass
class L1L2:
    """Adds scale * (l1 * sign(w) + l2 * w) to the merged gradient; bias and weights scale apart."""

    l1: float = 0.0
    l2: float = 0.0
    scale_w: float = 1.0
    scale_b: float = 1.0

    def gradient(self, w: np.ndarray) -> np.ndarray:
        pen = self.l1 * np.sign(w) + self.l2 * w
        scale = np.full_like(w, self.scale_w)
        scale[..., 0] = self.scale_b
        return scale * pen


# ---------------------------------------------------------------------------------------
# the loop


@dataclass
class StepRecord:
    step: int
    loss: float
    rate: float


def run_steps(
    data: DataFrame,
    model,
    solver: Solver,
    steps: int,
    w: np.ndarray | None = None,
    start: int = 0,
    regularizer: L1L2 | None = None,
    x: str = "x",
    label: str = "label",
    on_step: Callable[[int, np.ndarray, float], None] | None = None,
) -> tuple[np.ndarray, list[StepRecord]]:
    """Run ``steps`` full-batch steps from 0-based step ``start``; return weights and history.

    ``data`` should be persisted by the caller when it is reused across steps.
    """
    w = model.zeros() if w is None else np.array(w, dtype=float)
    history = []
    for n in range(start, start + steps):
        loss, g = model.loss_and_gradient(data, w, x, label)
        if regularizer is not None:
            g = g + regularizer.gradient(w)
        rate = solver.rate(n)
        w = solver.update(w, g, n)
        solver.observe(loss)
        history.append(StepRecord(n + 1, loss, rate))
        if on_step is not None:
            on_step(n + 1, w, loss)
    return w, history


def cached(df: DataFrame) -> DataFrame:
    """Keep the training features across steps; spills to disk rather than failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def evenly(df: DataFrame) -> DataFrame:
    """The rows dealt over at least as many partitions as there are cores, however few files they
    came from: for models whose maths outweighs a shuffle."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def cached_evenly(df: DataFrame) -> DataFrame:
    """The same, kept across steps."""
    return cached(evenly(df))


# ---------------------------------------------------------------------------------------
# L-BFGS


def lbfgs(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]],
    w0: np.ndarray,
    max_iter: int = 100,
    memory: int = 100,
    tol_grad: float = 1e-12,
    tol_change: float = 1e-15,
) -> tuple[np.ndarray, float, int]:
    """Limited-memory BFGS with a secant line search; ``evaluate`` is one full-table pass.

    The line search fits the directional derivative at 0 and at the trial step and moves to
    the zero of that line (exact for quadratic losses), keeping whichever point is lowest. If
    neither is lower than the start, the step gets shorter until it is.
    """
    w = np.array(w0, dtype=float)
    f, g = evaluate(w)
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    it = 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) <= tol_grad:
            break
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            rho = 1.0 / y.dot(s)
            a = rho * s.dot(q)
            alphas.append((a, rho, s, y))
            q -= a * y
        if y_hist:
            q *= s_hist[-1].dot(y_hist[-1]) / y_hist[-1].dot(y_hist[-1])
        else:
            q *= min(1.0, 1.0 / max(np.sum(np.abs(g)), 1e-300))
        for a, rho, s, y in reversed(alphas):
            b = rho * y.dot(q)
            q += s * (a - b)
        d = -q
        gd = g.dot(d)
        if gd >= 0:
            d, gd = -g, -g.dot(g)
        t = 1.0
        f1, g1 = evaluate(w + t * d)
        g1d = g1.dot(d)
        best = (f1, g1, t)
        denom = gd - g1d
        if denom > 0:
            t_star = t * gd / denom
            if t_star > 0 and abs(t_star - t) > 1e-12 * t:
                f2, g2 = evaluate(w + t_star * d)
                if f2 <= best[0]:
                    best = (f2, g2, t_star)
        while best[0] > f and abs(gd * best[2]) > 1e-12 * max(1.0, abs(f)):  # too far: the loss isn't quadratic here
            t = best[2] / 4
            best = (*evaluate(w + t * d), t)
        f_new, g_new, t_used = best
        if f_new > f:
            break
        step = t_used * d
        s_vec, y_vec = step, g_new - g
        if y_vec.dot(s_vec) > 1e-300:
            s_hist.append(s_vec)
            y_hist.append(y_vec)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        w = w + step
        done = abs(f - f_new) <= tol_change * max(1.0, abs(f)) and np.max(np.abs(step)) <= tol_change
        f, g = f_new, g_new
        if done:
            break
    return w, f, it


# ---------------------------------------------------------------------------------------
# outputs and checkpoints


WEIGHTS_SCHEMA = T.StructType(
    [T.StructField("class", T.IntegerType()), T.StructField("feature", T.IntegerType()), T.StructField("weight", T.DoubleType())]
)


def weights_frame(spark: SparkSession, w: np.ndarray, value: str = "weight") -> DataFrame:
    """A [classes, features] weight matrix as rows (class 1-based, feature 0 = bias)."""
    rows = [(c + 1, f, float(w[c, f])) for c in range(w.shape[0]) for f in range(w.shape[1])]
    schema = T.StructType(
        [T.StructField("class", T.IntegerType()), T.StructField("feature", T.IntegerType()), T.StructField(value, T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def save_checkpoint(spark: SparkSession, path: str, w: np.ndarray, solver: Solver, step: int) -> None:
    """Weights as a Parquet table and solver state as JSON, so a resumed run is exact."""
    weights_frame(spark, w).coalesce(1).write.mode("overwrite").parquet(f"{path}/weights")
    meta = json.dumps({"step": step, "solver": type(solver).__name__, "state": solver.state_dict()})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/solver")


def load_checkpoint(spark: SparkSession, path: str, solver: Solver) -> tuple[np.ndarray, int]:
    rows = spark.read.parquet(f"{path}/weights").collect()
    k = max(r["class"] for r in rows)
    nf = max(r["feature"] for r in rows) + 1
    w = np.zeros((k, nf))
    for r in rows:
        w[r["class"] - 1, r["feature"]] = r["weight"]
    meta = json.loads(spark.read.text(f"{path}/solver").collect()[0][0])
    solver.load_state(meta["state"])
    return w, int(meta["step"])


def write_history(spark: SparkSession, path: str, run: str, history: list[StepRecord]) -> None:
    """Append each step's loss and rate to a history table."""
    rows = [(run, h.step, float(h.loss), float(h.rate)) for h in history]
    df = spark.createDataFrame(rows, "run string, step bigint, loss double, rate double")
    df.coalesce(1).write.mode("append").parquet(path)
