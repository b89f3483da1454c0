"""Training jobs over stored score vectors.

Samples are ``predictions`` rows with a label in 1..10 and no NaN score; the features are
the ten scores (plus a bias). Each step is one aggregation over the persisted samples, so a
step costs one pass over the data however large it is; the solver works on the weights
alone. Histories and checkpoints are written under the shared work folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import metrics as M
from kiln.operators import schedules
from kiln.operators import training as TR
from kiln.operators.ordering import row_index
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

N_CLASSES = 10
N_FEATURES = 10


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled samples: pred_id, x (the scores) and a 1-based label."""
    rows = M.labelled(read_table(spark, folder, "predictions").select("pred_id", "scores", "label"), N_CLASSES)
    return rows.select("pred_id", F.col("scores").alias("x"), "label")


BATCH_SAMPLES_SQL = """
SELECT pred_id, ((row_number() OVER (ORDER BY pred_id) - 1) // 128)::BIGINT AS batch,
  ((row_number() OVER (ORDER BY pred_id) - 1) % 128)::INTEGER AS slot
FROM predictions
WHERE label BETWEEN 1 AND 10 AND len(list_filter(scores, lambda x: isnan(x))) = 0
"""


def _model() -> TR.LinearSoftmax:
    return TR.LinearSoftmax(N_CLASSES, N_FEATURES)


def gradient_step(spark: SparkSession, folder: str, weights: np.ndarray | None = None) -> DataFrame:
    """One distributed step: mean loss and gradient of the linear softmax at ``weights``."""
    model = _model()
    w = model.zeros() if weights is None else np.asarray(weights, dtype=float)
    loss, g = model.loss_and_gradient(samples(spark, folder), w)
    return TR.weights_frame(spark, g, "grad").withColumn("loss", F.lit(loss))


def _train(spark, folder, solver, steps, regularizer=None, run="run", history_path=None) -> DataFrame:
    model = _model()
    data = TR.cached(samples(spark, folder).select("x", "label"))
    try:
        w, history = TR.run_steps(data, model, solver, steps, regularizer=regularizer)
    finally:
        data.unpersist()
    path = history_path or new_work_dir(spark, "history")
    TR.write_history(spark, path, run, history)
    return TR.weights_frame(spark, w)


def sgd_weights(
    spark: SparkSession,
    folder: str,
    steps: int = 100,
    lr: float = 1e-3,
    lr_decay: float = 0.0,
    weight_decay: float = 0.0,
    momentum: float = 0.0,
    dampening: float | None = None,
    nesterov: bool = False,
    history_path: str | None = None,
) -> DataFrame:
    """Full-batch SGD with momentum, weight and rate decay; final weights per (class, feature).
    Each step's loss and rate are appended to a history table."""
    solver = TR.SGD(lr=lr, lr_decay=lr_decay, weight_decay=weight_decay, momentum=momentum,
                    dampening=dampening, nesterov=nesterov)
    return _train(spark, folder, solver, steps, run="sgd", history_path=history_path)


def adam_weights(spark: SparkSession, folder: str, steps: int = 2, lr: float = 1e-3, lr_decay: float = 0.0,
                 beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> DataFrame:
    """Full-batch Adam (epsilon added before the bias correction); final weights."""
    solver = TR.Adam(lr=lr, lr_decay=lr_decay, beta1=beta1, beta2=beta2, eps=eps)
    return _train(spark, folder, solver, steps, run="adam")


def regularized_weights(spark: SparkSession, folder: str, steps: int = 5, lr: float = 0.1, l1: float = 0.001,
                        l2: float = 0.01, scale_w: float = 1.0, scale_b: float = 1.0) -> DataFrame:
    """SGD with an L1 plus L2 penalty added to the merged gradient of every step."""
    reg = TR.L1L2(l1=l1, l2=l2, scale_w=scale_w, scale_b=scale_b)
    return _train(spark, folder, TR.SGD(lr=lr), steps, regularizer=reg, run="regularized")


def resumed_weights(spark: SparkSession, folder: str, first: int = 3, second: int = 3, lr: float = 0.1,
                    work_dir: str | None = None) -> DataFrame:
    """Run ``first`` steps, checkpoint weights and solver state, stop; restart from the
    checkpoint and run ``second`` more. Equals an unbroken run of first + second steps."""
    model = _model()
    work = work_dir or new_work_dir(spark, "resume")
    data = TR.cached(samples(spark, folder).select("x", "label"))
    try:
        solver = TR.SGD(lr=lr)
        w, hist1 = TR.run_steps(data, model, solver, first)
        TR.save_checkpoint(spark, f"{work}/checkpoint", w, solver, first)
        TR.write_history(spark, f"{work}/history", "resume", hist1)
        del w, solver
        restarted = TR.SGD(lr=lr)
        w, done = TR.load_checkpoint(spark, f"{work}/checkpoint", restarted)
        w, hist2 = TR.run_steps(data, model, restarted, second, w=w, start=done)
        TR.write_history(spark, f"{work}/history", "resume", hist2)
    finally:
        data.unpersist()
    return TR.weights_frame(spark, w)


def least_squares_lbfgs(spark: SparkSession, folder: str, max_iter: int = 100) -> DataFrame:
    """Least-squares fit of the label on the scores by L-BFGS; coef per feature (0 = bias)."""
    model = TR.LeastSquares(N_FEATURES)
    data = TR.cached(samples(spark, folder).select("x", "label"))
    try:
        w, loss, _ = TR.lbfgs(lambda v: model.loss_and_gradient(data, v), model.zeros(), max_iter=max_iter)
    finally:
        data.unpersist()
    rows = [(f, float(w[f]), float(loss)) for f in range(N_FEATURES + 1)]
    return spark.createDataFrame(rows, "feature int, coef double, loss double")


def class_accuracy_report(spark: SparkSession, folder: str, steps: int = 3, lr: float = 0.1) -> DataFrame:
    """End-to-end check of a classifier: hold out rows with pred_id mod 5 = 0, train a linear
    softmax for ``steps`` full-batch gradient steps on the rest, score the held-out rows and
    report n, top-1, top-5 and mean NLL per true label."""
    model = _model()
    data = samples(spark, folder)
    train = TR.cached(data.filter(F.col("pred_id") % 5 != 0).select("x", "label"))
    try:
        w, _ = TR.run_steps(train, model, TR.SGD(lr=lr), steps)
    finally:
        train.unpersist()
    held = model.score(data.filter(F.col("pred_id") % 5 == 0), w, out="scores")
    return M.evaluate(held, ["label"], metrics=["top1", "top5", "loss"]).select(
        "label", "n", "top1", "top5", "loss"
    )


def sample_batches(spark: SparkSession, folder: str, batch_size: int = 128) -> DataFrame:
    """(pred_id, batch, slot): samples in pred_id order cut into global mini-batches of
    ``batch_size``; the last may be short. Positions come from a range-bucketed global index,
    so no task holds the whole table."""
    indexed = row_index(samples(spark, folder).select("pred_id"), ["pred_id"], "pred_id")
    return indexed.select(
        "pred_id",
        F.floor(F.col("index") / batch_size).cast("long").alias("batch"),
        (F.col("index") % batch_size).cast("int").alias("slot"),
    )


def solver_comparison(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Final mean training loss of the linear softmax after ``steps`` full-batch steps of
    each solver with its usual defaults (SGD at rate 0.1): (solver, steps, loss)."""
    model = _model()
    data = TR.cached(samples(spark, folder).select("x", "label"))
    solvers = {
        "sgd": TR.SGD(lr=0.1), "adagrad": TR.Adagrad(lr=1e-3), "rmsprop": TR.RMSprop(),
        "adadelta": TR.Adadelta(), "adam": TR.Adam(), "adamax": TR.Adamax(),
    }
    rows = []
    try:
        for name, solver in solvers.items():
            w, _ = TR.run_steps(data, model, solver, steps)
            loss, _ = model.loss_and_gradient(data, w)
            rows.append((name, steps, float(loss)))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "solver string, steps int, loss double")


def scheduled_training(spark: SparkSession, folder: str, steps: int = 20, history_path: str | None = None) -> DataFrame:
    """(schedule, step, rate, loss): full-batch SGD from zero weights under a polynomial, a
    stepwise and a loss-driven learning rate; the same rows are appended to a history table."""
    path = history_path or new_work_dir(spark, "scheduled")
    data = TR.cached(samples(spark, folder).select("x", "label"))
    rows = []
    for name, schedule in {
        "poly": schedules.Polynomial(2.0, steps), "regimes": schedules.Regimes([(5, 2.0), (12, 1.0), (20, 0.2)]),
        "plateau": schedules.Plateau(2.0, factor=0.5, patience=2, epsilon=0.02),
    }.items():
        _, history = TR.run_steps(data, _model(), TR.SGD(schedule=schedule), steps)
        TR.write_history(spark, path, name, history)
        rows += [(name, h.step, float(h.rate), float(h.loss)) for h in history]
    data.unpersist()
    return spark.createDataFrame(rows, "schedule string, step int, rate double, loss double")
