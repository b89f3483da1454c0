"""Model jobs over stored score vectors: ML stages, scoring, user-defined metrics and
objectives, and training with validation triggers.

Samples are ``predictions`` rows; features are the ten scores. The jobs fit Pipeline stages
(a linear softmax classifier, a multi-output linear regressor), append model outputs,
compute a user-defined metric by additive merging, train a user-defined objective through
Arrow partial sums, and run a training loop that validates on a held-out side at trigger
points and stops early.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import arrow_training as AT
from kiln.operators import metrics as M
from kiln.operators import training as TR
from kiln.operators.ml import LinearRegressor, LinearSoftmaxClassifier, LinearSoftmaxModel
from kiln.session import new_work_dir
from kiln.sources.tables import read_table


def _labelled(spark, folder) -> DataFrame:
    return M.labelled(read_table(spark, folder, "predictions").select("pred_id", "scores", "label"))


def logistic_classifier(spark: SparkSession, folder: str, max_iter: int = 50, model_dir: str | None = None) -> DataFrame:
    """Fit a linear-softmax classifier stage inside a Pipeline on the labelled samples, save
    and reload the fitted pipeline, and append the 1-based predicted class to every row."""
    rows = _labelled(spark, folder)
    pipe = Pipeline(stages=[LinearSoftmaxClassifier(featuresCol="scores", labelCol="label", numClasses=10, maxIter=max_iter)])
    fitted = pipe.fit(rows)
    path = model_dir or new_work_dir(spark, "softmax-classifier")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(rows).select("pred_id", "label", "prediction")


def multilabel_regression(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit a linear map from the scores to the ten 0/1 targets by least squares, save and
    reload it, and append the predicted vector to every row without NaN scores."""
    rows = read_table(spark, folder, "predictions").select("pred_id", "scores", A.as_doubles("targets").alias("targets"))
    rows = rows.filter(~A.has_nan("scores"))
    fitted = Pipeline(stages=[LinearRegressor(featuresCol="scores", labelCol="targets")]).fit(rows)
    path = model_dir or new_work_dir(spark, "linear-regressor")
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows).select("pred_id", "prediction")


def predict_outputs(spark: SparkSession, folder: str, max_iter: int = 30) -> DataFrame:
    """Append a trained linear-softmax model's raw output vector to every stored row (in
    evaluation mode: the model is fitted on labelled rows and applied to all rows)."""
    fitted = LinearSoftmaxClassifier(featuresCol="scores", labelCol="label", maxIter=max_iter).fit(_labelled(spark, folder))
    fitted.set(fitted.outputCol, "output")
    rows = read_table(spark, folder, "predictions").select("pred_id", "scores")
    return fitted.transform(rows).select("pred_id", "output")


def reciprocal_rank_metric() -> M.Metric:
    """A user metric: mean reciprocal rank of the true label among the scores (ties to the
    lower position), merged from per-row sums by addition."""
    rank = A.positions_beating("scores", "label") + 1
    valid = F.col("label").between(1, F.size("scores"))
    return M.Metric(
        "mrr",
        {"n": F.lit(1).cast("long"), "rr": F.when(valid, 1.0 / rank).otherwise(0.0)},
        lambda s: s["rr"] / s["n"],
    )


def user_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reciprocal rank per model, as an example of a user-defined validation metric."""
    rows = M.usable(read_table(spark, folder, "predictions").select("model", "scores", "label"))
    return reciprocal_rank_metric().aggregate(rows, ["model"]).select("model", "n", "mrr")


class SquaredHingeObjective:
    """A user-defined criterion given by its forward and gradient functions: a linear layer
    with a multi-class squared hinge, sum over wrong classes of max(0, 1 - z_y + z_c)^2."""

    def __init__(self, n_classes: int = 10, n_features: int = 10):
        self.k, self.n = n_classes, n_features

    def forward(self, w: np.ndarray, x: np.ndarray, y: np.ndarray):
        W = w.reshape(self.k, self.n + 1)
        xb = np.hstack([np.ones((len(x), 1)), x])
        z = xb @ W.T
        margins = np.maximum(0.0, 1.0 - z[np.arange(len(y)), y - 1][:, None] + z)
        margins[np.arange(len(y)), y - 1] = 0.0
        return xb, margins

    def loss_grad(self, w: np.ndarray, x: np.ndarray, y: np.ndarray):
        y = y.astype(np.int64)
        xb, m = self.forward(w, x, y)
        dz = 2.0 * m
        dz[np.arange(len(y)), y - 1] = -dz.sum(axis=1)
        return float((m ** 2).sum()), (dz.T @ xb).reshape(-1), len(y)


def user_objective(spark: SparkSession, folder: str, steps: int = 20, lr: float = 0.05) -> DataFrame:
    """Train a linear layer under the user-defined squared-hinge objective by full-batch
    gradient descent, each step one pass of Arrow partial sums; returns the final weights
    and each step's mean loss."""
    obj = SquaredHingeObjective()
    data = TR.cached(_labelled(spark, folder).select("scores", "label"))
    try:
        w, losses = AT.train(data, ["scores", "label"], obj.loss_grad, np.zeros(obj.k * (obj.n + 1)), TR.SGD(lr=lr), steps)
    finally:
        data.unpersist()
    weights = TR.weights_frame(spark, w.reshape(obj.k, obj.n + 1))
    return weights.withColumn("final_loss", F.lit(float(losses[-1])))


def validated_training(spark: SparkSession, folder: str, lr: float = 0.1, every: int = 5, max_iteration: int = 60,
                       max_score: float = 0.99, min_loss: float = 0.0) -> DataFrame:
    """Train the linear softmax on rows with pred_id mod 5 != 0, validating on the rest
    every ``every`` iterations (top-1 and loss). Training ends at ``max_iteration``, or
    when a validation score exceeds ``max_score`` or the training loss falls below
    ``min_loss`` (strict comparisons). One row per validation: step, val_top1, val_loss,
    train_loss and whether training stopped there."""
    model = TR.LinearSoftmax(10, 10)
    data = _labelled(spark, folder).select("pred_id", F.col("scores").alias("x"), "label")
    train = TR.cached(data.filter(F.col("pred_id") % 5 != 0))
    held = TR.cached(data.filter(F.col("pred_id") % 5 == 0))
    solver = TR.SGD(lr=lr)
    w = model.zeros()
    rows = []
    try:
        for n in range(max_iteration):
            loss, g = model.loss_and_gradient(train, w)
            w = solver.update(w, g, n)
            step = n + 1
            last = step == max_iteration or loss < min_loss
            if step % every == 0 or last:
                scored = model.score(held, w, out="scores")
                r = M.evaluate(scored, [], metrics=["top1", "loss"]).collect()[0]
                stop = last or r["top1"] > max_score
                rows.append((step, float(r["top1"]), float(r["loss"]), float(loss), bool(stop)))
                if stop:
                    break
    finally:
        train.unpersist()
        held.unpersist()
    return spark.createDataFrame(rows, "step bigint, val_top1 double, val_loss double, train_loss double, stopped boolean")
