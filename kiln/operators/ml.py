"""ML Pipeline stages backed by the distributed training loop.

``LinearSoftmaxClassifier`` fits a linear layer with log-softmax by minimizing mean negative
log-likelihood with L-BFGS, each function value being one aggregation over the rows;
``LinearRegressor`` fits a multi-output least-squares map from one normal-equations
aggregate. Both models score with Catalyst expressions (weights inlined), so ``transform``
adds no Python to the plan, works on unseen rows and in a ``Pipeline``, and both save and
load as ordinary ML stages.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import arrays as A
from kiln.operators import arrow_training as AT
from kiln.operators import training as TR


def _as_array(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.ArrayType):
        return F.col(col).cast("array<double>")
    return vector_to_array(F.col(col))


def check_features(df: DataFrame, col: str, width: int | None = None) -> int:
    """Reject null, ragged or null-holding feature arrays with a clear error; return the width."""
    arr = _as_array(df, col)
    stats = df.select(arr.alias("_f")).agg(
        F.count(F.when(F.col("_f").isNull(), 1)).alias("nulls"),
        F.min(F.size("_f")).alias("lo"),
        F.max(F.size("_f")).alias("hi"),
        F.count(F.when(F.exists("_f", lambda x: x.isNull()), 1)).alias("holes"),
    ).collect()[0]
    if stats["nulls"]:
        raise ValueError(f"{stats['nulls']} rows have a null '{col}'; features must be present")
    if stats["holes"]:
        raise ValueError(f"{stats['holes']} rows have null elements in '{col}'")
    if stats["lo"] is None:
        raise ValueError("no rows to fit")
    if stats["lo"] != stats["hi"]:
        raise ValueError(f"'{col}' is ragged: lengths run from {stats['lo']} to {stats['hi']}")
    if width is not None and stats["lo"] != width:
        raise ValueError(f"'{col}' has {stats['lo']} values, expected {width}")
    return int(stats["lo"])


class _HasShape(Params):
    numClasses = Param(Params._dummy(), "numClasses", "number of classes (labels 1..numClasses)", TypeConverters.toInt)
    numFeatures = Param(Params._dummy(), "numFeatures", "feature width", TypeConverters.toInt)


class LinearSoftmaxModel(Model, HasFeaturesCol, HasPredictionCol, _HasShape, DefaultParamsReadable, DefaultParamsWritable):
    """Appends the 1-based class of the largest output (first on ties) as a double, and the
    raw outputs when ``outputCol`` is set."""

    weights = Param(Params._dummy(), "weights", "row-major [classes, features + 1] weights, bias first",
                    TypeConverters.toListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "raw output column ('' for none)", TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", outputCol="", numClasses=2,
                 numFeatures=1, weights=None):
        super().__init__()
        self._setDefault(outputCol="")
        self._set(**self._input_kwargs)

    def matrix(self) -> np.ndarray:
        k, n = self.getOrDefault(self.numClasses), self.getOrDefault(self.numFeatures)
        return np.array(self.getOrDefault(self.weights)).reshape(k, n + 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        k, n = self.getOrDefault(self.numClasses), self.getOrDefault(self.numFeatures)
        feats = self.getFeaturesCol()
        tmp = df.withColumn("_x", _as_array(df, feats))
        out = TR.LinearSoftmax(k, n).score(tmp, self.matrix(), x="_x", out="_out")
        out = out.withColumn(self.getPredictionCol(), A.first_argmax("_out").cast("double"))
        raw = self.getOrDefault(self.outputCol)
        if raw:
            out = out.withColumn(raw, F.col("_out"))
        return out.drop("_x", "_out")


class LinearSoftmaxClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, _HasShape,
                              DefaultParamsReadable, DefaultParamsWritable):
    """Linear layer plus log-softmax fitted by L-BFGS on the mean NLL over all rows."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", numClasses=10, maxIter=50):
        super().__init__()
        self._setDefault(maxIter=50, numClasses=10)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearSoftmaxModel:
        k = self.getOrDefault(self.numClasses)
        width = check_features(df, self.getFeaturesCol())
        model = TR.LinearSoftmax(k, width)
        data = TR.cached(df.select(_as_array(df, self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("label")))
        try:
            def evaluate(v):
                loss, g = model.loss_and_gradient(data, v.reshape(model.shape))
                return loss, g.reshape(-1)

            w, _, _ = TR.lbfgs(evaluate, model.zeros().reshape(-1), max_iter=self.getMaxIter(), tol_grad=1e-7,
                               tol_change=1e-12)
        finally:
            data.unpersist()
        return LinearSoftmaxModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                                  numClasses=k, numFeatures=width, weights=[float(v) for v in w])


class LinearRegressorModel(Model, HasFeaturesCol, HasPredictionCol, _HasShape, DefaultParamsReadable, DefaultParamsWritable):
    """Appends y_hat = B x + b as an array of doubles."""

    coefficients = Param(Params._dummy(), "coefficients", "row-major [outputs, features + 1], bias first",
                         TypeConverters.toListFloat)
    numOutputs = Param(Params._dummy(), "numOutputs", "output width", TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", numFeatures=1, numOutputs=1, coefficients=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        n, m = self.getOrDefault(self.numFeatures), self.getOrDefault(self.numOutputs)
        c = np.array(self.getOrDefault(self.coefficients)).reshape(m, n + 1)
        tmp = df.withColumn("_x", _as_array(df, self.getFeaturesCol()))
        outs = []
        for o in range(m):
            e = F.lit(float(c[o, 0]))
            for f in range(n):
                e = e + F.lit(float(c[o, f + 1])) * F.col("_x")[f]
            outs.append(e)
        return tmp.withColumn(self.getPredictionCol(), F.array(*outs)).drop("_x")


class LinearRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Multi-output least squares from one pass: the sums of x x^T and x y^T (with a bias
    feature) are aggregated on the executors and the normal equations solved on the driver,
    whose work depends only on the widths."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearRegressorModel:
        n = check_features(df, self.getFeaturesCol())
        m = check_features(df, self.getLabelCol())
        rows = df.select(_as_array(df, self.getFeaturesCol()).alias("x"), _as_array(df, self.getLabelCol()).alias("y"))

        def products(_: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, int]:
            x = np.hstack([np.ones((len(x), 1)), x])
            return 0.0, x.T @ np.hstack([x, y]), len(x)

        _, sums, rows_used = AT.batch_sums(rows, ["x", "y"], products, np.zeros(0), size=(n + 1) * (n + 1 + m))
        if not rows_used:
            raise ValueError("no training rows")
        a, b = np.split(sums.reshape(n + 1, n + 1 + m), [n + 1], axis=1)
        coef, *_ = np.linalg.lstsq(a, b, rcond=None)
        return LinearRegressorModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                                    numFeatures=n, numOutputs=m, coefficients=[float(v) for v in coef.T.reshape(-1)])
