"""Any network as a Pipeline stage.

A network is an object that users define: ``init(seed)`` gives its weights as one vector,
``loss_grad(weights, x, y)`` the summed loss, the summed gradient and the number of rows of a batch with
1-based labels, and ``forward(weights, x)`` a score for each class. It must be picklable.
"""

from __future__ import annotations

import pickle
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import arrow_training as AT
from kiln.operators import training as TR
from kiln.operators.ml import _as_array, check_features
from kiln.operators.table_model import TableModel


class TrainableNetwork(Protocol):
    def init(self, seed: int) -> np.ndarray: ...

    def loss_grad(self, w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, int]: ...

    def forward(self, w: np.ndarray, x: np.ndarray) -> np.ndarray: ...


class NetworkClassifierModel(TableModel, HasFeaturesCol, HasPredictionCol):
    """Appends the 1-based class with the highest score, as a double. Its table is one row of the
    network and its weights, saved as a pickle: load only what you trust."""

    def _transform(self, df: DataFrame) -> DataFrame:
        row = self.table.first()
        sent = df.sparkSession.sparkContext.broadcast((bytes(row["network"]), np.array(row["weights"])))

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            network, w = pickle.loads(sent.value[0]), sent.value[1]
            parts = [network.forward(w, np.stack(x.iloc[at: at + AT.ROWS_AT_ONCE])).argmax(axis=1) + 1.0 for at in range(0, len(x), AT.ROWS_AT_ONCE)]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        return df.withColumn(self.getPredictionCol(), predict(_as_array(df, self.getFeaturesCol())))


class NetworkClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasSeed):
    """Fits ``network`` to 1-based labels by L-BFGS, one pass over the rows for each step."""

    network = Param(Params._dummy(), "network", "the network to fit")

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=30, seed=0, network=None):
        super().__init__()
        self._setDefault(maxIter=30, seed=0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> NetworkClassifierModel:
        network: TrainableNetwork = self.getOrDefault(self.network)
        check_features(df, self.getFeaturesCol())
        with AT.packed(df.select(_as_array(df, self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("y"))) as rows:

            def evaluate(w: np.ndarray) -> tuple[float, np.ndarray]:
                loss, g, n = AT.batch_sums(rows, ["x", "y"], network.loss_grad, w)
                return loss / n, g / n

            w = TR.lbfgs(evaluate, network.init(self.getSeed()), max_iter=self.getMaxIter(), tol_grad=1e-5, tol_change=1e-9)[0]
        table = df.sparkSession.createDataFrame([(bytearray(cloudpickle.dumps(network)), w.tolist())], "network binary, weights array<double>")
        return self._copyValues(NetworkClassifierModel(table))
