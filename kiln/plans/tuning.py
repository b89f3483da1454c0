"""Choosing a network by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import _layers as NN
from kiln.operators.network_stages import NetworkClassifier
from kiln.operators.ordering import row_index
from kiln.plans.training import N_CLASSES, N_FEATURES, samples
from kiln.session import new_work_dir

FOLDS = 3


def hidden_network(hidden: int) -> NN.Network:
    """One layer of ``hidden`` rectified units between scores and classes, or none."""
    layers = [NN.Linear(N_FEATURES, hidden), NN.ReLU(), NN.Linear(hidden, N_CLASSES)] if hidden else [NN.Linear(N_FEATURES, N_CLASSES)]
    return NN.Network(layers, None)


def tuned_classifier(spark: SparkSession, folder: str, hidden: Sequence[int] = (0, 16, 64), seed: int = 5, model_dir: str | None = None) -> DataFrame:
    """(hidden, cv_top1, chosen, test_top1): networks compared over three folds of the stored scores.

    Rows whose pred_id is a multiple of 5 are held out. A candidate is a chain that scales every score
    to -1..1 by the rows it is fitted on, then a network. The best one, or the smallest of equal ones, is
    fitted on all other rows, saved, loaded again, and judged by the held-out rows.
    """
    rows = samples(spark, folder).select("pred_id", array_to_vector("x").alias("x"), F.col("label").cast("double").alias("label"))
    drawn = rows.filter(F.col("pred_id") % 5 != 0).withColumn("_draw", F.xxhash64(F.lit(seed), "pred_id"))
    folded = row_index(drawn, ["_draw", "pred_id"], "_draw").select("x", "label", (F.col("index") % FOLDS).cast("int").alias("fold"))

    sizes = sorted(set(hidden))
    network = NetworkClassifier(featuresCol="scaled", seed=seed)
    chain = Pipeline(stages=[MinMaxScaler(inputCol="x", outputCol="scaled", min=-1.0, max=1.0), network])
    right = MulticlassClassificationEvaluator(metricName="accuracy")
    grid = ParamGridBuilder().addGrid(network.network, [hidden_network(h) for h in sizes]).build()
    tuned = CrossValidator(estimator=chain, estimatorParamMaps=grid, evaluator=right, numFolds=FOLDS, foldCol="fold", parallelism=len(sizes)).fit(folded)

    path = f"{model_dir or new_work_dir(spark, 'tuned')}/chain"
    tuned.bestModel.save(path)
    top1 = right.evaluate(PipelineModel.load(path).transform(rows.filter(F.col("pred_id") % 5 == 0)))
    best = max(range(len(sizes)), key=lambda k: tuned.avgMetrics[k])
    result = [(h, float(score), k == best, float(top1) if k == best else None) for k, (h, score) in enumerate(zip(sizes, tuned.avgMetrics))]
    return spark.createDataFrame(result, "hidden int, cv_top1 double, chosen boolean, test_top1 double")
