"""Sentiment of whole sentences by a linear regression on how often they use each of many words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import new_work_dir
from kiln.sources.tables import read_table

#: The normal equations of up to so many features are solved exactly; more take many passes.
EXACT_FEATURES = 4096


def word_regression(spark: SparkSession, folder: str, n_words: int = 2000, l2: float = 10.0, model_dir: str | None = None) -> DataFrame:
    """(tree_id, split, prediction) for the sentences that are not for training.

    Features are the counts of the ``n_words`` most frequent words of the training sentences, ties by
    code point. The weights minimize the summed squared error plus ``l2`` times the squared weights without the
    intercept. Vocabulary and weights are saved as one chain and loaded again before they predict.
    Sentences with a label too few or too many are left out.
    """
    whole = read_table(spark, folder, "sentence_trees").filter(F.size("labels") == F.size("parents"))
    rows = whole.select("tree_id", "split", F.filter("words", F.isnotnull).alias("words"), F.element_at("labels", -1).cast("double").alias("sentiment"))
    train = rows.filter("split = 'train' and sentiment is not null")
    counts = train.select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()]
    exact = n_words <= EXACT_FEATURES
    n, spread = train.agg(F.count("*"), (F.stddev_pop if exact else F.stddev)("sentiment")).first()
    regression = LinearRegression(
        featuresCol="counts", labelCol="sentiment", standardization=False,
        regParam=l2 / max(n, 1) * (spread or 0.0),  # Spark applies it to labels divided by their deviation
        **({"solver": "normal"} if exact else {"solver": "l-bfgs", "maxIter": 1000, "tol": 1e-12}),
    )
    path = f"{model_dir or new_work_dir(spark, 'word-regression')}/chain"
    words = CountVectorizerModel.from_vocabulary(frequent or [""], inputCol="words", outputCol="counts")
    Pipeline(stages=[words, regression]).fit(train).save(path)
    return PipelineModel.load(path).transform(rows.filter("split <> 'train'")).select("tree_id", "split", "prediction")
