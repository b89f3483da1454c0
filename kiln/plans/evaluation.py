"""Judging stored classifier outputs.

The ``predictions`` table holds one scored example per row: a model name, ten raw class
scores (class i at position i), the true 1-based label (-1 means "ignore") and 0/1 targets.
These jobs turn it into accuracy reports, predicted classes and top-k lists. All of them are
per-row expressions plus one hash aggregate, so they scale with the table and shuffle only
per-group partial sums.

The SQL constants state the same results for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import metrics as M
from kiln.operators.joins import broadcast_if_small
from kiln.operators.user_metrics import roc_areas
from kiln.sources.tables import read_table

_USABLE = """
usable AS (
  SELECT * FROM predictions
  WHERE label IS NOT NULL AND len(list_filter(scores, lambda x: isnan(x))) = 0
)"""

TOP1_BY_MODEL_SQL = f"""
WITH {_USABLE},
judged AS (
  SELECT model, CASE WHEN list_position(scores, list_max(scores)) = label THEN 1 ELSE 0 END AS hit
  FROM usable
)
SELECT model, count(*)::BIGINT AS n, sum(hit)::BIGINT AS n_correct, sum(hit)::DOUBLE / count(*) AS top1
FROM judged GROUP BY model
"""

TOP5_BY_MODEL_SQL = f"""
WITH {_USABLE},
judged AS (
  SELECT model,
    CASE WHEN label BETWEEN 1 AND len(scores) AND
      len(list_filter(scores, lambda x, i: x > scores[label] OR (x = scores[label] AND i < label))) < 5
    THEN 1 ELSE 0 END AS hit
  FROM usable
)
SELECT model, count(*)::BIGINT AS n, sum(hit)::BIGINT AS n_correct, sum(hit)::DOUBLE / count(*) AS top5
FROM judged GROUP BY model
"""

MAE_BY_MODEL_SQL = f"""
WITH {_USABLE}
SELECT model, count(*)::BIGINT AS n,
  avg(abs(list_position(scores, list_max(scores)) - label))::DOUBLE AS mae
FROM usable GROUP BY model
"""

VALIDATION_BY_MODEL_SQL = f"""
WITH {_USABLE},
lse AS (
  SELECT *, list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores))))) AS lse
  FROM usable
),
judged AS (
  SELECT model,
    CASE WHEN list_position(scores, list_max(scores)) = label THEN 1 ELSE 0 END AS hit1,
    CASE WHEN label BETWEEN 1 AND len(scores) AND
      len(list_filter(scores, lambda x, i: x > scores[label] OR (x = scores[label] AND i < label))) < 5
    THEN 1 ELSE 0 END AS hit5,
    CASE WHEN label BETWEEN 1 AND len(scores) THEN lse - scores[label] ELSE 0 END AS nll
  FROM lse
)
SELECT model, count(*)::BIGINT AS n, avg(hit1)::DOUBLE AS top1, avg(hit5)::DOUBLE AS top5, avg(nll)::DOUBLE AS loss
FROM judged GROUP BY model
"""

PREDICTED_CLASS_COUNTS_SQL = """
SELECT model, list_position(scores, list_max(scores))::INTEGER AS predicted, count(*)::BIGINT AS n
FROM predictions
WHERE len(list_filter(scores, lambda x: isnan(x))) = 0
GROUP BY 1, 2
"""

PREDICTED_CLASS_SQL = """
SELECT pred_id,
  CASE WHEN len(list_filter(scores, lambda x: isnan(x))) = 0
       THEN list_position(scores, list_max(scores))::INTEGER END AS predicted
FROM predictions
"""

CLASS_RANGE_SQL = """
SELECT pred_id, model, label FROM predictions WHERE label IS NOT NULL AND label <= 5
"""

CLASS_TITLES_SQL = """
WITH p AS (
  SELECT pred_id, model, list_position(scores, list_max(scores))::INTEGER AS predicted
  FROM predictions WHERE len(list_filter(scores, lambda x: isnan(x))) = 0
)
SELECT p.pred_id, p.model, p.predicted, c.title
FROM p JOIN class_names c ON c.domain = 'image' AND c.class_id = 20 + p.predicted
"""

BEST_K_CLASSES_SQL = """
WITH clean AS (
  SELECT pred_id, scores FROM predictions WHERE len(list_filter(scores, lambda x: isnan(x))) = 0
),
cells AS (
  SELECT pred_id, unnest(scores) AS score, unnest(range(1, len(scores) + 1)) AS class FROM clean
),
ranked AS (
  SELECT pred_id, class::INTEGER AS class, score,
    row_number() OVER (PARTITION BY pred_id ORDER BY score DESC, class) AS rank
  FROM cells
)
SELECT pred_id, rank::INTEGER AS rank, class, score FROM ranked WHERE rank <= 5
"""


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def top1_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Top-1 accuracy per model: the first maximum score must sit at the label."""
    rows = M.usable(_predictions(spark, folder).select("model", "scores", "label"))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum(M.top1_hit()).alias("n_correct")
    ).withColumn("top1", M.rate(F.col("n_correct"), F.col("n")))


def top5_by_model(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top-5 accuracy per model, ties between equal scores going to the lower position."""
    rows = M.usable(_predictions(spark, folder).select("model", "scores", "label"))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum(M.topk_hit(k)).alias("n_correct")
    ).withColumn("top5", M.rate(F.col("n_correct"), F.col("n")))


def mae_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute gap between predicted class position and label, over rows."""
    rows = M.usable(_predictions(spark, folder).select("model", "scores", "label"))
    return M.evaluate(rows, ["model"], metrics=["mae"])


def validate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """One evaluation pass per model: n, top-1, top-5 and mean NLL after log-softmax."""
    rows = M.usable(_predictions(spark, folder).select("model", "scores", "label"))
    return M.evaluate(rows, ["model"], metrics=["top1", "top5", "loss"])


def predicted_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per model and predicted class, leaving out rows with a NaN score."""
    rows = _predictions(spark, folder).select("model", "scores").filter(~A.has_nan("scores"))
    return rows.groupBy("model", A.first_argmax("scores").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def predicted_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored score vector's 1-based predicted class; null when a score is NaN."""
    return M.with_predicted(_predictions(spark, folder).select("pred_id", "scores")).select(
        "pred_id", "predicted"
    )


def within_class_range(spark: SparkSession, folder: str, class_num: int = 5) -> DataFrame:
    """Samples whose label is at most ``class_num`` (the ignore label -1 stays)."""
    return (
        _predictions(spark, folder)
        .select("pred_id", "model", "label")
        .filter(F.col("label").isNotNull() & (F.col("label") <= class_num))
    )


def predicted_class_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction's class title: image classes are numbered 20 + predicted class.

    The class-name table is small and fixed, so it is broadcast once its size is checked.
    """
    names = read_table(spark, folder, "class_names").filter(F.col("domain") == "image")
    names = broadcast_if_small(names.select(F.col("class_id"), "title"))
    preds = _predictions(spark, folder).select("pred_id", "model", "scores").filter(~A.has_nan("scores"))
    preds = preds.select("pred_id", "model", A.first_argmax("scores").alias("predicted"))
    joined = preds.join(names, F.col("class_id") == F.col("predicted") + 20, "inner")
    return joined.select("pred_id", "model", "predicted", "title")


def best_k_classes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The best k classes of each row with their scores, equal scores by lower position."""
    rows = _predictions(spark, folder).select("pred_id", "scores").filter(~A.has_nan("scores"))
    ranked = rows.select(
        "pred_id",
        F.slice(
            F.array_sort(
                F.transform("scores", lambda s, i: F.struct((-s).alias("neg"), (i + 1).alias("cls"), s.alias("s")))
            ),
            1,
            k,
        ).alias("best"),
    )
    out = ranked.select("pred_id", F.posexplode("best").alias("pos", "b"))
    return out.select(
        "pred_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("b.cls").cast("int").alias("class"),
        F.col("b.s").alias("score"),
    )


def target_areas(spark: SparkSession, folder: str) -> DataFrame:
    """(model, class, n_pos, n_neg, auc): how well each class's scores tell the rows whose targets name it
    from the others, as the area under the ROC curve, within 0.1% of its exact value. Rows with a NaN score are left out."""
    rows = read_table(spark, folder, "predictions").select("model", "scores", "targets").filter(~A.has_nan("scores"))
    return spark.createDataFrame(roc_areas(rows, ["model"], 10), "model string, class int, n_pos bigint, n_neg bigint, auc double")
