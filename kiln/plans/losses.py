"""Training criteria evaluated as table aggregates over stored classifier outputs.

Each job filters ``predictions``, builds one row-level statistic per criterion and sums per
model, so the cost is one scan and a shuffle of per-model partials. Pair criteria compare
each row with the next row of its model in pred_id order (see ``kiln.operators.pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import losses as L
from kiln.operators import metrics as M
from kiln.operators.pairs import with_next
from kiln.sources.tables import read_table

_CLEAN = "clean AS (SELECT * FROM predictions WHERE len(list_filter(scores, lambda x: isnan(x))) = 0)"
_USABLE = "usable AS (SELECT * FROM predictions WHERE label IS NOT NULL AND len(list_filter(scores, lambda x: isnan(x))) = 0)"
_LSE = "list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))))"

CLASS_NLL_SQL = f"""
WITH {_USABLE},
rows AS (
  SELECT model,
    CASE WHEN label BETWEEN 1 AND len(scores) THEN -scores[label] ELSE 0 END AS nll,
    CASE WHEN label BETWEEN 1 AND len(scores) THEN {_LSE} - scores[label] ELSE 0 END AS ce
  FROM usable
)
SELECT model, count(*)::BIGINT AS n, sum(nll) / count(*) AS nll, sum(ce) / count(*) AS cross_entropy
FROM rows GROUP BY model
"""

CLASS_WEIGHTED_SQL = f"""
WITH u AS (
  SELECT * FROM predictions
  WHERE (label = -1 OR label BETWEEN 1 AND 10) AND len(list_filter(scores, lambda x: isnan(x))) = 0
),
w AS (
  SELECT model, label, sum(count(*)) OVER (PARTITION BY model) / (10 * count(*)) AS w
  FROM u WHERE label > 0 GROUP BY model, label
),
rows AS (
  SELECT u.model, coalesce(w.w, 1) AS w,
    CASE WHEN u.label > 0 THEN -scores[u.label] ELSE 0 END AS nll,
    CASE WHEN u.label > 0 THEN {_LSE} - scores[u.label] ELSE 0 END AS ce
  FROM u LEFT JOIN w ON u.model = w.model AND u.label = w.label
)
SELECT model, count(*)::BIGINT AS n, sum(w) AS total_weight, sum(w * nll) / sum(w) AS nll, sum(w * ce) / sum(w) AS cross_entropy
FROM rows GROUP BY model
"""

DENSE_CLASS_SQL = f"""
WITH {_USABLE},
rows AS (
  SELECT model, label <> -1 AS valid,
    CASE WHEN label = -1 OR label NOT BETWEEN 1 AND len(scores) THEN 0 ELSE {_LSE} - scores[label] END AS loss
  FROM usable
)
SELECT model, count(*)::BIGINT AS n_all, count(*) FILTER (WHERE valid)::BIGINT AS n_valid,
  CASE WHEN count(*) FILTER (WHERE valid) > 0 THEN sum(loss) / count(*) FILTER (WHERE valid) END AS loss_valid,
  sum(loss) / count(*) AS loss_full, sum(loss) AS loss_none
FROM rows GROUP BY model
"""

REGRESSION_SQL = f"""
WITH {_CLEAN},
cells AS (SELECT pred_id, model, unnest(scores) AS x, unnest(targets)::DOUBLE AS y FROM clean)
SELECT model, count(DISTINCT pred_id)::BIGINT AS n, avg((x - y) * (x - y)) AS mse, avg(abs(x - y)) AS mae,
  sum(abs(x)) AS l1_cost
FROM cells GROUP BY model
"""

SMOOTH_L1_SQL = f"""
WITH {_CLEAN},
cells AS (SELECT pred_id, model, abs(unnest(scores) - unnest(targets)::DOUBLE) AS d FROM clean)
SELECT model, count(DISTINCT pred_id)::BIGINT AS n,
  avg(CASE WHEN d < 1 THEN 0.5 * d * d ELSE d - 0.5 END) AS smooth_l1,
  sum(CASE WHEN d < 1 THEN 0.5 * d * d ELSE d - 0.5 END) / count(DISTINCT pred_id) AS smooth_l1_sigma
FROM cells GROUP BY model
"""

BINARY_SQL = f"""
WITH {_CLEAN},
cells AS (SELECT pred_id, model, 1 / (1 + exp(-unnest(scores))) AS p, unnest(targets)::DOUBLE AS t FROM clean)
SELECT model, count(DISTINCT pred_id)::BIGINT AS n,
  avg(-(t * ln(p + 1e-12) + (1 - t) * ln(1 - p + 1e-12))) AS bce
FROM cells GROUP BY model
"""

MARGIN_SQL = f"""
WITH {_CLEAN},
cells AS (SELECT pred_id, model, unnest(scores) * (2 * unnest(targets)::DOUBLE - 1) AS xy FROM clean)
SELECT model, count(DISTINCT pred_id)::BIGINT AS n, avg(greatest(0, 1.0 - xy)) AS margin_loss,
  avg(ln(1 + exp(-xy))) AS soft_margin
FROM cells GROUP BY model
"""

MULTI_MARGIN_SQL = """
WITH labelled AS (
  SELECT * FROM predictions
  WHERE label BETWEEN 1 AND 10 AND len(list_filter(scores, lambda x: isnan(x))) = 0
),
cells AS (
  SELECT pred_id, model, label, scores, unnest(scores) AS x, unnest(targets)::DOUBLE AS t,
    unnest(range(1, len(scores) + 1)) AS i, len(scores) AS k
  FROM labelled
),
pair_cells AS (
  SELECT a.pred_id, sum(greatest(0, 1 - (a.x - b.x))) AS s
  FROM cells a JOIN cells b ON a.pred_id = b.pred_id AND a.t = 1 AND b.t = 0
  GROUP BY a.pred_id
),
per_row AS (
  SELECT c.pred_id, c.model,
    sum(CASE WHEN c.i <> c.label THEN greatest(0, 1 - c.scores[c.label] + c.x) ELSE 0 END) / max(c.k) AS mm,
    coalesce(max(p.s), 0) / max(c.k) AS mlm
  FROM cells c LEFT JOIN pair_cells p USING (pred_id)
  GROUP BY c.pred_id, c.model
)
SELECT model, count(*)::BIGINT AS n, avg(mm) AS multi_margin, avg(mlm) AS multi_label_margin
FROM per_row GROUP BY model
"""

_PAIRS = """
labelled AS (
  SELECT * FROM predictions
  WHERE label BETWEEN 1 AND 10 AND len(list_filter(scores, lambda x: isnan(x))) = 0
),
pairs AS (
  SELECT model, pred_id, scores AS a, label AS la,
    lead(scores) OVER (PARTITION BY model ORDER BY pred_id) AS b,
    lead(label) OVER (PARTITION BY model ORDER BY pred_id) AS lb
  FROM labelled
),
linked AS (SELECT *, CASE WHEN la = lb THEN 1 ELSE -1 END AS y FROM pairs WHERE b IS NOT NULL)"""

PAIR_SQL = f"""
WITH {_PAIRS},
d AS (
  SELECT model, y, a[1] - b[1] AS diff1,
    list_sum(list_transform(range(1, len(a) + 1), lambda i: abs(a[i] - b[i]))) AS l1
  FROM linked
)
SELECT model, count(*)::BIGINT AS n_pairs, avg(greatest(0, 1.0 - y * diff1)) AS margin_ranking,
  avg(CASE WHEN y = 1 THEN l1 ELSE greatest(0, 1.0 - l1) END) AS l1_hinge
FROM d GROUP BY model
"""

COSINE_SQL = f"""
WITH {_PAIRS},
c AS (
  SELECT model, y,
    list_sum(list_transform(range(1, len(a) + 1), lambda i: a[i] * b[i]))
      / sqrt((list_sum(list_transform(a, lambda v: v * v)) + 1e-12) * (list_sum(list_transform(b, lambda v: v * v)) + 1e-12)) AS cos
  FROM linked
)
SELECT model, count(*)::BIGINT AS n_pairs, avg(1 - cos) AS cosine_distance,
  avg(CASE WHEN y = 1 THEN 1 - cos ELSE greatest(0, cos - 0.0) END) AS cosine_embedding
FROM c GROUP BY model
"""

KL_SQL = f"""
WITH {_CLEAN},
rows AS (SELECT *, {_LSE} AS lse, list_sum(targets)::DOUBLE AS tsum FROM clean),
cells AS (SELECT pred_id, model, unnest(scores) - lse AS x, unnest(targets)::DOUBLE / tsum AS y FROM rows WHERE tsum > 0
          UNION ALL SELECT pred_id, model, 0, 0 FROM rows WHERE tsum <= 0)
SELECT model, count(DISTINCT pred_id)::BIGINT AS n,
  sum(CASE WHEN y > 0 THEN y * (ln(y) - x) ELSE 0 END) / (10 * count(DISTINCT pred_id)) AS kl
FROM cells GROUP BY model
"""

DICE_SQL = f"""
WITH {_CLEAN},
cells AS (SELECT pred_id, model, 1 / (1 + exp(-unnest(scores))) AS s, unnest(targets)::DOUBLE AS y FROM clean),
rows AS (SELECT pred_id, model, 1 - (2 * sum(s * y) + 1.0) / (sum(s) + sum(y) + 1.0) AS loss FROM cells GROUP BY pred_id, model)
SELECT model, count(*)::BIGINT AS n, avg(loss) AS dice FROM rows GROUP BY model
"""

COMPOSITE_SQL = f"""
WITH {_USABLE},
rows AS (SELECT *, {_LSE} AS lse FROM usable),
ce AS (
  SELECT model, count(*) AS n,
    avg(CASE WHEN label BETWEEN 1 AND len(scores) THEN lse - scores[label] ELSE 0 END) AS ce
  FROM rows GROUP BY model
),
cells AS (SELECT model, exp(unnest(scores) - lse) AS p, unnest(targets)::DOUBLE AS t FROM rows),
mse AS (SELECT model, avg((p - t) * (p - t)) AS mse FROM cells GROUP BY model)
SELECT model, n::BIGINT AS n, ce, mse, 1.0 * ce + 0.5 * mse AS composite FROM ce JOIN mse USING (model)
"""


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def _clean(spark, folder) -> DataFrame:
    """Rows with no NaN score; targets as doubles."""
    df = _predictions(spark, folder).select("pred_id", "model", "scores", "label", A.as_doubles("targets").alias("targets"))
    return df.filter(~A.has_nan("scores"))


def _per_element(total, sizes):
    return M.rate(F.sum(total), F.sum(sizes))


def class_nll(spark: SparkSession, folder: str) -> DataFrame:
    """Class NLL (scores read as log-probabilities) and cross-entropy after log-softmax."""
    rows = M.with_log_partition(M.usable(_predictions(spark, folder).select("model", "scores", "label")))
    n = F.count(F.lit(1))
    return rows.groupBy("model").agg(
        n.alias("n"),
        (F.sum(M.nll_of_log_probs()) / n).alias("nll"),
        (F.sum(M.nll_after_log_softmax()) / n).alias("cross_entropy"),
    )


def class_weighted(spark: SparkSession, folder: str, weights: list[float] | None = None, n_classes: int = 10) -> DataFrame:
    """Class NLL and cross-entropy with one weight per class, by default the inverse of the
    class's share of its model's labelled rows. Rows labelled -1 have weight 1 and no loss."""
    rows = _clean(spark, folder).filter((F.col("label") == -1) | F.col("label").between(1, n_classes)).select("model", "scores", "label")
    rows = M.with_log_partition(rows)
    labelled = F.col("label") > 0
    per_class = rows.groupBy("model", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(labelled, M.nll_of_log_probs()).otherwise(0.0)).alias("nll"),
        F.sum(F.when(labelled, M.nll_after_log_softmax()).otherwise(0.0)).alias("ce"),
    )
    if weights is None:
        of_model = F.sum(F.when(labelled, F.col("n"))).over(Window.partitionBy("model"))
        weight = of_model / (n_classes * F.col("n"))
    else:
        weight = F.element_at(A.literal_array(weights), F.greatest("label", F.lit(1)))
    weighed = per_class.withColumn("w", F.when(labelled, weight).otherwise(1.0))
    total = F.sum(F.col("w") * F.col("n"))
    return weighed.groupBy("model").agg(
        F.sum("n").alias("n"), total.alias("total_weight"),
        (F.sum(F.col("w") * F.col("nll")) / total).alias("nll"), (F.sum(F.col("w") * F.col("ce")) / total).alias("cross_entropy"),
    )


def dense_class(spark: SparkSession, folder: str, ignore_label: int = -1) -> DataFrame:
    """Softmax cross-entropy per row with an ignored label, normalized three ways."""
    rows = M.with_log_partition(M.usable(_predictions(spark, folder).select("model", "scores", "label")))
    valid = F.col("label") != ignore_label
    loss = F.when(valid, M.nll_after_log_softmax()).otherwise(0.0)
    agg = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.sum(loss).alias("loss_none"),
    )
    return agg.select(
        "model", "n_all", "n_valid",
        M.rate(F.col("loss_none"), F.col("n_valid")).alias("loss_valid"),
        M.rate(F.col("loss_none"), F.col("n_all")).alias("loss_full"),
        "loss_none",
    )


def regression(spark: SparkSession, folder: str) -> DataFrame:
    """Squared and absolute error of scores against targets, and the L1 cost of the scores."""
    rows = _clean(spark, folder)
    size = F.size("scores")
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        _per_element(L.squared_error_sum("scores", "targets"), size).alias("mse"),
        _per_element(L.abs_error_sum("scores", "targets"), size).alias("mae"),
        F.sum(L.abs_sum("scores")).alias("l1_cost"),
    )


def smooth_l1(spark: SparkSession, folder: str, sigma: float = 1.0) -> DataFrame:
    """Smooth L1 per element (mean) and its sigma-knee form (sum over rows)."""
    rows = _clean(spark, folder)
    n = F.count(F.lit(1))
    return rows.groupBy("model").agg(
        n.alias("n"),
        _per_element(L.smooth_l1_sum("scores", "targets"), F.size("scores")).alias("smooth_l1"),
        (F.sum(L.smooth_l1_sigma_sum("scores", "targets", sigma)) / n).alias("smooth_l1_sigma"),
    )


def binary_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-label log loss of sigmoid scores against 0/1 targets, averaged over elements."""
    rows = _clean(spark, folder)
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        _per_element(L.bce_of_sigmoid_sum("scores", "targets"), F.size("scores")).alias("bce"),
    )


def margins(spark: SparkSession, folder: str, margin: float = 1.0) -> DataFrame:
    """Hinge and soft-margin losses with targets mapped to plus or minus one."""
    rows = _clean(spark, folder)
    size = F.size("scores")
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        _per_element(L.hinge_sum("scores", "targets", margin), size).alias("margin_loss"),
        _per_element(L.soft_margin_sum("scores", "targets"), size).alias("soft_margin"),
    )


def multi_margins(spark: SparkSession, folder: str, p: int = 1, margin: float = 1.0) -> DataFrame:
    """Multi-class margin loss on the label and multi-label margin loss on the target set."""
    rows = _clean(spark, folder).filter(F.col("label").between(1, 10))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(L.multi_margin_row("scores", "label", p, margin)).alias("multi_margin"),
        F.avg(L.multi_label_margin_row("scores", "targets")).alias("multi_label_margin"),
    )


def neighbour_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows paired with the next row of the same model by pred_id; y = 1 when the
    two labels are equal, else -1."""
    rows = M.labelled(_predictions(spark, folder).select("pred_id", "model", "scores", "label"))
    linked = with_next(rows, ["model"], "pred_id", ["scores", "label"])
    linked = linked.filter(F.col("next_pred_id").isNotNull())
    return linked.select(
        "pred_id", "model", F.col("scores").alias("a"), F.col("next_scores").alias("b"),
        F.col("next_pred_id").alias("next_id"),
        F.when(F.col("label") == F.col("next_label"), 1).otherwise(-1).alias("y"),
    )


def pair_hinges(spark: SparkSession, folder: str, margin: float = 1.0) -> DataFrame:
    """Margin ranking on the first scores and L1 hinge embedding over neighbouring pairs."""
    pairs = neighbour_pairs(spark, folder)
    d = A.array_sum(F.zip_with("a", "b", lambda u, v: F.abs(u - v)))
    ranking = F.greatest(F.lit(0.0), margin - F.col("y") * (F.col("a")[0] - F.col("b")[0]))
    hinge = F.when(F.col("y") == 1, d).otherwise(F.greatest(F.lit(0.0), margin - d))
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(ranking).alias("margin_ranking"), F.avg(hinge).alias("l1_hinge")
    )


def cosine_losses(spark: SparkSession, folder: str, margin: float = 0.0) -> DataFrame:
    """Cosine distance and cosine embedding loss (1 - cos for similar pairs)."""
    pairs = neighbour_pairs(spark, folder)
    pairs = pairs.withColumn(
        "cos", A.dot("a", "b") / F.sqrt((A.sum_squares("a") + 1e-12) * (A.sum_squares("b") + 1e-12))
    )
    emb = F.when(F.col("y") == 1, 1.0 - F.col("cos")).otherwise(F.greatest(F.lit(0.0), F.col("cos") - margin))
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(1.0 - F.col("cos")).alias("cosine_distance"),
        F.avg(emb).alias("cosine_embedding"),
    )


def kl_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """KL divergence from row-normalized targets to log-softmax scores, over all elements."""
    rows = M.with_log_partition(_clean(spark, folder))
    rows = rows.withColumn("_tsum", A.array_sum("targets"))
    rows = rows.select(
        "model", "scores",
        A.log_softmax("scores", "lse").alias("logp"),
        F.when(F.col("_tsum") > 0, F.transform("targets", lambda t: t / F.col("_tsum")))
        .otherwise(F.transform("targets", lambda t: F.lit(0.0))).alias("y"),
    )
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), _per_element(L.kl_row("logp", "y"), F.size("scores")).alias("kl")
    )


def dice(spark: SparkSession, folder: str, epsilon: float = 1.0) -> DataFrame:
    """Mean over rows of the Dice coefficient loss between sigmoid scores and targets."""
    rows = _clean(spark, folder)
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(L.dice_row("scores", "targets", epsilon)).alias("dice"))


def simplex(spark: SparkSession, folder: str, n_classes: int = 10) -> DataFrame:
    """Class-simplex criterion: mean squared distance between each score vector and the
    regular-simplex vertex of its label (labels 1..n_classes, no NaN). The vertex table has
    one row per class, so it is inlined into the plan."""
    vertices = L.regular_simplex(n_classes)
    rows = M.labelled(_predictions(spark, folder).select("model", "scores", "label"), n_classes)
    table = F.array(*[A.literal_array(v) for v in vertices])
    rows = rows.withColumn("_v", F.element_at(table, F.col("label")))
    per_row = L.squared_error_sum("scores", "_v")
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        _per_element(per_row, F.size("scores")).alias("simplex_mse"),
    )


def composite(spark: SparkSession, folder: str, w_class: float = 1.0, w_reg: float = 0.5) -> DataFrame:
    """Weighted sum of cross-entropy and the squared error of softmax against targets."""
    rows = M.with_log_partition(M.usable(_predictions(spark, folder).select(
        "model", "scores", "label", A.as_doubles("targets").alias("targets"))))
    rows = rows.withColumn("_p", A.softmax("scores", "lse"))
    agg = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(M.nll_after_log_softmax()).alias("ce"),
        _per_element(L.squared_error_sum("_p", "targets"), F.size("scores")).alias("mse"),
    )
    return agg.withColumn("composite", w_class * F.col("ce") + w_reg * F.col("mse"))
