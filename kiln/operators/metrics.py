"""Validation metrics as mergeable table aggregates.

A metric is a per-row statistic plus a sum: partial sums are built inside each task and
merged by Spark's hash aggregate, so a metric over any number of rows costs one pass and
one small shuffle of per-group partials. Means are taken over rows, never over batches.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import arrays as A


def usable(df: DataFrame, scores: str = "scores", label: str = "label") -> DataFrame:
    """Rows a classifier can be judged on: a label is present and no score is NaN."""
    return df.filter(F.col(label).isNotNull() & ~A.has_nan(scores))


def labelled(df: DataFrame, n_classes: int = 10, scores: str = "scores", label: str = "label") -> DataFrame:
    """Training samples: a label in 1..n_classes and no NaN score."""
    return df.filter(F.col(label).between(1, n_classes) & ~A.has_nan(scores))


def with_predicted(df: DataFrame, scores: str = "scores", out: str = "predicted") -> DataFrame:
    """Append the 1-based predicted class (first maximum); null when a score is NaN."""
    return df.withColumn(out, F.when(~A.has_nan(scores), A.first_argmax(scores)))


def with_log_partition(df: DataFrame, scores: str = "scores", out: str = "lse") -> DataFrame:
    """Append log(sum(exp(scores))) per row, computed once and reused by later columns."""
    return df.withColumn("_max", F.array_max(scores)).withColumn(
        out, A.logsumexp(scores, "_max")
    ).drop("_max")


def top1_hit(scores: str = "scores", label: str = "label") -> Column:
    return (A.first_argmax(scores) == F.col(label)).cast("long")


def topk_hit(k: int, scores: str = "scores", label: str = "label") -> Column:
    return A.in_top_k(scores, label, k).cast("long")


def nll_of_log_probs(scores: str = "scores", label: str = "label") -> Column:
    """-scores[label]; 0 for a label outside the classes (such as the ignore label -1)."""
    return F.coalesce(-A.element(scores, label), F.lit(0.0))


def nll_after_log_softmax(lse: str = "lse", scores: str = "scores", label: str = "label") -> Column:
    """-(scores[label] - lse); 0 for a label outside the classes."""
    return F.coalesce(F.col(lse) - A.element(scores, label), F.lit(0.0))


def rate(numerator: Column, denominator: Column) -> Column:
    """A share as a double; null when there is nothing to divide by."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def evaluate(
    df: DataFrame,
    by: Sequence[str],
    metrics: Iterable[str] = ("top1", "top5", "loss"),
    scores: str = "scores",
    label: str = "label",
) -> DataFrame:
    """Score rows once and return several metrics per group.

    ``metrics`` may hold top1, top5, mae and loss (mean NLL after log-softmax, where a
    label outside the classes adds 0 but still counts).
    """
    metrics = list(metrics)
    base = df
    if "loss" in metrics:
        base = with_log_partition(base, scores)
    aggs = [F.count(F.lit(1)).alias("n")]
    n = F.count(F.lit(1))
    for m in metrics:
        if m == "top1":
            aggs.append(rate(F.sum(top1_hit(scores, label)), n).alias("top1"))
        elif m == "top5":
            aggs.append(rate(F.sum(topk_hit(5, scores, label)), n).alias("top5"))
        elif m == "mae":
            gap = F.abs(A.first_argmax(scores) - F.col(label)).cast("double")
            aggs.append(F.avg(gap).alias("mae"))
        elif m == "loss":
            aggs.append(F.avg(nll_after_log_softmax("lse", scores, label)).alias("loss"))
        else:
            raise ValueError(f"unknown metric {m!r}")
    return base.groupBy(*by).agg(*aggs)


class Metric:
    """A user-defined validation metric: per-row statistics merged by addition, then a final
    expression over the sums. ``stats`` maps names to row-level Columns; ``result`` builds the
    metric from Columns holding the summed statistics."""

    def __init__(self, name: str, stats: dict[str, Column], result):
        self.name = name
        self.stats = stats
        self.result = result

    def aggregate(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        sums = df.groupBy(*by).agg(*[F.sum(c).alias(k) for k, c in self.stats.items()])
        return sums.withColumn(self.name, self.result({k: F.col(k) for k in self.stats}))
