"""Training histories from scalar logs (``train_scalars``).

A training run logs (run_id, split, tag, step, value, wall_time). A run that stops and
resumes from a checkpoint logs some steps again, later; the history keeps the latest value
of each step. Summaries, histograms and learning-rate tables are aggregates over that
history. All of them are hash aggregates keyed by run or (split, tag), with partial
aggregation before the shuffle, so a busy run or tag never lands whole in one task except
where noted.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.pairs import with_next
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

KEY = ["run_id", "split", "tag", "step"]

HISTORY_SQL = """
SELECT run_id, split, tag, step, arg_max(value, wall_time) AS value, max(wall_time) AS wall_time
FROM (SELECT DISTINCT * FROM train_scalars)
GROUP BY run_id, split, tag, step
"""

RUN_SUMMARY_SQL = """
WITH raw AS (SELECT DISTINCT * FROM train_scalars),
hist AS (
  SELECT run_id, split, tag, step, arg_max(value, wall_time) AS value
  FROM raw GROUP BY run_id, split, tag, step
),
last AS (
  SELECT run_id, arg_max(value, step) AS final_loss, max(step) AS last_step
  FROM hist WHERE split = 'train' AND tag = 'Loss' GROUP BY run_id
),
best AS (
  SELECT run_id, max(value) FILTER (WHERE NOT isnan(value)) AS best_val_top1
  FROM hist WHERE split = 'validation' AND tag = 'Top1Accuracy' GROUP BY run_id
),
seq AS (
  SELECT run_id, step, lag(step) OVER (PARTITION BY run_id ORDER BY wall_time, step) AS prev
  FROM raw WHERE split = 'train' AND tag = 'Loss'
),
restarts AS (
  SELECT run_id, count(*) FILTER (WHERE prev IS NOT NULL AND step <= prev) AS restarts,
    count(DISTINCT step) AS n_steps
  FROM seq GROUP BY run_id
),
runs AS (SELECT DISTINCT run_id FROM raw)
SELECT runs.run_id, last.last_step, last.final_loss, best.best_val_top1,
  coalesce(restarts.restarts, 0)::BIGINT AS restarts, coalesce(restarts.n_steps, 0)::BIGINT AS n_steps
FROM runs LEFT JOIN last USING (run_id) LEFT JOIN best USING (run_id) LEFT JOIN restarts USING (run_id)
"""

LR_SCHEDULE_SQL = """
WITH s AS (SELECT DISTINCT step FROM train_scalars WHERE step >= 1),
n AS (SELECT step, step - 1 AS n, 1 + (step - 1) // 50 AS epoch FROM s)
SELECT step, epoch::BIGINT AS epoch,
  0.1 / (1 + n * 1e-3) AS inv,
  CASE WHEN n <= 1000 THEN 0.1 * pow(1 - n / 1000.0, 0.5) END AS poly,
  0.1 * pow(0.1, n // 100) AS step_rate,
  0.1 * pow(0.1, (CASE WHEN n >= 300 THEN 1 ELSE 0 END) + (CASE WHEN n >= 700 THEN 1 ELSE 0 END)) AS multistep,
  0.1 * pow(0.5, epoch // 2) AS epoch_step,
  0.1 * exp(-0.1 * (n // 100)) AS natural_exp,
  0.1 * pow(0.96, n / 100.0) AS exponential,
  0.1 * pow(0.96, floor(n / 100.0)) AS exponential_stair
FROM n
"""

HISTOGRAM_SQL = """
WITH RECURSIVE v(i, x) AS (SELECT 1, 1e-12::DOUBLE UNION ALL SELECT i + 1, x * 1.1 FROM v WHERE i < 774),
limits AS (SELECT x AS lim FROM v UNION ALL SELECT -x FROM v UNION ALL SELECT 0.0),
hist AS (
  SELECT split, tag, arg_max(value, wall_time) AS value
  FROM (SELECT DISTINCT * FROM train_scalars) GROUP BY run_id, split, tag, step
),
vals AS (SELECT split, tag, value FROM hist WHERE NOT isnan(value)),
bucketed AS (
  SELECT split, tag, value,
    coalesce((SELECT min(lim) FROM limits WHERE lim >= value), 'Infinity'::DOUBLE) AS bucket_limit
  FROM vals
),
stats AS (
  SELECT split, tag, min(value) AS min, max(value) AS max, count(*)::BIGINT AS num, sum(value) AS sum,
    sum(value * value) AS sum_squares
  FROM vals GROUP BY split, tag
)
SELECT b.split, b.tag, b.bucket_limit, count(*)::BIGINT AS bucket_count, s.min, s.max, s.num, s.sum, s.sum_squares
FROM bucketed b JOIN stats s USING (split, tag)
GROUP BY b.split, b.tag, b.bucket_limit, s.min, s.max, s.num, s.sum, s.sum_squares
"""


def resolve_history(scalars: DataFrame) -> DataFrame:
    """Exact repeats count once; per (run, split, tag, step) the row with the latest
    wall_time wins. NaN values are kept."""
    latest = F.max_by(F.struct("value", "wall_time"), "wall_time")
    out = scalars.groupBy(*KEY).agg(latest.alias("_l"))
    return out.select(*KEY, F.col("_l.value").alias("value"), F.col("_l.wall_time").alias("wall_time"))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved history of every run, split, tag and step."""
    return resolve_history(read_table(spark, folder, "train_scalars"))


def history_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append the logged scalars to a history table, then resolve re-logged steps from it."""
    out = out_dir or new_work_dir(spark, "history")
    raw = read_table(spark, folder, "train_scalars").select(*KEY, "value", "wall_time")
    raw.write.mode("append").parquet(f"{out}/scalars")
    return resolve_history(spark.read.parquet(f"{out}/scalars"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: last train step, its loss, best validation top-1 (NaN ignored), how many
    times the loss log stepped back (restarts), and the number of distinct logged steps.

    Rows logged at the same time are ordered by step, so each such group steps back once for every
    repeated step, and once more if the next group starts no later than it ends."""
    raw = read_table(spark, folder, "train_scalars").distinct()
    hist = resolve_history(raw)
    loss = hist.filter((F.col("split") == "train") & (F.col("tag") == "Loss"))
    last = loss.groupBy("run_id").agg(
        F.max("step").alias("last_step"), F.max_by("value", "step").alias("final_loss"), F.count("step").alias("n_steps")
    )
    best = (
        hist.filter((F.col("split") == "validation") & (F.col("tag") == "Top1Accuracy") & ~F.isnan("value"))
        .groupBy("run_id").agg(F.max("value").alias("best_val_top1"))
    )
    times = raw.filter((F.col("split") == "train") & (F.col("tag") == "Loss")).groupBy("run_id", F.unix_micros("wall_time").alias("at")).agg(
        F.min("step").alias("first"), F.max("step").alias("last"),
        (F.count("step") - F.countDistinct("step")).alias("repeats"),
    )
    back = (F.col("next_first") <= F.col("last")).cast("long")
    restarts = with_next(times, ["run_id"], "at", ["first"]).groupBy("run_id").agg(
        F.sum(F.col("repeats") + F.coalesce(back, F.lit(0))).alias("restarts")
    )
    runs = raw.select("run_id").distinct()
    out = runs.join(last, "run_id", "left").join(best, "run_id", "left").join(restarts, "run_id", "left")
    return out.select(
        "run_id", "last_step", "final_loss", "best_val_top1",
        F.coalesce("restarts", F.lit(0)).cast("long").alias("restarts"),
        F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
    )


def histogram_limits(n: int = 774, first: float = 1e-12, factor: float = 1.1) -> list[float]:
    """Sorted bucket limits: 0 and plus or minus v_i, v_1 = first, v_(i+1) = v_i * factor."""
    v, x = [], first
    for _ in range(n):
        v.append(x)
        x = x * factor
    return sorted([-a for a in v] + [0.0] + v)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of resolved values per (split, tag): each value goes to the first limit at
    or above it (+inf beyond the last); each bucket row carries the group's min, max,
    count, sum and sum of squares. Buckets come from a binary search over the limits."""
    vals = history(spark, folder).filter(~F.isnan("value")).select("split", "tag", "value")
    limits = histogram_limits()
    # first limit >= x, found as a right-closed bucket by searching -x among the negated limits
    splits = [float("-inf")] + sorted(-l for l in limits) + [float("inf")]
    neg = vals.withColumn("_neg", -F.col("value"))
    b = Bucketizer(splits=splits, inputCol="_neg", outputCol="_j").transform(neg)
    table = F.array(*[F.lit(l) for l in reversed(limits)])
    b = b.withColumn(
        "bucket_limit",
        F.when(F.col("_j") == 0, F.lit(math.inf)).otherwise(F.element_at(table, F.col("_j").cast("int"))),
    )
    counts = b.groupBy("split", "tag", "bucket_limit").agg(F.count(F.lit(1)).alias("bucket_count"))
    stats = vals.groupBy("split", "tag").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.count(F.lit(1)).alias("num"),
        F.sum("value").alias("sum"), F.sum(F.col("value") * F.col("value")).alias("sum_squares"),
    )
    return counts.join(stats, ["split", "tag"])


def lr_schedule(spark: SparkSession, folder: str, lr: float = 0.1, total: int = 1000, per_epoch: int = 50) -> DataFrame:
    """Learning rate at every logged step under the standard schedules (inverse decay,
    polynomial, step, multi-step, epoch step, natural exponential, exponential and its
    staircase form)."""
    steps = read_table(spark, folder, "train_scalars").select("step").filter(F.col("step") >= 1).distinct()
    n = F.col("step") - 1
    e = F.lit(1) + F.floor(n / per_epoch)
    return steps.select(
        "step",
        e.cast("long").alias("epoch"),
        (lr / (1 + n * 1e-3)).alias("inv"),
        F.when(n <= total, lr * F.pow(1 - n / float(total), 0.5)).alias("poly"),
        (lr * F.pow(F.lit(0.1), F.floor(n / 100))).alias("step_rate"),
        (lr * F.pow(F.lit(0.1), (n >= 300).cast("int") + (n >= 700).cast("int"))).alias("multistep"),
        (lr * F.pow(F.lit(0.5), F.floor(e / 2))).alias("epoch_step"),
        (lr * F.exp(-0.1 * F.floor(n / 100))).alias("natural_exp"),
        (lr * F.pow(F.lit(0.96), n / 100.0)).alias("exponential"),
        (lr * F.pow(F.lit(0.96), F.floor(n / 100.0))).alias("exponential_stair"),
    )
