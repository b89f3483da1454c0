"""Ratings jobs: validation and latest-rating upserts, per-user sequences and a recommender.

The ratings table is the largest input and one user holds about a tenth of its rows, so
every step here is keyed by (user, item) or cut into ranges: the upsert aggregates by pair,
sequence windows number each user's history through range buckets of time, and the
recommender works on the deduplicated pairs (the hot user has at most one row per item).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.operators.ordering import row_index
from kiln.operators.embeddings import RatingModel
from kiln.operators.upsert import latest_ratings, rating_validation
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

LATEST_SQL = """
WITH valid AS (
  SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
)
SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
  count(*)::BIGINT AS n_versions
FROM valid GROUP BY user_id, item_id
"""

SEQUENCE_WINDOWS_SQL = """
WITH valid AS (
  SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
),
latest AS (
  SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
  FROM valid GROUP BY user_id, item_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) - 1 AS i,
    count(*) OVER (PARTITION BY user_id) AS n
  FROM latest
),
starts AS (SELECT user_id, i AS start FROM numbered WHERE i % 4 = 0 AND i + 8 <= n)
SELECT s.user_id, s.start::INTEGER AS start,
  list(x.item_id ORDER BY x.i) AS items, list(x.rating ORDER BY x.i) AS ratings,
  min(x.rated_at) AS first_at
FROM starts s JOIN numbered x ON x.user_id = s.user_id AND x.i >= s.start AND x.i < s.start + 8
GROUP BY s.user_id, s.start
"""


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings").select("user_id", "item_id", "rating", "rated_at")


def latest_pairs(ratings: DataFrame) -> DataFrame:
    """The latest valid rating per (user, item) as a pure aggregate, with n_versions.

    One hash shuffle by (user, item) serves both the removal of exact repeats and the
    per-pair aggregate; a hot user is spread over its items."""
    valid, _ = rating_validation(ratings)
    keyed = valid.select("user_id", "item_id", "rating", "rated_at").repartition("user_id", "item_id")
    distinct = keyed.distinct()
    best = F.max(F.struct("rated_at", "rating"))
    agg = distinct.groupBy("user_id", "item_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_versions"))
    return agg.select("user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
                      "n_versions")


def latest_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate the ratings, quarantine invalid rows with a reason, and upsert the rest into
    the latest-rating table under ``root``; returns the table as stored. Re-running on the
    same input leaves it unchanged."""
    table = latest_ratings(spark, root or new_work_dir(spark, "latest-ratings"))
    table.apply(_ratings(spark, folder))
    return table.read()


def sequence_windows(spark: SparkSession, folder: str, size: int = 8, stride: int = 4) -> DataFrame:
    """(user_id, start, items, ratings, first_at): each user's latest ratings ordered by time
    then item, cut into full windows of ``size`` rows starting every ``stride`` rows.

    Rows are numbered per user through time-range buckets (no per-user window over a whole
    history), each row is copied to the few windows that contain it, and windows are
    regrouped by (user, start), so a group never exceeds ``size`` rows."""
    path = new_work_dir(spark, "latest-pairs")  # read several times below, computed once
    latest_pairs(_ratings(spark, folder)).withColumn("_t", F.unix_micros("rated_at")).write.parquet(path)
    latest = spark.read.parquet(path)
    indexed = row_index(latest, ["_t", "item_id"], "_t", by=["user_id"], out="_i")
    counts = latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per = -(-size // stride)
    first_start = (F.floor(F.col("_i") / stride) * stride).cast("long")
    starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda k: first_start - k * stride),
        lambda s: (s >= 0) & (s + size > F.col("_i")),
    )
    cells = indexed.join(counts, "user_id").select(
        "user_id", "_i", "item_id", "rating", "rated_at", "_n", F.explode(starts).alias("start")
    ).filter(F.col("start") + size <= F.col("_n"))
    item = F.struct("_i", "item_id", "rating", "rated_at")
    grouped = cells.groupBy("user_id", "start").agg(F.sort_array(F.collect_list(item)).alias("_w"))
    return grouped.select(
        "user_id", F.col("start").cast("int").alias("start"),
        F.transform("_w", lambda w: w["item_id"]).alias("items"),
        F.transform("_w", lambda w: w["rating"]).alias("ratings"),
        F.col("_w")[0]["rated_at"].alias("first_at"),
    )


@dataclass(frozen=True)
class BiasedFactors:
    """A fitted recommender: mean + item bias + user bias + a product of embeddings. Users and
    items are known by dense codes _u and _v."""

    mean: float
    item_bias: DataFrame
    user_bias: DataFrame
    factors: ALSModel


def _coded_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ratings with dense 32-bit codes for the 64-bit ids, which factorization needs."""
    pairs = latest_pairs(_ratings(spark, folder)).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    for key, code in (("user_id", "_u"), ("item_id", "_v")):
        codes = row_index(pairs.select(key).distinct(), [key], key, out=code)
        pairs = pairs.join(codes.select(key, F.col(code).cast("int").alias(code)), key)
    return pairs


def fit_factors(train: DataFrame, folder: str, rank: int = 8, max_iter: int = 10, reg: float = 1.0, bias_reg: float = 10.0,
                seed: int = 5) -> BiasedFactors:
    """Biases are shrunken means of residuals (two grouped aggregates); the embeddings are fitted
    to what they leave over by alternating least squares. The model is written to ``folder``."""
    mean = train.agg(F.avg("rating")).collect()[0][0]
    item_bias = train.groupBy("_v").agg((F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + bias_reg)).alias("_bi"))
    with_bi = train.join(item_bias, "_v")
    user_bias = with_bi.groupBy("_u").agg(
        (F.sum(F.col("rating") - mean - F.col("_bi")) / (F.count(F.lit(1)) + bias_reg)).alias("_bu")
    )
    rest = with_bi.join(user_bias, "_u").withColumn("_r", (F.col("rating") - mean - F.col("_bi") - F.col("_bu")).cast("float"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="_u", itemCol="_v", ratingCol="_r",
              coldStartStrategy="nan", seed=seed, checkpointInterval=5)
    model = als.fit(rest.select("_u", "_v", "_r"))
    model.write().overwrite().save(f"{folder}/factors")
    item_bias.write.mode("overwrite").parquet(f"{folder}/item_bias")
    user_bias.write.mode("overwrite").parquet(f"{folder}/user_bias")
    read = train.sparkSession.read.parquet
    return BiasedFactors(mean, read(f"{folder}/item_bias"), read(f"{folder}/user_bias"), model)


def recommender(spark: SparkSession, folder: str, seed: int = 5, model_dir: str | None = None) -> DataFrame:
    """Fit a biased factor model on about 80% of the latest ratings and report test RMSE
    beside the global-mean baseline. A user or item unseen in training contributes no bias and
    no embedding term."""
    pairs = _coded_pairs(spark, folder)
    side = uniform(seed, "recommender-split", "user_id", "item_id")
    train, test = pairs.filter(side < 0.8).cache(), pairs.filter(side >= 0.8)
    fitted = fit_factors(train, model_dir or new_work_dir(spark, "recommender"), seed=seed)
    scored = fitted.factors.transform(test.join(fitted.item_bias, "_v", "left").join(fitted.user_bias, "_u", "left"))
    pred = (F.lit(fitted.mean) + F.coalesce("_bi", F.lit(0.0)) + F.coalesce("_bu", F.lit(0.0))
            + F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction")))
    result = scored.withColumn("p", F.least(F.lit(5.0), F.greatest(F.lit(1.0), pred))).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("p") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(fitted.mean) - F.col("rating"), 2))).alias("baseline_rmse"),
    )
    rows = result.collect()
    train.unpersist()
    return spark.createDataFrame(rows, "n_test bigint, rmse double, baseline_rmse double")


def _best_unrated(items, k: int):
    """Scores a block of items, sorted by id, for each user and keeps the k best not rated yet."""

    def run(batches):
        ids, codes, bias, vectors = items.value
        place = {c: i for i, c in enumerate(codes.tolist())}
        for b in batches:
            columns = (b.column(n).to_pylist() for n in ("user_id", "base", "features", "rated"))
            for user, base, features, rated in zip(*columns):
                score = base + bias + vectors @ np.array(features)
                score[[place[c] for c in rated if c in place]] = -np.inf
                n = min(k, int(np.isfinite(score).sum()))
                if not n:
                    continue
                least = np.partition(score, len(score) - n)[len(score) - n]
                best = np.flatnonzero(score >= least)
                best = best[np.lexsort((ids[best], -score[best]))][:n]
                yield pa.RecordBatch.from_pydict({"user_id": pa.array([user] * n, pa.int64()), "item_id": ids[best], "score": score[best]})

    return run


def top_items(spark: SparkSession, folder: str, k: int = 10, items_at_once: int = 100_000, model_dir: str | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): every user's ``k`` unrated items with the highest predicted
    rating, of equal ones the lower id first.

    Items are sent to the tasks ``items_at_once`` at a time; the best of each block are ranked
    together in the end, so neither users nor items have to fit anywhere as a whole."""
    pairs = _coded_pairs(spark, folder).cache()
    fitted = fit_factors(pairs, model_dir or new_work_dir(spark, "top-items"))
    users = (
        pairs.groupBy("user_id", "_u").agg(F.collect_list("_v").alias("rated"))
        .join(fitted.user_bias, "_u").join(fitted.factors.userFactors.withColumnRenamed("id", "_u"), "_u")
        .select("user_id", (F.col("_bu") + fitted.mean).alias("base"), "features", "rated")
    )
    items = (
        pairs.select("item_id", "_v").distinct().join(fitted.item_bias, "_v")
        .join(fitted.factors.itemFactors.withColumnRenamed("id", "_v"), "_v").cache()
    )
    found = None
    for block in range(-(-items.count() // items_at_once)):  # item codes are dense and ascend with the ids
        rows = items.filter(F.floor(F.col("_v") / items_at_once) == block).orderBy("item_id").collect()
        sent = spark.sparkContext.broadcast((
            np.array([r["item_id"] for r in rows]), np.array([r["_v"] for r in rows]), np.array([r["_bi"] for r in rows]), np.array([r["features"] for r in rows]),
        ))
        best = users.mapInArrow(_best_unrated(sent, k), "user_id long, item_id long, score double")
        found = best if found is None else found.unionAll(best)
    if found is None:
        return spark.createDataFrame([], "user_id long, rank int, item_id long, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return found.select("user_id", rank.alias("rank"), "item_id", "score").filter(F.col("rank") <= k)


def refreshed_model(spark: SparkSession, folder: str, since: str = "2026-06-01", model_dir: str | None = None) -> DataFrame:
    """Train embeddings on the ratings before ``since``, bring them up to date with the others alone, and
    report how both judge a fifth of those (n_test, n_new_users, n_new_items, rmse_before, rmse_after, baseline_rmse).

    The model's tables are kept under ``model_dir``. The refresh reads them from there and writes only
    the users and items that have new ratings. The baseline is the mean of all ratings trained on."""
    root = model_dir or new_work_dir(spark, "rating-model")
    pairs = latest_pairs(_ratings(spark, folder)).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), "rated_at").cache()
    new = F.col("rated_at") >= F.to_timestamp(F.lit(since))
    held_out = F.pmod(F.col("user_id") + F.col("item_id"), F.lit(5)) == 0
    old, added, test = pairs.filter(~new), pairs.filter(new & ~held_out), pairs.filter(new & held_out)
    (n_old, old_mean), (n_added, added_mean) = (side.agg(F.count("*"), F.avg("rating")).first() for side in (old, added))
    mean = old_mean if n_old else 3.0
    overall = (n_old * mean + n_added * (added_mean or 0)) / (n_old + n_added) if n_old + n_added else None

    RatingModel(spark, root).train(old, mean)
    model = RatingModel(spark, root)
    known = {name: model.table(name).read().select("id") for name in ("users", "items")}
    n_new = [added.select(F.col(key).alias("id")).distinct().join(known[name], "id", "left_anti").count() for name, key in (("users", "user_id"), ("items", "item_id"))]
    gap = lambda c: F.sqrt(F.avg(F.pow(c - F.col("rating"), 2)))
    before = model.predict(test, mean).agg(F.count("*"), gap(F.col("predicted")), gap(F.lit(overall).cast("double"))).first()
    model.train(added, mean, rounds=2)
    after = model.predict(test, mean).agg(gap(F.col("predicted"))).first()[0]
    pairs.unpersist()
    return spark.createDataFrame(
        [(before[0], *n_new, before[1], after, before[2])],
        "n_test bigint, n_new_users bigint, n_new_items bigint, rmse_before double, rmse_after double, baseline_rmse double",
    )
