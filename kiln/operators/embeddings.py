"""User and item embeddings in tables keyed by id, trained on the ratings at hand.

A rating is taken as mean + user bias + item bias + the product of two vectors. With the items
fixed, a user's bias and vector are the solution of a small linear system, whose sums are
ordinary aggregates, and the same holds the other way round. So training joins ratings with the tables
and solves for users and items in turn. Each solution is drawn towards what the table held before, the
more so the more ratings that rested on. Only ids with ratings are solved for and written.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.operators.buckets import BucketedTable
from kiln.operators.joins import broadcast_if_small
from kiln.session import new_work_dir

COLUMNS = ["id", "bias", "vector", "certainty", "version"]


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max_by(F.struct(*COLUMNS[1:]), "version").alias("_n")).select("id", "_n.*")


def _solver(rank: int):
    """Solves (A + D) x = b + D x0 for every row, where the diagonal D draws biases and vectors to x0."""
    upper = np.triu_indices(rank + 1)

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, targets: pd.Series, before: pd.Series, certainty: pd.Series) -> pd.Series:
        if not len(products):
            return pd.Series([], dtype=object)
        a, weight, x0 = np.zeros((len(products), rank + 1, rank + 1)), np.stack(certainty), np.stack(before)
        a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = np.stack(products)
        a[:, np.arange(rank + 1), np.arange(rank + 1)] += weight
        return pd.Series(list(np.linalg.solve(a, (np.stack(targets) + weight * x0)[..., None])[..., 0]))

    return solve


@dataclass
class RatingModel:
    """The tables ``users`` and ``items`` (id, bias, vector, certainty, version) under ``root``. ``certainty`` says how
    strongly the bias and each value of the vector hold; ``draw`` is that of new ones."""

    spark: SparkSession
    root: str
    rank: int = 4
    draw: tuple[float, float] = (8.0, 25.0)

    def table(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/{name}", ["id"])

    def _known(self, name: str) -> DataFrame:
        table = self.table(name)
        return table.read() if table.snapshot()[0] >= 0 else self.spark.createDataFrame([], "id bigint, bias double, vector array<double>, certainty array<double>, version bigint")

    def _start(self, name: str, ids: DataFrame) -> DataFrame:
        """What the table holds for ``ids``; a new id gets no bias and a small vector of its own."""
        small = F.array(*((uniform(1, f"{name}-{k}", "id") - 0.5) * 0.2 for k in range(self.rank)))
        loose = F.array(F.lit(self.draw[0]), *[F.lit(self.draw[1])] * self.rank)
        return ids.join(self._known(name), "id", "left").select(
            "id", F.coalesce("bias", F.lit(0.0)).alias("bias"), F.coalesce("vector", small).alias("vector"), F.coalesce("certainty", loose).alias("certainty"),
        )

    def _solved(self, pairs: DataFrame, own: str, other: str, fixed: DataFrame, start: DataFrame, mean: float) -> DataFrame:
        known = pairs.join(broadcast_if_small(fixed.select(F.col("id").alias(other), F.col("bias").alias("_b"), F.col("vector").alias("_v"))), other)
        x = [F.lit(1.0), *(F.col("_v")[k] for k in range(self.rank))]
        rest = F.col("rating") - mean - F.col("_b")
        pairs_of = list(zip(*np.triu_indices(self.rank + 1)))
        sums = known.groupBy(F.col(own).alias("id")).agg(
            F.array(*(F.sum(x[i] * x[j]) for i, j in pairs_of)).alias("products"), F.array(*(F.sum(v * rest) for v in x)).alias("targets"),
        )
        solution = _solver(self.rank)("products", "targets", F.concat(F.array("bias"), "vector"), "certainty")
        squares = F.array(*(F.col("products")[k] for k, (i, j) in enumerate(pairs_of) if i == j))
        return sums.join(start, "id").withColumn("x", solution).select(
            "id", F.col("x")[0].alias("bias"), F.slice("x", 2, self.rank).alias("vector"), F.zip_with("certainty", squares, lambda a, b: a + b).alias("certainty"),
        )

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def train(self, pairs: DataFrame, mean: float, rounds: int = 6) -> None:
        """Trains on ``pairs`` (user_id, item_id, rating) from what the tables hold, and writes
        the users and items that occur in them."""
        keys = {"users": "user_id", "items": "item_id"}
        start = {name: self._written(self._start(name, pairs.select(F.col(key).alias("id")).distinct()), name) for name, key in keys.items()}
        now = dict(start)
        for _ in range(rounds):
            for name, other in (("users", "items"), ("items", "users")):
                now[name] = self._written(self._solved(pairs, keys[name], keys[other], now[other], start[name], mean), name)
        for name, rows in now.items():
            version = self.table(name).snapshot()[0] + 1
            self.table(name).merge(rows.withColumn("version", F.lit(version).cast("long")).select(*COLUMNS), _newest)

    def predict(self, pairs: DataFrame, mean: float) -> DataFrame:
        """``pairs`` plus ``predicted``, from 1 to 5; an unknown user or item adds nothing to the mean."""
        for name, key in (("users", "user_id"), ("items", "item_id")):
            table = self._known(name).select(F.col("id").alias(key), F.col("bias").alias(f"_{name}_bias"), F.col("vector").alias(f"_{name}"))
            pairs = pairs.join(broadcast_if_small(table), key, "left")
        product: Column = F.aggregate(F.zip_with("_users", "_items", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        whole = sum((F.coalesce(c, F.lit(0.0)) for c in (F.col("_users_bias"), F.col("_items_bias"), product)), F.lit(mean))
        return pairs.withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), whole))).drop("_users", "_items", "_users_bias", "_items_bias")
