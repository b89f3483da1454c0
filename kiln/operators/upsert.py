"""Keeping a latest-value table current from arriving rows, idempotently.

The table lies in hash buckets (``operators.buckets``), so a batch reads and rewrites only the buckets of its
own keys. With every key go the hashes of its versions, and invalid rows are kept once each, with
a reason, in a table of their own. A batch that crashed can therefore be applied again at any time,
before or after others: any split of the input in any order gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.buckets import BucketedTable


@dataclass
class LatestTable:
    """A keyed table holding, per key, the row that is greatest by ``rank`` columns, and how
    many distinct versions of the key were applied, for which 8 bytes each are kept.

    ``validate`` maps a batch to (valid, quarantine); ``rank`` lists the columns whose
    struct order picks the winner (for example rated_at, then rating). More ``buckets`` make the
    share smaller that a small batch rewrites.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    values: Sequence[str]
    rank: Sequence[str]
    validate: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    count_versions: bool = True
    buckets: int = 32

    def _table(self, name: str, keys: Sequence[str]) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root.rstrip('/')}/{name}", keys, self.buckets)

    def read(self) -> DataFrame:
        rows = self._table("latest", self.keys).read()
        return rows.select(*self.keys, *self.values, *([F.size("versions").cast("long").alias("n_versions")] if self.count_versions else []))

    def quarantine(self) -> DataFrame:
        return self._table("quarantine", []).read()

    def _fold(self, rows: DataFrame) -> DataFrame:
        best = F.max(F.struct(*self.rank, *[c for c in self.values if c not in self.rank]))
        versions = [F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions")] if self.count_versions else []
        folded = rows.groupBy(*self.keys).agg(best.alias("_best"), *versions)
        return folded.select(*self.keys, *[F.col(f"_best.{c}").alias(c) for c in self.values], *(["versions"] if versions else []))

    def apply(self, batch: DataFrame) -> None:
        """Fold one batch of raw rows into the table; rows applied before change nothing."""
        valid, bad = self.validate(batch)
        if bad is not None:
            self._table("quarantine", bad.columns).merge(bad.distinct(), DataFrame.distinct)
        rows = valid.select(*self.keys, *self.values)
        if self.count_versions:
            rows = rows.withColumn("versions", F.array(F.xxhash64(*rows.columns)))
        self._table("latest", self.keys).merge(rows, self._fold)


def rating_validation(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid ratings are 1..5 with a time; others go to quarantine with reason 'rating' or
    'time'."""
    ok_rating = F.col("rating").isNotNull() & F.col("rating").between(1, 5)
    ok_time = F.col("rated_at").isNotNull()
    valid = batch.filter(ok_rating & ok_time)
    reason = F.when(~ok_rating | F.col("rating").isNull(), "rating").otherwise("time")
    bad = batch.filter(~(ok_rating & ok_time)).withColumn("reason", reason)
    return valid, bad


def no_validation(batch: DataFrame) -> tuple[DataFrame, None]:
    return batch, None


def latest_history(spark: SparkSession, root: str) -> LatestTable:
    """Training history: per (run, split, tag, step) the value logged last wins."""
    return LatestTable(
        spark, root, keys=["run_id", "split", "tag", "step"], values=["value", "wall_time"],
        rank=["wall_time", "value"], validate=no_validation, count_versions=False,
    )


def latest_ratings(spark: SparkSession, root: str) -> LatestTable:
    return LatestTable(
        spark, root, keys=["user_id", "item_id"], values=["rating", "rated_at"],
        rank=["rated_at", "rating"], validate=rating_validation,
    )
