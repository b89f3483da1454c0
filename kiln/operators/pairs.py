"""Pair each row with the next row of its group in a given order.

A window partitioned only by the group would put a whole group (which may hold a third of
the table) into one task. Instead the order key is cut into ranges at approximate quantiles,
the window runs per (group, range), and the last row of each range is matched with the first
row of the next non-empty range of its group through a small table of range heads (at most
groups x ranges rows). Every step is a pure function of the data, so recomputation after a
lost executor gives the same pairs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, order: str, n_ranges: int) -> DataFrame:
    if n_ranges <= 1:
        return df.withColumn("_range", F.lit(0.0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(float(b) for b in df.approxQuantile(order, probs, 1.0 / (4 * n_ranges))))
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("_range", F.lit(0.0))
    tmp = df.withColumn("_order_d", F.col(order).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range", handleInvalid="keep").transform(tmp)
    return out.drop("_order_d")


def with_next(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    carry: Sequence[str],
    n_ranges: int | None = None,
    prefix: str = "next_",
) -> DataFrame:
    """Append ``prefix + c`` for ``order`` and each ``carry`` column, taken from the next row
    of the same ``by`` group in ``order``; null for the last row of a group.

    ``order`` must be unique within a group and numeric.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    by = list(by)
    cols = [order] + [c for c in carry if c != order]
    base = _bucketed(df, order, n_ranges)
    w = Window.partitionBy(*by, "_range").orderBy(order)
    local = base.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in cols])

    heads = base.groupBy(*by, "_range").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_head")
    )
    hw = Window.partitionBy(*by).orderBy("_range")
    links = heads.select(*by, "_range", F.lead("_head").over(hw).alias("_following"))
    links = links.filter(F.col("_following").isNotNull())

    joined = local.join(links, on=by + ["_range"], how="left")
    fixed = joined.select(
        *[c for c in local.columns if not c.startswith(prefix) and c != "_range"],
        *[
            F.when(F.col(prefix + order).isNull(), F.col(f"_following.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in cols
        ],
    )
    return fixed
