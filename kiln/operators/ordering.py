"""Global positions in a sort order, without a single-partition window.

``row_index`` numbers rows 0..N-1 in a lexicographic order. The order key chosen as the
range key is cut at approximate quantiles; rows are numbered inside each (prefix, range)
group by a window, and each group's offset comes from a small table of group counts
(prefix values x ranges rows). A hot prefix value is therefore spread over many ranges and
no task ever holds a whole table or a whole hot group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small
from kiln.operators.pairs import _bucketed


def row_index(
    df: DataFrame,
    order: Sequence[str],
    range_key: str,
    by: Sequence[str] = (),
    out: str = "index",
    n_ranges: int | None = None,
) -> DataFrame:
    """Append ``out``, the 0-based place of each row in ``order`` within its ``by`` group.

    ``range_key`` must be one of ``order`` and numeric; the keys before it should have few
    distinct values (such as a length), the keys from it on should make the order unique.
    """
    order, by = list(order), list(by)
    if n_ranges is None:
        n_ranges = max(1, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    i = order.index(range_key)
    prefix = order[:i]
    grp = by + prefix + ["_range"]
    ranged = _bucketed(df, range_key, n_ranges)
    counts = ranged.groupBy(*grp).agg(F.count(F.lit(1)).alias("_count"))
    # rows before a group: those of earlier prefixes, and those of earlier ranges of its own prefix
    earlier = Window.partitionBy(*by, *prefix).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    if prefix:
        earlier = Window.partitionBy(*by).orderBy(*prefix).rowsBetween(Window.unboundedPreceding, -1)
        totals = counts.groupBy(*by, *prefix).agg(F.sum("_count").alias("_total"))
        totals = totals.select(*by, *prefix, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
        offsets = offsets.join(totals, by + prefix).withColumn("_offset", F.col("_offset") + F.col("_before"))
    offsets = offsets.select(*grp, "_offset")
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(*grp).orderBy(*order[i:])))
    joined = local.join(broadcast_if_small(offsets), on=grp, how="inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long")).drop("_offset", "_rn", "_range")
