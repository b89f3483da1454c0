"""Greedy non-maximum suppression of detector boxes, per (image, class) group.

Groups are the boxes of one class in one image. Boxes are hash-partitioned by group and
sorted within partitions, then one pass per partition walks the groups in order (a group
cut by an Arrow batch boundary is carried into the next batch), so there is no per-group
Python call. The suppression is vectorized over all groups of a batch (each round keeps one
box per group and compares it with what is left), so a group of n boxes costs O(kept x n),
never an all-pairs table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS = ["image_id", "class_id"]

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("det_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("score", T.FloatType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def greedy_keep(x1, y1, x2, y2, order: np.ndarray, thresh: float, group: np.ndarray | None = None) -> list[int]:
    """Indices kept by greedy suppression, in keep order. ``order`` lists boxes best first.
    Overlap is intersection over union with sides measured as x2 - x1 + 1.

    With ``group`` (a number per box) boxes suppress only those of their own group, whose boxes
    must follow each other in ``order``. Each round keeps the best box left in every group."""
    x1, y1, x2, y2 = x1[order], y1[order], x2[order], y2[order]
    area = (x2 - x1 + 1.0) * (y2 - y1 + 1.0)
    group = np.zeros(len(order), dtype=np.int64) if group is None else group[order]
    kept = np.zeros(len(order), dtype=bool)
    left = np.arange(len(order))
    while left.size:
        if group[left[0]] == group[left[-1]]:  # one group left: its best box is compared with all
            first, best = [0], left[:1]
        else:
            first = np.flatnonzero(np.diff(group[left], prepend=group[left[0]] - 1))
            best = np.repeat(left[first], np.diff(first, append=left.size))
        kept[left[first]] = True
        w = np.minimum(x2[best], x2[left]) - np.maximum(x1[best], x1[left]) + 1.0
        h = np.minimum(y2[best], y2[left]) - np.maximum(y1[best], y1[left]) + 1.0
        inter = w * h
        ratio = np.where((w < 0) | (h < 0), 0.0, inter / (area[best] + area[left] - inter))
        done = ratio > thresh
        done[first] = True
        left = left[~done]
    return order[kept].tolist()


def _suppress_sorted(thresh: float):
    """Per-partition pass over boxes sorted by (image, class, score desc, det_id)."""

    def finish(pieces: list[pd.DataFrame]) -> pd.DataFrame:
        boxes = pd.concat(pieces, ignore_index=True)
        group = (boxes[KEYS] != boxes[KEYS].shift()).any(axis=1).to_numpy().cumsum()
        cols = [boxes[c].to_numpy(dtype=np.float64) for c in ("x1", "y1", "x2", "y2")]
        kept = greedy_keep(*cols, np.arange(len(boxes)), thresh, group)
        out = boxes.loc[kept, ["det_id", *KEYS, "score"]]
        return out.assign(rank=(out.groupby(group[kept]).cumcount() + 1).astype(np.int32))

    def run(batches):
        key, pieces = None, []  # of the group that the last batch ended with
        for pdf in batches:
            if pdf.empty:
                continue
            last = (pdf[KEYS] == pdf[KEYS].iloc[-1]).all(axis=1)
            if not last.all() or key != tuple(pdf[KEYS].iloc[-1]):
                yield finish([*pieces, pdf[~last]])
                key, pieces = tuple(pdf[KEYS].iloc[-1]), []
            pieces.append(pdf[last])
        if pieces:
            yield finish(pieces)

    return run


def suppress(boxes: DataFrame, thresh: float = 0.4) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantine). Boxes with a null score or swapped corners are quarantined with a
    reason; the rest are suppressed greedily by score (ties by det_id) per (image, class). Boxes
    without an image or a class belong to no group and are not kept."""
    bad_score = F.col("score").isNull()
    swapped = (F.col("x2") < F.col("x1")) | (F.col("y2") < F.col("y1"))
    quarantine = boxes.filter(bad_score | swapped).select(
        "det_id", "image_id", "class_id", F.when(bad_score, "score").otherwise("corners").alias("reason")
    )
    good = boxes.filter(~bad_score & ~swapped).select("det_id", "image_id", "class_id", "x1", "y1", "x2", "y2", "score").dropna(subset=KEYS)
    n = int(boxes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = good.repartition(n, "image_id", "class_id").sortWithinPartitions(
        "image_id", "class_id", F.desc("score"), "det_id"
    )
    kept = ordered.mapInPandas(_suppress_sorted(thresh), schema=KEPT_SCHEMA)
    return kept, quarantine
