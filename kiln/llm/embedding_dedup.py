"""Near-duplicate vectors by cosine similarity.

Unit vectors are quantised to signed bytes, and whole blocks of them are multiplied at once.
Each vector carries the exact length of what its quantisation left out, which bounds how far
the quantised product can be from the true cosine. Only pairs that may reach the threshold
within that bound are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._components import components
from kiln.llm._store import stored, table, with_workers

BLOCK = 4096
BLOCKS_PER_SIDE = 4
PAIRS_AT_ONCE = 1 << 17
#: More than any rounding error of the quantised products and bounds themselves.
SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, rest): ``unit`` is ``codes * scale`` up to a vector of length ``rest``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    rest = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, rest


def _usable(lists: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for null, zero and non-finite ones."""
    out = []
    for x in lists.to_pylist() if lists.null_count or lists.flatten().null_count else _rows(lists):
        v = None if x is None or len(x) == 0 or any(c is None for c in x) else np.asarray(x, dtype=np.float64)
        length = None if v is None else np.abs(v).max()
        if v is None or not np.isfinite(length) or length == 0:
            out.append(None)
        else:
            v = v / length
            out.append(v / np.sqrt(v @ v))
    return out


def _rows(lists: pa.Array) -> list[np.ndarray]:
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))
    return np.split(values, ends[:-1]) if len(ends) else []


def _packer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of up to ``size`` vectors of one dimension each, and the ids of unusable vectors."""
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        waiting: dict[int, tuple[list, list]] = {}

        def packed(width: int) -> pa.RecordBatch:
            nonlocal made
            ids, vectors = waiting.pop(width)
            made += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + made]), pa.array([width], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([np.array(vectors).tobytes()], pa.binary())],
                ["block", "width", "ids", "vectors"],
            )

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), _usable(batch.column(1))):
                width = 0 if v is None or i is None else len(v)
                ids, vectors = waiting.setdefault(width, ([], []))
                ids.append(i)
                if width:
                    vectors.append(v)
                if len(ids) == size:
                    yield packed(width)
        for width in list(waiting):
            yield packed(width)

    return run


def _near_pairs(x: tuple, y: tuple, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i of x, j of y) with a cosine of at least ``threshold``."""
    (codes, scale, rest, unit), (codes_y, scale_y, rest_y, unit_y) = x, y
    wide_y = codes_y.T.astype(np.float32)  # sums of products of bytes are exact in float32 up to 2^24
    exact = np.float32 if codes.shape[1] * 127 * 127 < 1 << 24 else np.float64
    for k in range(0, len(codes), 512):
        part = slice(k, k + 512)
        product = codes[part].astype(exact) @ wide_y
        # |x.y - qx.qy| <= |x - qx| |y| + |qx| |y - qy|, and |qx| <= 1 + |x - qx|
        least = threshold - SLACK - rest[part][:, None] - (1 + rest[part])[:, None] * rest_y.max()
        rough = product * scale[part][:, None].astype(np.float32)
        least = np.where(least > 0, least / scale_y.max() - SLACK, -np.inf)
        i, j = np.nonzero(rough >= least.astype(np.float32))
        i = i + k
        close = product[i - k, j] * scale[i] * scale_y[j] >= threshold - SLACK - rest[i] - (1 + rest[i]) * rest_y[j]
        i, j = i[close], j[close]
        for m in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[m: m + PAIRS_AT_ONCE], j[m: m + PAIRS_AT_ONCE]
            true = np.einsum("ij,ij->i", unit[a], unit_y[b]) >= threshold
            yield a[true], b[true]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of the component of each of n nodes under links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tile(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iat[0]), int(rows["high"].iat[0])
        rows = rows.sort_values("block")
        ids = [np.asarray(x, dtype=np.int64) for x in rows["ids"]]
        units = [np.frombuffer(v).reshape(len(i), -1) for v, i in zip(rows["vectors"], ids)]
        packed = [(*quantise(u), u) for u in units]
        side, block = rows["side"].tolist(), rows["block"].tolist()
        at = np.cumsum([0, *map(len, ids)])
        links, a, b = np.zeros(at[-1], dtype=np.int64), [], []
        for p in range(len(ids)):
            for q in range(p, len(ids)):
                if low != high and side[p] == side[q]:
                    continue  # has a tile of its own
                for i, j in _near_pairs(packed[p], packed[q], threshold):
                    if p == q:
                        i, j = i[i < j], j[i < j]
                    i, j = i + at[p], j + at[q]
                    links += np.bincount(i, minlength=at[-1]) + np.bincount(j, minlength=at[-1])
                    # a spanning forest of the links so far is all that components need
                    i, j = np.concatenate([*a, i]), np.concatenate([*b, j])
                    root = _roots(at[-1], i, j)
                    a, b = [np.flatnonzero(root != np.arange(at[-1]))], [root[root != np.arange(at[-1])]]
        every = np.concatenate(ids)
        root = _roots(at[-1], a[0], b[0]) if a else np.arange(at[-1])
        place = np.concatenate([np.arange(len(i)) for i in ids])
        hit = np.flatnonzero(links)
        return pd.DataFrame({
            "block": np.repeat(np.array(block, dtype=np.int64), np.diff(at))[hit], "place": place[hit],
            "links": links[hit], "a": every[hit], "b": every[root[hit]],
        })

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = BLOCK) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two rows are linked if the cosine of their vectors, in double precision, reaches the
    threshold. ``n_links`` counts the rows linked to this one, ``component_id`` is the smallest
    vec_id reachable by links, and ``kept`` says whether that is the row's own id.

    Vectors that are null, empty, zero, or hold null or non-finite components are linked to
    nothing, as are rows without an id and vectors of different dimensions. Repeated rows are
    linked to each other like any equal vectors. An empty table gives an empty result.

    Each pair of blocks of up to ``block`` vectors meets in one task, which reports counts and a spanning forest, never
    the pairs, so a group of many equal vectors adds no rows.
    """
    ids = F.col("vec_id").cast("long").alias("vec_id")
    blocks = stored(
        with_workers(vectors).select(ids, F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInArrow(_packer(block), "block bigint, width int, ids array<bigint>, vectors binary"),
        "blocks",
    )
    usable = blocks.where("width > 0")
    sides = -(-usable.count() // BLOCKS_PER_SIDE) or 1
    tiles = (
        usable.withColumn("side", F.pmod(F.xxhash64("block"), F.lit(sides)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
        .select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    links = stored(
        tiles.groupBy("width", "low", "high").applyInPandas(_tile(threshold), "block bigint, place int, links bigint, a bigint, b bigint"),
        "near-vectors",
    )
    roots = components(links.select("a", "b"))
    rows = blocks.select("block", F.posexplode("ids").alias("place", "vec_id"))
    counts = links.groupBy("block", "place").agg(F.sum("links").alias("n_links"))
    return (
        rows.join(counts, ["block", "place"], "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all stored embeddings at a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
