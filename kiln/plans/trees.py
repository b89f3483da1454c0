"""Sentiment treebank jobs (``tree_lines``) and detector-box suppression (``detections``).

The treebank comes as three line-aligned files per split: parent pointers, node labels and
words. Aligning them is a group-by on (split, line_no); encoding a tree and shifting labels
are per-row array expressions; the vocabulary is numbered through a range-bucketed global
index over a sortable prefix of each word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.random import uniform_vector
from kiln.operators.nms import suppress
from kiln.operators.ordering import row_index
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

VECTOR_WIDTH = 50

ALIGN_SQL = """
WITH g AS (
  SELECT split, line_no,
    max(content) FILTER (WHERE file = 'parents') AS p,
    max(content) FILTER (WHERE file = 'labels') AS l,
    max(content) FILTER (WHERE file = 'sents') AS s
  FROM tree_lines GROUP BY split, line_no
),
parts AS (
  SELECT split, line_no,
    string_split(regexp_replace(p, ' +$', ''), ' ') AS pp,
    string_split(regexp_replace(l, ' +$', ''), ' ') AS ll,
    string_split(regexp_replace(s, ' +$', ''), ' ') AS ss
  FROM g WHERE p IS NOT NULL AND l IS NOT NULL AND s IS NOT NULL
)
SELECT split, line_no,
  list_transform(pp, lambda x: x::INTEGER) AS parents,
  list_concat([ll[len(ll)]::INTEGER + 3], list_transform(ll[1:len(ll) - 1], lambda x: x::INTEGER + 3)) AS labels,
  ss AS words
FROM parts
WHERE len(pp) = 2 * len(ss) - 1 AND len(ll) = 2 * len(ss) - 1
"""


def _pieces(c) -> F.Column:
    """Split at single spaces, dropping trailing empty pieces."""
    return F.split(F.regexp_replace(c, " +$", ""), " ", -1)


def aligned_sentences(tree_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(samples, quarantine): one row per (split, line_no) that has all three lines, with
    parent pointers, labels shifted by 3 and rotated right by one, and words; sentences
    whose counts are not 2n-1, 2n-1 and n are quarantined with reason 'counts'."""
    g = tree_lines.groupBy("split", "line_no").agg(
        *[F.max(F.when(F.col("file") == f, F.col("content"))).alias(f) for f in ("parents", "labels", "sents")]
    )
    g = g.filter(F.col("parents").isNotNull() & F.col("labels").isNotNull() & F.col("sents").isNotNull())
    g = g.select("split", "line_no", _pieces("parents").alias("p"), _pieces("labels").alias("l"), _pieces("sents").alias("words"))
    n = F.size("words")
    ok = (F.size("p") == 2 * n - 1) & (F.size("l") == 2 * n - 1)
    bad = g.filter(~ok).select("split", "line_no", F.lit("counts").alias("reason"))
    good = g.filter(ok)
    shifted = F.transform("l", lambda x: x.cast("int") + 3)
    rotated = F.concat(F.slice(shifted, -1, 1), F.slice(shifted, 1, F.size(shifted) - 1))
    samples = good.select(
        "split", "line_no",
        F.transform("p", lambda x: x.cast("int")).alias("parents"),
        rotated.alias("labels"),
        "words",
    )
    return samples, bad


def tree_lines_align(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Join the three treebank files by line into one sample per sentence; sentences with
    inconsistent counts are written to a quarantine table."""
    samples, bad = aligned_sentences(read_table(spark, folder, "tree_lines"))
    out = out_dir or new_work_dir(spark, "treebank")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return samples


NODE_ROW = T.StructType([T.StructField(name, T.IntegerType()) for name in ("left", "right", "tag")])


@F.pandas_udf(T.ArrayType(NODE_ROW))
def encode_tree(parents: pd.Series) -> pd.Series:
    """Rows of a tree as array<struct<left, right, tag>>: row 1 is a virtual root whose left
    child is the real root's row; row k + 1 is node k with its (at most two) children's rows,
    0 where absent, and tag = its leaf number (leaves numbered in node order) or 0."""

    def rows(pointers) -> list[dict]:
        up = np.asarray(pointers, dtype=np.int64)
        children = np.zeros((len(up) + 1, 2), dtype=np.int64)
        filled = np.zeros(len(up) + 1, dtype=np.int64)
        for node, parent in enumerate(up.tolist(), start=2):  # a node's row is its number plus 1
            if 1 <= parent <= len(up):
                if filled[parent] < 2:
                    children[parent, filled[parent]] = node
                filled[parent] += 1
        leaf = filled[1:] == 0
        tags = np.where(leaf, np.cumsum(leaf), 0)
        roots = np.flatnonzero(up == 0)
        first = {"left": int(roots[0]) + 2 if len(roots) else 1, "right": 0, "tag": -1}
        return [first] + [{"left": int(l), "right": int(r), "tag": int(t)} for (l, r), t in zip(children[1:], tags)]

    return parents.map(rows)


def tree_encode(spark: SparkSession, folder: str) -> DataFrame:
    """(split, line_no, n_nodes, tree): every aligned sentence's parent pointers encoded as
    numbered node rows under a virtual root, padded to the largest tree with rows whose
    first cell is -1."""
    samples, _ = aligned_sentences(read_table(spark, folder, "tree_lines"))
    enc = samples.select("split", "line_no", encode_tree("parents").alias("tree"))
    longest = enc.agg(F.max(F.size("tree"))).collect()[0][0] or 0
    pad = F.struct(F.lit(-1).alias("left"), F.lit(0).alias("right"), F.lit(0).alias("tag"))
    return enc.select(
        "split", "line_no", F.size("tree").alias("n_nodes"),
        F.concat("tree", F.array_repeat(pad, F.lit(int(longest)) - F.size("tree"))).alias("tree"),
    )


def sortable_prefix(c: str, n_bytes: int = 6) -> F.Column:
    """A number that never decreases along the binary (code point) order of strings: the
    first ``n_bytes`` UTF-8 bytes read as a big-endian integer."""
    hexed = F.rpad(F.substring(F.hex(F.encode(F.col(c), "UTF-8")), 1, 2 * n_bytes), 2 * n_bytes, "0")
    return F.conv(hexed, 16, 10).cast("long")


def embedding_table(spark: SparkSession, folder: str, index_from: int = 1, seed: int = 17) -> DataFrame:
    """(index, word, found, vector): the treebank vocabulary in code point order numbered
    from ``index_from``, with reserved rows 1..index_from-1; each word takes its pre-trained
    vector when one of full width without NaN exists, else (like reserved rows) a vector
    drawn uniformly from [-0.05, 0.05) fixed by seed and index."""
    lines = read_table(spark, folder, "tree_lines").filter(F.col("file") == "sents")
    words = lines.select(F.explode(_pieces(F.col("content"))).alias("word")).distinct()
    words = words.withColumn("_k", sortable_prefix("word"))
    numbered = row_index(words, ["_k", "word"], "_k", out="_i")
    numbered = numbered.select((F.col("_i") + index_from).cast("int").alias("index"), "word")
    reserved = spark.range(1, max(index_from, 1)).select(F.col("id").cast("int").alias("index"), F.lit(None).cast("string").alias("word"))
    table = numbered.unionByName(reserved)
    wv = read_table(spark, folder, "word_vectors")
    ok = wv.filter((F.size("vector") == VECTOR_WIDTH) & ~F.exists("vector", lambda x: F.isnan(x))).select("word", F.col("vector").alias("_v"))
    joined = table.join(ok, "word", "left")
    draw = uniform_vector(VECTOR_WIDTH, -0.05, 0.05, seed, "embedding", "index").cast("array<float>")
    return joined.select(
        "index", "word", F.col("_v").isNotNull().alias("found"),
        F.coalesce(F.col("_v"), draw).alias("vector"),
    )


def box_nms(spark: SparkSession, folder: str, thresh: float = 0.4, out_dir: str | None = None) -> DataFrame:
    """Greedy suppression of detector boxes per image and class; boxes with a null score or
    swapped corners are written to a quarantine table."""
    kept, bad = suppress(read_table(spark, folder, "detections"), thresh)
    out = out_dir or new_work_dir(spark, "detections")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return kept
