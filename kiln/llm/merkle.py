"""A Merkle manifest of a table: one digest for all rows, and short proofs for each of them.

Rows are the leaves of one tree per group, such as a source, and the groups' roots are the leaves
of the tree above them. A node is the digest of up to three neighbours. Four levels at a time are
stored as one block of 81 leaves, and the blocks' roots are the leaves of the next layer of blocks.
In a block, nodes lie in van Emde Boas order: the upper half of the levels comes first, then each
subtree that hangs from it, and every part is split at half its height again. Neighbours on a
path therefore lie together at every scale, and their places follow from arithmetic alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StringType, StructField, StructType

from kiln.llm._store import stored, with_workers
from kiln.operators.ordering import row_index

ARITY, HEIGHT = 3, 4
LEAVES = ARITY**HEIGHT

_SIBLINGS = StructType([StructField("left", StringType()), StructField("right", StringType())])


def _nodes(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in a stored tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return place(upper, depth, index)
    lower, width = levels - upper, ARITY ** (depth - upper)
    return _nodes(upper) + index // width * _nodes(lower) + place(lower, depth - upper, index % width)


PLACES = [place(HEIGHT + 1, d, np.arange(ARITY**d)).tolist() for d in range(HEIGHT + 1)]


def _widths(n: int) -> list[int]:
    """Nodes at each depth of a block with n leaves."""
    return [-(-n // ARITY ** (HEIGHT - d)) for d in range(HEIGHT + 1)]


def _top(widths: list[int]) -> int:
    """Depth of the first node, from the leaves up, that is alone."""
    return max(d for d, n in enumerate(widths) if n == 1)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the nodes of each block, its root, and the node that is the root if there is no other block."""
    for batch in batches:
        items, blocks = batch.column("items"), batch.column("block").to_pylist()
        at = np.concatenate([[0], np.cumsum(np.asarray(items.value_lengths()))])
        flat = items.flatten()
        digests, tops = (flat.field(name).to_pylist() for name in ("digest", "top"))
        nodes, roots, own_tops = [], [], []
        for k, block in enumerate(blocks):
            widths = _widths(int(at[k + 1] - at[k]))
            tree = [bytes(32)] * _nodes(HEIGHT + 1)
            for slot, digest in enumerate(digests[at[k]: at[k + 1]]):
                tree[PLACES[HEIGHT][slot]] = digest
            for d in range(HEIGHT - 1, -1, -1):
                for i in range(widths[d]):
                    below = PLACES[d + 1][ARITY * i: min(ARITY * (i + 1), widths[d + 1])]
                    tree[PLACES[d][i]] = hashlib.sha256("".join(tree[p].hex() for p in below).encode()).digest()
            nodes.append(b"".join(tree))
            roots.append(tree[PLACES[0][0]])
            passed_on = widths[HEIGHT] == 1 and block == 0  # the layer below had one block, or is the table
            own_tops.append(tops[at[k]] if passed_on else tree[PLACES[_top(widths)][0]])
        added = [pa.array(x, pa.binary()) for x in (nodes, roots, own_tops)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "nodes", "root", "top"])


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what lies beside the path from each leaf to the root of its block, level by level.
    In a tree of one block, the path ends where a node is alone."""
    for batch in batches:
        left, right, leaf_ends, block_ends = [], [], [0], [0]
        sizes, nodes, single = np.asarray(batch.column("items").value_lengths()), batch.column("nodes").to_pylist(), batch.column("single").to_pylist()
        for n, stored_nodes, alone in zip(sizes.tolist(), nodes, single):
            widths = _widths(n)
            text = stored_nodes.hex()
            levels = []
            for d in range(HEIGHT, _top(widths) if alone else 0, -1):
                own = [text[64 * p: 64 * p + 64] for p in PLACES[d][: widths[d]]]
                levels.append([("".join(own[i - i % ARITY: i]), "".join(own[i + 1: i - i % ARITY + ARITY])) for i in range(widths[d])])
            for slot in range(n):
                for up, level in enumerate(levels):
                    a, b = level[slot // ARITY**up]
                    left.append(a)
                    right.append(b)
                leaf_ends.append(len(left))
            block_ends.append(len(leaf_ends) - 1)
        pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        paths = pa.ListArray.from_arrays(pa.array(leaf_ends, pa.int32()), pairs)
        own = pa.ListArray.from_arrays(pa.array(block_ends, pa.int32()), paths)
        yield pa.RecordBatch.from_arrays([*batch.columns, own], [*batch.schema.names, "own"])


def _with(df: DataFrame, *fields: StructField) -> StructType:
    return StructType([*df.schema.fields, *fields])


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, from the leaves (tree, position, digest, row) up. In the last
    layer every tree has one block, and ``top`` is its root."""
    layers, now = [], leaves.withColumn("top", F.col("digest"))
    while True:
        item = F.struct("position", "digest", "top", *(["row"] if "row" in now.columns else []))
        blocks = now.groupBy("tree", F.expr(f"position div {LEAVES}").alias("block")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        added = (StructField(name, BinaryType()) for name in ("nodes", "root", "top"))
        layers.append(stored(blocks.mapInArrow(_build, _with(blocks, *added)), "manifest"))
        if not layers[-1].agg(F.max("block")).first()[0]:
            return layers
        now = layers[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest"), "top")


def _paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The columns row, digest and path for every leaf, and those of ``above``, which has a row
    (tree, path, ...) with the way on from the root of each tree."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    now = above.withColumns({"block": F.lit(0).cast("long"), "single": F.lit(True)})
    for layer in reversed(layers):
        blocks = layer.select("tree", "block", "items", "nodes").join(now, ["tree", "block"])
        own = StructField("own", ArrayType(ArrayType(_SIBLINGS)))
        items = blocks.mapInArrow(_siblings, _with(blocks, own)).select(
            "tree", "path", *carried, (F.col("single") & (F.size("items") == 1)).alias("single"), F.explode(F.arrays_zip("items", "own")).alias("x"),
        )
        last = ["x.items.row", "x.items.digest"] if layer is layers[0] else []
        now = items.select("tree", F.col("x.items.position").alias("block"), F.concat("x.own", "path").alias("path"), *carried, "single", *last)
    return now.select("row", "digest", "path", *carried)


def row_digest(*values: Column) -> Column:
    """The digest of a row: for each value its UTF-8 length, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def audit(rows: DataFrame) -> DataFrame:
    """Proofs for ``rows`` (doc_id, source, leaf, received), and whether the received digests fit.

    ``leaf`` is the digest of a row when the manifest is made, ``received`` that of the same row
    in a copy under test, both lower-case hexadecimal. Returns doc_id, leaf; subroot, the root of
    the row's source; root, that of the table; path, the siblings (left, right) on the way up;
    folded_root, what the received digest and these siblings lead to; verified, whether it is the root.

    Leaves of a source are sorted by doc_id, null first, then by digest; sources by their UTF-8
    bytes, null first. Rows that repeat an id are leaves of their own. An empty table gives an
    empty result. Other columns are ignored.
    """
    least = -(1 << 63)
    named = with_workers(rows).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("place"),
        F.unhex("leaf").alias("digest"), F.struct("doc_id", F.unhex("received").alias("received")).alias("row"),
    )
    placed = row_index(stored(named, "leaves"), ["place", "digest", "row"], "place", by=["tree"], out="position")
    layers = _layers(placed.select("tree", "position", "digest", "row"))

    start = F.conv(F.rpad(F.substring(F.hex("tree"), 1, 12), 12, "0"), 16, 10).cast("long")  # sorts as the first six bytes do
    subroots = layers[-1].select("tree", F.col("top").alias("digest"), start.alias("start"))
    sources = row_index(subroots, ["start", "tree"], "start", out="position").select(
        F.lit("").alias("tree"), "position", "digest", F.struct("tree").alias("row"),
    )
    upper = _layers(sources)
    root = upper[-1].select("tree", F.array().cast(ArrayType(_SIBLINGS)).alias("path"), F.col("top").alias("root"))
    by_source = stored(_paths(upper, root).select("row.tree", "path", F.col("digest").alias("subroot"), "root"), "sources")

    proven = _paths(layers, by_source)
    text = lambda c: F.lower(F.hex(c))
    folded = F.aggregate("path", text("row.received"), lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))
    return proven.select(
        "row.doc_id", text("digest").alias("leaf"),
        text("subroot").alias("subroot"), text("root").alias("root"), "path", folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
