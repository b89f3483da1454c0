"""A trie of conversations that begin with the same turns, and what sharing those turns saves.

Conversations are sorted by the digests of their turns, which is the depth-first order of the
trie, and cut into shards. Each shard writes its part of the trie as balanced parentheses: a node
opens before its subtree and closes after it. Over the running excess of opened nodes, kept with the
range of every block, ``close`` finds where a subtree ends; what lies between is counted by
ranks and running sums. Nodes on the first or last path of a shard may go on in the next one.
These spines are merged at the end, in a table of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm._store import stored, with_workers
from kiln.operators.joins import broadcast_if_small

#: A turn on a path: 16 bytes that name its role and text, and 4 for its number of words.
TURN = 20
#: Paths of at most about so many bytes make a shard.
SHARD_BYTES = 1 << 22
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
NO_ID = np.iinfo(np.int64).max

_NODES = (
    "shard bigint, key binary, parent binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends_sha256 string"
)


class Parentheses:
    """A balanced sequence, with the least excess of every block and of every range of blocks."""

    def __init__(self, opens: np.ndarray) -> None:
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.opened = np.cumsum(opens)
        self.leaves = np.zeros(len(opens) + 1, dtype=np.int64)
        np.cumsum(opens[:-1] & ~opens[1:], out=self.leaves[1:-1])
        n = 1 << max(0, int(-(-len(opens) // BLOCK) - 1).bit_length())
        self.padded = np.full(n * BLOCK, np.iinfo(np.int64).max)
        self.padded[: len(opens)] = self.excess
        self.least = np.full(2 * n, np.iinfo(np.int64).max)  # node i covers nodes 2i and 2i + 1
        self.least[n:] = self.padded.reshape(n, BLOCK).min(axis=1)
        while n > 1:
            n //= 2
            self.least[n: 2 * n] = self.least[2 * n: 4 * n].reshape(-1, 2).min(axis=1)

    def close(self, at: np.ndarray) -> np.ndarray:
        """Where the nodes that open ``at`` close: the first later place with a lower excess."""
        below, out, first = self.excess[at] - 1, np.full(len(at), -1), len(self.least) // 2
        node = (at + 1) // BLOCK + first
        todo = self._scan(np.arange(len(at)), at + 1, below, out)
        # up until a range to the right goes low enough, then down to its first block that does
        climbing = todo
        while len(climbing):
            here = node[climbing]
            fits = (here % 2 == 0) & (self.least[here | 1] <= below[climbing])
            node[climbing] = np.where(fits, here + 1, here // 2)
            climbing = climbing[~fits]
        while len(inner := todo[node[todo] < first]):
            left = 2 * node[inner]
            node[inner] = np.where(self.least[left] <= below[inner], left, left + 1)
        self._scan(todo, (node[todo] - first) * BLOCK, below, out)
        return out

    def _scan(self, todo: np.ndarray, at: np.ndarray, below: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Looks from ``at`` to the end of that block, and returns those not found there."""
        end, missing = (at // BLOCK + 1) * BLOCK, []
        while len(todo):
            hit = self.padded[at] == below[todo]
            out[todo[hit]] = at[hit]
            todo, at, end = todo[~hit], at[~hit] + 1, end[~hit]
            ended = at == end
            missing.append(todo[ended])
            todo, at, end = todo[~ended], at[~ended], end[~ended]
        return np.concatenate(missing) if missing else todo


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * TURN: middle * TURN] == b[low * TURN: middle * TURN] else (low, middle - 1)
    return low


def _least_in(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The least of ``values[first:first + size]``, from the least of all ranges of 2^k values."""
    out, level, width = np.empty(len(first), dtype=values.dtype), values, 1
    while True:
        fits = (size >= width) & (size < 2 * width)
        out[fits] = np.minimum(level[first[fits]], level[first[fits] + size[fits] - width])
        if 2 * width > len(values):
            return out
        level = np.minimum(level[: len(level) - width], level[width:])
        width *= 2


def _spine_keys(path: bytes) -> list[bytes]:
    """Names of all nodes on a path, from the root on."""
    name = hashlib.blake2b(digest_size=16)
    keys = [name.digest()]
    for i in range(0, len(path), TURN):
        name.update(path[i: i + TURN])
        keys.append(name.digest())
    return keys


def _shard_nodes(shard: int, paths: list[bytes], n_ended: list[int], least_id: list[int], ends: list[str]) -> pa.RecordBatch:
    """The nodes of sorted, distinct paths, with the counts that this shard knows of."""
    length = np.array([len(p) // TURN for p in paths])
    kept = np.array([0, *(_shared(a, b) for a, b in zip(paths, paths[1:]))])
    opened = length - kept
    own = np.cumsum(opened)  # the node where each path ends; the root is node 0
    n = int(own[-1]) + 1
    runs = np.stack([opened, np.append(length[:-1] - kept[1:], length[-1] + 1)], axis=1).reshape(-1)
    runs[0] += 1
    tree = Parentheses(np.repeat(np.arange(len(runs)) % 2 == 0, runs))
    at = np.flatnonzero(tree.opens)
    closes = tree.close(at)
    after = tree.opened[closes]  # opened nodes up to the end of each subtree

    depth = tree.excess[at] - 1
    codes = np.frombuffer(b"".join(p[k * TURN:] for p, k in zip(paths, kept)), np.uint8).reshape(-1, TURN)
    words = np.concatenate([[0], np.ascontiguousarray(codes[:, 16:]).view(">u4").reshape(-1)]).astype(np.int64)
    node = np.arange(n)
    by_depth = np.sort(depth * n + node)
    parent = by_depth[np.searchsorted(by_depth, (depth[1:] - 1) * n + node[1:]) - 1] % n

    def inside(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[after] - total[node]

    ended, ids, digests = np.zeros(n, dtype=np.int64), np.full(n, NO_ID), np.full(n, None, dtype=object)
    ended[own], ids[own], digests[own] = n_ended, least_id, ends
    convs, ids = inside(ended), _least_in(ids, node, after - node)
    spine = dict(zip(range(int(length[0]) + 1), _spine_keys(paths[0])))
    last = [int(own[-1])]
    while last[-1]:
        last.append(int(parent[last[-1] - 1]))
    spine |= zip(reversed(last), _spine_keys(paths[-1]))

    above = np.concatenate([[-1], parent])
    known = ~np.isin(above, list(spine)) & (above >= 0)
    parent_keys = np.full(n, None, dtype=object)
    for v in np.flatnonzero(~known)[1:]:
        parent_keys[v] = spine[int(above[v])]
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n, shard)), pa.array([spine.get(v) for v in range(n)], pa.binary()), pa.array(parent_keys, pa.binary()),
        pa.array(ids), pa.array(ids[above], mask=~known), pa.array(depth), pa.array(convs),
        pa.array(np.bincount(parent, minlength=n)), pa.array(tree.leaves[closes] - tree.leaves[at]),
        pa.array(inside((convs - 1) * words)), pa.array(words), pa.array(digests, pa.string()),
    ], [part.split()[0] for part in _NODES.split(", ")])


def _encoder(shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (path, ids, n, least) come sorted by path and ids; those of one path follow each other."""
        shard = TaskContext.get().partitionId() << 32
        done: tuple[list, list, list, list] = ([], [], [], [])
        path, digest, size = None, None, 0
        for batch in batches:
            for new, ids, n, least in zip(*(batch.column(name).to_pylist() for name in ("path", "ids", "n", "least"))):
                if new == path:
                    digest.update(f",{ids}".encode())
                    done[1][-1] += n
                    done[2][-1] = min(done[2][-1], least)
                    done[3][-1] = digest.hexdigest()
                    continue
                if size > shard_bytes:
                    yield _shard_nodes(shard, *done)
                    shard, size, done = shard + 1, 0, ([], [], [], [])
                path, digest = new, hashlib.sha256(ids.encode())
                size += len(path) + TURN
                for column, value in zip(done, (path, n, least, digest.hexdigest())):
                    column.append(value)
        if done[0]:
            yield _shard_nodes(shard, *done)

    return run


def _merged(spines: DataFrame) -> DataFrame:
    """One row per node of the spines, from those of all shards that it reaches over.

    Where a node goes on in a later shard, that shard counts it once more: as a child, with its
    words, and as no leaf, though it was one if all its children come later. Such nodes lie on
    the shard's first path from the root on, so running sums along that path undo it.
    """
    shards, path = Window.partitionBy("key").orderBy("shard"), Window.partitionBy("shard").orderBy(F.desc("depth"))
    below = path.rowsBetween(Window.unboundedPreceding, 0)
    again = spines.withColumn("was", F.lag("n_children").over(shards)).withColumn("again", F.col("was").isNotNull())
    once = again.select(
        "key", "parent", "conv_id", "depth", "n_convs", "ends_sha256",
        (F.col("n_children") - F.when(F.col("again") & (F.sum(F.col("again").cast("int")).over(below) > 1), 1).otherwise(0)).alias("n_children"),
        (F.col("n_leaves") - F.when(F.col("again"), F.sum((F.col("again") & (F.col("was") == 0)).cast("int")).over(below)).otherwise(0)).alias("n_leaves"),
        (F.col("saved_tokens") + F.when(F.col("again"), F.sum(F.when(F.col("again"), F.col("words")).otherwise(0)).over(below)).otherwise(0)).alias("saved_tokens"),
    )
    return once.groupBy("key").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns, compared by role and text, of the
    conversations that begin with them, its members. Columns: conv_id, the smallest member;
    depth; parent_conv_id, null for the root; n_convs, the members; n_children; n_leaves, the
    nodes without children in its subtree; saved_tokens, the words that need no second
    computation if members share the turns in the subtree: for each node its words times the
    members but one; ends_sha256, of the ids of the members that end here, sorted and comma-joined.

    Turns follow each other by ``turn``, null first, then by role and text. Null roles and texts
    are empty ones. A repeated row is a turn of its own. Rows without a conv_id are left out.
    Ids in ``conversations`` count as members of the root even without turns. Without any
    conversation the result is empty. Other columns are ignored.

    A turn travels as 20 bytes whatever its text, and a conversation as one row of them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    rows = with_workers(turns).select("conv_id", F.struct(F.col("turn").isNotNull(), F.col("turn").cast("long").alias("turn"), role.alias("role"), code.alias("code")).alias("row"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["row"].dataType)
        rows = rows.unionAll(conversations.select("conv_id", none.alias("row")))
    whole = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["code"]), "")).alias("path"),
    )
    # equal conversations become rows of up to 4,096 neighbouring ids before they are sorted
    some = whole.groupBy("path", F.shiftright("conv_id", 12).alias("ids_from")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
    )
    nodes = stored(
        some.repartitionByRange("path").sortWithinPartitions("path", "ids_from").select("path", "ids", "n", "least").mapInArrow(_encoder(shard_bytes), _NODES),
        "trie",
    )
    spines = stored(_merged(nodes.where("key is not null")), "spines")
    parents = broadcast_if_small(spines.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    return (
        nodes.where("key is null").drop("shard", "words").unionByName(spines.withColumn("parent_conv_id", F.lit(None).cast("long")))
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
