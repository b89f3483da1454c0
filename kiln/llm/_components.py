"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm._store import stored


#: Nodes with more than this share of all links are joined apart; there are fewer than 1 / HEAVY.
HEAVY = 0.001


def _with_smallest(links: DataFrame, n: int) -> DataFrame:
    """``links``, n rows at most, plus ``least``, the smallest b that a is linked to.

    The few nodes that hold many links each get it by broadcast, so that their links stay where
    they are instead of meeting in one task."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    heavy = smallest.where(F.col("links") > n * HEAVY).select("a", F.col("least").alias("heavy"))
    marked = links.join(F.broadcast(heavy), "a", "left")
    light = marked.where("heavy is null").drop("heavy").join(smallest.where(F.col("links") <= n * HEAVY).select("a", "least"), "a")
    return marked.where("heavy is not null").withColumnRenamed("heavy", "least").unionByName(light)


def _large_star(links: DataFrame, n: int) -> DataFrame:
    """Every node hands its smallest neighbour to its larger neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_smallest(both, 2 * n).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame, n: int) -> DataFrame:
    """Every node hands its smallest neighbour to its smaller neighbours and takes it itself."""
    known = _with_smallest(links, n)
    moved = known.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(known.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable,
    and a root's own row is left out.

    Alternates the large-star and small-star steps until a round changes nothing, which takes
    a number of rounds that grows with the logarithm of the longest path. Each round reads
    the links that the last one wrote. Links with a null end, and of a node to itself, count
    as none.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        handed = stored(_large_star(now, seen[0]), "handed")
        now = stored(_small_star(handed, seen[0]), "links")
