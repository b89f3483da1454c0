"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest: every text has one label per tree, a sequence of
minimum hashes, and texts that share a prefix of a label lie next to each other in the sorted
trie. The matched prefix starts at the full depth and is shortened, in all trees together,
until a pair at the threshold is found with the target recall. Texts that meet form candidate
groups, in which all similarities are then computed exactly, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._components import components
from kiln.llm._store import stored, table, with_workers
from kiln.llm._words import Words, mix, word_chunks

TILE = 384
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Forest:
    """``trees`` labels of up to ``depth`` minimum hashes per text."""

    threshold: float = 0.8
    ngram: int = 5
    trees: int = 26
    depth: int = 7
    target_recall: float = 0.9995

    def recall(self, length: int) -> float:
        """Chance that two texts at the threshold share a prefix of this length in some tree."""
        return 1 - (1 - self.threshold**length) ** self.trees

    def prefix(self) -> int:
        """The longest prefix that reaches the target recall."""
        length = self.depth
        while length > 1 and self.recall(length) < self.target_recall:
            length -= 1
        return length


def _shingles(words: Words, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct n-gram hashes of each text, sorted. A text of fewer words
    has one n-gram, of all of them; a text without words has none."""
    counts = words.counts()
    n = len(words.hashes)
    whole = np.full(max(n - ngram + 1, 0), np.uint64(ngram))
    for k in range(ngram):
        whole = whole * _STEP + words.hashes[k: k + len(whole)]
    per_text = np.where(counts >= ngram, counts - ngram + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    values = whole[words.first[text] + nth]
    short = np.flatnonzero((counts > 0) & (counts < ngram))
    if len(short):
        own = np.zeros(len(short), dtype=np.uint64)
        for q, i in enumerate(short):
            h = np.uint64(counts[i])
            for w in words.hashes[words.first[i]: words.first[i + 1]]:
                h = np.uint64((int(h) * int(_STEP) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            own[q] = h
        text, values = np.concatenate([text, short]), np.concatenate([values, own])
    values = mix(values)
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _text_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bytes per text that name its set of n-grams."""
    out = np.zeros((len(first) - 1, 2), dtype=np.uint64)
    for k, seed in enumerate((0x1234567, 0x89ABCDEF)):
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(mix(values ^ np.uint64(seed)), out=total[1:])
        out[:, k] = mix(total[first[1:]] - total[first[:-1]])
    return out.view("S16").reshape(-1) if len(out) else np.zeros(0, "S16")


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column from the rows of a byte matrix, zero bytes included."""
    rows = np.ascontiguousarray(rows)
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _key_bytes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.frombuffer(_text_keys(values, first).tobytes(), np.uint8).reshape(-1, 16)


def _label_maker(forest: Forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    ngram, hashes = forest.ngram, forest.trees * forest.prefix()
    draw = np.random.Generator(np.random.PCG64(5))
    flips, factors = draw.integers(0, 1 << 63, (2, hashes), dtype=np.uint64)
    factors |= np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in word_chunks(batch.column(1)):
                values, first = _shingles(words, ngram)
                filled = np.flatnonzero(np.diff(first))
                labels = np.zeros((j - i, hashes), dtype=">u2")
                for k in range(hashes if len(filled) else 0):
                    least = np.minimum.reduceat((values ^ flips[k]) * factors[k], first[filled])
                    labels[filled, k] = mix(least) >> np.uint64(48)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), _binary(_key_bytes(values, first)),
                     pa.array(np.diff(first).astype(np.int64)), _binary(labels.view(np.uint8))],
                    ["doc_id", "text_key", "n_grams", "labels"],
                )

    return run


def _trie_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every text of a run with one prefix to the run's first text. Rows come sorted by
    (tree, prefix). The runs at both ends of a partition may go on in the next one, so their
    first texts are reported with the prefix as well."""
    head, run_key, last_ends = None, None, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        places = np.frombuffer(batch.column(0).buffers()[2], np.uint8).reshape(-1)
        at = np.frombuffer(batch.column(0).buffers()[1], np.int32, n + 1, 4 * batch.column(0).offset)
        places = places[at[0]: at[-1]].reshape(n, -1)
        keys = batch.column(1).to_pylist()
        new = np.ones(n, dtype=bool)
        new[1:] = (places[1:] != places[:-1]).any(axis=1)
        new[0] = run_key is None or places[0].tobytes() != run_key
        first_batch = head is None
        starts = np.flatnonzero(new)
        owner = np.searchsorted(starts, np.arange(n), side="right") - 1
        a, b, place = [], [], []
        for i in np.flatnonzero(~new):
            a.append(keys[i])
            b.append(head if owner[i] < 0 else keys[starts[owner[i]]])
            place.append(None)
        if first_batch:
            a.append(None), b.append(keys[0]), place.append(places[0].tobytes())
        if len(starts):
            head = keys[starts[-1]]
        run_key = places[-1].tobytes()
        last_ends = (head, run_key)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(place, pa.binary())], ["a", "b", "place"])
    if last_ends:
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.binary()), pa.array([last_ends[0]], pa.binary()), pa.array([last_ends[1]], pa.binary())], ["a", "b", "place"])


def _candidate_links(texts: DataFrame, forest: Forest) -> DataFrame:
    """Links (a, b) that join all texts that share a long enough prefix in some tree."""
    width = 2 * forest.prefix()
    trees = F.sequence(F.lit(0), F.lit(forest.trees - 1))
    places = texts.select(
        F.explode(F.transform(trees, lambda t: F.concat(
            F.unhex(F.lpad(F.hex(t), 4, "0")), F.substring("labels", t * width + 1, F.lit(width)),
        ))).alias("place"),
        "text_key",
    )
    sorted_trie = places.repartitionByRange("place", "text_key").sortWithinPartitions("place", "text_key")
    runs = stored(sorted_trie.mapInArrow(_trie_neighbours, "a binary, b binary, place binary"), "trie")
    # a prefix that goes on over several partitions has at most two of these rows in each
    ends = runs.where("place is not null").groupBy("place").agg(F.min("b").alias("head"), F.collect_set("b").alias("heads"))
    stitches = ends.select(F.explode("heads").alias("a"), F.col("head").alias("b"))
    return runs.where("a is not null").select("a", "b").unionAll(stitches)


def _set_maker(ngram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [k for k, name in enumerate(batch.schema.names) if name != "text"]
            for i, j, words in word_chunks(batch.column("text")):
                values, first = _shingles(words, ngram)
                offsets = (first * 8).astype(np.int32)
                grams = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
                own = pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(i, j - i) for k in rest), grams],
                    [*(batch.schema.names[k] for k in rest), "grams"],
                )
                same = _binary(_key_bytes(values, first)).to_pylist()  # an id may stand for several texts
                keep = [x == y for x, y in zip(same, own.column("text_key").to_pylist())]
                yield own.filter(pa.array(keep, pa.bool_()))

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets. N-grams that lie in the same texts are
    counted as one column with a weight, so copies of long texts stay cheap."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    sizes = np.diff(np.append(starts, len(values)))
    names = np.random.Generator(np.random.PCG64(n)).integers(1, 1 << 63, n, dtype=np.uint64)
    shared = sizes > 1
    starts, sizes, members = starts[shared], sizes[shared], np.add.reduceat(names[owner], starts)[shared]
    _, one, weight = np.unique(members, return_index=True, return_counts=True)
    out = np.zeros((n, n))
    for k in range(0, len(one), 4096):
        part = one[k: k + 4096]
        column = np.repeat(np.arange(len(part)), sizes[part])
        nth = np.arange(len(column)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        grid = np.zeros((n, len(part)))
        grid[owner[starts[part][column] + nth], column] = 1
        out += (grid * weight[k: k + 4096]) @ grid.T
    return out


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tile_links(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("text_key").sort_values("text_key")
        sets = [np.frombuffer(x, np.uint64) for x in rows["grams"]]
        size = np.array([len(s) for s in sets], dtype=float)
        common = _common(sets)
        linked = common >= threshold * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(linked, False)
        if rows["low"].iat[0] != rows["high"].iat[0]:  # pairs within a block have a tile of their own
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        hit = linked.any(axis=1)
        keys = rows["text_key"].to_numpy()
        return pd.DataFrame({
            "text_key": keys[hit],
            "links": (linked @ rows["copies"].to_numpy())[hit].astype("int64"),
            "root": keys[local_roots(linked)][hit],
        })

    return run


def near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links, kept.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams reaches
    the threshold. ``n_links`` counts the other documents linked directly, ``class_id`` is the
    smallest doc_id reachable by links, and ``kept`` marks the row whose id it is. Texts of fewer than ``ngram`` words are alike if their words are equal.

    Texts without words and null texts are linked to nothing. Rows without an id get a null
    class and are kept. Every row is judged by its own text: an id that stands for several texts
    may be in several classes, and equal texts with one id get equal rows, all of them kept or none.
    An empty table gives an empty result. Other columns are ignored.

    Equal texts are one node throughout, with a count, so a text that fills a third of the
    table costs no more than another.
    """
    docs = with_workers(docs).select("doc_id", "text")
    marked = stored(
        docs.mapInArrow(_label_maker(forest), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, n_grams bigint, labels binary"),
        "labels",
    )
    filled = marked.where("n_grams > 0 and doc_id is not null")
    texts = stored(
        filled.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("labels").alias("labels")),
        "texts",
    )
    groups = components(_candidate_links(texts, forest))
    groups = stored(groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct()), "groups")
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    members = (
        texts.join(groups.withColumnRenamed("node", "text_key"), "text_key").join(blocks, "root")
        .select("doc_id", "text_key", "copies", "root", "blocks", F.pmod(F.xxhash64("text_key"), "blocks").cast("int").alias("block"))
    )
    read = docs.join(members, "doc_id").select("text", "text_key", "copies", "root", "blocks", "block")
    sets = read.mapInArrow(_set_maker(forest.ngram), "text_key binary, copies bigint, root binary, blocks int, block int, grams binary")
    tiles = sets.select(
        "text_key", "copies", "root", "block", "grams", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select("text_key", "copies", "root", "block", "grams", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = stored(
        tiles.groupBy("root", "low", "high").applyInPandas(_tile_links(forest.threshold), "text_key binary, links bigint, root binary"),
        "similar",
    )
    joined = components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    classes = (
        texts.select("text_key", "doc_id", "copies")
        .join(joined.withColumnRenamed("node", "text_key"), "text_key", "left")
        .join(links.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
        .select("text_key", "doc_id", F.coalesce("root", "text_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    least = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(least, "root").select("text_key", "class_id", "n_links")
    return (
        marked.select("doc_id", "text_key", (F.col("n_grams") > 0).alias("filled"))
        .join(classes, "text_key", "left")
        .select(
            "doc_id",
            F.when(F.col("filled") & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
            F.when(F.col("filled") & F.col("doc_id").isNotNull(), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: five words per n-gram, similarity 0.8 or more."""
    return near_duplicates(table(spark, folder, "documents"))
