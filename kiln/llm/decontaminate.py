"""Finding passages of benchmark texts in documents.

A Wu-Manber search over words: a table of word pairs says how far the window may be shifted
without missing a pattern, so most positions are never looked at. Where the shift is zero, a
hash of the window's first and last pair selects the patterns to compare word by word.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import table, with_workers
from kiln.llm._words import Words, mix, split_words, text_buffers, word_chunks

WINDOW = 10
#: Benchmark text that is searched for in one pass over the documents; more takes more passes.
PASS_BYTES = 16 << 20
#: So many positions are searched by one cursor; all cursors of a batch move together.
SPAN = 160
_BITS = 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Patterns:
    """All patterns of one length: row k of ``words`` belongs to item ``items[k]``; rows are
    sorted by ``bucket``. ``spelled`` has the pattern's words as text."""

    length: int
    words: np.ndarray
    items: np.ndarray
    spelled: list[bytes]
    bucket: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, length: int, words: np.ndarray, items: np.ndarray, spelled: list[bytes]) -> Patterns:
        bucket = cls.key(words[:, 0], words[:, min(1, length - 1)], words[:, max(0, length - 2)], words[:, -1])
        order = np.argsort(bucket, kind="stable")
        shift = np.full(1 << _BITS, max(1, length - 1), dtype=np.int64)
        for k in range(1, length):
            np.minimum.at(shift, _slot(_pair(words[:, k - 1], words[:, k])), length - 1 - k)
        if length == 1:
            shift[_slot(_pair(words[:, 0], words[:, 0]))] = 0
        return cls(length, words[order], items[order], [spelled[k] for k in order], bucket[order], shift)

    @staticmethod
    def key(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
        return mix(_pair(a, b) * _STEP + _pair(c, d))

    def ends(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(end, pattern): the last word of every occurrence, and the pattern's row."""
        h, m = words.hashes, self.length
        counts = words.counts()
        spans = np.maximum(-(-(counts - m + 1) // SPAN), 0)
        text = np.repeat(np.arange(len(counts)), spans)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans)
        at = words.first[text] + m - 1 + nth * SPAN
        stop = np.minimum(at + SPAN, words.first[text + 1])
        found = []
        while len(at):
            shift = self.shift[_slot(_pair(h[at - (m > 1)], h[at]))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        at = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        key = self.key(h[at - m + 1], h[at - m + 1 + (m > 1)], h[at - (m > 1)], h[at])
        low, high = np.searchsorted(self.bucket, key, "left"), np.searchsorted(self.bucket, key, "right")
        size = high - low
        end = np.repeat(at, size)
        pattern = np.repeat(low, size) + np.arange(len(end)) - np.repeat(np.cumsum(size) - size, size)
        same = (h[end[:, None] + np.arange(1 - m, 1)] == self.words[pattern]).all(axis=1)
        end, pattern = end[same], pattern[same]
        spelled = [b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[e - m + 1: e + 1], words.ends[e - m + 1: e + 1])) == self.spelled[p] for e, p in zip(end, pattern)]
        true = np.array(spelled, dtype=bool)
        return end[true], pattern[true]


def patterns_of(texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """The patterns of all items: every run of ``window`` words, or all words of a shorter item."""
    offsets, raw = text_buffers(pa.array(texts, pa.string()))
    words = split_words(offsets, raw)
    counts = words.counts()
    out = []
    for length in sorted(set(np.minimum(counts[counts > 0], window).tolist())):
        items = np.flatnonzero((counts >= window) if length == window else (counts == length))
        starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in items])
        owner = np.repeat(items, counts[items] - length + 1)
        spelled = [b" ".join(words.data[words.starts[w]: words.ends[w]].tobytes() for w in range(s, s + length)) for s in starts]
        out.append(Patterns.of(length, words.hashes[starts[:, None] + np.arange(length)], owner, spelled))
    return out


def _search(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to hit_spans the (start, end) word ranges that occurrences cover, and to hit_items
    the items they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, names = sent.value
        for batch in batches:
            rest = [k for k, name in enumerate(batch.schema.names) if name not in ("n_words", "hit_spans", "hit_items")]
            for i, j, words in word_chunks(batch.column("text")):
                own = batch.slice(i, j - i)
                spans, items = own.column("hit_spans").to_pylist(), own.column("hit_items").to_pylist()
                for patterns in groups:
                    end, pattern = patterns.ends(words)
                    text = np.searchsorted(words.first, end, side="right") - 1
                    order = np.argsort(end, kind="stable")
                    for t, e, p in zip(text[order].tolist(), (end[order] + 1).tolist(), patterns.items[pattern[order]].tolist()):
                        e -= int(words.first[t])
                        if spans[t] and spans[t][-1][0] <= e - patterns.length <= spans[t][-1][1]:
                            spans[t][-1] = [spans[t][-1][0], max(e, spans[t][-1][1])]
                        else:
                            spans[t].append([e - patterns.length, e])
                        if names[p] is not None:
                            items[t].append(names[p])
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(k) for k in rest), pa.array(words.counts().astype(np.int64)),
                     pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
                    [*(own.schema.names[k] for k in rest), "n_words", "hit_spans", "hit_items"],
                )

    return run


def _groups(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in lists of about ``limit`` bytes of text."""
    group, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").toLocalIterator():
        if group and size + len(row["text"]) > limit:
            yield group
            group, size = [], 0
        group.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if group:
        yield group


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` (with a column text) plus n_words, hit_spans, hit_items, n_hit and contaminated,
    which replace columns of those names.

    Words are those of ``_words``. ``window`` consecutive words of an item (item_id, text) of
    ``benchmark`` are looked for; an item of fewer words is looked for as a whole. ``n_hit``
    counts the document's words inside any occurrence, ``hit_spans`` has the ranges of word
    positions found, and ``hit_items`` the item ids as sorted strings. Null and empty texts
    have no words; items without words never occur; occurrences of items without an id count
    as hits but name no item. Repeated rows are judged alike.

    Benchmarks are sent to the tasks ``pass_bytes`` at a time, with one pass over the documents
    for each part.
    """
    docs = with_workers(docs).drop("n_words", "hit_spans", "hit_items", "n_hit", "contaminated")
    marked = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<array<int>>"), "hit_items": F.array().cast("array<string>"),
    })
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    groups = _groups(benchmark, pass_bytes)
    for group in itertools.chain([next(groups, [])], groups):  # one pass at least, which counts the words
        names, texts = [g[0] for g in group], [g[1] for g in group]
        marked = marked.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast((patterns_of(texts, window), names))), kinds)
    covered = F.aggregate(
        F.array_sort("hit_spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x[1] - F.greatest(x[0], s["end"]))).alias("n"), F.greatest(s["end"], x[1]).alias("end")),
        lambda s: s["n"].cast("long"),
    )
    return marked.withColumn("n_hit", covered).withColumn("contaminated", F.col("n_hit") > 0)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, or all of a shorter one."""
    marked = mark_benchmark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated",
    )
