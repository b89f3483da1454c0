"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. A word that stands near such a value again and again,
and hardly anywhere else, reveals it even where the value itself is missing. How much it reveals is
estimated from the whole corpus: without the word, a value is as uncertain as it is rare; with the
word, -log2 p(value | word) bits are left. Words that leave no more than a threshold are marked too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import stored, table, with_workers
from kiln.llm._words import Words, chunks, mix, split_words, text_buffers

KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Revealing words sent to the tasks at a time, 8 bytes each; every further part is one more pass.
WORDS_PER_PASS = 2_000_000
#: Words are looked up in a table of 2^26 bits first, whatever the number of candidates.
SIEVE_BITS = 26

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@dataclass(frozen=True)
class Disclosure:
    """A word reveals a value if no more than ``bits`` of uncertainty about it are left where the
    word stands. ``contexts`` is the least effective number of different places in which both
    stand together: copies of one passage count about as one. ``window`` words on either side
    of a value are near it."""

    bits: float = 1.0
    contexts: float = 3.0
    window: int = 10


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values in ``text``, sorted; kind is a place in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of the sorted ``spans``."""
    parts, at = [], 0
    for start, _, end in spans:
        parts += [text[at:start], " " * (end - max(start, at))] if end > at else []
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _read(texts: list[str], spans: list[list]) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Rows i to j with the byte offsets of their texts and the words outside of ``spans``."""
    offsets, raw = text_buffers(pa.array([_masked(t, s) if s else t for t, s in zip(texts, spans)], pa.large_string()))
    for i, j in chunks(offsets):
        own = offsets[i: j + 1] - offsets[i]
        yield i, j, own, split_words(own, raw[offsets[i]: offsets[j]])


def _characters(data: np.ndarray) -> np.ndarray:
    """How many characters lie before each byte, and before the end."""
    out = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def _value_name(kind: int, value: str) -> int:
    """One name for all spellings of a value."""
    same = value.lower() if kind < 2 else _digits(value)
    return xxhash.xxh64_intdigest(f"{kind}:{same}") - (1 << 63)


def _neighbours(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(value, term, context) for every different word near a value; the context is named by the
    words right before and after the value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [find(t) for t in texts]
            own = [k for k, s in enumerate(spans) if s]
            texts, spans = [texts[k] for k in own], [spans[k] for k in own]
            for i, j, offsets, words in _read(texts, spans):
                found: list[tuple[int, int, np.ndarray]] = []
                for t in range(i, j):
                    low, high = words.first[t - i], words.first[t - i + 1]
                    hashes = words.hashes[low:high]
                    starts = _characters(words.data[offsets[t - i]: offsets[t - i + 1]])[words.starts[low:high] - offsets[t - i]]
                    for start, kind, end in spans[t]:
                        a, b = np.searchsorted(starts, (start, end))
                        sides = np.array([hashes[a - 1] if a else 0, hashes[b] if b < len(hashes) else 1], dtype=np.uint64)
                        context = int(mix(mix(sides[:1]) + sides[1:]).view(np.int64)[0])
                        near = np.unique(np.concatenate([hashes[max(0, a - window): a], hashes[b: b + window]]))
                        found.append((_value_name(kind, texts[t][start:end]), context, near.view(np.int64)))
                sizes = [len(near) for _, _, near in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array([f[0] for f in found], dtype=np.int64), sizes)),
                    pa.array(np.concatenate([near for _, _, near in found]) if found else np.zeros(0, np.int64)),
                    pa.array(np.repeat(np.array([f[1] for f in found], dtype=np.int64), sizes)),
                ], ["value", "term", "context"])

    return run


def _sieve(terms: DataFrame) -> np.ndarray:
    """A bit for every word's slot, 2^26 of them in all, gathered as the used ones of 2^20 numbers."""
    slots = terms.select(F.shiftrightunsigned("term", 64 - SIEVE_BITS).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas()
    out = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.uint64)
    out[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def _counter(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = sent.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for _, _, _, words in _read(texts, [find(t) for t in texts]):
                slot = words.hashes >> np.uint64(64 - SIEVE_BITS)
                maybe = (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                term, n = np.unique(words.hashes[maybe], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n.astype(np.int64))], ["term", "n"])

    return run


def revealing_words(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """(term, bits) for each word that gives a value in ``docs`` (with a column text) away: its
    hash, and the uncertainty about the value that it leaves."""
    texts = with_workers(docs).select("text")
    near = texts.mapInArrow(_neighbours(limits.window), "value bigint, term bigint, context bigint")
    both = near.groupBy("value", "term", "context").agg(F.count("*").cast("double").alias("n")).groupBy("value", "term").agg(
        F.sum("n").alias("n_both"), F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    pairs = stored(both.where(F.col("n_both") * F.col("n_both") >= limits.contexts * F.col("squares")).select("term", "n_both"), "near-values")
    strongest = pairs.groupBy("term").agg(F.max("n_both").alias("n_both"))
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(strongest))
    everywhere = texts.mapInArrow(_counter(sieve), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return strongest.join(everywhere, "term").select("term", F.log2(F.col("n") / F.col("n_both")).alias("bits")).where(F.col("bits") <= limits.bits)


def _marker(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the revealing words to the column personal, after the values if it is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        for batch in batches:
            texts, known = [t or "" for t in batch.column("text").to_pylist()], batch.column("personal").to_pylist()
            spans = [find(t) if k is None else [(x["start"], KINDS.index(x["kind"]), x["end"]) for x in k] for t, k in zip(texts, known)]
            for i, _, offsets, words in _read(texts, spans) if len(terms) else ():
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                hits = np.flatnonzero(terms[place] == words.hashes)
                owner = np.searchsorted(words.first, hits, side="right") - 1
                for t in np.unique(owner).tolist():
                    own, at = hits[owner == t], _characters(words.data[offsets[t]: offsets[t + 1]])
                    new = zip(at[words.starts[own] - offsets[t]].tolist(), at[words.ends[own] - offsets[t]].tolist())
                    spans[i + t] = sorted(spans[i + t] + [(a, KINDS.index("term"), b) for a, b in new])
            flat = [x for own in spans for x in own]
            ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array([KINDS[x[1]] for x in flat], pa.string()), pa.array([x[0] for x in flat], pa.int32()), pa.array([x[2] for x in flat], pa.int32())],
                ["kind", "start", "end"],
            ))
            yield batch.set_column(batch.schema.get_field_index("personal"), "personal", column)

    return run


def find_personal_data(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``docs`` (with a column text) plus personal, an array of (kind, start, end) in characters,
    which replaces a column of that name.

    email: a name, @ and a domain with a dot. ip: four numbers up to 255. card: 12 to 19 digits,
    single spaces or hyphens between them, with a right check digit. phone: a plus and 9 to 15
    digits. term: a word outside of these that gives such a value away, one of ``terms`` as
    ``revealing_words`` returns them, or by default those that it finds in ``docs``. Spans are sorted by start, then in
    this order. Null and empty texts have none. Repeated rows are marked alike, and copies of a passage
    don't make its words revealing. Without a row the result is empty.
    """
    terms = stored(revealing_words(docs) if terms is None else terms.select("term", "bits"), "revealing")
    parts = -(-terms.count() // WORDS_PER_PASS) or 1
    marked = with_workers(docs).withColumn("personal", F.lit(None).cast(SPANS))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    for part in range(parts):
        own = terms.where(F.pmod("term", F.lit(parts)) == part).select("term").toPandas()["term"].to_numpy(dtype=np.int64)
        marked = marked.mapInArrow(_marker(docs.sparkSession.sparkContext.broadcast(np.unique(own.view(np.uint64)))), kinds)
    return marked


def _general(kind: str, value: str) -> str:
    """A number keeps its size, whatever else is revealing goes."""
    if kind == "term" and value.isascii() and value.isdigit():
        return value[0] + "0" * (len(value) - 1)
    return f"[{kind.upper()}]"


def sanitised(text: Column, personal: Column) -> Column:
    """``text`` with each span of ``personal`` generalised. Of overlapping spans, the first counts for all."""

    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(texts, spans):
            parts, at = [], 0
            for x in own if t is not None else ():
                if x["start"] >= at:
                    parts += [t[at: x["start"]], _general(x["kind"], t[x["start"]: x["end"]])]
                at = max(at, x["end"])
            out.append(None if t is None else "".join([*parts, t[at:]]))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(replace, "string")(text, personal)


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by kind, and where they are."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "personal")
    count = lambda kind: F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_spelled(F.filter("personal", lambda x: x["kind"] != "term")), 256).alias("base_sha256"),
        _spelled(F.col("personal")).alias("spans"),
    )
