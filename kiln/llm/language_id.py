"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its text. A document
is cut, from left to right, into the longest phrases that occur in the sample; the better the
sample predicts the document, the fewer phrases it takes. The language with the fewest phrases
per letter wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm._store import id_fold, table, with_workers
from kiln.llm._words import LOWER, WORD_BYTE, chunks, text_buffers

#: Bytes of sample text per language, and documents they are taken from at most.
SAMPLE_BYTES = 60_000
SAMPLE_DOCUMENTS = 60
#: Characters taken from one document at most, so that the sample has many documents.
SAMPLE_PER_TEXT = 3_000
#: Documents are parsed in pieces of so many bytes, all pieces of a batch side by side.
PIECE = 512
UNKNOWN = "und"

_LETTER = WORD_BYTE.copy()
_LETTER[48:58] = False


def letters(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with A-Z lower-cased and every run of other ASCII characters than letters
    turned into one space; none at the start of a text."""
    data = LOWER[raw]
    data = np.where(_LETTER[data], data, np.uint8(32))
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = data[starts] != 32
    total = np.concatenate([[0], np.cumsum(keep)])
    return total[offsets], data[keep]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions per state; the paths from state 0 spell exactly the substrings of ``sample``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


@dataclass(frozen=True)
class Parser:
    """``step[state * width + symbol]`` is twice the next state's offset, plus 1 if the symbol
    begins a new phrase."""

    language: str
    symbol: np.ndarray
    width: int
    step: np.ndarray

    @classmethod
    def of(cls, language: str, sample: bytes) -> Parser:
        moves = suffix_automaton(sample)
        used = sorted(moves[0])
        symbol = np.zeros(256, dtype=np.int32)
        symbol[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        begin = np.zeros(width, dtype=np.int32)  # a byte that the sample lacks is a phrase of its own
        for c, to in moves[0].items():
            begin[symbol[c]] = to * width
        step = np.tile(begin * 2 + 1, (len(moves), 1))
        for state, row in enumerate(moves):
            if state:
                step[state, symbol[list(row)]] = np.array(list(row.values()), dtype=np.int32) * (2 * width)
        return cls(language, symbol, width, step.astype(np.int32).ravel())

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        """How many phrases each column of a byte matrix takes; zero bytes end a column."""
        count = np.zeros(columns.shape[1], dtype=np.int32)
        state = np.zeros(columns.shape[1], dtype=np.int32)
        active = columns.shape[1]
        for row, n in zip(self.symbol[columns], (columns != 0).sum(axis=1)):
            if n < active:
                active = int(n)
                state, row = state[:active], row[:active]
            moved = self.step[(state >> 1) + row[:active]]
            count[:active] += moved & 1
            state = moved
        return count


def _pieces(first: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(columns, owner): the texts cut into pieces, one per column, the longest first."""
    sizes = np.diff(first)
    per_text = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = first[owner] + nth * PIECE
    length = np.minimum(first[owner + 1] - start, PIECE)
    order = np.argsort(-length, kind="stable")
    owner, start, length = owner[order], start[order], length[order]
    at = np.arange(PIECE)[:, None] + start[None, :]
    inside = np.arange(PIECE)[:, None] < length[None, :]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(0)), owner


def _judge(parsers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([p.language for p in parsers.value] + [UNKNOWN], dtype=object)
        for batch in batches:
            offsets, raw = text_buffers(batch.column("text"))
            for i, j in chunks(offsets):
                first, data = letters(offsets[i: j + 1] - offsets[i], raw[offsets[i]: offsets[j]])
                best = np.full(j - i, len(languages) - 1)
                score = np.zeros(j - i)
                size = np.diff(first)
                if len(data) and len(parsers.value):
                    columns, owner = _pieces(first, data)
                    cost = np.stack([np.bincount(owner, p.phrases(columns), j - i) for p in parsers.value])
                    known = size > 0
                    order = np.sort(cost, axis=0)
                    best[known] = cost.argmin(axis=0)[known]
                    second = order[1] if len(order) > 1 else size
                    score[known] = np.clip(1 - order[0] / np.maximum(second, 1), 0, 1)[known]
                own = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(languages[best], pa.string()), pa.array(score)],
                    [*own.schema.names, "lang_pred", "score"],
                )

    return run


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, sample_documents: int = SAMPLE_DOCUMENTS, per_text: int = SAMPLE_PER_TEXT) -> list[Parser]:
    """One parser per value of ``lang`` in ``labelled`` (doc_id, text, lang), from the first
    ``sample_bytes`` bytes of up to ``sample_documents`` documents each, drawn by a hash of
    their ids. Of a longer text, ``per_text`` characters are taken, from a place that also depends
    on the id, because many texts may open alike. Rows without a text, a letter or a language are
    not learned from."""
    usable = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text"))).select("doc_id", "lang", "text")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("languages"), "doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("nth", F.row_number().over(draw)).where(F.col("nth") <= sample_documents)
    places = F.greatest(F.length("text") - per_text + 1, F.lit(1))
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), places).cast("int") + 1
    rows = (
        usable.join(F.broadcast(chosen.select("doc_id", "nth").distinct()), "doc_id")
        .select("lang", "nth", F.substring(F.col("text"), place, F.lit(per_text)).alias("text")).orderBy("lang", "nth", "text").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    parsers = []
    for language, texts in samples.items():
        offsets, raw = text_buffers(pa.array(texts))
        parsers.append(Parser.of(language, letters(offsets, raw)[1].tobytes()[:sample_bytes]))
    return parsers


def identify(docs: DataFrame, parsers: list[Parser]) -> DataFrame:
    """``docs`` (with a column text) plus lang_pred and score, which replace columns of those names.

    ``lang_pred`` is the language whose sample needs the fewest phrases for the whole text, the
    first by name between equals, and ``und`` for null texts and texts without a letter.
    ``score`` is the share of phrases saved against the second-best language, 0 to 1.
    """
    docs = with_workers(docs).drop("lang_pred", "score")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    sent = docs.sparkSession.sparkContext.broadcast(sorted(parsers, key=lambda p: p.language))
    judged = docs.mapInArrow(_judge(sent), f"{kinds}, lang_pred string, score double")
    known = _has_letter(F.col("text"))
    return judged.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
    })


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of their ids."""
    docs = table(spark, folder, "documents")
    held_out = id_fold("doc_id", 4) == 2
    parsers = fit_languages(docs.where(~held_out))
    return (
        identify(docs.select("doc_id", "text"), parsers)
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
    )
