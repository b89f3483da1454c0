"""A convolutional classifier of toxic texts.

Every word is the sum of hashed embeddings: of the word and of its first few bytes, so that
inflected forms share what is learned. Filters of several widths slide over the words, the
largest answer of each filter over the whole text is kept, and a linear layer turns these into
a score. Every labelled text is learned from, in the tasks that hold them; scoring runs in tasks over
whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import id_fold, table, with_workers
from kiln.llm._words import Words, chunks, mix, split_words, text_buffers
from kiln.operators.minibatches import train_in_order

BUCKETS = 1 << 15
PREFIXES = (4, 5)
SIZE = 12
WIDTHS = {1: 12, 2: 6, 3: 6}
BATCH_TEXTS = 64
#: Texts that a network sees at least: fewer labelled ones are visited several times.
LEAST_VISITS = 45_000
RATE = 0.02
#: Score that a text of a language needs if the sample has too few texts of it to tell.
DEFAULT_THRESHOLD = 0.5


@dataclass
class Net:
    """``tables`` has the embeddings of all buckets, ``filters[w]`` the filters of width w."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    out: np.ndarray
    shift: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 1) -> Net:
        draw = np.random.Generator(np.random.PCG64(seed))
        return cls(
            (draw.normal(size=(BUCKETS, SIZE)) * 0.02).astype(np.float32),
            {w: (draw.normal(size=(w * SIZE, n)) / np.sqrt(w * SIZE)).astype(np.float32) for w, n in WIDTHS.items()},
            {w: np.zeros(n, np.float32) for w, n in WIDTHS.items()},
            (draw.normal(size=sum(WIDTHS.values())) * 0.3).astype(np.float32), np.zeros(1, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.table, *self.filters.values(), *self.biases.values(), self.out, self.shift]


def buckets(words: Words) -> np.ndarray:
    """The embedding rows of each word: one for the word, one for each length of prefix."""
    spelled = [words.hashes]
    size = words.ends - words.starts
    for n in PREFIXES:
        h = np.full(len(size), np.uint64(n))
        for k in range(n):
            inside = k < size
            letter = np.where(inside, words.data[np.minimum(words.starts + k, max(len(words.data) - 1, 0))], 0) if len(size) else np.zeros(0)
            h = mix(h + letter.astype(np.uint64) + np.uint64(k << 8))
        spelled.append(h)
    return np.stack([(h >> np.uint64(32)).astype(np.int64) % BUCKETS for h in spelled], axis=1)


def _embed(net: Net, rows: np.ndarray) -> np.ndarray:
    total = net.table[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        total = total + net.table[rows[:, k]]
    return total


def _pool(net: Net, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """(features, windows): the largest answer of each filter in each text, and on demand for
    which window; texts shorter than a filter get zeros."""
    features = np.zeros((len(first) - 1, sum(WIDTHS.values())), np.float32)
    answers, at = {}, 0
    size = np.diff(first)
    for width, weights in net.filters.items():
        n = len(x) - width + 1
        long = np.flatnonzero(size >= width)
        if n > 0 and len(long):
            answer = x[:n] @ weights[:SIZE]
            for k in range(1, width):
                answer += x[k: k + n] @ weights[k * SIZE: (k + 1) * SIZE]
            # windows that reach into the next text are left out of the maxima
            bounds = np.stack([first[long], np.minimum(first[long + 1] - width + 1, n)], axis=1).ravel()
            padded = np.concatenate([answer, np.full((1, answer.shape[1]), -np.inf, np.float32)])
            most = np.maximum.reduceat(padded, bounds, axis=0)[::2]
            features[long, at: at + answer.shape[1]] = np.maximum(most + net.biases[width], 0)
            answers[width] = answer
        at += weights.shape[1]
    return features, answers


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def scores(net: Net, words: Words) -> np.ndarray:
    features, _ = _pool(net, _embed(net, buckets(words)), words.first)
    return _sigmoid(features.astype(np.float64) @ net.out + net.shift[0])


def _gradients(net: Net, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list:
    """Gradients of the weighted log loss, in the order of ``parameters``; that of the table as
    (bucket, value) pairs, as only the windows that won a maximum have one."""
    x = _embed(net, rows)
    features, answers = _pool(net, x, first)
    error = ((_sigmoid(features @ net.out + net.shift[0]) - labels) * weight / weight.sum()).astype(np.float32)
    back = (error[:, None] * net.out[None, :]) * (features > 0)
    filters, biases, touched, values, at = [], [], [], [], 0
    for width, weights in net.filters.items():
        n = weights.shape[1]
        own, grad = back[:, at: at + n], np.zeros_like(weights)
        text, which = np.nonzero(own)
        if len(text):
            answer = answers[width]
            best = np.array([first[t] + np.argmax(answer[first[t]: first[t + 1] - width + 1, f]) for t, f in zip(text, which)])
            window = x[best[:, None] + np.arange(width)].reshape(len(best), -1)
            error_of = own[text, which]
            np.add.at(grad.T, which, window * error_of[:, None])
            value = (weights.T[which] * error_of[:, None]).reshape(-1, SIZE)
            places = rows[(best[:, None] + np.arange(width)).ravel()]
            for k in range(rows.shape[1]):
                touched.append(places[:, k])
                values.append(value)
        filters.append(grad)
        biases.append(own.sum(axis=0))
        at += n
    return [(np.concatenate(touched), np.concatenate(values)) if touched else None, *filters, *biases, features.T @ error, np.array([error.sum()], np.float32)]


def _learn(state: tuple[Net, list, int], batch: pa.RecordBatch, toxic_share: float) -> tuple[tuple[Net, list, int], float, int]:
    """A step of Adam on a batch with text and toxic, or several if its texts are very long. Both
    classes weigh the same over all batches."""
    net, moments, step = state
    offsets, raw = text_buffers(batch.column("text"))
    truth = batch.column("toxic").to_numpy().astype(np.float32)
    for i, j in chunks(offsets):
        words, labels = split_words(offsets[i: j + 1] - offsets[i], raw[offsets[i]: offsets[j]]), truth[i:j]
        rows = buckets(words)
        if not len(rows):
            continue
        step += 1
        size = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weight = np.where(labels == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
        for p, g, (m, v) in zip(net.parameters(), _gradients(net, rows, words.first, labels, weight), moments):
            if isinstance(g, tuple):  # only the rows in use move
                used, which = np.unique(g[0], return_inverse=True)
                total = np.zeros((len(used), SIZE), np.float32)
                np.add.at(total, which, g[1])
                m[used] = 0.9 * m[used] + 0.1 * total
                v[used] = 0.999 * v[used] + 0.001 * total**2
                p[used] -= size * m[used] / (np.sqrt(v[used]) + 1e-7)
            elif g is not None:
                m[:] = 0.9 * m + 0.1 * g
                v[:] = 0.999 * v + 0.001 * g**2
                p -= size * m / (np.sqrt(v) + 1e-7)
    return (net, moments, step), 0.0, len(truth)


def calibrate(score: np.ndarray, labels: np.ndarray, languages: list[str | None], least: int = 20, texts: np.ndarray | None = None) -> dict[str, float]:
    """Per language the threshold with the best balanced accuracy, in the middle of the gap that
    it lies in. Languages with fewer than ``least`` texts of either class have none. ``texts`` says how many
    texts each entry stands for, one by default."""
    out, texts = {}, np.ones(len(score)) if texts is None else texts
    for language in sorted({x for x in languages if x is not None}):
        own = np.array([x == language for x in languages])
        order = np.argsort(score[own], kind="stable")
        s, toxic, clean = score[own][order], (texts * (labels == 1))[own][order], (texts * (labels == 0))[own][order]
        if min(toxic.sum(), clean.sum()) < least:
            continue
        right = np.concatenate([[0], np.cumsum(clean)]) / clean.sum() + 1 - np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
        right[1:-1][s[1:] == s[:-1]] = 0  # no threshold parts equal scores
        edges = (np.concatenate([[0], s]) + np.concatenate([s, [1]])) / 2
        out[language] = float(edges[np.argmax(right)])
    return out


def _scorer(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, raw = text_buffers(batch.column("text"))
            for i, j in chunks(offsets):
                own = batch.slice(i, j - i)
                score = scores(sent.value, split_words(offsets[i: j + 1] - offsets[i], raw[offsets[i]: offsets[j]]))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(score)], [*own.schema.names, "score"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 1) -> Net:
    """Learns from every text that ``labels`` (doc_id, toxic 0 or 1) names.

    A document with both labels counts as toxic. Labels without a document, and documents without a
    text, are left out. ``lang`` of ``docs``, if there, is only used to set thresholds, by the scores of the
    same texts, rounded to thousandths.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = with_workers(docs).where("text is not null").select("doc_id", "text", language.alias("lang")).join(known, "doc_id")
    counts = dict(rows.groupBy("toxic").count().collect())
    net, total = Net.new(seed), sum(counts.values())
    if len(counts) < 2:
        net.out[:] = 0
        net.shift[:] = 4 * (2 * next(iter(counts)) - 1) if counts else 0
    else:
        share, rounds = counts[1] / total, -(-LEAST_VISITS // total)
        visits = rows.select("text", "toxic", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("_round"))
        visits = visits.select("text", "toxic", F.xxhash64("_round", "doc_id").alias("visit"))
        start = net, [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()], 0
        (net, _, _), _ = train_in_order(visits, "visit", BATCH_TEXTS, seed, 0, lambda state, batch: _learn(state, batch, share), start)
    # texts are scored where they are, and only their scores meet the labels
    scored = score_toxicity(docs.where("text is not null").select("doc_id", "text", language.alias("lang")).where("lang is not null"), net)
    judged = scored.select("doc_id", "lang", F.round("score", 3).alias("score")).join(known.withColumnRenamed("toxic", "truth"), "doc_id")
    found = judged.groupBy("lang", "truth", "score").count().collect()
    net.thresholds = calibrate(*(np.array([r[c] for r in found], dtype=float) for c in ("score", "truth")), [r["lang"] for r in found],
                               texts=np.array([r["count"] for r in found], dtype=float))
    return net


def score_toxicity(docs: DataFrame, net: Net) -> DataFrame:
    """``docs`` (with a column text) plus score, predicted and toxic, which replace columns of
    those names.

    ``score`` depends on the text alone. ``predicted`` is 1 from a score of 0.5 on. ``toxic``
    applies the threshold of the row's ``lang``, or 0.5 for other languages and without that column. Null and
    empty texts are scored like texts in which no filter answers. Repeated rows get equal scores.
    """
    docs = with_workers(docs).drop("score", "predicted", "toxic")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scored = docs.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(net)), f"{kinds}, score double")
    least = F.lit(DEFAULT_THRESHOLD)
    if net.thresholds and "lang" in docs.columns:
        pairs = [F.lit(x) for pair in net.thresholds.items() for x in pair]
        least = F.coalesce(F.create_map(*pairs)[F.col("lang")], least)
    return scored.withColumns({"predicted": (F.col("score") >= 0.5).cast("int"), "toxic": F.col("score") >= least})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds of their ids."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_fold("doc_id", 5) == 0
    net = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "lang", "text"), net)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "toxic")
