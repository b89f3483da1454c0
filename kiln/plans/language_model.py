"""A next-word recurrent language model over the sentence corpus, and greedy generation.

Samples are the (input ids, target ids) pairs of ``plans.text`` through the training-file
dictionary (unknown tokens take the id k, the number of kept words). The model is an
Elman network: h_t = tanh(E[x_t] + U h_(t-1) + b), output W h_t + c, log-softmax over the
k + 1 ids. Each full-batch step is one pass of Arrow partial sums (back-propagation through
time inside the tasks); the output bias starts at the log of the training unigram
frequencies, so training starts from the frequency model and improves on it. The loss of
every step goes to a history table; weights and solver state are checkpointed each epoch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import arrow_training as AT
from kiln.operators import checkpoints as CP
from kiln.operators import training as TR
from kiln.operators import vocab as V
from kiln.plans import text as TXP
from kiln.session import new_work_dir
from kiln.sources.tables import read_table


#: Tokens that are scored against the whole dictionary at once.
TOKENS_AT_ONCE = 128


class ElmanLM:
    """The maths of the network. The output layer, which is the widest by far, is trained in ``dtype``;
    everything else, and sums over tokens, are in double precision."""

    def __init__(self, vocab: int, hidden: int = 32, dtype: type = np.float64):
        self.v, self.h, self.dtype = vocab, hidden, dtype
        self.sizes = [vocab * hidden, hidden * hidden, hidden, vocab * hidden, vocab]

    def init(self, seed: int = 0, log_freq: np.ndarray | None = None) -> np.ndarray:
        rng = np.random.default_rng(seed)
        b = 1.0 / np.sqrt(self.h)
        parts = [rng.uniform(-b, b, s) for s in self.sizes]
        parts[2] = np.zeros(self.h)
        parts[4] = log_freq if log_freq is not None else np.zeros(self.v)
        return np.concatenate(parts)

    def split(self, w):
        out, i = [], 0
        for s in self.sizes:
            out.append(w[i:i + s])
            i += s
        E, U, b, W, c = out
        return E.reshape(self.v, self.h), U.reshape(self.h, self.h), b, W.reshape(self.v, self.h), c

    def _pad(self, seqs):
        n = len(seqs)
        L = max((len(s) for s in seqs), default=0)
        ids = np.zeros((n, L), dtype=np.int64)
        mask = np.zeros((n, L), dtype=bool)
        for i, s in enumerate(seqs):
            ids[i, :len(s)] = s
            mask[i, :len(s)] = True
        return ids, mask

    def forward(self, w, inputs):
        E, U, b, W, c = self.split(w)
        ids, mask = self._pad(inputs)
        n, L = ids.shape
        hs = np.zeros((L + 1, n, self.h))
        for t in range(L):
            own = np.flatnonzero(mask[:, t])  # few sequences are as long as the longest
            hs[t + 1] = hs[t]
            hs[t + 1, own] = np.tanh(E[ids[own, t]] + hs[t, own] @ U.T + b)
        return hs, ids, mask

    def logits(self, w, h):
        _, _, _, W, c = self.split(w)
        return h @ W.T + c

    def loss_grad(self, w, inputs, targets):
        E, U, b, W, c = self.split(w)
        hs, ids, mask = self.forward(w, inputs)
        tg, _ = self._pad(targets)
        n, L = ids.shape
        dE, dW, dc = np.zeros_like(E), np.zeros_like(W), np.zeros_like(c)
        loss = 0.0
        # the output layer sees only real tokens, and so few at once that they stay in the CPU's cache
        step, row = np.nonzero(mask.T)
        dh_out = np.zeros((len(step), self.h))
        out = np.hstack([W, c[:, None]]).astype(self.dtype)  # the bias is the weight of a state that is always 1
        states = np.hstack([hs[step + 1, row], np.ones((len(step), 1))]).astype(self.dtype)
        wanted = tg[row, step]
        for at in range(0, len(step), TOKENS_AT_ONCE):
            h, y = states[at: at + TOKENS_AT_ONCE], wanted[at: at + TOKENS_AT_ONCE]
            k = np.arange(len(y))
            p = h @ out.T
            p -= p.max(axis=1, keepdims=True)
            right = p[k, y]
            np.exp(p, out=p)
            total = p.sum(axis=1)
            loss += float((np.log(total) - right).sum(dtype=np.float64))
            p[k, y] -= total  # all of p is still to be divided by total: cheaper where there are fewer columns
            d = p.T @ (h / total[:, None])
            dW += d[:, :-1]
            dc += d[:, -1]
            dh_out[at: at + len(y)] = (p @ out)[:, :-1] / total[:, None]
        dh_next, da = np.zeros((n, self.h)), np.zeros((len(step), self.h))
        first = np.searchsorted(step, np.arange(L + 1))
        for t in reversed(range(L)):
            now = slice(first[t], first[t + 1])
            da[now] = (dh_out[now] + dh_next[row[now]]) * (1 - hs[t + 1, row[now]] ** 2)
            dh_next[row[now]] = da[now] @ U
        dU, db = da.T @ hs[step, row], da.sum(axis=0)
        if len(step):
            words = ids[row, step]
            order = np.argsort(words, kind="stable")
            seen, starts = np.unique(words[order], return_index=True)
            dE[seen] = np.add.reduceat(da[order], starts)
        grad = np.concatenate([dE.reshape(-1), dU.reshape(-1), db, dW.reshape(-1), dc])
        return loss, grad, int(mask.sum())

    def next_ids(self, w, inputs):
        hs, ids, mask = self.forward(w, inputs)
        return self.logits(w, hs[-1]).argmax(axis=1)


def _pairs_by_file(spark, folder, kept, k):
    """(line_id, pos, file, input, target) for every corpus file, ids from the ``k`` words ``kept``."""
    ids = V.lookup_ids(TXP.sentence_tokens(spark, folder), ["line_id", "pos"], "tokens", kept, unknown_id=k)
    files = read_table(spark, folder, "corpus_lines").select("line_id", "file")
    n = F.size("ids") - 1
    return ids.join(files, "line_id").select(
        "line_id", "pos", "file", F.slice("ids", 1, n).alias("input"), F.slice("ids", 2, n).alias("target")
    )


def _lists(b, name):
    ends = np.cumsum(np.asarray(b.column(name).value_lengths()))
    return np.split(b.column(name).flatten().to_numpy().astype(np.int64), ends[:-1])


def train_language_model(spark: SparkSession, folder: str, vocab_size: int = 4000, hidden: int = 32, epochs: int = 8,
                         lr: float = 0.01, work_dir: str | None = None):
    work = work_dir or new_work_dir(spark, "language-model")
    V.save_dictionary(TXP.corpus_dictionary(spark, folder, vocab_size), f"{work}/dictionary")
    kept = V.load_dictionary(spark, f"{work}/dictionary").filter("kept")
    k = kept.count()
    model = ElmanLM(k + 1, hidden, np.float32)
    pairs = TR.cached_evenly(_pairs_by_file(spark, folder, kept, k))
    train = pairs.filter(F.col("file") == "train.txt").select("input", "target")
    freq = train.select(F.explode("target").alias("t")).groupBy("t").count().collect()
    counts = np.ones(k + 1)
    for r in freq:
        counts[r["t"]] += r["count"]
    log_freq = np.log(counts / counts.sum())
    w = model.init(0, log_freq)
    solver = TR.Adam(lr=lr)

    history = []
    for e in range(epochs):
        loss, g, n = _sums(train, model.loss_grad, w)
        w = solver.update(w, g / max(n, 1), e)
        history.append(("lm", e + 1, loss / max(n, 1), solver.rate(e)))
        CP.save_checkpoint(spark, f"{work}/checkpoint", e + 1, w, solver)
    spark.createDataFrame(history, "run string, step bigint, loss double, rate double").coalesce(1) \
        .write.mode("append").parquet(f"{work}/history")
    return model, w, pairs, log_freq


def _sums(df: DataFrame, fn, w):
    """Arrow partial sums where the columns are variable-length id arrays."""
    return AT.record_sums(df, lambda wv, b: fn(wv, _lists(b, "input"), _lists(b, "target")), w)


def language_model(spark: SparkSession, folder: str, epochs: int = 8, work_dir: str | None = None) -> DataFrame:
    """Train on train.txt and report the mean negative log-probability per target token on
    val.txt (file, n_tokens, loss)."""
    model, w, pairs, _ = train_language_model(spark, folder, epochs=epochs, work_dir=work_dir)
    try:
        val = pairs.filter(F.col("file") == "val.txt").select("input", "target")
        loss, _, n = _sums(val, lambda wv, i, t: model.loss_grad(wv, i, t), w)
    finally:
        pairs.unpersist()
    return spark.createDataFrame([("val.txt", int(n), loss / n if n else None)], "file string, n_tokens bigint, loss double")


def generate(spark: SparkSession, folder: str, prompt_len: int = 3, n_words: int = 5, epochs: int = 8) -> DataFrame:
    """Continue the first ``prompt_len`` tokens of every val.txt sentence, or all it has, greedily
    by ``n_words`` words with the trained model (line_id, pos, prompt, generated)."""
    work = new_work_dir(spark, "generate")
    model, w, pairs, _ = train_language_model(spark, folder, epochs=epochs, work_dir=work)
    words = V.load_dictionary(spark, f"{work}/dictionary").filter("kept").select("word", "index").collect()
    names = {r["index"]: r["word"] for r in words}
    bw = spark.sparkContext.broadcast(w)
    bnames = spark.sparkContext.broadcast(names)
    prompts = pairs.filter(F.col("file") == "val.txt") \
        .select("line_id", "pos", F.slice("input", 1, prompt_len).alias("prompt"))

    def run(it):
        for pdf in it:
            if pdf.empty:
                continue
            seqs = [list(p) for p in pdf["prompt"]]
            out = [[] for _ in seqs]
            for _ in range(n_words):
                nxt = model.next_ids(bw.value, [np.asarray(s, dtype=np.int64) for s in seqs])
                for i, t in enumerate(nxt):
                    seqs[i].append(int(t))
                    out[i].append(bnames.value.get(int(t)))
            yield pd.DataFrame({"line_id": pdf["line_id"], "pos": pdf["pos"],
                                "prompt": [[bnames.value.get(int(t)) for t in p] for p in pdf["prompt"]],
                                "generated": out})

    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("prompt", T.ArrayType(T.StringType())),
                           T.StructField("generated", T.ArrayType(T.StringType()))])
    prompts.mapInPandas(run, schema).write.parquet(f"{work}/generated")
    pairs.unpersist()
    return spark.read.parquet(f"{work}/generated")


def sequence_tagger(spark: SparkSession, folder: str, size: int = 8, stride: int = 4, hidden: int = 16,
                    epochs: int = 30, lr: float = 0.05, p: float = 0.8, seed: int = 13) -> DataFrame:
    """Tag every step of each user's rating windows with its rating, reading the ratings
    before it: a recurrent tagger over (start, r_1, ..., r_(n-1)) predicting (r_1, ..., r_n).
    Users are split by a seeded hash (about ``p`` train); returns held-out n_steps, the
    tagger's per-step accuracy and that of always tagging the most common training rating."""
    from kiln.functions.random import uniform
    from kiln.plans.ratings import sequence_windows

    wins = sequence_windows(spark, folder, size, stride)
    side = uniform(seed, "tagger-split", "user_id") < p
    rows = wins.select(
        side.alias("train"),
        F.concat(F.array(F.lit(0)), F.slice("ratings", 1, size - 1)).alias("input"),
        F.col("ratings").alias("target"),
    )
    rows = TR.cached_evenly(rows)
    model = ElmanLM(6, hidden)
    try:
        train = rows.filter("train").select("input", "target")
        counts = {r["t"]: r["count"] for r in train.select(F.explode("target").alias("t")).groupBy("t").count().collect()}
        freq = np.ones(6)
        for t, c in counts.items():
            freq[t] += c
        w = model.init(seed, np.log(freq / freq.sum()))
        solver = TR.Adam(lr=lr)
        for e in range(epochs):
            _, g, n = _sums(train, lambda wv, i, t: model.loss_grad(wv, i, t), w)
            w = solver.update(w, g / max(n, 1), e)
        majority = max(counts, key=counts.get) if counts else 1
        bw = spark.sparkContext.broadcast(w)

        def run(it):
            for pdf in it:
                if pdf.empty:
                    continue
                inputs = [np.asarray(a, dtype=np.int64) for a in pdf["input"]]
                hs, ids, mask = model.forward(bw.value, inputs)
                hits = base = steps = 0
                for t, tg in enumerate(np.stack([np.asarray(a) for a in pdf["target"]]).T):
                    pred = model.logits(bw.value, hs[t + 1]).argmax(axis=1)
                    hits += int((pred == tg).sum())
                    base += int((tg == majority).sum())
                    steps += len(tg)
                yield pd.DataFrame({"steps": [steps], "hits": [hits], "base": [base]})

        held = rows.filter(~F.col("train")).select("input", "target")
        agg = held.mapInPandas(run, "steps long, hits long, base long").agg(
            F.sum("steps").alias("n"), F.sum("hits").alias("h"), F.sum("base").alias("b")).collect()[0]
    finally:
        rows.unpersist()
    n = agg["n"] or 0
    return spark.createDataFrame(
        [(int(n), (agg["h"] / n) if n else None, (agg["b"] / n) if n else None)],
        "n_steps bigint, accuracy double, majority_accuracy double",
    )
