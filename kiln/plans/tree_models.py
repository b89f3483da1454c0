"""Sentiment of sentences and phrases by a binary tree LSTM, and root-node evaluation.

A tree is a list of parent pointers, words first. Its words' vectors are attached in Spark; a word
without one gets zeros. The network (``operators.tree_lstm``) predicts one of five sentiments for every node and is
trained in mini-batches of trees. Fitted weights are saved, and loaded again before they score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import arrow_training as AT
from kiln.operators import training as TR
from kiln.operators.joins import broadcast_if_small
from kiln.operators.minibatches import train_in_order
from kiln.operators.tree_lstm import Forest, TreeLSTM
from kiln.plans.posts import VECTOR_WIDTH, valid_vectors
from kiln.plans.trees import aligned_sentences, embedding_table
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

N_CLASSES = 5


def with_word_vectors(trees: DataFrame, key: str, vectors: DataFrame) -> DataFrame:
    """``trees`` with ``leaves``, the vector of each of their ``words``; ``key`` names a tree."""
    cells = trees.select(key, F.posexplode("words").alias("_i", "word")).join(broadcast_if_small(vectors.select("word", "vector")), "word", "left")
    found = F.coalesce(F.col("vector").cast("array<float>"), F.array_repeat(F.lit(0.0).cast("float"), VECTOR_WIDTH))
    leaves = cells.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_i", found.alias("v")))).alias("_s"))
    return trees.join(leaves.select(key, F.transform("_s", lambda s: s["v"]).alias("leaves")), key)


def treebank_trees(spark: SparkSession, folder: str) -> DataFrame:
    """(split, tree, parents, node_labels 1..5 in node order, leaves) from the treebank's line files.
    Trees with another label are written to a quarantine table with a reason."""
    samples, _ = aligned_sentences(read_table(spark, folder, "tree_lines"))
    known = F.forall("labels", lambda x: x.between(1, N_CLASSES))
    samples.filter(~known).select("split", "line_no", F.lit("label").alias("reason")).write.parquet(new_work_dir(spark, "tree-quarantine"))
    # labels were shifted by 3 and rotated right by one (root label first); undo the rotation
    node_labels = F.concat(F.slice("labels", 2, F.size("labels") - 1), F.slice("labels", 1, 1))
    trees = samples.filter(known).select("split", F.xxhash64("split", "line_no").alias("tree"), "parents", node_labels.alias("node_labels"), "words")
    return with_word_vectors(trees, "tree", embedding_table(spark, folder).filter(F.col("word").isNotNull())).drop("words")


def _forest(batch: pa.RecordBatch) -> tuple[Forest, np.ndarray]:
    vectors = batch.column("leaves").flatten().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.asarray(batch.column("parents").value_lengths(), dtype=np.int64)
    return Forest.of(batch.column("parents").flatten().to_numpy().astype(np.int64), sizes), vectors.reshape(-1, VECTOR_WIDTH)


def fit_tree_model(train: DataFrame, path: str, epochs: int = 12, batch_size: int = 32, rate: float = 0.01, hidden: int = 32,
                   decay: float = 1e-4, seed: int = 0) -> None:
    """Trains on ``train`` (tree, parents, node_labels, leaves) and writes the weights, and the loss of
    every epoch, to ``path``."""
    spark, net = train.sparkSession, TreeLSTM(VECTOR_WIDTH, hidden, N_CLASSES)

    def update(state: tuple, batch: pa.RecordBatch) -> tuple[tuple, float, int]:
        w, solver, step = state
        loss, g, n = 0.0, np.zeros(len(w)), 0
        for part in AT.in_chunks([batch]):
            own = part.column("node_labels").flatten().to_numpy().astype(np.int64)
            more, grad = net.loss_grad(w, *_forest(part), own)
            loss, g, n = loss + more, g + grad, n + len(own)
        return (solver.update(w, g / n + decay * w, step), solver, step + 1), loss, n

    trees = TR.cached(train.select("tree", "parents", "node_labels", "leaves"))
    n_trees = trees.count()
    state, history = (net.start(seed), TR.Adam(lr=rate), 0), []
    for epoch in range(epochs):
        state, log = train_in_order(trees, "tree", batch_size, seed, epoch, update, state, n_rows=n_trees)
        history.append((epoch + 1, sum(loss for loss, _ in log) / max(sum(n for _, n in log), 1)))
    w = state[0]
    trees.unpersist()
    spark.createDataFrame(history, "epoch int, loss double").coalesce(1).write.parquet(f"{path}/history")
    spark.createDataFrame([(hidden, w.tolist())], "hidden int, weights array<double>").coalesce(1).write.parquet(f"{path}/model")


def load_tree_model(spark: SparkSession, path: str) -> tuple[TreeLSTM, np.ndarray]:
    row = spark.read.parquet(f"{path}/model").first()
    return TreeLSTM(VECTOR_WIDTH, row["hidden"], N_CLASSES), np.array(row["weights"])


def root_accuracy(trees: DataFrame, path: str) -> DataFrame:
    """(split, n, top1): how often the model at ``path`` is right about the roots of ``trees``."""
    net, w = load_tree_model(trees.sparkSession, path)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in AT.in_chunks(batches):
            forest, vectors = _forest(b)
            root = np.flatnonzero(b.column("parents").flatten().to_numpy() == 0)
            right = net.forward(w, forest, vectors)[0][root].argmax(axis=1) + 1 == b.column("node_labels").flatten().to_numpy()[root]
            yield pa.RecordBatch.from_arrays([b.column("split"), pa.array(right.astype(float))], ["split", "right"])

    judged = trees.select("split", "parents", "node_labels", "leaves").mapInArrow(judge, "split string, right double")
    return judged.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("right").alias("top1"))


def tree_sentiment(spark: SparkSession, folder: str, epochs: int = 12, work_dir: str | None = None) -> DataFrame:
    """Train on the treebank's train split and report how often the sentiment of whole sentences is right
    in the others (split, n, top1)."""
    path = work_dir or new_work_dir(spark, "tree-model")
    treebank_trees(spark, folder).write.parquet(f"{path}/trees")  # read by training and by judging
    trees = spark.read.parquet(f"{path}/trees")
    fit_tree_model(trees.filter("split = 'train'"), path, epochs)
    return root_accuracy(trees.filter("split <> 'train'"), path)


def _phrases(forest: Forest, words: list[str]) -> list[str]:
    """The words under every node, in sentence order."""
    under: list[list[int]] = [[] for _ in forest.left]
    for k, node in enumerate(forest.words.tolist()):
        under[node] = [k]
    for own in forest.levels:
        for node in own.tolist():
            under[node] = sorted(x for child in (forest.left[node], forest.right[node]) if child >= 0 for x in under[child])
    return [" ".join(words[k] for k in own) for own in under]


def phrase_sentiment(spark: SparkSession, folder: str, epochs: int = 12, work_dir: str | None = None) -> DataFrame:
    """(tree_id, node, phrase, predicted): the sentiment, from -2 to 2, of every phrase in the sentences that
    are not for training. ``node`` is its 1-based place among the tree's parent pointers."""
    path = work_dir or new_work_dir(spark, "phrase-model")
    rows = read_table(spark, folder, "sentence_trees").select("tree_id", F.col("tree_id").alias("tree"), "split", "parents", "labels", "words")
    trees = with_word_vectors(rows, "tree", valid_vectors(spark, folder))
    whole = (F.size("labels") == F.size("parents")) & F.forall("labels", lambda x: x.between(-2, 2))
    labelled = trees.filter((F.col("split") == "train") & whole).withColumn("node_labels", F.transform("labels", lambda x: x + 3))
    fit_tree_model(labelled, path, epochs)
    net, w = load_tree_model(spark, path)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in AT.in_chunks(batches):
            forest, vectors = _forest(b)
            sizes = np.diff(forest.first)
            predicted = net.forward(w, forest, vectors)[0].argmax(axis=1) - 2
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(b.column("tree_id").to_numpy(), sizes)), pa.array((np.arange(sizes.sum()) - np.repeat(forest.first[:-1], sizes) + 1).astype(np.int32)),
                pa.array(_phrases(forest, b.column("words").flatten().to_pylist()), pa.string()), pa.array(predicted.astype(np.int32)),
            ], ["tree_id", "node", "phrase", "predicted"])

    held = trees.filter("split <> 'train'").select("tree_id", "parents", "words", "leaves")
    return held.mapInArrow(score, "tree_id bigint, node int, phrase string, predicted int")


EVAL_TREE_ROOT_SQL = """
WITH roots AS (
  SELECT model, split, labels[1] AS label, scores[1:5] AS s FROM tree_outputs WHERE labels IS NOT NULL
)
SELECT model, split, count(*)::BIGINT AS n,
  avg(CASE WHEN len(list_filter(s, lambda x: isnan(x))) = 0 AND list_position(s, list_max(s)) = label THEN 1.0 ELSE 0.0 END) AS top1
FROM roots GROUP BY model, split
"""


def eval_tree_root(spark: SparkSession, folder: str) -> DataFrame:
    """Stored outputs of tree models judged at each tree's root, their first node (model, split,
    n, top1). Of equal scores the lower class counts; a root with a NaN score counts as wrong,
    and trees without labels are left out."""
    outputs = read_table(spark, folder, "tree_outputs").filter(F.col("labels").isNotNull())
    root = outputs.select("model", "split", F.slice("scores", 1, N_CLASSES).alias("s"), F.get("labels", F.lit(0)).alias("label"))
    right = ~A.has_nan("s") & (A.first_argmax("s") == F.col("label"))
    return root.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n"), F.avg(right.cast("double")).alias("top1"))
