from collections import Counter

import duckdb
import numpy as np
import pytest

from kiln.operators.tree_lstm import Forest, TreeLSTM
from kiln.plans import tree_models as TM
from tests.oracle import check


def test_stored_outputs_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        check(TM.eval_tree_root(spark, folder), folder, TM.EVAL_TREE_ROOT_SQL, ["model", "split"])


#: Made-up trees: ((a b) (c d)) with its phrases out of order, (a (b c)), and a single word.
PARENTS = np.array([7, 7, 5, 5, 6, 0, 6, 5, 4, 4, 5, 0][:7] + [5, 4, 4, 5, 0] + [0])
SIZES = np.array([7, 5, 1])


def test_children_and_heights():
    trees = Forest.of(PARENTS, SIZES)
    assert trees.left.tolist() == [-1, -1, -1, -1, 2, 6, 0, -1, -1, -1, 8, 7, -1]
    assert trees.right.tolist() == [-1, -1, -1, -1, 3, 4, 1, -1, -1, -1, 9, 10, -1]
    assert trees.words.tolist() == [0, 1, 2, 3, 7, 8, 9, 12] and [own.tolist() for own in trees.levels] == [[4, 6, 10], [5, 11]]


def test_tree_gradient_equals_differences():
    net, draw, trees = TreeLSTM(3, 4, 5), np.random.default_rng(0), Forest.of(PARENTS, SIZES)
    w, x, y = net.start(1), draw.normal(size=(8, 3)), draw.integers(1, 6, 13)
    g = net.loss_grad(w, trees, x, y)[1]
    differences = [(net.loss_grad(w + e, trees, x, y)[0] - net.loss_grad(w - e, trees, x, y)[0]) / 2e-6 for e in np.eye(len(w)) * 1e-6]
    np.testing.assert_allclose(g, differences, atol=1e-7)


def test_a_phrase_depends_only_on_what_is_under_it():
    net, draw = TreeLSTM(3, 4, 5), np.random.default_rng(0)
    w, x = net.start(1), draw.normal(size=(8, 3))
    whole = net.forward(w, Forest.of(PARENTS, SIZES), x)[0]
    alone = net.forward(w, Forest.of(np.array([3, 3, 0]), np.array([3])), x[5:7])[0]
    np.testing.assert_allclose(whole[[8, 9, 10]], alone)


def test_sentences_are_judged_at_their_roots(spark, sf001, tmp_path):
    """The stored treebank's sentiments are random, so only the fit to the training trees shows."""
    got = {(r.split, r.n, r.top1) for r in TM.tree_sentiment(spark, sf001, work_dir=str(tmp_path / "m")).collect()}
    losses = [r.loss for r in spark.read.parquet(str(tmp_path / "m" / "history")).orderBy("epoch").collect()]
    assert losses[-1] < losses[0] and len(losses) == 12
    net, w = TM.load_tree_model(spark, str(tmp_path / "m"))
    right = {}
    for r in TM.treebank_trees(spark, sf001).filter("split <> 'train'").collect():
        scores = net.forward(w, Forest.of(np.array(r.parents), np.array([len(r.parents)])), np.array(r.leaves))[0]
        root = list(r.parents).index(0)
        right.setdefault(r.split, []).append(scores[root].argmax() + 1 == r.node_labels[root])
    assert got == {(s, len(own), np.mean(own)) for s, own in right.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_are_judged_better_than_by_their_commonest_sentiment(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    trees = duckdb.sql(f"SELECT tree_id, parents, labels, words FROM read_parquet('{folder}/sentence_trees.parquet') WHERE split <> 'train'").fetchall()
    got = {(r.tree_id, r.node): r for r in TM.phrase_sentiment(spark, folder, work_dir=str(tmp_path / "m")).collect()}
    right, labels = 0, Counter()
    for tree, parents, own, words in trees:
        under = [{k} if k < len(words) else set() for k in range(len(parents))]
        for k in range(len(words)):  # every word belongs to all nodes above it
            node = parents[k]
            while node:
                under[node - 1].add(k)
                node = parents[node - 1]
        for node, ks in enumerate(under, 1):
            r = got.pop((tree, node))
            assert r.phrase == " ".join(words[k] for k in sorted(ks)) and -2 <= r.predicted <= 2
            if len(ks) > 1 and len(own) == len(parents):
                labels[own[node - 1]] += 1
                right += r.predicted == own[node - 1]
    assert not got and right > max(labels.values())


def test_smaller_batches_of_trees_take_no_more_jobs(spark, tmp_path):
    leaf = [float(k % 3) for k in range(TM.VECTOR_WIDTH)]
    trees = spark.createDataFrame([(k, [3, 3, 0], [1, 2, 3], [leaf, leaf]) for k in range(40)],
                                  "tree long, parents array<int>, node_labels array<int>, leaves array<array<float>>")
    jobs = []
    for size in (40, 4):
        spark.sparkContext.setJobGroup(f"trees-{size}", "")
        TM.fit_tree_model(trees, str(tmp_path / str(size)), epochs=1, batch_size=size)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees-{size}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 1
