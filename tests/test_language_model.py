import time
import tracemalloc
from collections import Counter

import numpy as np

from kiln.plans import language_model as LM
from tests import brute_text as R


def test_gradient_matches_finite_differences():
    m = LM.ElmanLM(7, 3)
    w = m.init(1) + np.random.default_rng(0).normal(size=sum(m.sizes)) * 0.1
    inp = [np.array([1, 2, 3]), np.array([4, 5]), np.array([6])]
    tgt = [np.array([2, 3, 0]), np.array([5, 1]), np.array([2])]
    _, g, n = m.loss_grad(w, inp, tgt)
    num = np.array([(m.loss_grad(w + e, inp, tgt)[0] - m.loss_grad(w - e, inp, tgt)[0]) / 2e-6
                    for e in np.eye(len(w)) * 1e-6])
    assert n == 6 and np.abs(num - g).max() < 1e-6


def test_beats_unigram_frequencies(spark, sf001):
    counts, index = R.dictionary(sf001)
    k = len(index)
    seen = Counter(index.get(t, k) for ts in R.corpus_tokens(sf001, "train.txt").values() for t in ts)
    val = [index.get(t, k) for ts in R.corpus_tokens(sf001, "val.txt").values() for t in ts[1:]]
    base = -np.mean([np.log((seen[i] + 1) / (seen.total() + k + 1)) for i in val])  # ids never seen count as well
    r = LM.language_model(spark, sf001).collect()[0]
    assert r["n_tokens"] == len(val)
    assert r["loss"] < base


def test_many_sentences_are_not_scored_against_the_whole_dictionary_at_once():
    m = LM.ElmanLM(4001, 4)
    sentences = [np.array([1, 2, 3])] * 2000
    tracemalloc.start()
    m.loss_grad(m.init(1), sentences, sentences)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2000 * 4001 * 8  # the scores of one word of each sentence


def test_single_precision_is_faster_and_gives_the_same_gradient():
    draw = np.random.default_rng(0)
    sentences = [draw.integers(0, 4001, 12) for _ in range(256)]
    took, found = {}, {}
    for dtype in (np.float64, np.float32):
        m = LM.ElmanLM(4001, 32, dtype)
        w = m.init(1)
        for _ in range(3):
            began = time.process_time()
            found[dtype] = m.loss_grad(w, sentences, sentences)
            took[dtype] = min(took.get(dtype, np.inf), time.process_time() - began)
    assert abs(found[np.float32][0] / found[np.float64][0] - 1) < 1e-6
    np.testing.assert_allclose(found[np.float32][1], found[np.float64][1], atol=1e-3)
    assert took[np.float32] < took[np.float64]
