import random

import numpy as np
import pyarrow as pa

from kiln.llm._words import split_words, text_buffers
from kiln.llm.toxicity import WIDTHS, Net, _embed, _gradients, _pool, buckets, calibrate, document_toxicity, fit_toxicity, score_toxicity


def made_up(n=240, seed=2):
    """Invented texts; toxic ones hold a made-up bad word with one of many endings."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 80))]
        toxic = i % 3 == 0
        if toxic:
            words[draw.randrange(len(words))] = "grumbo" + draw.choice("abcdefgh")
        rows.append((i, " ".join(words), draw.choice(("aa", "bb")), int(toxic)))
    return rows


def net_and_words(texts):
    words = split_words(*text_buffers(pa.array(texts)))
    net = Net.new()
    net.table *= 20
    return net, words


def test_pooling_equals_every_window():
    texts = ["a b c d", "", "a", "b a", "c c c a b"]
    net, words = net_and_words(texts)
    x = _embed(net, buckets(words))
    features, _ = _pool(net, x, words.first)
    for t in range(len(texts)):
        own, expected = x[words.first[t]: words.first[t + 1]], []
        for w in WIDTHS:
            answers = [own[k: k + w].ravel() @ net.filters[w] for k in range(len(own) - w + 1)]
            expected += np.maximum(np.max(answers, axis=0), 0).tolist() if answers else [0.0] * WIDTHS[w]
        assert np.allclose(features[t], expected, atol=1e-5)


def test_gradients_equal_differences():
    net, words = net_and_words(["a b c d e", "b a", "c c d a b"])
    for p in net.parameters():
        p += 0.05 if p.ndim == 1 else 0
    rows, labels, weight = buckets(words), np.array([1, 0, 1], np.float32), np.ones(3)

    def loss():
        z = _pool(net, _embed(net, rows), words.first)[0].astype(float) @ net.out + net.shift[0]
        return np.mean(np.log1p(np.exp(-z * (2 * labels - 1))))

    grads = _gradients(net, rows, words.first, labels, weight)
    touched = np.zeros_like(net.table)
    np.add.at(touched, grads[0][0], grads[0][1])
    for p, g in zip(net.parameters(), [touched, *grads[1:]]):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = p[at], 1e-2
        p[at] = old + step
        up = loss()
        p[at] = old - step
        down = loss()
        p[at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 0.03 * abs(g[at]) + 1e-4


def test_thresholds_by_language():
    score = np.array([0.1, 0.2, 0.3, 0.4] * 10)
    labels = np.array([0, 0, 1, 1] * 10)
    assert calibrate(score, labels, ["aa"] * 36 + ["bb"] * 4, least=10) == {"aa": 0.25}


def test_learns_and_handles_odd_rows(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, x) for i, t, x, _ in rows], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows] + [(0, 0), (None, 1), (9999, 1), (1, None)], "doc_id bigint, toxic int")
    net = fit_toxicity(docs, labels)
    fresh = made_up(seed=5)
    df = spark.createDataFrame([(t, y, 7) for _, t, _, y in fresh], "text string, truth int, score int")
    got = score_toxicity(df, net).collect()
    assert sum(r.predicted == r.truth for r in got) >= 0.95 * len(fresh)
    odd = spark.createDataFrame([(None, "aa"), ("", None), ("?", "zz"), ("w1 " * 50_000, "aa"), ("w1 " * 50_000, "aa")], "text string, lang string")
    scores = [r.score for r in score_toxicity(odd, net).collect()]
    assert all(0 <= s <= 1 for s in scores) and len(set(scores[:3])) == 1 and scores[3] == scores[4]
    assert score_toxicity(odd.limit(0), net).collect() == []
    unfitted = fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(odd, unfitted).collect()} == {0.5}


def test_every_labelled_text_is_learned_from(spark):
    # invented texts: one bad word is in a thousandth of them, which no small sample would hold often enough
    docs = spark.range(12_000).selectExpr("id AS doc_id", "CASE WHEN id % 1000 = 7 THEN 'rare zorgle here' WHEN id % 2 = 1 THEN 'some grumbo here' ELSE concat('some word', id % 50, ' here') END AS text")
    net = fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    texts = spark.createDataFrame([("a zorgle",), ("a grumbo",), ("a word3",)], "text string")
    assert [r.predicted for r in score_toxicity(texts, net).collect()] == [1, 1, 0]


def test_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/labels.parquet").selectExpr("doc_id", "toxic as truth")
    rows = document_toxicity(spark, sf01).join(truth, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.truth == 1]
    assert len(caught) > 50 and np.mean(caught) > 0.85
    assert np.mean([r.predicted for r in rows if r.truth == 0]) < 0.03
