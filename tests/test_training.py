import numpy as np
from pyspark.sql import functions as F

from kiln.operators import training as TR
from kiln.operators.minibatches import steps
from kiln.plans import training as P
from kiln.plans.minibatch import HiddenLayerNet, train_minibatches
from tests.brute_math import labelled_samples, softmax_loss_grad


def _matrix(rows, value="weight"):
    w = np.zeros((10, 11))
    for r in rows:
        w[r["class"] - 1, r["feature"]] = r[value]
    return w


def test_gradient_step_matches_numpy(spark, sf001):
    _, x, y = labelled_samples(sf001)
    loss, g = softmax_loss_grad(np.zeros((10, 11)), x, y)
    rows = P.gradient_step(spark, sf001).collect()
    assert len(rows) == 110
    np.testing.assert_allclose(_matrix(rows, "grad"), g, atol=1e-12)
    assert abs(rows[0]["loss"] - loss) < 1e-12


def test_gradient_is_partition_independent(spark, sf001):
    model = TR.LinearSoftmax(10, 10)
    data = P.samples(spark, sf001)
    w = np.random.default_rng(0).normal(size=(10, 11))
    l1, g1 = model.loss_and_gradient(data.repartition(1), w)
    l2, g2 = model.loss_and_gradient(data.repartition(7, "pred_id"), w)
    assert abs(l1 - l2) < 1e-12
    np.testing.assert_allclose(g1, g2, atol=1e-12)


def test_sgd_momentum_matches_numpy(spark, sf001):
    _, x, y = labelled_samples(sf001)
    w = np.zeros((10, 11))
    v = None
    for n in range(4):
        _, g = softmax_loss_grad(w, x, y)
        g = g + 0.01 * w
        v = g.copy() if v is None else 0.9 * v + (1 - 0.9) * g
        w = w - (0.1 / (1 + n * 0.01)) * v
    rows = P.sgd_weights(spark, sf001, steps=4, lr=0.1, lr_decay=0.01, weight_decay=0.01, momentum=0.9).collect()
    np.testing.assert_allclose(_matrix(rows), w, atol=1e-10)


def test_adam_matches_numpy(spark, sf001):
    _, x, y = labelled_samples(sf001)
    w = np.zeros((10, 11)); m = np.zeros_like(w); s = np.zeros_like(w)
    for t in (1, 2):
        _, g = softmax_loss_grad(w, x, y)
        m = 0.9 * m + 0.1 * g
        s = 0.999 * s + 0.001 * g * g
        w = w - 1e-3 * np.sqrt(1 - 0.999**t) / (1 - 0.9**t) * m / (np.sqrt(s) + 1e-8)
    np.testing.assert_allclose(_matrix(P.adam_weights(spark, sf001).collect()), w, atol=1e-12)


def test_regularized_matches_numpy(spark, sf001):
    _, x, y = labelled_samples(sf001)
    w = np.zeros((10, 11))
    for _ in range(5):
        _, g = softmax_loss_grad(w, x, y)
        g = g + 0.001 * np.sign(w) + 0.01 * w
        w = w - 0.1 * g
    np.testing.assert_allclose(_matrix(P.regularized_weights(spark, sf001).collect()), w, atol=1e-10)


def test_resume_equals_unbroken(spark, sf001):
    _, x, y = labelled_samples(sf001)
    w = np.zeros((10, 11))
    for _ in range(6):
        _, g = softmax_loss_grad(w, x, y)
        w = w - 0.1 * g
    np.testing.assert_allclose(_matrix(P.resumed_weights(spark, sf001).collect()), w, atol=1e-10)


def test_lbfgs_reaches_least_squares(spark, sf001):
    _, x, y = labelled_samples(sf001)
    xb = np.hstack([np.ones((len(x), 1)), x])
    exact, *_ = np.linalg.lstsq(xb, y.astype(float), rcond=None)
    best = np.mean((xb @ exact - y) ** 2)
    rows = sorted(P.least_squares_lbfgs(spark, sf001).collect(), key=lambda r: r["feature"])
    coef = np.array([r["coef"] for r in rows])
    assert np.max(np.abs(coef - exact)) < 1e-3
    assert rows[0]["loss"] <= best * (1 + 1e-6)


def test_class_accuracy_report_matches_numpy(spark, sf001):
    ids, x, y = labelled_samples(sf001)
    tr = ids % 5 != 0
    w = np.zeros((10, 11))
    for _ in range(3):
        _, g = softmax_loss_grad(w, x[tr], y[tr])
        w = w - 0.1 * g
    xh, yh = x[~tr], y[~tr]
    z = np.hstack([np.ones((len(xh), 1)), xh]) @ w.T
    out = {r["label"]: r for r in P.class_accuracy_report(spark, sf001).collect()}
    for lab in np.unique(yh):
        sel = yh == lab
        zs = z[sel]
        top1 = np.mean(np.argmax(zs, axis=1) + 1 == lab)
        beats = ((zs > zs[:, [lab - 1]]) | ((zs == zs[:, [lab - 1]]) & (np.arange(10) < lab - 1))).sum(axis=1)
        m = zs.max(axis=1)
        lse = m + np.log(np.exp(zs - m[:, None]).sum(axis=1))
        r = out[int(lab)]
        assert r["n"] == sel.sum()
        assert abs(r["top1"] - top1) < 1e-12
        assert abs(r["top5"] - np.mean(beats < 5)) < 1e-12
        assert abs(r["loss"] - np.mean(lse - zs[:, lab - 1])) < 1e-9


def test_every_solver_lowers_the_loss(spark, sf001):
    _, x, y = labelled_samples(sf001)
    start, _ = softmax_loss_grad(np.zeros((10, 11)), x, y)
    rows = {r["solver"]: r["loss"] for r in P.solver_comparison(spark, sf001, steps=3).collect()}
    assert set(rows) == {"sgd", "adagrad", "rmsprop", "adadelta", "adam", "adamax"}
    assert all(v < start for v in rows.values())
    w = np.zeros((10, 11)); s = np.zeros_like(w)
    for _ in range(3):
        _, g = softmax_loss_grad(w, x, y)
        s = 0.99 * s + 0.01 * g * g
        w = w - 1e-2 * g / (np.sqrt(s) + 1e-8)
    assert abs(rows["rmsprop"] - softmax_loss_grad(w, x, y)[0]) < 1e-10


def test_schedules_set_the_rate_of_each_step(spark, sf001):
    rows = P.scheduled_training(spark, sf001).collect()
    rates = {name: [r.rate for r in rows if r.schedule == name] for name in ("poly", "regimes", "plateau")}
    np.testing.assert_allclose(rates["poly"], [2 * (1 - t / 20) ** 0.5 for t in range(20)])
    assert rates["regimes"] == [2.0] * 5 + [1.0] * 7 + [0.2] * 8
    losses = [r.loss for r in rows if r.schedule == "plateau"]
    rate, best, wait = 2.0, float("inf"), 0
    for t in range(20):
        if t and losses[t - 1] < best - 0.02:
            best, wait = losses[t - 1], 0
        elif t:
            rate, wait = (rate / 2, 0) if wait >= 2 else (rate, wait)
            wait += 1
        assert rates["plateau"][t] == rate


def test_hidden_layer_gradient_equals_differences():
    net, draw = HiddenLayerNet(3, 4, 3), np.random.default_rng(2)
    w, x, y = net.start(1), draw.normal(size=(7, 3)), draw.integers(1, 4, 7)
    kept = draw.random((7, 4)) >= 0.5

    def whole(w):
        mean, squares = net.moments(w, x) / 7
        parts = [net.sums(w, x[own], y[own], kept[own], mean, squares - mean**2) for own in (slice(3), slice(3, 7))]
        return sum(p[0] for p in parts) / 7, net.merge(w, sum(p[1] for p in parts), 7, squares - mean**2)

    g = whole(w)[1]
    for k in range(len(w)):
        step = np.eye(len(w))[k] * 1e-6
        assert abs((whole(w + step)[0] - whole(w - step)[0]) / 2e-6 - g[k]) < 1e-5


def _cached_rows_read(df):
    """Rows that reading ``df`` took from the cache, by Spark's own count."""
    df.collect()
    todo, read = [df._jdf.queryExecution().executedPlan().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if "QueryStage" in name:
            todo.append(node.plan())
        if "InMemoryTableScan" in name:
            read += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return read


def test_a_step_reads_its_own_rows(spark):
    rows = spark.range(5000).select("id", F.array_repeat(F.col("id").cast("double"), 20).alias("x"))
    ids, order = [], []
    for batch in steps(rows, "id", 64, 1, 0, partitions=8):
        own = [r.id for r in batch.collect()]
        assert 0 < _cached_rows_read(batch.select("x")) <= 64
        ids += own
        order.append(len(own))
    assert sorted(ids) == list(range(5000)) and order == [64] * 78 + [8]
    again = [{r.id for r in batch.collect()} for batch in steps(rows.repartition(3), "id", 2000, 1, 0, partitions=5)]
    other = [{r.id for r in batch.collect()} for batch in steps(rows, "id", 2000, 1, 1)]
    assert set(ids[:1984]) < again[0] and set(ids[4032:]) < again[2]  # the same order, cut elsewhere
    assert again != other and list(map(len, other)) == [2000, 2000, 1000]
    assert list(steps(rows.limit(0), "id", 64, 1, 0)) == []


def test_minibatch_weights_do_not_depend_on_partitions(spark, sf0001, tmp_path):
    weights = []
    for n in (1, 8):
        train_minibatches(spark, sf0001, epochs=2, partitions=n, work_dir=str(tmp_path / str(n)))
        model = spark.read.parquet(str(tmp_path / str(n) / "model")).first()
        weights.append(np.concatenate([model.weights, model.mean, model["var"]]))
    np.testing.assert_allclose(*weights, atol=1e-9)


def test_minibatches_learn(spark, sf001, tmp_path):
    rows = train_minibatches(spark, sf001, work_dir=str(tmp_path / "w")).collect()
    data = P.samples(spark, sf001).collect()
    n, held = sum(r.pred_id % 5 != 0 for r in data), [r.label for r in data if r.pred_id % 5 == 0]
    assert all((r.steps, r.n_train) == (-(-n // 128), n) for r in rows)
    assert rows[-1].val_top1 > max(held.count(c) for c in set(held)) / len(held)
    assert spark.read.parquet(str(tmp_path / "w" / "history")).count() == sum(r.steps for r in rows)


def test_smaller_batches_take_no_more_jobs(spark, sf0001, tmp_path):
    jobs = []
    for size in (64, 4):
        spark.sparkContext.setJobGroup(f"batches-{size}", "")
        report = train_minibatches(spark, sf0001, batch_size=size, epochs=1, work_dir=str(tmp_path / str(size))).collect()
        jobs.append((report[0].steps, len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"batches-{size}"))))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1][0] > jobs[0][0] and jobs[1][1] <= jobs[0][1] + 1
