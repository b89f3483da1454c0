"""One model with two inputs and two outputs: stored scores and image colour give a class and
several yes-or-no targets. Both outputs share a hidden layer and are learned together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import _layers as NN
from kiln.operators import arrow_training as AT
from kiln.operators import images as IM
from kiln.operators import training as TR
from kiln.plans.images import valid_images
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

N_SCORES = 10
N_COLOURS = 3
N_TARGETS = 10


def mean_colours(images: DataFrame) -> DataFrame:
    """(image_id, colour): the mean of each stored channel; grey images repeat theirs."""
    means = IM.per_image(images, lambda x: x.mean(axis=(0, 1), dtype=np.float64))
    colour = F.when(F.col("channels") == 1, F.array_repeat(F.col("data")[0], N_COLOURS)).otherwise(F.col("data"))
    return means.select("image_id", colour.alias("colour"))


def scored_colours(spark: SparkSession, folder: str) -> DataFrame:
    """(example_id, x, label, targets) for predictions with a usable label, ten real scores, ten
    targets and a valid image; ``x`` is the scores followed by the image's colour."""
    full = lambda name, n: (F.size(name) == n) & ~F.exists(name, lambda v: v.isNull() | F.isnan(v))
    stored = read_table(spark, folder, "predictions").select("example_id", "scores", "label", "targets")
    usable = stored.filter(F.col("label").between(1, N_SCORES) & full("scores", N_SCORES) & full("targets", N_TARGETS))
    rows = usable.join(mean_colours(valid_images(spark, folder)), F.col("example_id") == F.col("image_id"))
    return rows.select("example_id", F.concat("scores", F.col("colour").cast("array<double>")).alias("x"), "label", "targets")


def joint_loss(net: NN.Network, w: np.ndarray, x: np.ndarray, label: np.ndarray, targets: np.ndarray):
    """(loss sum, gradient sum, rows): negative log-likelihood of the class plus the mean binary
    cross-entropy of the targets."""
    out = net.forward(w, x)
    scores, marks = out[:, :N_SCORES], out[:, N_SCORES:]
    top = scores.max(axis=1, keepdims=True)
    log_p = scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
    own = np.eye(N_SCORES)[label.astype(int) - 1]
    loss = -(log_p * own).sum() + _cross_entropy(marks, targets).sum()
    slope = np.hstack([np.exp(log_p) - own, (_sigmoid(marks) - targets) / N_TARGETS])
    return loss, net.gradient(slope), len(x)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _cross_entropy(z: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Mean per row, from outputs before the sigmoid."""
    return (np.logaddexp(0, z) - z * targets).mean(axis=1)


def two_input_classifier(spark: SparkSession, folder: str, steps: int = 100, hidden: int = 16, lr: float = 0.02,
                         work_dir: str | None = None) -> DataFrame:
    """(n, top1, score_top1, bce) over the examples whose id is a multiple of 5, which are held
    out: accuracy of the model's class and of the stored scores, and the targets' mean binary
    cross-entropy. The weights and input scales are written to ``model`` in ``work_dir``."""
    work = work_dir or new_work_dir(spark, "two-inputs")
    rows = TR.cached_evenly(scored_colours(spark, folder))
    try:
        train, held = rows.filter("example_id % 5 <> 0"), rows.filter("example_id % 5 = 0")
        width = N_SCORES + N_COLOURS
        scales = train.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
        if scales[0] is None:
            raise ValueError("no training rows")
        mean, spread = np.array(scales[:width]), np.array([s or 1.0 for s in scales[width:]])
        net = NN.Network([NN.Linear(width, hidden), NN.Tanh(), NN.Linear(hidden, N_SCORES + N_TARGETS)], (width,))
        with AT.packed(train.select("x", "label", "targets")) as packed:
            w, _ = AT.train(packed, ["x", "label", "targets"], lambda wv, x, y, t: joint_loss(net, wv, (x - mean) / spread, y, t),
                            net.init(0), TR.Adam(lr=lr), steps)

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in AT.in_chunks(batches):
                x, y, targets = (AT._column(b, c) for c in ("x", "label", "targets"))
                out = net.forward(w, (x - mean) / spread)
                yield pa.RecordBatch.from_pydict({
                    "top1": (out[:, :N_SCORES].argmax(axis=1) + 1 == y).astype(float),
                    "score_top1": (x[:, :N_SCORES].argmax(axis=1) + 1 == y).astype(float),
                    "bce": _cross_entropy(out[:, N_SCORES:], targets),
                })

        judged = held.select("x", "label", "targets").mapInArrow(judge, "top1 double, score_top1 double, bce double")
        found = judged.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in judged.columns]).collect()
    finally:
        rows.unpersist()
    model = [(w.tolist(), mean.tolist(), spread.tolist())]
    spark.createDataFrame(model, "weights array<double>, mean array<double>, spread array<double>").write.parquet(f"{work}/model")
    return spark.createDataFrame(found, "n bigint, top1 double, score_top1 double, bce double")
