"""Image preparation on DataFrames.

Images are rows with height, width, channels and either ``pixels``, unsigned bytes, row-major
with channels interleaved (B, G, R for colour), or ``data``, the same as floats in [0, 1].
Transforms take either and return ``data``: one pass over Arrow batches decodes each image to
a (height, width, channels) NumPy array and slices it. Random choices are hashes of
(seed, epoch, image_id), computed as columns, so they survive retries and repartitioning.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.random import uniform, uniform_int
from kiln.operators.joins import broadcast_if_small

SHAPE = ["height", "width", "channels"]


IMAGES_AT_ONCE = 256


def per_image(df: DataFrame, change: Callable | None = None, args: Sequence[Column] = (), keep: Sequence[str] = ()) -> DataFrame:
    """(image_id, height, width, channels, data, *keep), with ``data`` and the sides taken from
    ``change(image, *args)``; ``args`` are columns. The result may have any type and shape: of
    one with three dimensions the sides are kept, others leave the row's sides as they are."""
    source = "pixels" if "pixels" in df.columns else "data"
    names = [f"_arg{k}" for k in range(len(args))]
    rows = df.select("image_id", *SHAPE, source, *keep, *[a.alias(n) for a, n in zip(args, names)])

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, IMAGES_AT_ONCE):
                b = whole.slice(at, IMAGES_AT_ONCE)
                h, w, c = (b.column(n).to_pylist() for n in SHAPE)
                extra = [b.column(n).to_pylist() for n in names]
                if source == "pixels":
                    images = [np.frombuffer(x, np.uint8).astype(np.float32) / np.float32(255) for x in b.column(source).to_pylist()]
                else:
                    ends = np.cumsum(np.asarray(b.column(source).value_lengths()))
                    images = np.split(b.column(source).flatten().to_numpy(), ends[:-1])
                out = []
                for i, image in enumerate(images):
                    image = image.reshape(h[i], w[i], c[i])
                    image = image if change is None else np.asarray(change(image, *(e[i] for e in extra)), dtype=np.float32)
                    if image.ndim == 3:
                        h[i], w[i] = image.shape[:2]
                    out.append(image.reshape(-1))
                first = np.cumsum([0, *map(len, out)]).astype(np.int32)
                data = pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(out)))
                yield pa.RecordBatch.from_arrays(
                    [b.column("image_id"), pa.array(h, pa.int32()), pa.array(w, pa.int32()), b.column("channels"), data, *(b.column(k) for k in keep)],
                    ["image_id", *SHAPE, "data", *keep],
                )

    fields = {f.name: f for f in rows.schema}
    schema = T.StructType([fields["image_id"], *(fields[n] for n in SHAPE), T.StructField("data", T.ArrayType(T.FloatType())), *(fields[k] for k in keep)])
    return rows.mapInArrow(run, schema)


def byte_length_ok() -> Column:
    return F.length("pixels") == F.col("height") * F.col("width") * F.col("channels")


def split_valid(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): quarantine holds image_id and reason 'truncated' for images
    whose byte length differs from height * width * channels."""
    ok = byte_length_ok()
    return images.filter(ok), images.filter(~ok).select("image_id", F.lit("truncated").alias("reason"))


def decode(images: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(image_id, height, width, channels, data, *keep): bytes divided by 255 as floats."""
    return per_image(images, keep=keep)


def folder_labels(images: DataFrame) -> DataFrame:
    """(folder, label): 1-based rank of each distinct non-null folder by code point. The
    folder list is the set of class directories, so it is small and is ranked in one
    window and broadcast."""
    folders = images.select("folder").filter(F.col("folder").isNotNull()).distinct()
    return broadcast_if_small(folders.select("folder", F.dense_rank().over(Window.orderBy("folder")).cast("int").alias("label")))


def with_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Append the folder label; a null folder gets -1."""
    joined = images.join(labels, "folder", "left")
    return joined.withColumn("label", F.coalesce(F.col("label"), F.lit(-1)).cast("int"))


def crop(df: DataFrame, top: Column, left: Column, crop_h: int, crop_w: int) -> DataFrame:
    """Cut crop_h x crop_w at (top, left); all channels, layout unchanged."""
    return per_image(df, lambda x, t, l: x[t: t + crop_h, l: l + crop_w], [top, left])


def center_crop(df: DataFrame, crop_w: int = 24, crop_h: int = 24) -> tuple[DataFrame, DataFrame]:
    """(cropped, quarantine): a centred window; images smaller than it go to quarantine."""
    fits = (F.col("height") >= crop_h) & (F.col("width") >= crop_w)
    top = F.floor((F.col("height") - crop_h) / 2).cast("int")
    left = F.floor((F.col("width") - crop_w) / 2).cast("int")
    small = df.filter(~fits).select("image_id", F.lit("too small").alias("reason"))
    return crop(df.filter(fits), top, left, crop_h, crop_w), small


def pad_random_crop(df: DataFrame, padding: int = 4, crop_w: int = 32, crop_h: int = 32,
                    seed: int = 0, epoch: int = 1) -> DataFrame:
    """Zero-pad every side by ``padding``, then cut crop_h x crop_w at an offset drawn
    uniformly from all valid offsets per (seed, epoch, image)."""
    top = uniform_int(F.col("height") + 2 * padding - crop_h + 1, seed, "crop-top", F.lit(epoch), "image_id")
    left = uniform_int(F.col("width") + 2 * padding - crop_w + 1, seed, "crop-left", F.lit(epoch), "image_id")
    sides = ((padding, padding), (padding, padding), (0, 0))
    return per_image(df, lambda x, t, l: np.pad(x, sides)[t: t + crop_h, l: l + crop_w], [top, left])


def hflip(df: DataFrame, threshold: float = 0.0, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Mirror left to right when the image's draw in [0, 1) is at least ``threshold``;
    ``flipped`` records the choice."""
    flipped = uniform(seed, "hflip", F.lit(epoch), "image_id") >= threshold
    return per_image(df.withColumn("flipped", flipped), lambda x, f: x[:, ::-1] if f else x, [F.col("flipped")], ["flipped"])


def to_planes(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(image_id, shape, data, *keep): colour becomes planes in R, G, B order ([3, h, w]); grey
    keeps its values with shape [h, w]."""
    h, w, c = F.col("height"), F.col("width"), F.col("channels")
    planes = per_image(df, lambda x: (x[:, :, ::-1].transpose(2, 0, 1) if x.shape[2] == 3 else x).reshape(-1), keep=keep)
    return planes.select("image_id", F.when(c == 3, F.array(F.lit(3), h, w)).otherwise(F.array(h, w)).alias("shape"), "data", *keep)


def normalize(df: DataFrame, mean_rgb: Sequence[float], std_rgb: Sequence[float], mean_grey: float, std_grey: float) -> DataFrame:
    """(x - mean) / std per channel. Colour parameters are given in R, G, B order and
    applied to stored positions 2, 1, 0; grey images use the grey pair."""
    colour = np.array(mean_rgb, dtype=float)[::-1], np.array(std_rgb, dtype=float)[::-1]

    def change(x):
        mean, std = colour if x.shape[2] == 3 else (mean_grey, std_grey)
        return (x.astype(np.float64) - mean) / std

    return per_image(df, change)


def _task_sums(df: DataFrame, key: Callable, value: Callable) -> DataFrame:
    """(height, width, channels, n, sums): per task and key of an image, how many images it
    has and the sum of their values."""

    def run(batches):
        total = {}
        for b in batches:
            at = np.concatenate([[0], np.cumsum(np.asarray(b.column("data").value_lengths()))])
            data = b.column("data").flatten().to_numpy()
            for i, shape in enumerate(zip(*(b.column(n).to_pylist() for n in SHAPE))):
                x = value(data[at[i]: at[i + 1]].astype(np.float64), shape)
                n, s = total.get(key(shape), (0, 0.0))
                total[key(shape)] = n + 1, s + x
        for shape, (n, s) in total.items():
            yield pa.RecordBatch.from_pydict({**{k: pa.array([v], pa.int32()) for k, v in zip(SHAPE, shape)}, "n": pa.array([n]), "sums": pa.array([s.tolist()])})

    return df.select(*SHAPE, "data").mapInArrow(run, "height int, width int, channels int, n long, sums array<double>")


def channel_stats(df: DataFrame) -> DataFrame:
    """(channels, channel, n_pixels, mean, std): population mean and deviation of every
    stored channel position, over all pixels of the images in each channel-count group.
    Every task sums its own images, so the shuffle carries a few numbers per task."""

    def moments(x, shape):
        x = x.reshape(-1, shape[2])
        return np.stack([np.full(shape[2], float(len(x))), x.sum(axis=0), (x * x).sum(axis=0)], axis=1).reshape(-1)

    sums = _task_sums(df, lambda shape: (0, 0, shape[2]), moments)
    cells = sums.select("channels", F.posexplode("sums").alias("place", "v"))
    part = lambda k: F.sum(F.when(F.col("place") % 3 == k, F.col("v")))
    total = cells.groupBy("channels", F.floor(F.col("place") / 3).cast("int").alias("channel")).agg(part(0).alias("n"), part(1).alias("s"), part(2).alias("q"))
    mean = F.col("s") / F.col("n")
    return total.select(
        "channels", "channel", F.col("n").cast("long").alias("n_pixels"), mean.alias("mean"),
        F.sqrt(F.greatest(F.col("q") / F.col("n") - mean * mean, F.lit(0.0))).alias("std"),
    )


def mean_images(df: DataFrame) -> DataFrame:
    """(height, width, channels, mean): the per-position mean image of each shape. Every task
    sends one sum per shape, and the result has one row per shape."""
    sums = _task_sums(df, lambda shape: shape, lambda x, _: x)
    cells = sums.select(*SHAPE, "n", F.posexplode("sums").alias("pos", "v"))
    means = cells.groupBy(*SHAPE, "pos").agg((F.sum("v") / F.sum("n")).alias("m"))
    grouped = means.groupBy(*SHAPE).agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("_s"))
    return grouped.select(*SHAPE, F.transform("_s", lambda s: s["m"]).alias("mean"))


def subtract_mean(df: DataFrame, means: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Subtract the mean image of the same shape; shapes without a mean are left out. The means
    never reach a Python worker, where every image would carry a copy."""
    images = decode(df, keep) if "pixels" in df.columns else df.select("image_id", *SHAPE, "data", *keep)
    change = F.zip_with("data", "mean", lambda x, m: (x - m).cast("float"))
    return images.join(broadcast_if_small(means), SHAPE, "inner").select("image_id", *SHAPE, change.alias("data"), *keep)


def divide_channels(df: DataFrame, divisors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Divide every stored channel by its number in ``divisors`` (channels, divisors); images with a
    number of channels that isn't there stay as they are."""
    images = decode(df, keep) if "pixels" in df.columns else df.select("image_id", *SHAPE, "data", *keep)
    change = F.transform("data", lambda x, i: (x / F.get("divisors", i % F.col("channels"))).cast("float"))
    joined = images.join(broadcast_if_small(divisors), "channels", "left")
    return joined.select("image_id", *SHAPE, F.when(F.col("divisors").isNull(), F.col("data")).otherwise(change).alias("data"), *keep)


def _bilinear(x: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    def places(size, out):
        at = np.maximum((np.arange(out) + 0.5) * size / out - 0.5, 0.0)
        low = np.minimum(at.astype(int), size - 1)
        return low, np.minimum(low + 1, size - 1), at - low

    (top, bottom, dy), (left, right, dx) = places(x.shape[0], out_h), places(x.shape[1], out_w)
    x, dy, dx = x.astype(np.float64), dy[:, None, None], dx[None, :, None]
    rows = x[top] * (1 - dy) + x[bottom] * dy
    return rows[:, left] * (1 - dx) + rows[:, right] * dx


def resize(df: DataFrame, out_h: int, out_w: int, keep: Sequence[str] = ()) -> DataFrame:
    """Bilinear resize to out_h x out_w, sampling at pixel centres (edges clamp)."""
    return per_image(df, lambda x: _bilinear(x, out_h, out_w), keep=keep)


# Fancy-PCA lighting constants: ImageNet RGB eigenvalues and eigenvectors (rows), as used
# by the classic AlexNet augmentation; the offsets are added in stored channel order.
LIGHTING_EIGVAL = [0.2175, 0.0188, 0.0045]
LIGHTING_EIGVEC = [
    [-0.5675, 0.7192, 0.4009],
    [-0.5808, -0.0045, -0.8140],
    [-0.5836, -0.6948, 0.4203],
]


def lighting(df: DataFrame, alphastd: float = 0.1, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Add one PCA colour offset per colour image: offset[r] = sum_c eigvec[r][c] * a_c *
    eigval[c] with a_c uniform in [0, alphastd); offset r is added to stored channel r.
    Grey images pass unchanged."""
    alphas = [uniform(seed, f"lighting-{k}", F.lit(epoch), "image_id") * alphastd for k in range(3)]
    offsets = []
    for r in range(3):
        e = F.lit(0.0)
        for k in range(3):
            e = e + F.lit(LIGHTING_EIGVEC[r][k] * LIGHTING_EIGVAL[k]) * alphas[k]
        offsets.append(e)
    return per_image(df, lambda x, offset: x + np.array(offset) if x.shape[2] == 3 else x, [F.array(*offsets)])


def _jitter(x: np.ndarray, weights: Sequence[float], order: Sequence[int]) -> np.ndarray:
    """Steps 1 to 3 blend with black, with the mean grey, and with each pixel's grey."""
    if x.shape[2] != 3:
        return x
    for step in order:
        weight = np.float32(weights[step - 1])
        grey = x @ np.array([0.299, 0.587, 0.114], dtype=np.float32)
        base = {1: np.float32(0), 2: grey.mean(dtype=np.float32), 3: grey[:, :, None]}[step]
        x = x * weight + (1 - weight) * base
    return x


JITTER_ORDERS = [[1, 2, 3], [1, 3, 2], [2, 1, 3], [2, 3, 1], [3, 1, 2], [3, 2, 1]]


def color_jitter(df: DataFrame, variance: float = 0.4, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Brightness (blend with black), contrast (blend with the mean grey) and saturation
    (blend with each pixel's grey), each with weight 1 + U(-variance, variance), in a random
    order per image. Grey uses weights 0.299, 0.587, 0.114 on stored positions 0, 1, 2.
    No clipping."""
    key = (F.lit(epoch), "image_id")
    weights = F.array(*[1.0 + (uniform(seed, f"jitter-{k}", *key) * 2 - 1) * variance for k in (1, 2, 3)])
    orders = F.array(*[F.array(*map(F.lit, order)) for order in JITTER_ORDERS])
    return per_image(df, _jitter, [weights, F.element_at(orders, uniform_int(6, seed, "jitter-order", *key) + 1)])
