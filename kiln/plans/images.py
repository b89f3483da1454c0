"""Image jobs over the labelled image table (``image_files``).

Images arrive as rows read from ``split/folder/file`` with their shape and raw bytes; some
are re-ingested copies and some are truncated. These jobs load a clean labelled set,
decode pixels, compute channel statistics and mean images, apply the geometric and colour
transforms used for training augmentation, lay images out as model input planes and pack
them into record shards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import image_stages as IS
from kiln.operators import images as IM
from kiln.operators.table_functions import register as register_table_functions
from kiln.session import new_work_dir
from kiln.sources.tables import read_distinct, read_table

FOLDER_LOAD_COLUMNS = ["image_id", "split", "label", "height", "width", "channels", "file_name"]


def _images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image_id."""
    return read_distinct(spark, folder, "image_files", "image_id")


def labelled_images(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per distinct valid image with its folder label, and the
    truncated images with a reason."""
    raw = _images(spark, folder)
    labels = IM.folder_labels(read_table(spark, folder, "image_files"))
    valid, bad = IM.split_valid(raw)
    return IM.with_labels(valid, labels), bad


def image_folder_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the image folder into a clean training set: drop repeated copies, check byte
    lengths against shapes, quarantine truncated images with a reason, label by folder
    rank, write both tables and return the clean one as written."""
    out = out_dir or new_work_dir(spark, "image-folder")
    clean, bad = labelled_images(spark, folder)
    clean.select(*FOLDER_LOAD_COLUMNS).write.mode("overwrite").parquet(f"{out}/images")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/images")


def valid_images(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct images with as many bytes as their shape says."""
    return IM.split_valid(_images(spark, folder))[0]


def image_decode(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(image_id, height, width, channels, data) for every distinct valid image; the ids of
    truncated images are written to ``quarantine`` in ``out_dir``."""
    valid, bad = IM.split_valid(_images(spark, folder))
    bad.write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'image-decode')}/quarantine")
    return IM.decode(valid)


def image_center_crop(spark: SparkSession, folder: str, crop_w: int = 24, crop_h: int = 24, out_dir: str | None = None) -> DataFrame:
    """A centred crop_h x crop_w window of every valid image; the ids of images smaller than it
    are written to ``quarantine`` in ``out_dir``."""
    cropped, small = IM.center_crop(valid_images(spark, folder), crop_w, crop_h)
    small.write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'image-crop')}/quarantine")
    return cropped


def image_random_crop(spark: SparkSession, folder: str, padding: int = 4, crop_w: int = 32, crop_h: int = 32,
                      seed: int = 0, epoch: int = 1) -> DataFrame:
    """Colour images zero-padded on every side and cropped at a seeded random offset."""
    colour = valid_images(spark, folder).filter(F.col("channels") == 3)
    return IM.pad_random_crop(colour, padding, crop_w, crop_h, seed, epoch).select("image_id", *IM.SHAPE, "data")


def image_hflip(spark: SparkSession, folder: str, threshold: float = 0.0, seed: int = 0) -> DataFrame:
    """Images mirrored left to right when their draw is at least ``threshold``."""
    return IM.hflip(valid_images(spark, folder), threshold, seed).select("image_id", *IM.SHAPE, "data", "flipped")


def _train_valid_images(spark, folder) -> DataFrame:
    return IM.decode(valid_images(spark, folder).filter(F.col("split") == "train"))


def image_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each stored channel over the training images."""
    return IM.channel_stats(_train_valid_images(spark, folder))


def training_channel_parameters(spark: SparkSession, folder: str):
    """(mean_rgb, std_rgb, mean_grey, std_grey) from the training-split channel statistics;
    the statistics table has at most four rows."""
    rows = {(r["channels"], r["channel"]): r for r in image_channel_stats(spark, folder).collect()}
    mean_rgb = [rows.get((3, p), {"mean": 0.0})["mean"] for p in (2, 1, 0)]
    std_rgb = [rows.get((3, p), {"std": 1.0})["std"] for p in (2, 1, 0)]
    grey = rows.get((1, 0))
    return mean_rgb, std_rgb, (grey["mean"] if grey else 0.0), (grey["std"] if grey else 1.0)


def image_normalize(spark: SparkSession, folder: str, mean_rgb=None, std_rgb=None, mean_grey=None,
                    std_grey=None) -> DataFrame:
    """Every channel normalized by a mean and deviation given in R, G, B order (default:
    the training-split statistics)."""
    if mean_rgb is None or std_rgb is None or mean_grey is None or std_grey is None:
        m, s, mg, sg = training_channel_parameters(spark, folder)
        mean_rgb = mean_rgb if mean_rgb is not None else m
        std_rgb = std_rgb if std_rgb is not None else s
        mean_grey = mean_grey if mean_grey is not None else mg
        std_grey = std_grey if std_grey is not None else sg
    return IM.normalize(valid_images(spark, folder), mean_rgb, std_rgb, mean_grey, std_grey).select("image_id", *IM.SHAPE, "data")


def image_subtract_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every image minus the mean training image of its shape."""
    means = IM.mean_images(_train_valid_images(spark, folder))
    return IM.subtract_mean(valid_images(spark, folder), means).select("image_id", *IM.SHAPE, "data")


def prepared_held_out(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """(image_id, shape, data) of the validation images, prepared by a chain of stages that was
    fitted on the training images alone, saved, and loaded again. Truncated images are written
    to ``quarantine`` beside the chain."""
    path = model_dir or new_work_dir(spark, "image-chain")
    valid, bad = IM.split_valid(_images(spark, folder))
    bad.write.parquet(f"{path}/quarantine")
    images = valid.select("image_id", *IM.SHAPE, "pixels", "split")
    chain = Pipeline(stages=[IS.ImageDecoder(), IS.MeanImage(), IS.ChannelScaler(), IS.PlaneMaker()])
    chain.fit(images.where("split = 'train'").drop("split")).save(f"{path}/chain")
    return PipelineModel.load(f"{path}/chain").transform(images.where("split = 'val'").drop("split"))


def image_to_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Model input layout: colour as R, G, B planes, grey as one plane."""
    return IM.to_planes(valid_images(spark, folder))


def image_resize(spark: SparkSession, folder: str, height: int = 32, width: int = 32) -> DataFrame:
    """Every decoded image resized bilinearly to height x width."""
    return IM.resize(valid_images(spark, folder), height, width).select("image_id", *IM.SHAPE, "data")


def image_color_jitter(spark: SparkSession, folder: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Colour images with brightness, contrast and saturation changed in a random order."""
    colour = valid_images(spark, folder).filter(F.col("channels") == 3)
    return IM.color_jitter(colour, seed=seed, epoch=epoch).select("image_id", *IM.SHAPE, "data")


def image_lighting(spark: SparkSession, folder: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Colour images with one random principal-component lighting offset each."""
    colour = valid_images(spark, folder).filter(F.col("channels") == 3)
    return IM.lighting(colour, seed=seed, epoch=epoch).select("image_id", *IM.SHAPE, "data")


def image_shards_build(spark: SparkSession, folder: str, block_size: int = 12800, out_dir: str | None = None) -> DataFrame:
    """Pack labelled valid images into record shards, one folder per split and at most
    ``block_size`` images per shard file; read the shards back, check the count, and return
    what was read."""
    out = out_dir or new_work_dir(spark, "image-shards")
    clean, _ = labelled_images(spark, folder)
    labelled = clean.filter(F.col("label") > 0).select("image_id", "split", "file_name", "label", "height", "width", "pixels")
    labelled.write.mode("overwrite").partitionBy("split").option("maxRecordsPerFile", block_size).parquet(out)
    back = spark.read.parquet(out)
    expected = labelled.drop("pixels").count()
    got = back.count()
    if got != expected:
        raise RuntimeError(f"shards hold {got} images, expected {expected}")
    return back.select("image_id", "split", "file_name", "label", "height", "width", "pixels")


def udtf_partition_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The stored images as they are and mirrored, by a table function in SQL; truncated images
    are dropped."""
    register_table_functions(spark)
    images = read_table(spark, folder, "image_files").select("image_id", "height", "width", "channels", "pixels")
    return spark.sql("SELECT * FROM with_mirrored(TABLE({images}))", images=images)
