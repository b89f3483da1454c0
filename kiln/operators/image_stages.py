"""Image preparation as Pipeline stages, for images that are prepared the same way again later.

Every stage takes images as ``operators.images`` does, works alone or in a ``Pipeline``, and keeps the
columns that it doesn't replace. What a stage learns is a table, such as one mean image per shape: it
is saved as Parquet beside the stage's settings, and never passes through a parameter.
"""

from __future__ import annotations

from typing import Callable

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import images as IM
from kiln.operators.table_model import TableModel
from kiln.session import new_work_dir


def _others(df: DataFrame, *made: str) -> list[str]:
    return [c for c in df.columns if c not in ("image_id", *IM.SHAPE, "pixels", "data", *made)]


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    pass


class ImageDecoder(_Stage):
    """Bytes to floats in [0, 1]. Images whose bytes don't fit their shape are left out."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return IM.decode(IM.split_valid(df)[0], _others(df))


class ImageResizer(_Stage):
    """Bilinear resize to ``height`` and ``width``."""

    height = Param(Params._dummy(), "height", "rows of the result", TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "columns of the result", TypeConverters.toInt)

    @keyword_only
    def __init__(self, height=32, width=32):
        super().__init__()
        self._setDefault(height=32, width=32)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return IM.resize(df, self.getOrDefault(self.height), self.getOrDefault(self.width), _others(df))


class PlaneMaker(_Stage):
    """Model input: ``shape`` and ``data``, colour as red, green and blue planes, grey as one."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return IM.to_planes(df, _others(df, "shape"))


class _TableEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns ``learn(images)`` and keeps it as written, so that it is computed once."""

    learn: Callable[[DataFrame], DataFrame]
    model: type[TableModel]

    def _fit(self, df: DataFrame) -> TableModel:
        path = new_work_dir(df.sparkSession, "image-stage")
        type(self).learn(df).write.parquet(path)
        return self.model(df.sparkSession.read.parquet(path))


class MeanImageModel(TableModel):
    """Subtracts the mean image of the same shape; images of other shapes are left out."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return IM.subtract_mean(df, self.table, _others(df, "mean"))


class MeanImage(_TableEstimator):
    """Learns one mean image per shape."""

    learn = staticmethod(lambda df: IM.mean_images(df))
    model = MeanImageModel


class ChannelScalerModel(TableModel):
    """Divides every stored channel by its deviation among the images with as many channels. A
    channel that never varied, or wasn't seen, stays as it is."""

    def _transform(self, df: DataFrame) -> DataFrame:
        divisors = F.transform("deviations", lambda std: F.when(std == 0, 1.0).otherwise(std))
        return IM.divide_channels(df, self.table.select("channels", divisors.alias("divisors")), _others(df, "divisors"))


class ChannelScaler(_TableEstimator):
    """Learns the population deviation of every stored channel."""

    @staticmethod
    def learn(df: DataFrame) -> DataFrame:
        stds = F.sort_array(F.collect_list(F.struct("channel", "std")))
        return IM.channel_stats(df).groupBy("channels").agg(F.transform(stds, lambda x: x["std"]).alias("deviations"))

    model = ChannelScalerModel
