"""Stages that users apply to tables from SQL, as Python table functions.

A stage is a class. ``analyze`` derives the columns of the result from those of the table that it is called with,
``eval`` gets the rows one by one and yields any number of new ones, and ``terminate``, if there is one, may yield more at
the end of a partition. PARTITION BY gives every group of rows an object of its own.

    register(spark)
    SELECT * FROM with_mirrored(TABLE(images))
    SELECT * FROM numbered(TABLE(images) PARTITION BY folder ORDER BY image_id)
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from kiln.session import ship_package


def _columns(table: AnalyzeArgument, *needed: str) -> StructType:
    if not table.isTable:
        raise ValueError("call this function with TABLE(...)")
    missing = set(needed) - set(table.dataType.names)
    if missing:
        raise ValueError(f"the table has no column {', '.join(sorted(missing))}")
    return StructType(list(table.dataType.fields))


class WithMirrored:
    """Images as they are stored, and mirrored left to right, which ``variant`` tells apart. Truncated
    images are left out, and other columns are kept."""

    @staticmethod
    def analyze(table: AnalyzeArgument) -> AnalyzeResult:
        return AnalyzeResult(_columns(table, "height", "width", "channels", "pixels").add("variant", StringType()))

    def eval(self, image: Row) -> Iterator[tuple]:
        pixels, row, pixel = image["pixels"], image["width"] * image["channels"], image["channels"]
        if pixels is None or not row or len(pixels) != image["height"] * row:
            return
        yield (*image, "stored")
        lines = (pixels[at: at + row] for at in range(0, len(pixels), row))
        mirrored = b"".join(line[at: at + pixel] for line in lines for at in range(row - pixel, -1, -pixel))
        yield (*(mirrored if name == "pixels" else value for name, value in image.asDict().items()), "mirrored")


class Numbered:
    """Rows plus ``number``, their place from 1 on in the partition."""

    def __init__(self) -> None:
        self.last = 0

    @staticmethod
    def analyze(table: AnalyzeArgument) -> AnalyzeResult:
        return AnalyzeResult(_columns(table).add("number", LongType()))

    def eval(self, row: Row) -> Iterator[tuple]:
        self.last += 1
        yield (*row, self.last)


def register(spark: SparkSession) -> None:
    """Makes the stages callable from SQL in this session."""
    ship_package(spark)
    spark.udtf.register("with_mirrored", udtf(WithMirrored))
    spark.udtf.register("numbered", udtf(Numbered))
