"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import new_work_dir, ship_package


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps start from
    files that survive a lost executor instead of repeating the work before them."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the Python workers of its session."""
    ship_package(df.sparkSession)
    return df


def id_fold(id_column: str, folds: int) -> Column:
    """The fold of a row, fixed by its id alone: crc32 of the id's text modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_workers(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
