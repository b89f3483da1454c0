"""Reading the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small
from kiln.session import ship_package


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def read_distinct(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """A stored table without the copies that share a ``key``: the first one by file and row stays.

    Repeated keys are found from the key column alone, so wide rows are never shuffled as long
    as the list of repeated keys is small enough for Spark to broadcast.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = read_table(spark, folder, name).withColumn("_place", place)
    repeated = rows.groupBy(F.col(key).alias("_key")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = broadcast_if_small(repeated.drop("_n"))
    kept = rows.join(repeated, F.col(key) == F.col("_key"), "left").where("_first is null or _place = _first")
    return kept.drop("_place", "_key", "_first")
