"""Line-oriented text exports: ratings and word vectors.

Both readers use Spark's text source (split across tasks by file blocks) and parse each line
with string expressions; malformed lines go to a quarantine frame rather than failing the
job or being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_FIELD = r"^-?[0-9]+$"


def read_ratings_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, quarantine) from ``user::item::rating::time`` lines.

    A line is valid when it has exactly four integer fields that fit their types (64 bits, and
    32 for the rating); ratings keep user_id, item_id and rating. Other lines are quarantined
    with the line and reason 'fields'. Ratings may have any value."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "::", -1)
    fits = F.forall(parts, lambda p: p.rlike(INT_FIELD) & p.try_cast("long").isNotNull())
    ok = (F.size(parts) == 4) & fits & F.get(parts, F.lit(2)).try_cast("int").isNotNull()
    parsed = lines.withColumn("_p", parts).withColumn("_ok", ok)
    good = parsed.filter("_ok").select(
        F.get("_p", F.lit(0)).try_cast("long").alias("user_id"),
        F.get("_p", F.lit(1)).try_cast("long").alias("item_id"),
        F.get("_p", F.lit(2)).try_cast("int").alias("rating"),
    )
    bad = parsed.filter(~F.col("_ok")).select(F.col("value").alias("line"), F.lit("fields").alias("reason"))
    return good, bad


def read_word_vectors_text(spark: SparkSession, path: str, width: int = 50) -> tuple[DataFrame, DataFrame]:
    """(vectors, quarantine) from lines of a word followed by space-separated floats.

    A valid line holds exactly ``width`` parseable floats, none NaN; the word keeps its case.
    Others are quarantined with the word and a reason ('width', 'number' or 'nan')."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), " ", -1)
    nums = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    parsed = lines.select(
        F.element_at(parts, 1).alias("word"),
        F.transform(nums, lambda s: s.try_cast("float")).alias("_v"),
        F.size(nums).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") != width, "width")
        .when(F.exists("_v", lambda x: x.isNull()), "number")
        .when(F.exists("_v", lambda x: F.isnan(x)), "nan")
    )
    parsed = parsed.withColumn("reason", reason)
    good = parsed.filter(F.col("reason").isNull()).select("word", F.col("_v").alias("vector"))
    bad = parsed.filter(F.col("reason").isNotNull()).select("word", "reason")
    return good, bad
