"""Vocabularies: counts, dictionaries, frequency bands, id lookups and their files.

Word counts are partial-plus-final hash aggregates. Ranking never collects the corpus:
only the bounded head of the frequency order (``orderBy().limit()``, planned as a top-k)
is numbered, and it is joined back to the counts, broadcast when its size allows.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.random import uniform
from kiln.operators.joins import broadcast_if_small


def word_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(word, count) over every element of an array column.

    A plain ``explode`` would first filter out rows with empty arrays, and so compute ``tokens`` twice."""
    words = df.select(F.posexplode_outer(tokens).alias("_i", "word")).filter(F.col("_i").isNotNull())
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _head(counts: DataFrame, n: int) -> DataFrame:
    """The n most frequent words (ties by word), ranked 1..n."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))))


def most_frequent(counts: DataFrame, n: int) -> list[str]:
    """The ``n`` most frequent words, most frequent first (ties by word), as a list."""
    return [r["word"] for r in counts.orderBy(F.desc("count"), F.asc("word")).limit(n).collect()]


def dictionary(counts: DataFrame, vocab_size: int) -> DataFrame:
    """(word, count, kept, index): the ``vocab_size`` most frequent words are kept and get
    0-based ids in ascending frequency, so the most frequent of k kept words has k - 1."""
    head = _head(counts, vocab_size)
    head = head.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy()))
    head = head.select("word", (F.col("_k") - F.col("rank")).cast("int").alias("index"))
    joined = counts.join(broadcast_if_small(head), "word", "left")
    return joined.select("word", "count", F.col("index").isNotNull().alias("kept"), "index")


def band(counts: DataFrame, skip: int = 10, max_words: int = 20000) -> DataFrame:
    """(word, count, id): words at 1-based frequency rank r with skip < r <= max_words get
    id r - skip."""
    head = _head(counts, max_words).filter(F.col("rank") > skip)
    return head.select("word", "count", (F.col("rank") - skip).cast("int").alias("id"))


def save_dictionary(d: DataFrame, folder: str) -> None:
    """Write the full table with counts, and from it ``word -> index`` lines for kept words and
    one discarded word per line."""
    d.write.mode("overwrite").parquet(f"{folder}/table")
    d = load_dictionary(d.sparkSession, folder)
    kept = d.filter("kept").select(F.concat_ws(" -> ", "word", F.col("index").cast("string")).alias("value"))
    kept.write.mode("overwrite").text(f"{folder}/dictionary")
    d.filter(~F.col("kept")).select(F.col("word").alias("value")).write.mode("overwrite").text(f"{folder}/discard")


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count, kept, index) as saved."""
    return spark.read.parquet(f"{folder}/table")


def load_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """(word, index) from the ``word -> index`` lines, split at the last arrow."""
    lines = spark.read.text(f"{folder}/dictionary")
    pattern = r"^(.*) -> (-?[0-9]+)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("int").alias("index"),
    )


def load_discards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(f"{folder}/discard").select(F.col("value").alias("word"))


def lookup_ids(
    df: DataFrame,
    keys: Sequence[str],
    tokens: str,
    word_index: DataFrame,
    oov: str | int = "size",
    unknown_id: int | None = None,
    out: str = "ids",
) -> DataFrame:
    """Replace each token by its id from ``word_index`` (word, index).

    ``oov`` decides unknown tokens: ``'size'`` maps them to ``unknown_id`` (the number of
    kept words), an integer maps them to that integer, ``'drop'`` removes them. A row without tokens
    gets an empty array, and keys are returned as they are. ``word_index`` is sent to every task,
    so it must be bounded, as dictionaries and bands are by their size; rows are not shuffled.
    """
    keys = list(keys)
    sent = df.sparkSession.sparkContext.broadcast(word_index.select("word", "index").toPandas())
    other = None if oov == "drop" else int(unknown_id if oov == "size" else oov)

    def run(batches):
        words = pa.array(sent.value["word"], pa.string())
        ids = pa.array(sent.value["index"], pa.int32())
        for b in batches:
            lists = b.column(tokens)
            first = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))])
            found = ids.take(pc.index_in(lists.flatten(), value_set=words))
            if other is None:
                first = np.concatenate([[0], np.cumsum(np.asarray(found.is_valid()))])[first]
                found = found.drop_null()
            else:
                found = found.fill_null(other)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(k) for k in keys), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), found)], [*keys, out],
            )

    rows = df.select(*keys, tokens)
    return rows.mapInArrow(run, T.StructType([*(rows.schema[k] for k in keys), T.StructField(out, T.ArrayType(T.IntegerType()))]))


def numbered_discards(discards: DataFrame) -> tuple[DataFrame, list[int]]:
    """Number discarded words densely inside hash buckets: (bucket, slot, word), and the
    bucket sizes. There are as many buckets as shuffle partitions, so the list is spread over
    all tasks; slots follow word order."""
    n_buckets = int(discards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = discards.select("word", F.pmod(F.xxhash64("word"), F.lit(n_buckets)).cast("int").alias("bucket"))
    b = b.withColumn("slot", (F.row_number().over(Window.partitionBy("bucket").orderBy("word")) - 1).cast("int"))
    sizes_rows = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = [0] * n_buckets
    for r in sizes_rows:
        sizes[r["bucket"]] = int(r["n"])
    return b, sizes


def ids_to_words(
    df: DataFrame, keys: Sequence[str], ids: str, word_index: DataFrame, discards: DataFrame, seed: int = 1
) -> DataFrame:
    """Turn id arrays back into words. Kept ids give their word; any other id gives a
    discarded word picked by a hash of (seed, row keys, position); null when there are no
    discarded words."""
    keys = list(keys)
    cells = df.select(*keys, F.posexplode_outer(ids).alias("_i", "_id"))
    words = broadcast_if_small(word_index.select(F.col("index").alias("_id"), F.col("word").alias("_kw")))
    cells = cells.join(words, "_id", "left")
    numbered, sizes = numbered_discards(discards)
    nonempty = [b for b, n in enumerate(sizes) if n > 0]
    if nonempty:
        j = F.floor(uniform(seed, "discard-bucket", *keys, "_i") * len(nonempty)).cast("int") + 1
        bucket_arr = F.array(*[F.lit(b) for b in nonempty])
        size_arr = F.array(*[F.lit(sizes[b]) for b in nonempty])
        cells = cells.withColumn("_b", F.when(F.col("_kw").isNull(), F.element_at(bucket_arr, j))).withColumn(
            "_slot", F.floor(uniform(seed, "discard-slot", *keys, "_i") * F.element_at(size_arr, j)).cast("int")
        )
        cells = cells.join(
            numbered.select(F.col("bucket").alias("_b"), F.col("slot").alias("_slot"), F.col("word").alias("_dw")),
            ["_b", "_slot"], "left",
        )
        word = F.coalesce(F.col("_kw"), F.col("_dw"))
    else:
        word = F.col("_kw")
    item = F.when(F.col("_i").isNotNull(), F.struct("_i", word.alias("w")))
    grouped = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("_s"))
    return grouped.select(*keys, F.transform("_s", lambda s: s["w"]).alias("words"))
