"""Prepares a table of documents for training a language model.

Every stage takes the documents that the one before it kept, and returns a table with the same
columns; the last returns token ids. ``run`` writes each stage's result and goes on from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm._store import stored, table
from kiln.llm.byte_bpe import encode
from kiln.llm.decontaminate import mark_benchmark_passages
from kiln.llm.language_id import UNKNOWN, fit_languages, identify
from kiln.llm.ngram_join import near_duplicates
from kiln.llm.secrets import find_secrets, redact


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts in no language: null, empty, or without a letter. Learns from the documents
    that name a language, and names that of the others; if none does, only texts without a
    letter go."""
    parsers = fit_languages(docs)
    judged = identify(docs, parsers)
    kept = judged.where(F.col("lang_pred") != UNKNOWN) if parsers else judged.where(F.col("text").rlike(r"\p{L}"))
    named = F.coalesce("lang", F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")))
    return kept.withColumn("lang", named).select(docs.columns)


def _row_key(docs: DataFrame) -> Column:
    """A text for each row that only equal rows share. In its order, smaller ids come first and
    rows without an id last."""
    ordered = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    content = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    return F.concat(F.coalesce(ordered, F.lit("none")), F.lit("-"), F.hex(content))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: one with the group's smallest id.

    Rows are told apart by all their columns, not by their id, so an id that stands for several
    texts loses none of them. Texts without words are alike only if their rows are equal.
    """
    keyed = docs.withColumn("_key", _row_key(docs))
    kept = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("kept")
    return keyed.join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    return mark_benchmark_passages(docs, table(spark, folder, "benchmark")).where(~F.col("contaminated")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    clean = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, token_ids, n_tokens) with the multilingual vocabulary of ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode(docs, path).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
