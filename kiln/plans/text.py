"""Language-model text jobs over the sentence corpus (``corpus_lines``).

Lines are split into sentences at full stops, wrapped in start and end marks and cut into
character-class tokens. The training file's tokens make the dictionary (the most frequent
``vocab_size`` tokens, ids in ascending frequency); tokens become ids, ids become
next-token (input, target) pairs, and pairs become padded, batched or one-hot samples.
Everything is row-level expressions, one word-count aggregate, and explode/join/regroup
steps keyed by (line_id, pos), so no step collects the corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import text as TX
from kiln.operators import text_stages as TS
from kiln.operators import vocab as V
from kiln.operators.ordering import row_index
from kiln.operators.sketches import frequent_items
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

SENTENCE_SPLIT_SQL = """
WITH t AS (
  SELECT line_id, text, rtrim(text, '.') AS stripped FROM corpus_lines
),
pieces AS (
  SELECT line_id, CASE WHEN length(text) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                       ELSE string_split(stripped, '.') END AS parts
  FROM t
)
SELECT line_id, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS sentence FROM pieces
"""

SENTENCE_MARKS_SQL = """
WITH t AS (
  SELECT line_id, text, rtrim(text, '.') AS stripped FROM corpus_lines
),
pieces AS (
  SELECT line_id, CASE WHEN length(text) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                       ELSE string_split(stripped, '.') END AS parts
  FROM t
)
SELECT line_id, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos,
  'SENTENCESTART ' || unnest(parts) || ' SENTENCEEND' AS marked
FROM pieces
"""


def _lines(spark: SparkSession, folder: str, file: str | None = None) -> DataFrame:
    lines = read_table(spark, folder, "corpus_lines").select("line_id", "file", "text")
    if file is not None:
        lines = lines.filter(F.col("file") == file)
    return lines


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, sentence): every line cut at each full stop, trailing empties dropped."""
    return TX.split_sentences(_lines(spark, folder), ["line_id"], "text")


def marked_sentences(spark: SparkSession, folder: str, start: str = TX.SENTENCE_START,
                     end: str = TX.SENTENCE_END) -> DataFrame:
    """(line_id, pos, marked): each sentence wrapped in start and end marker words."""
    return sentences(spark, folder).select("line_id", "pos", TX.marked("sentence", start, end).alias("marked"))


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, tokens): marked sentences cut into character-class tokens."""
    return TX.corpus_tokens(_lines(spark, folder))


def _train_tokens(spark, folder) -> DataFrame:
    return TX.corpus_tokens(_lines(spark, folder, "train.txt"))


def corpus_dictionary(spark: SparkSession, folder: str, vocab_size: int = 4000) -> DataFrame:
    """(word, count, kept, index) for the training file's tokens."""
    return V.dictionary(V.word_counts(_train_tokens(spark, folder)), vocab_size)


def vocabulary(spark: SparkSession, folder: str, vocab_size: int = 4000, out_dir: str | None = None) -> DataFrame:
    """Build the dictionary of the training corpus, save it as ``word -> index`` lines, a
    discard list and a table, and return the table as reloaded from the saved files."""
    out = out_dir or new_work_dir(spark, "dictionary")
    V.word_counts(_train_tokens(spark, folder)).write.mode("overwrite").parquet(f"{out}/counts")
    V.save_dictionary(V.dictionary(spark.read.parquet(f"{out}/counts"), vocab_size), out)
    return V.load_dictionary(spark, out).select("word", "count", "kept", "index")


def discarded_words(spark: SparkSession, folder: str, vocab_size: int = 4000) -> DataFrame:
    """(word, count) of every training-corpus token left out of the dictionary."""
    d = corpus_dictionary(spark, folder, vocab_size)
    return d.filter(~F.col("kept")).select("word", "count")


def _word_index(spark, folder, vocab_size):
    """The kept words and their ids as a small local table: at most ``vocab_size`` rows, so
    the dictionary is computed once and later joins broadcast it."""
    path = new_work_dir(spark, "word-counts")  # read several times below, computed once
    V.word_counts(_train_tokens(spark, folder)).write.parquet(path)
    rows = V.dictionary(spark.read.parquet(path), vocab_size).filter("kept").select("word", "index").collect()
    return spark.createDataFrame([(r["word"], r["index"]) for r in rows], "word string, index int")


def token_ids(spark: SparkSession, folder: str, vocab_size: int = 4000, oov: str | int = "size") -> DataFrame:
    """(line_id, pos, ids): tokens of all three corpus files as dictionary ids; unknown
    tokens become the number of kept words, a given id, or are dropped."""
    idx = _word_index(spark, folder, vocab_size)
    k = idx.count()
    return V.lookup_ids(sentence_tokens(spark, folder), ["line_id", "pos"], "tokens", idx, oov=oov, unknown_id=k)


def words_from_ids(spark: SparkSession, folder: str, vocab_size: int = 4000, seed: int = 1) -> DataFrame:
    """(line_id, pos, words): the ids of ``token_ids`` turned back into words; an id that
    is not a kept word's becomes a discarded word chosen by a seeded hash."""
    d = corpus_dictionary(spark, folder, vocab_size)
    idx = d.filter("kept").select("word", "index")
    discards = d.filter(~F.col("kept")).select("word")
    ids = token_ids(spark, folder, vocab_size)
    return V.ids_to_words(ids, ["line_id", "pos"], "ids", idx, discards, seed)


def next_token_pairs(spark: SparkSession, folder: str, vocab_size: int = 4000) -> DataFrame:
    """(line_id, pos, input, target) over the training file: input is every id but the last,
    target every id but the first."""
    idx = _word_index(spark, folder, vocab_size)
    k = idx.count()
    ids = V.lookup_ids(_train_tokens(spark, folder), ["line_id", "pos"], "tokens", idx, oov="size", unknown_id=k)
    n = F.size("ids") - 1
    return ids.select(
        "line_id", "pos",
        F.slice("ids", 1, n).alias("input"),
        F.slice("ids", 2, n).alias("target"),
    )


def held_out_pairs(spark: SparkSession, folder: str, vocab_size: int = 4000, model_dir: str | None = None) -> DataFrame:
    """(line_id, pos, file, input, target) over the validation and test files, prepared by a chain
    of stages that was fitted on the training file alone, saved, and loaded again."""
    one = {"inputCol": "sentence", "outputCol": "sentence"}  # so that rows stay narrow
    chain = Pipeline(stages=[TS.SentenceSplitter(), TS.SentenceMarker(**one), TS.SentenceTokenizer(**one),
                             TS.DictionaryBuilder(inputCol="sentence", vocabSize=vocab_size), TS.NextTokenPairs()])
    path = model_dir or new_work_dir(spark, "text-stages")
    chain.fit(_lines(spark, folder, "train.txt")).save(path)
    held_out = _lines(spark, folder).filter(F.col("file").isin("val.txt", "test.txt"))
    return PipelineModel.load(path).transform(held_out).select("line_id", "pos", "file", "input", "target")


def one_hot_samples(spark: SparkSession, folder: str, vocab_size: int = 4000) -> DataFrame:
    """Fixed-length language-model samples: ``hot`` holds the position of the single 1 of
    each input step's one-hot vector, padded with the end id to the longest input; ``label``
    is target + 1, padded with first input id + 1. Expansion to full one-hot vectors happens
    per batch inside training."""
    pairs = next_token_pairs(spark, folder, vocab_size)
    longest = pairs.agg(F.max(F.size("input")).alias("L")).collect()[0]["L"] or 0
    L = int(longest)
    end = F.element_at("target", -1) if L != 1 else F.lit(0)
    pad = F.greatest(F.lit(L) - F.size("input"), F.lit(0))
    return pairs.select(
        "line_id", "pos",
        F.concat("input", F.array_repeat(end, pad)).alias("hot"),
        F.concat(F.transform("target", lambda t: t + 1), F.array_repeat(F.element_at("input", 1) + 1, pad)).alias("label"),
    )


def length_batches(spark: SparkSession, folder: str, batch_size: int = 128, vocab_size: int = 4000) -> DataFrame:
    """(line_id, pos, length, batch): samples ordered by input length, then line and
    position, cut into consecutive batches so that similar lengths share a batch."""
    path = new_work_dir(spark, "sample-lengths")
    next_token_pairs(spark, folder, vocab_size).select("line_id", "pos", "input").write.parquet(path)
    return batches_by_length(spark.read.parquet(path), batch_size)


def batches_by_length(pairs: DataFrame, batch_size: int = 128) -> DataFrame:
    pairs = pairs.select("line_id", "pos", F.size("input").alias("length"))
    indexed = row_index(pairs, ["length", "line_id", "pos"], "line_id")
    return indexed.select(
        "line_id", "pos", F.col("length").cast("int").alias("length"),
        F.floor(F.col("index") / batch_size).cast("long").alias("batch"),
    )


def padded_batches(spark: SparkSession, folder: str, value: int = 0, extra: int = 0,
                   fixed_length: int | None = None, batch_size: int = 128, vocab_size: int = 4000) -> DataFrame:
    """(line_id, pos, batch, padded_input, padded_target): every sequence of a batch padded
    with ``value`` to the batch's longest input plus ``extra``, or to ``fixed_length``. A
    fixed length shorter than an input is an error, never a truncation."""
    path = new_work_dir(spark, "token-pairs")  # read several times below, computed once
    next_token_pairs(spark, folder, vocab_size).write.parquet(path)
    pairs = spark.read.parquet(path)
    batches = batches_by_length(pairs, batch_size).select("line_id", "pos", "batch")
    rows = pairs.join(batches, ["line_id", "pos"])
    if fixed_length is not None and fixed_length >= 0:
        too_long = rows.filter(F.size("input") > fixed_length).limit(1).count()
        if too_long:
            raise ValueError(f"an input is longer than fixed_length={fixed_length}")
        target_len = F.lit(int(fixed_length))
    else:
        target_len = F.max(F.size("input")).over(Window.partitionBy("batch")) + extra
    rows = rows.withColumn("_L", target_len)
    fill = lambda c: F.concat(c, F.array_repeat(F.lit(int(value)), F.greatest(F.col("_L") - F.size(c), F.lit(0))))
    return rows.select("line_id", "pos", "batch", fill(F.col("input")).alias("padded_input"),
                       fill(F.col("target")).alias("padded_target"))


def epoch_orders(spark: SparkSession, folder: str, seed: int = 7, epochs: int = 3) -> DataFrame:
    """(line_id, epoch, position): a fresh random order of the corpus in every epoch. Each
    row's sort key is a hash of (seed, epoch, line_id), so orders are reproducible under any
    partitioning and differ between epochs."""
    lines = _lines(spark, folder).select("line_id")
    keyed = lines.select("line_id", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
    keyed = keyed.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.lit("epoch-order"), "epoch", "line_id"))
    indexed = row_index(keyed, ["_key", "line_id"], "_key", by=["epoch"], out="position")
    return indexed.select("line_id", "epoch", "position")


def vocab_heavy_hitters(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Frequent tokens of the whole corpus and their counts, for corpora too large to count
    exactly: each task keeps a bounded summary, and the words in any summary are then counted
    in one pass, so counts are exact and every word at or above phi * N is reported."""
    toks = TX.corpus_tokens(_lines(spark, folder)).select(F.explode("tokens").alias("word"))
    return frequent_items(toks, "word", phi, eps)
