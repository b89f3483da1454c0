"""Text preparation as Pipeline stages, for corpora that are prepared the same way again later.

Each stage works alone or in a ``Pipeline``, keeps the columns it doesn't replace, and saves and
loads like any other stage. Only ``DictionaryBuilder`` learns anything from the data.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import text as TX
from kiln.operators import vocab as V


class _TextStage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    pass


class SentenceSplitter(Transformer, _TextStage):
    """One row per sentence in place of one per text: ``pos`` is the sentence's place in its text,
    and the text itself is dropped. A null text gives no rows."""

    @keyword_only
    def __init__(self, inputCol="text", outputCol="sentence"):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="sentence")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c != self.getInputCol()]
        return TX.split_sentences(df, others, self.getInputCol()).withColumnRenamed("sentence", self.getOutputCol())


class SentenceMarker(Transformer, _TextStage):
    """Wraps each sentence in a start and an end word."""

    start = Param(Params._dummy(), "start", "word before each sentence", TypeConverters.toString)
    end = Param(Params._dummy(), "end", "word after each sentence", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="sentence", outputCol="marked", start=TX.SENTENCE_START, end=TX.SENTENCE_END):
        super().__init__()
        self._setDefault(inputCol="sentence", outputCol="marked", start=TX.SENTENCE_START, end=TX.SENTENCE_END)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        marked = TX.marked(self.getInputCol(), self.getOrDefault(self.start), self.getOrDefault(self.end))
        return df.withColumn(self.getOutputCol(), marked)


class SentenceTokenizer(Transformer, _TextStage):
    """Cuts a sentence into runs of letters, of digits, and of one repeated other character."""

    @keyword_only
    def __init__(self, inputCol="marked", outputCol="tokens"):
        super().__init__()
        self._setDefault(inputCol="marked", outputCol="tokens")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), TX.tokens(self.getInputCol()))


class DictionaryModel(Model, _TextStage):
    """Replaces tokens by their place in ``words``; any other token gets the number of words."""

    words = Param(Params._dummy(), "words", "the kept words in the order of their ids", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="ids", words=None):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="ids", words=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.words)
        index = df.sparkSession.createDataFrame(list(zip(words, range(len(words)))), "word string, index int")
        others = [c for c in df.columns if c not in (self.getInputCol(), self.getOutputCol())]
        return V.lookup_ids(df, others, self.getInputCol(), index, unknown_id=len(words), out=self.getOutputCol())


class DictionaryBuilder(Estimator, _TextStage):
    """Keeps the ``vocabSize`` most frequent tokens, ties by word; the most frequent has the highest id."""

    vocabSize = Param(Params._dummy(), "vocabSize", "how many words to keep", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="ids", vocabSize=4000):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="ids", vocabSize=4000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> DictionaryModel:
        found = V.most_frequent(V.word_counts(df, self.getInputCol()), self.getOrDefault(self.vocabSize))
        return DictionaryModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), words=found[::-1])


class NextTokenPairs(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Turns ids into ``input``, all but the last, and ``target``, all but the first."""

    @keyword_only
    def __init__(self, inputCol="ids"):
        super().__init__()
        self._setDefault(inputCol="ids")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        ids = F.col(self.getInputCol())
        n = F.greatest(F.size(ids) - 1, F.lit(0))
        return df.withColumns({"input": F.slice(ids, 1, n), "target": F.slice(ids, 2, n)}).drop(self.getInputCol())
