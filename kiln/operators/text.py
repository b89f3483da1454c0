"""Text preparation as Catalyst string and array expressions.

Sentence splitting, boundary marks, character-class tokens and lower-case ASCII words are
all per-row expressions (Java regular expressions inside the JVM), so they scale with the
corpus and need no shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters, maximal runs of Unicode decimal digits, or
# maximal runs of one repeated character that is neither letter, digit nor white space.
TOKEN_PATTERN = r"(?U)\p{L}+|\p{Nd}+|([^\p{L}\p{Nd}\s])\1*"

SENTENCE_START = "SENTENCESTART"
SENTENCE_END = "SENTENCEEND"


def sentence_pieces(text: str | Column) -> Column:
    """Cut at every '.', drop the dots and any trailing empty pieces; keep leading and inner
    empty pieces. An empty text gives one empty piece; a text of only dots gives none."""
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(t, r"\.+\z", "")
    return F.when((F.length(t) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\.", -1)
    )


def split_sentences(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per (keys, pos, sentence), pos the 0-based piece position in its text."""
    return df.select(*keys, F.posexplode(sentence_pieces(text)).alias("pos", "sentence")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def marked(sentence: str | Column, start: str = SENTENCE_START, end: str = SENTENCE_END) -> Column:
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    return F.concat(F.lit(start + " "), s, F.lit(" " + end))


def tokens(text: str | Column) -> Column:
    """Character-class tokens in order of appearance, case and punctuation kept."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0)


def ascii_words(text: str | Column, min_length: int = 3) -> Column:
    """Lower-case runs of ASCII letters of at least ``min_length`` characters; every other
    character (accented letters included) separates words."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(t, F.lit(f"[a-zA-Z]{{{max(min_length, 1)},}}"), F.lit(0)), F.lower)


def corpus_tokens(lines: DataFrame, start: str = SENTENCE_START, end: str = SENTENCE_END) -> DataFrame:
    """(line_id, pos, tokens): split each line into sentences, mark them and tokenize."""
    sents = split_sentences(lines, ["line_id"], "text")
    return sents.select("line_id", "pos", tokens(marked("sentence", start, end)).alias("tokens"))


def normalize_newlines(text: str | Column) -> Column:
    """Split at \\n, \\r\\n or \\r and join with \\n, so a final line break disappears."""
    t = F.col(text) if isinstance(text, str) else text
    unified = F.regexp_replace(F.regexp_replace(t, "\r\n", "\n"), "\r", "\n")
    return F.regexp_replace(unified, r"\n\z", "")
