import random

import numpy as np
import pyarrow as pa

from kiln.llm._words import text_buffers
from kiln.llm.language_id import PIECE, Parser, _pieces, document_languages, fit_languages, identify, letters


def phrases(sample: bytes, text: bytes) -> int:
    """Longest matches by plain substring search."""
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at: end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrase_counts_equal_longest_matches():
    draw = random.Random(1)
    sample = bytes(draw.choices(b"abc d", k=700))
    texts = ["".join(draw.choices("abcx d", k=k)) for k in (0, 1, 5, 40, 300, PIECE, PIECE + 1, 3 * PIECE)]
    first, data = letters(*text_buffers(pa.array(texts)))
    columns, owner = _pieces(first, data)
    got = np.bincount(owner, Parser.of("x", sample).phrases(columns), len(texts))
    for k in range(len(texts)):
        text = data[first[k]: first[k + 1]].tobytes()
        assert got[k] == sum(phrases(sample, text[i: i + PIECE]) for i in range(0, len(text), PIECE))


def test_only_letters_count():
    first, data = letters(*text_buffers(pa.array(["  Ab, 12 c!", None, "..", " É-é "])))
    assert [data[a:b].tobytes().decode() for a, b in zip(first, first[1:])] == ["ab c ", "", "", "É é "]


def test_odd_texts(spark):
    # made-up languages that differ in their letters
    rows = [(i, "aa bab aba bbab " * 9, "ab") for i in range(5)] + [(i, "cdc ddc cd cdd " * 9, "cd") for i in range(5, 10)]
    learned = fit_languages(spark.createDataFrame([*rows, (11, None, "ab"), (12, "abab", None), (13, "..", "none")], "doc_id bigint, text string, lang string"))
    assert sorted(p.language for p in learned) == ["ab", "cd"]
    texts = ["ab ba", "cd" * 50_000, None, "", "12 ?!", "×÷ —", "ab ba"]
    df = spark.createDataFrame([(7, t, 2.5) for t in texts], "n int, text string, score double")
    got = identify(df, learned)
    assert got.columns == ["n", "text", "lang_pred", "score"]
    rows = got.collect()
    assert sorted((str(r.text)[:4], r.lang_pred) for r in rows) == sorted([("ab b", "ab"), ("cdcd", "cd"), ("None", "und"), ("", "und"), ("12 ?", "und"), ("×÷ —", "und"), ("ab b", "ab")])
    assert all(0 <= r.score <= 1 for r in rows)
    assert identify(df.limit(0), learned).collect() == []


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_long_texts_that_open_alike(spark):
    # made-up documents: the same notice, longer than what is taken of a text, before each body
    notice = "this notice stands before every text of the collection " * 80
    bodies = {"de": "der hund und die katze schlafen heute nicht im garten ", "sv": "hunden och katten sover inte ute i dag "}
    learned = spark.createDataFrame([(10 * i + k, notice + body * 400, lang) for k, (lang, body) in enumerate(bodies.items()) for i in range(8)], "doc_id bigint, text string, lang string")
    asked = spark.createDataFrame([(body * 3, lang) for lang, body in bodies.items()], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in identify(asked, fit_languages(learned)).collect())
