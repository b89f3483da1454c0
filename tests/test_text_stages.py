from pyspark.ml import Pipeline, PipelineModel

from kiln.operators import text_stages as TS
from kiln.plans import text as TP
from tests import brute_text as R


def _pairs(rows):
    return {(r["line_id"], r["pos"]): (r["input"], r["target"]) for r in rows}


def test_held_out_pairs_use_the_training_dictionary(spark, sf001, tmp_path):
    _, index = R.dictionary(sf001)
    rows = TP.held_out_pairs(spark, sf001, model_dir=str(tmp_path / "chain")).collect()
    expected = {}
    for file in ("val.txt", "test.txt"):
        for key, tokens in R.corpus_tokens(sf001, file).items():
            ids = [index.get(t, len(index)) for t in tokens]
            expected[key] = (ids[:-1], ids[1:])
    assert {r["file"] for r in rows} == {"val.txt", "test.txt"}
    assert len(rows) == len(expected) and _pairs(rows) == expected


def test_reloaded_chain_gives_the_same_rows(spark, tmp_path):
    # made-up lines: a null and an empty text, repeated words, and a word never seen in fitting
    lines = spark.createDataFrame([(1, "a b a. b"), (2, None), (3, "")], "line_id long, text string")
    other = spark.createDataFrame([(4, "b c"), (5, None), (6, "...")], "line_id long, text string")
    fitted = Pipeline(stages=[TS.SentenceSplitter(), TS.SentenceMarker(start="S", end="E"), TS.SentenceTokenizer(),
                              TS.DictionaryBuilder(vocabSize=3), TS.NextTokenPairs()]).fit(lines)
    fitted.save(str(tmp_path / "chain"))
    found = _pairs(fitted.transform(other).collect())
    # S and E occur three times, a and b twice: E, S and a are kept, E being the most frequent
    assert found == {(4, 0): ([1, 3, 3], [3, 3, 2])}
    assert _pairs(PipelineModel.load(str(tmp_path / "chain")).transform(other).collect()) == found
