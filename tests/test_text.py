from collections import Counter

import pytest

from kiln.operators import text as TX
from kiln.operators import vocab as V
from kiln.plans import text as TP
from tests import brute_text as R
from tests.oracle import check


@pytest.mark.parametrize("job,sql", [(TP.sentences, TP.SENTENCE_SPLIT_SQL), (TP.marked_sentences, TP.SENTENCE_MARKS_SQL)])
def test_sentences_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        check(job(spark, folder), folder, sql, ["line_id", "pos"])


def test_sentence_edge_cases(spark):
    from kiln.operators.text import split_sentences
    # made-up lines covering the splitting rules
    df = spark.createDataFrame([(1, ""), (2, "..."), (3, "   ...  "), (4, "a. b?! c."), (5, ".a")], "line_id long, text string")
    got = {}
    for r in split_sentences(df, ["line_id"]).collect():
        got.setdefault(r["line_id"], []).append((r["pos"], r["sentence"]))
    assert got[1] == [(0, "")]
    assert 2 not in got
    assert [s for _, s in sorted(got[3])] == ["   ", "", "", "  "]
    assert [s for _, s in sorted(got[4])] == ["a", " b?! c"]
    assert [s for _, s in sorted(got[5])] == ["", "a"]


def test_tokens_match_python(spark, sf001, odd):
    for folder in (sf001, odd):
        expected = R.corpus_tokens(folder)
        got = {(r["line_id"], r["pos"]): list(r["tokens"]) for r in TP.sentence_tokens(spark, folder).collect()}
        assert got == expected


def test_token_rule_examples(spark):
    from pyspark.sql import functions as F
    from kiln.operators.text import tokens
    df = spark.createDataFrame([("gosinaru’s? ... ab12 x",)], "t string")
    assert df.select(tokens("t")).collect()[0][0] == ["gosinaru", "’", "s", "?", "...", "ab", "12", "x"]


def test_vocabulary_matches_python(spark, sf001, tmp_path):
    counts, index = R.dictionary(sf001)
    out = str(tmp_path / "dict")
    rows = TP.vocabulary(spark, sf001, out_dir=out).collect()
    assert len(rows) == len(counts)
    for r in rows:
        assert r["count"] == counts[r["word"]]
        assert r["kept"] == (r["word"] in index)
        assert r["index"] == index.get(r["word"])
    from kiln.operators import vocab as V
    reloaded = {r["word"]: r["index"] for r in V.load_word_index(spark, out).collect()}
    assert reloaded == index
    discards = {r["word"] for r in V.load_discards(spark, out).collect()}
    assert discards == set(counts) - set(index)


def test_small_vocabulary_discards(spark, sf001):
    counts, index = R.dictionary(sf001, 50)
    rows = {r["word"]: r["count"] for r in TP.discarded_words(spark, sf001, 50).collect()}
    assert rows == {w: c for w, c in counts.items() if w not in index}


def test_word_counts_cut_each_text_once(spark):
    texts = spark.createDataFrame([(1, "b a. b"), (2, ""), (3, None)], "line_id long, text string")
    counts = V.word_counts(texts.select(TX.tokens("text").alias("tokens")))
    assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 1, "b": 2, ".": 1}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_dictionary_of_ids_reads_stored_counts(spark, sf0001, monkeypatch):
    plans, dictionary = [], V.dictionary
    monkeypatch.setattr(V, "dictionary", lambda counts, n: plans.append(counts._jdf.queryExecution().optimizedPlan().toString()) or dictionary(counts, n))
    assert TP.next_token_pairs(spark, sf0001).count() > 0
    assert len(plans) == 1 and "regexp_extract_all" not in plans[0]


def test_word_counts_of_odd_arrays(spark):
    rows = spark.createDataFrame([(["a", None, "a"],), ([],), (None,), ([None],)], "tokens array<string>")
    assert {r["word"]: r["count"] for r in V.word_counts(rows).collect()} == {"a": 2, None: 2}


def test_ids_and_pairs_match_python(spark, sf001):
    counts, index = R.dictionary(sf001)
    k = len(index)
    toks = R.corpus_tokens(sf001)
    got = {(r["line_id"], r["pos"]): list(r["ids"]) for r in TP.token_ids(spark, sf001).collect()}
    assert got == {key: [index.get(t, k) for t in ts] for key, ts in toks.items()}
    dropped = {(r["line_id"], r["pos"]): list(r["ids"]) for r in TP.token_ids(spark, sf001, oov="drop").collect()}
    assert dropped == {key: [index[t] for t in ts if t in index] for key, ts in toks.items()}
    train = R.corpus_tokens(sf001, "train.txt")
    pairs = {(r["line_id"], r["pos"]): (list(r["input"]), list(r["target"])) for r in TP.next_token_pairs(spark, sf001).collect()}
    assert pairs.keys() == train.keys()
    for key, ts in train.items():
        ids = [index.get(t, k) for t in ts]
        assert pairs[key] == (ids[:-1], ids[1:])


def test_small_vocab_words_round_trip(spark, sf001):
    counts, index = R.dictionary(sf001, 30)
    toks = R.corpus_tokens(sf001)
    rows = TP.words_from_ids(spark, sf001, vocab_size=30).collect()
    discards = set(counts) - set(index)
    assert len(rows) == len(toks)
    for r in rows:
        orig = toks[(r["line_id"], r["pos"])]
        assert len(r["words"]) == len(orig)
        for o, w in zip(orig, r["words"]):
            assert w == o if o in index else w in discards


def test_one_hot_samples_match_pairs(spark, sf0001):
    pairs = {(r["line_id"], r["pos"]): (r["input"], r["target"]) for r in TP.next_token_pairs(spark, sf0001).collect()}
    longest = max(len(i) for i, _ in pairs.values())
    got = {(r["line_id"], r["pos"]): (r["hot"], r["label"]) for r in TP.one_hot_samples(spark, sf0001).collect()}
    assert got == {k: (i + t[-1:] * (longest - len(i)), [x + 1 for x in t] + [i[0] + 1] * (longest - len(i))) for k, (i, t) in pairs.items()}


def test_length_batches_laws(spark, sf001):
    rows = TP.length_batches(spark, sf001, batch_size=7).collect()
    ordered = sorted(rows, key=lambda r: (r["length"], r["line_id"], r["pos"]))
    assert [r["batch"] for r in ordered] == [i // 7 for i in range(len(ordered))]


def test_padded_batches(spark, sf001):
    rows = TP.padded_batches(spark, sf001, value=-1, extra=2).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch"], []).append(r)
    pairs = {(r["line_id"], r["pos"]): r for r in TP.next_token_pairs(spark, sf001).collect()}
    for b, rs in by_batch.items():
        L = max(len(pairs[(r["line_id"], r["pos"])]["input"]) for r in rs) + 2
        for r in rs:
            p = pairs[(r["line_id"], r["pos"])]
            assert r["padded_input"] == list(p["input"]) + [-1] * (L - len(p["input"]))
            assert r["padded_target"] == list(p["target"]) + [-1] * (L - len(p["target"]))
    with pytest.raises(ValueError):
        TP.padded_batches(spark, sf001, fixed_length=2)


def test_epoch_orders_laws(spark, sf001):
    rows = TP.epoch_orders(spark, sf001, seed=3, epochs=2).collect()
    n = len(R.lines(sf001))
    per = {}
    for r in rows:
        per.setdefault(r["epoch"], {})[r["line_id"]] = r["position"]
    assert sorted(per[1].values()) == list(range(n)) and sorted(per[2].values()) == list(range(n))
    assert per[1] != per[2]
    again = {(r["line_id"], r["epoch"]): r["position"] for r in TP.epoch_orders(spark, sf001, seed=3, epochs=2).collect()}
    assert again == {(l, e): p for e, d in per.items() for l, p in d.items()}


def test_heavy_hitters(spark, sf001):
    toks = [t for ts in R.corpus_tokens(sf001).values() for t in ts]
    c = Counter(toks)
    N = len(toks)
    got = {r["word"]: r["est_count"] for r in TP.vocab_heavy_hitters(spark, sf001, phi=0.01, eps=0.001).collect()}
    assert {w for w, n in c.items() if n >= 0.01 * N} <= set(got)
    for w, n in got.items():
        assert n >= (0.01 - 0.001) * N and abs(n - c[w]) <= 0.001 * N


def test_ascii_words_of_odd_texts(spark):
    texts = [None, "", " \n", "ab cde-FGH1ijkl", "Stra\u00dfe na\u00efve", "\u212aelvin \u0130stanbul", "x" * 70000]  # a Kelvin sign becomes k in lower case
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for least in (0, 1, 3):
        got = rows.select("n", TX.ascii_words("text", least).alias("w"))
        assert {r["n"]: r["w"] for r in got.collect()} == {n: None if t is None else R.ascii_words(t, max(least, 1)) for n, t in enumerate(texts)}
        assert got._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1
        assert "split(" not in got._jdf.queryExecution().optimizedPlan().toString()
