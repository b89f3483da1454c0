import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents_and_act_on_others(spark, tmp_path):
    # made-up documents, with a made-up credential
    words = [" ".join(f"{a}{b}" for b in "abcdefghijklmnopqrstuvwxyz") for a in ("ka", "lo", "mi", "nu", "pe")]
    rows = [
        (1, words[0], "aa", "s", 0), (2, words[0] + " end", "aa", "s", 0), (2, words[0] + " end", "aa", "s", 0),
        (3, words[1], "aa", "s", 0), (3, words[1], "aa", "s", 0), (4, words[2], None, None, None), (None, words[3], "bb", "s", 0),
        (5, None, "aa", "s", 0), (6, "123 !", "aa", "s", 0), (7, "x " + words[4], "bb", "s", 0), (8, "the token = " + "0f" * 20 + " é", "bb", "s", 0),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words[4])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
    assert ids == [[1, 2, 2, 3, 3, 4, 7, 8, None], [1, 3, 4, 7, 8, None], [1, 3, 4, 8, None], [1, 3, 4, 8, None]]
    text = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert text[8] == ("the [SECRET] é", 14) and text[1][0] == words[0]
    out = pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in out), key=str) == ids[-1] and all(r.n_tokens == len(r.token_ids) > 0 for r in out)


def test_an_id_with_several_texts_loses_none(spark):
    p, q = (" ".join(f"{a}{b}" for b in "abcdefghijklmnopqrstuvwxyz") for a in ("ka", "lo"))
    rows = [(1, p, "a", "s", 0), (5, p, "a", "s", 0), (5, q, "a", "s", 0), (9, q, "a", "s", 0), (None, q, "a", "s", 0), (5, q, "a", "s", 0)]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, SCHEMA).repartition(4)
        kept = pipeline.one_of_near_duplicates(spark, docs, "").collect()
        assert sorted((r.doc_id, r.text) for r in kept) == [(1, p), (5, q)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert pipeline.run(spark, str(tmp_path)).collect() == []
