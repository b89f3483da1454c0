"""Edge cases that the stored tables do not hold."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import text as TX
from kiln.operators.sketches import frequent_items
from kiln.operators.training import SGD
from kiln.operators.upsert import latest_ratings
from kiln.plans.features import _ieee_div
from kiln.sources.text_files import read_ratings_text

RATING = "user_id long, item_id long, rating int, rated_at timestamp"


def test_rare_words_are_found_with_a_small_share(spark):
    words = [f"w{k}" for k in range(60_000)] + ["rare"] * 25
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    for phi, eps in ((25 / len(words), 1e-6), (25 / len(words), 25 / len(words))):
        assert [tuple(r) for r in frequent_items(df, "word", phi * 0.999, eps * 0.999).collect()] == [("rare", 25)]


def test_only_the_last_line_break_goes_and_dots_before_it_stay(spark):
    df = spark.createDataFrame([("a.\n",), ("a\n\n",), ("a..",)], "t string")
    rows = df.select(TX.sentence_pieces("t").alias("p"), TX.normalize_newlines("t").alias("n")).collect()
    assert [r.p for r in rows] == [["a", "\n"], ["a\n\n"], ["a"]]
    assert [r.n for r in rows] == ["a.", "a\n", "a.."]


def test_division_by_signed_zeros(spark):
    cases = [(1.0, -0.0), (-1.0, -0.0), (1.0, 0.0), (-1.0, 0.0), (0.0, -0.0), (math.nan, 0.0), (3.0, -2.0)]
    got = [r[0] for r in spark.createDataFrame(cases, "a double, b double").select(_ieee_div(F.col("a"), F.col("b"))).collect()]
    with np.errstate(all="ignore"):
        np.testing.assert_array_equal(got, np.array([a for a, _ in cases]) / np.array([b for _, b in cases]))


def test_dampening_without_momentum():
    solver = SGD(lr=1.0, dampening=0.25)
    w = solver.update(np.zeros(1), np.ones(1), 0)
    assert w[0] == -1 and solver.update(w, np.ones(1), 1)[0] == -1.75


def test_an_integer_that_is_too_long_is_quarantined(spark, tmp_path):
    path = tmp_path / "ratings.txt"
    path.write_text("1::2::3::4\n99999999999999999999::2::3::4\n1::2::3000000000::4\n")
    good, bad = read_ratings_text(spark, str(path))
    assert [tuple(r) for r in good.collect()] == [(1, 2, 3)] and bad.count() == 2


def _ratings(spark, *rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, rating int, at string").select("user_id", "item_id", "rating", F.to_timestamp("at").alias("rated_at"))


def test_a_crashed_batch_can_follow_a_later_one(spark, tmp_path, monkeypatch):
    table = latest_ratings(spark, str(tmp_path))
    first = _ratings(spark, (1, 1, 5, "2026-01-02"), (1, 2, 9, "2026-01-02"), (3, 3, None, None))
    with monkeypatch.context() as m:
        m.setattr(type(table), "_fold", lambda *_: 1 / 0)  # fails after the versions are written
        with pytest.raises(ZeroDivisionError):
            table.apply(first)
    table.apply(_ratings(spark, (2, 2, 4, "2026-01-01")))
    for _ in range(2):
        table.apply(first)
    assert sorted((r.user_id, r.rating, r.n_versions) for r in table.read().collect()) == [(1, 5, 1), (2, 4, 1)]
    assert sorted((r.user_id, r.reason) for r in table.quarantine().collect()) == [(1, "rating"), (3, "rating")]


def test_a_small_batch_rewrites_a_small_share(spark, tmp_path):
    table = latest_ratings(spark, str(tmp_path))
    table.apply(_ratings(spark, *[(k, k % 7, 3, "2026-01-02") for k in range(2000)]))
    files = lambda: {p for p in (tmp_path / "latest" / "rows").rglob("*.parquet")}
    before = files()
    table.apply(_ratings(spark, (5, 5, 4, "2026-01-03"), (9000, 1, 1, "2026-01-01")))
    assert len({p.parent.name for p in before}) == 32 and len({p.parent.name for p in files() - before}) <= 2
    rows = {(r.user_id, r.item_id): (r.rating, r.n_versions) for r in table.read().collect()}
    assert len(rows) == 2001 and rows[5, 5] == (4, 2) and rows[9000, 1] == (1, 1) and rows[6, 6] == (3, 1)


def test_a_table_without_valid_rows_is_empty(spark, tmp_path):
    table = latest_ratings(spark, str(tmp_path))
    table.apply(_ratings(spark, (1, 1, 9, "2026-01-02")))
    assert table.read().collect() == [] and table.quarantine().count() == 1
