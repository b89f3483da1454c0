import pytest

from kiln.operators.upsert import latest_ratings
from kiln.plans import ratings as RP
from kiln.sources.tables import read_table
from tests.oracle import check


def test_latest_matches_sql(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        check(RP.latest_upsert(spark, folder, root=str(tmp_path / f"t{i}")), folder, RP.LATEST_SQL, ["user_id", "item_id"])


def test_upsert_is_idempotent_and_split_invariant(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    raw = read_table(spark, sf001, "ratings")
    once = latest_ratings(spark, str(tmp_path / "once"))
    once.apply(raw)
    expected = sorted(tuple(r) for r in once.read().collect())
    once.apply(raw)
    assert sorted(tuple(r) for r in once.read().collect()) == expected
    parts = latest_ratings(spark, str(tmp_path / "parts"))
    h = F.pmod(F.xxhash64("user_id", "item_id", "rated_at"), F.lit(3))
    for k in (2, 0, 1):
        parts.apply(raw.filter(h == k))
    assert sorted(tuple(r) for r in parts.read().collect()) == expected
    reasons = {r["reason"] for r in once.quarantine().collect()}
    assert reasons <= {"rating", "time"} and reasons


def test_sequence_windows_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        check(RP.sequence_windows(spark, folder), folder, RP.SEQUENCE_WINDOWS_SQL, ["user_id", "start"])


def test_recommender_beats_baseline(spark, sf001, tmp_path):
    r = RP.recommender(spark, sf001, model_dir=str(tmp_path / "m")).collect()[0]
    assert r["n_test"] > 0 and r["rmse"] < r["baseline_rmse"]


def test_top_items_are_unrated_and_good(spark, sf0001):
    rated = {}
    for r in RP.latest_pairs(RP._ratings(spark, sf0001)).collect():
        rated.setdefault(r.user_id, {})[r.item_id] = r.rating
    items = {}
    for own in rated.values():
        for i, x in own.items():
            items.setdefault(i, []).append(x)
    got = {}
    for r in RP.top_items(spark, sf0001, items_at_once=500).collect():
        got.setdefault(r.user_id, []).append((r["rank"], r.item_id, r.score))
    assert set(got) == {u for u, own in rated.items() if len(own) < len(items)}
    for u, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(10, len(items) - len(rated[u])) + 1))
        assert not {r[1] for r in rows} & set(rated[u]) and len({r[1] for r in rows}) == len(rows)
        assert all(a[2] > b[2] or a[2] == b[2] and a[1] < b[1] for a, b in zip(rows, rows[1:]))
    means = {i: sum(x) / len(x) for i, x in items.items()}
    chosen = [means[r[1]] for rows in got.values() for r in rows]
    every = [x for xs in items.values() for x in xs]
    assert sum(chosen) / len(chosen) > sum(every) / len(every)
