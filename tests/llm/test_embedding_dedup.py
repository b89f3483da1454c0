import numpy as np
import pytest

from kiln.llm import embedding_dedup
from kiln.llm.embedding_dedup import near_duplicate_vectors, quantise

SCHEMA = "component_id string, vec_id bigint, embedding array<float>"


def brute(rows, threshold=0.95):
    good = {}
    for i, v in rows:
        if v is not None and len(v) and all(c is not None and np.isfinite(c) for c in v) and any(v):
            x = np.array(v, dtype=np.float32).astype(float)
            good[i] = x / np.linalg.norm(x)
    near = {i: {j for j in good if i in good and i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= threshold} for i, _ in rows}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            more = near[todo.pop()] - seen
            seen |= more
            todo += more
        out[i] = (len(near[i]), min(seen), i == min(seen))
    return out


def made_up():
    """Invented vectors: tight and loose groups, a chain, equal vectors and unusable ones."""
    draw = np.random.default_rng(4)
    rows = []
    for spread in (0.0, 0.01, 0.03, 0.045, 0.06):
        centre = draw.normal(size=32)
        rows += [centre / np.linalg.norm(centre) + spread * draw.normal(size=32) for _ in range(40)]
    rows += [np.concatenate([[np.cos(t), np.sin(t)], np.zeros(30)]) * 7 for t in np.arange(0, 1.5, 0.3)]
    rows = [(3 * k + 1, [float(c) for c in v]) for k, v in enumerate(rows)]
    bad = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5, [2.0] * 5]
    return rows + [(5000 + k, v) for k, v in enumerate(bad)]


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 16])
def test_links_equal_those_of_all_pairs(spark, block):
    rows = made_up()
    df = spark.createDataFrame([("x", *r) for r in rows], SCHEMA).repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df, block=block).collect()}
    assert got == brute(rows)


def test_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([("x", 4, [1.0, 0.0]), ("x", 4, [1.0, 0.0]), ("x", None, [1.0, 0.0]), ("x", 9, [2.0, 0.1])], SCHEMA)
    got = sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=str)
    assert got == sorted([(4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(df.limit(0)).collect() == []


def test_error_bound_holds_for_every_pair():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 24)) ** 3
    x /= np.linalg.norm(x, axis=1)[:, None]
    codes, scale, rest = quantise(x)
    rough = (codes.astype(float) @ codes.T) * scale[:, None] * scale[None, :]
    assert (np.abs(rough - x @ x.T) <= rest[:, None] + (1 + rest[:, None]) * rest[None, :] + 1e-12).all()
