import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import merkle

SCHEMA = "tree string, doc_id bigint, source string, text string, block int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(leaves):
    """(root, siblings of each leaf on the way up), level by level."""
    paths, groups, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        above, merged = [], []
        for i in range(0, len(level), 3):
            run = level[i: i + 3]
            for k in range(len(run)):
                for leaf in groups[i + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            merged.append([leaf for own in groups[i: i + 3] for leaf in own])
        level, groups = above, merged
    return level[0], paths


def brute(rows):
    """(doc_id, leaf, subroot, root, path) of rows (doc_id, source, leaf)."""
    sources = {}
    for doc_id, source, leaf in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for _, _, leaf in sorted(sources[s])]) for s in order]
    root, above = climb([t[0] for t in trees])
    return [
        (doc_id if known else None, leaf, subroot, root, path + above[k])
        for k, (s, (subroot, paths)) in enumerate(zip(order, trees)) for (known, doc_id, leaf), path in zip(sorted(sources[s]), paths)
    ]


@pytest.mark.parametrize("levels", range(1, 7))
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([merkle.place(levels, d, np.arange(3**d)) for d in range(levels)])
    assert sorted(places) == list(range((3**levels - 1) // 2))


def test_upper_half_comes_first_and_subtrees_stay_together():
    assert merkle.place(4, 1, np.arange(3)).tolist() == [1, 2, 3]
    assert merkle.place(4, 2, np.arange(9)).tolist() == list(range(4, 40, 4))
    assert merkle.place(4, 3, np.arange(6)).tolist() == [5, 6, 7, 9, 10, 11]


def test_proofs_equal_those_of_plain_trees(spark):
    sizes = {None: 5, "": 1, "b": 81, "B": 82, "é": 2, "long name 1": 700, "long name 2": 7000, "c": 243}
    rows = [(k * 3 if k else None, s, f"text\n{k}") for s, n in sizes.items() for k in range(n)] + [(9, "b", "text\n3"), (9, "b", "other")]
    changed = {7, 9, 300, 6000}
    docs = spark.createDataFrame([("t", i, s, text, 1) for i, s, text in rows], SCHEMA).repartition(6)
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), text)
    received = F.when(F.col("doc_id").isin(changed), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle.audit(docs.withColumns({"leaf": digest(F.col("text")), "received": digest(received)})).collect()
    expected = brute([(i, s, row_hash(i, s, text)) for i, s, text in rows])
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got), key=key) == sorted(expected, key=key)
    for r in got:
        assert r.verified == (r.doc_id not in changed) == (r.folded_root == r.root)


def test_odd_rows(spark):
    rows = spark.createDataFrame([("t", None, None, None, 1)], SCHEMA)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    got = merkle.audit(rows.withColumns({"leaf": leaf, "received": leaf})).collect()
    assert [(r.doc_id, r.leaf, r.root, r.path, r.verified) for r in got] == [(None, h("---"), h("---"), [], True)]
    assert merkle.audit(rows.limit(0).withColumns({"leaf": leaf, "received": leaf})).collect() == []
