import random
import re

import pytest

from kiln.llm import ngram_join
from kiln.llm.ngram_join import Forest, near_duplicates

SCHEMA = "lang string, doc_id bigint, text string, class_id string, copies int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, n=5):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + n]) for i in range(len(words) - n + 1)}


def brute(rows, threshold=0.8):
    """Links and classes by comparing every pair."""
    sets = [(i, grams(t)) for i, t in rows]
    near = {i: set() for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i != j and a and b and len(a & b) >= threshold * len(a | b):
                near[i].add(j)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (min(seen), len(near[i]))
    return out


def made_up(seed=3):
    """Invented texts: groups of copies with more and more changed words, and short texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in range(400)]
    rows, i = [], 0
    for size in (1, 2, 3, 40, 5, 1, 1):
        base = draw.choices(vocabulary, k=draw.choice((12, 90, 300)))
        for k in range(size):
            words = list(base)
            for _ in range(draw.randrange(1 + len(words) // 40)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((i, (" " if k % 2 else ", ").join(words).title() if k % 3 else " ".join(words)))
            i += 1
    rows += [(100, "one two"), (101, "One, two!"), (102, "two one"), (103, ""), (104, None), (105, "?!"), (106, "")]
    return rows


@pytest.mark.parametrize("tile", [ngram_join.TILE, 8])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    rows = made_up()
    docs = spark.createDataFrame([("x", i, t, "a", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == brute(rows)


def test_odd_rows(spark):
    long = " ".join(f"v{k}" for k in range(60_000))
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, long), (3, long + " end"), (None, None)]
    docs = spark.createDataFrame([("x", i, t, "a", 1) for i, t in rows], SCHEMA)
    got = sorted(((r.doc_id, r.class_id, r.n_links, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, None, 0, True), (2, 2, 1, True), (3, 2, 1, False), (None, None, 0, True)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_prefix_is_the_longest_with_the_target_recall():
    forest = Forest()
    assert forest.recall(forest.prefix()) >= forest.target_recall > forest.recall(forest.prefix() + 1)
    assert forest.prefix() < forest.depth
