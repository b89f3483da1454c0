import hashlib
import random
import re

import numpy as np
import pytest

from kiln.llm import prefix_trie as trie

SCHEMA = "text string, turn bigint, role string, conv_id bigint, key int, path string"


def brute(conversations):
    """All nodes, from every beginning of every conversation (id -> turns)."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = (0 if node in children else 1), (len(members[node]) - 1) * words
        for child in children.get(node, ()):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, ())), *below(node),
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest())
        for node, own in members.items()
    ) if members else []


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("n", [1, 2, 50, 3000])
def test_close_finds_the_matching_parenthesis(n):
    draw, opens, depth, left = random.Random(n), [True], 1, n - 1
    while depth:
        more = left and (depth == 1 or draw.random() < 0.6)
        opens.append(bool(more))
        depth, left = (depth + 1, left - 1) if more else (depth - 1, left)
    stack, close = [], {}
    for i, o in enumerate(opens):
        stack.append(i) if o else close.__setitem__(stack.pop(), i)
    at = np.flatnonzero(opens)
    assert trie.Parentheses(np.array(opens)).close(at).tolist() == [close[i] for i in at]


@pytest.mark.parametrize("shard_bytes", [trie.SHARD_BYTES, 100, 0])
def test_nodes_equal_those_of_all_beginnings(spark, shard_bytes):
    draw = random.Random(4)
    made_up = {}
    for c in range(400):  # invented turns, few different ones, so that beginnings are shared
        made_up[c * 37] = [(draw.choice(["user", "assistant"]), draw.choice(["a b", "c", "", "d\te  f"])) for _ in range(draw.choice([0, 1, 2, 3, 9]))]
    made_up |= {20_000 + c: made_up[37] + [("user", "x y")] * 3 for c in range(5000)}
    rows = [(text, t, role, c, 1, "p") for c, turns in made_up.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id bigint")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), ids, shard_bytes).collect()
    assert ordered(got) == ordered(brute(made_up))


def test_odd_rows(spark):
    long = "w " * 300_000
    rows = [
        ("b", 1, "user", 7, 1, "p"), ("a", None, "user", 7, 1, "p"), (None, 2, None, 7, 1, "p"), ("", 2, "", 7, 1, "p"),
        (long, 0, "user", -3, 1, "p"), (long, 0, "user", 9, 1, "p"), ("lost", 0, "user", None, 1, "p"),
    ]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert ordered(got) == ordered(brute({7: [("user", "a"), ("user", "b"), ("", ""), ("", "")], -3: [("user", long)], 9: [("user", long)]}))
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_long_conversation(spark):
    rows = [("w", t, "user", c, 1, "p") for c in (1, 2) for t in range(20_000)]
    got = {r.depth: r for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 20_001 and got[0].saved_tokens == 20_000 and got[20_000].saved_tokens == 1
