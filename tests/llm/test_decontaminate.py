import random
import re

import pytest

from kiln.llm.decontaminate import mark_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    """Every window at every position."""
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(own) - size + 1):
                if own[at: at + size] == item[k: k + size]:
                    hit |= set(range(at, at + size))
                    names |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("window,pass_bytes", [(10, 1 << 20), (4, 1 << 20), (4, 60), (2, 1 << 20), (1, 1 << 20)])
def test_hits_equal_those_of_all_windows(spark, window, pass_bytes):
    # invented texts over few words, so that passages overlap and repeat
    draw = random.Random(window)
    vocabulary = ["a", "B", "çé", "d4", "eE", "the"]
    say = lambda k: " ".join(draw.choices(vocabulary, k=k))
    items = [(k, say(draw.choice((1, 2, 3, 5, 12, 14)) if k else 12)) for k in range(9)][: 9 if window > 2 else 4]
    items += [(None, say(11)), (20, None), (21, "?"), (3, say(13))]
    docs = [say(draw.randrange(60)) + draw.choice(items[:4])[1].upper() + "," + say(draw.randrange(9)) for _ in range(40)]
    docs += [None, "", "...", items[0][1], items[0][1], say(3000)]
    df = spark.createDataFrame([(1, t, "x") for t in docs], "n_hit int, text string, items string")
    got = mark_benchmark_passages(df, spark.createDataFrame([(*x, 0) for x in items], "item_id bigint, text string, n_words int"), window, pass_bytes)
    rows = got.collect()
    assert len(rows) == len(docs) and got.columns.count("n_hit") == 1
    for r in rows:
        assert (r.n_words, r.n_hit, r.hit_items) == brute(r.text, items, window), r.text
        assert r.contaminated == (r.n_hit > 0)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    docs = spark.createDataFrame([("a b c",)], "text string")
    assert mark_benchmark_passages(docs.limit(0), items).collect() == []
    row = mark_benchmark_passages(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
