import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import _words
from kiln.llm.personal_data import KINDS, document_personal_data, find, find_personal_data, revealing_words, sanitised

SCHEMA = "personal int, lang string, text string, doc_id bigint, value string"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    """All values, by the patterns as they are."""
    def luhn(d):
        return sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = (lambda m: True, lambda m: all(int(p) < 256 for p in m[0].split(".")), lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15)
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(zip((EMAIL, IP, CARD, PHONE), tests)) for m in re.finditer(p, text) if good(m))


def test_values_equal_those_of_the_plain_patterns():
    draw = random.Random(2)
    pieces = ["a.b", "@", "@x.y", ".", "-", " ", "+", "4111 1111 1111 1111", "4111-1111", "1", "25", "256", "0001", "10.0.0.1", ".7", "+49 (30) 12", "34567", "é", "%z", "\n"]
    for _ in range(20_000):  # made-up strings in which patterns begin, fail and overlap
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 12)))
        assert find(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "+1" + " " * 1_000_000 + "x", "1.2.3" * 300_000):
        find(text)


def made_up():
    """Invented texts: "zorblat" and "1987" stand near one made-up address in many places, and
    "copied" only in copies of one passage."""
    draw = random.Random(5)
    vocabulary = [f"w{k}é" for k in range(60)]
    some = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = [f"{some(30)} Zorblat {some(2)} ann@x.org {some(2)} 1987 {some(20)}" for _ in range(12)]
    texts += [f"the copied note names bob@x.org at the end {some(5)}"] * 40
    return texts + [f"{some(9)} zorblat, {some(9)}" for _ in range(3)] + [some(40) for _ in range(50)]


def test_words_that_give_values_away_are_marked(spark):
    texts = made_up()
    docs = spark.createDataFrame([(1, "l", t, i, "v") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = find_personal_data(docs)
    for r in found.withColumn("clean", sanitised(F.col("text"), F.col("personal"))).collect():
        terms = {r.text[x.start: x.end] for x in r.personal if x.kind == "term"}
        assert terms == {w for w in ("Zorblat", "zorblat", "1987") if w in r.text}
        assert [(x.start, KINDS.index(x.kind), x.end) for x in r.personal if x.kind != "term"] == plain(r.text)
        assert not re.search("zorblat|1987|@", r.clean, re.I) and ("1000" in r.clean) == ("1987" in r.text)
    bits = sorted(r.bits for r in revealing_words(docs).collect())
    assert bits == pytest.approx([0, np.log2(15 / 12)])


def test_odd_rows(spark):
    long = "é " * 2_000_000 + "ann@x.org " + "b" * 9_000_000
    rows = spark.createDataFrame([(1, "l", None, None, "v"), (1, "l", "", 1, "v"), (1, None, long, 2, None)], SCHEMA)
    got = {r.doc_id: r.personal for r in find_personal_data(rows).collect()}
    assert got[None] == got[1] == [] and [tuple(x) for x in got[2]] == [("email", 4_000_000, 4_000_009)]
    assert find_personal_data(rows.limit(0)).collect() == []


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_personal_data(spark, sf0001).collect():
        spans = [x.split(":") for x in r.spans.split(",") if x]
        assert [(int(a), KINDS.index(kind), int(b)) for kind, a, b in spans if kind != "term"] == plain(texts[r.doc_id])


def test_long_spans_have_the_hashes_of_short_sums(monkeypatch):
    data = np.frombuffer(b"".join(b"w%d%s " % (k, b"x" * (k % 90)) for k in range(3000)), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    whole = _words.span_hashes(data, starts, ends, _words._BYTE_VALUE)
    monkeypatch.setattr(_words, "SUM_BYTES", 50)
    assert (_words.span_hashes(data, starts, ends, _words._BYTE_VALUE) == whole).all()
