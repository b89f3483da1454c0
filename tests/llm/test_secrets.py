import math
import random
import re
import string

from pyspark.sql import functions as F

from kiln.llm.secrets import ACCESS_KEY, ALLOWED, CLASSES, WINDOW, document_secrets, find_secrets, random_part, redact

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def patterns(text):
    """The spans of the three patterns, by Python's own matcher."""
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return [(k, a, b) for a, _, k, b in sorted(out)]


def test_pattern_spans(spark):
    # made-up credentials between odd characters, adjacent, nested and too short
    draw = random.Random(5)
    parts = ["token=", "PassWord: ", "api_key='", "secret\" = \"", "abcd1234", "x.y", "==", "AKIA", "AKIA" + "Q7" * 6, "AKIAQ7", "0f" * 16, "0f" * 15, "🙂é", " ", "\n", "ſecret=", ",", "a1"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(400)] + [None, "", "token = " + "a" * 30_000, "x " * 50_000 + "token=abcdefgh"]
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, secrets string")
    rows = find_secrets(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(x) for x in r.secrets if x.kind != "random"] == patterns(r.text), r.text
    assert find_secrets(df.limit(0)).collect() == []


def windows(value, bits):
    """First and last window of high entropy, each computed anew."""
    hot = []
    for k in range(len(value) - WINDOW + 1):
        w = value[k: k + WINDOW]
        if -sum(w.count(c) / WINDOW * math.log2(w.count(c) / WINDOW) for c in set(w)) >= bits - 1e-9:
            hot.append(k)
    return (hot[0], hot[-1] + WINDOW) if hot else (None, None)


def test_entropy_equals_that_of_each_window(spark):
    draw = random.Random(9)
    for c in CLASSES:
        values = ["".join(draw.choices(c.alphabet[: draw.choice((3, 9, 16, 60))], k=draw.randrange(1, 70))) for _ in range(60)]
        rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", random_part(F.col("v"), c.alphabet, c.bits).alias("p")).collect()
        assert [(r.p.first, r.p.last) for r in rows] == [windows(r.v, c.bits) for r in rows]


def test_random_strings_and_the_allow_list(spark):
    # made-up strings
    draw = random.Random(7)
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = {
        f"use {key} now": [("random", 4, 44)],
        "id 123e4567-e89b-12d3-a456-426614174000": [],
        f"{key}EXAMPLE": [],
        "the word internationalisation2internationalisation": [],
        "onetwothreefourfivesixseveneight": [],
        "gaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1": [],
    }
    rows = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in rows:
        got = [tuple(x) for x in r.secrets]
        if texts[r.text]:
            assert len(got) == 1 and got[0][0] == "random" and got[0][2] - got[0][1] >= 30
        else:
            assert got == [], r.text
    assert len(ALLOWED) == 3 and re.fullmatch(ACCESS_KEY, "AKIA" + "A" * 12)


def test_names_do_not_hide_random_values(spark):
    # made-up keys and digests
    draw = random.Random(13)
    make = lambda letters, n: "".join(draw.choices(letters, k=n))
    secret = [(f"{name}{make(letters, 32)}", True) for name in ("session=", "KEY_", "auth=", "id/", "example_id=", "EXAMPLE-") for letters in ("0123456789ABCDEF", string.ascii_lowercase + string.digits) for _ in range(50)]
    secret += [(f"example_id={make(string.ascii_letters + string.digits + '+/', 64)}==", True) for _ in range(50)]
    plain = [
        f"integrity=sha512-{make(string.ascii_letters + string.digits + '+/', 86)}==", f"sha256={make('0123456789ABCDEF', 64)}", "id=123e4567-e89b-12d3-a456-426614174000",
        f"key={make(string.ascii_letters + string.digits, 30)}EXAMPLE", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "img_20240131123456789012345",
    ]
    rows = find_secrets(spark.createDataFrame(secret + [(t, False) for t in plain], "text string, secret boolean")).collect()
    found = [[tuple(x) for x in r.secrets] == [("random", 0, len(r.text))] for r in rows if r.secret]
    assert sum(found) > 0.95 * len(found)
    assert [r.text for r in rows if not r.secret and r.secrets] == []


def test_redaction_leaves_nothing_of_a_random_string(spark):
    # made-up keys, some beside another made-up secret
    draw = random.Random(11)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300)]
    texts = [(f"use {k} now", "use [SECRET] now") for k in keys] + [(f"use {k}/{'0f' * 16} now", "use [SECRET][SECRET] now") for k in keys[:8]]
    rows = find_secrets(spark.createDataFrame(texts, "text string, clean string")).select("text", "clean", F.exists("secrets", lambda x: x["kind"] == "random").alias("found"), redact(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert sum(r.found for r in rows) > 0.9 * len(rows)
    assert [r.t for r in rows if r.found] == [r.clean for r in rows if r.found]


def test_redaction_merges_overlaps(spark):
    text = "a token=" + "0f" * 20 + " b password: 12345678"  # made up
    row = find_secrets(spark.createDataFrame([(text,), ("clean",)], "text string")).select(redact(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert [r.t for r in row] == ["a [SECRET] b [SECRET]", "clean"]


def test_all_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(docs) and any(r.n_assign for r in rows)
    for r in rows:
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == [f"{k}:{a}:{b}" for k, a, b in patterns(docs[r.doc_id])]


def test_a_text_full_of_secrets(spark):
    """Made-up digests: a quadratic search would take hours for a checksum file like this."""
    lines = [f"{k:064x}  fîle{k}" for k in range(60_000)]
    at, expected = 0, []
    for line in lines:
        expected.append(("hex", at, at + 64))
        at += len(line) + 1
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    row = find_secrets(docs).select("secrets", redact(F.col("text"), F.col("secrets")).alias("clean")).first()
    assert [tuple(x) for x in row.secrets] == expected
    assert row.clean == "\n".join(f"[SECRET]  fîle{k}" for k in range(60_000))
