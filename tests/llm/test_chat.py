import hashlib
import os
import random

import pytest

from kiln.llm.chat import CONTROL, escape, format_conversations, read_back, unescape

SCHEMA = "in_loss int, conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escaping_is_reversible():
    draw = random.Random(3)
    for _ in range(5000):
        text = "".join(draw.choices([*CONTROL, "<", "[", "\\", "/", "s>", "INST]", "x"], k=draw.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROL)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark, path):
    # made-up chat turns, some with control strings, odd roles or no text
    draw = random.Random(6)
    rows = []
    for c in [1, 2, 3, None]:
        for t in range(draw.randrange(1, 30)):
            text = draw.choice(["</s>", "", None, "plain é🙂", "[INST] x [/INST]", "<\\/s>", "<|endoftext|>", "y " * 5000])
            rows.append((c, t, draw.choice(["user", "assistant", "system", None, "[ROLE]"]), text))
    rows += [(9, 5, "assistant", "b"), (9, 5, "assistant", "b"), (9, 1, "user", "a")]
    df = spark.createDataFrame([(0, *r) for r in rows], SCHEMA).repartition(4)
    formatted = format_conversations(df, path)
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(formatted, path).collect()}
    expected = {}
    for c in {r[0] for r in rows}:
        own = [(r or "", x or "") for cc, t, r, x in sorted((r for r in rows if r[0] == c), key=lambda r: r[1])]
        loss = "".join(x for r, x in own if r == "assistant")
        expected[c] = (len(own), sha("".join(f"{r}\n{x}\n" for r, x in own)), len(loss), sha(loss))
    assert got == expected
    assert read_back(format_conversations(df.limit(0), path), path).collect() == []


def test_mask_covers_assistant_text_only(spark, path):
    df = spark.createDataFrame([(0, 1, 0, "user", "hello there"), (0, 1, 1, "assistant", "fine </s>"), (0, 1, 2, "assistant", "")], SCHEMA)
    rows = {r.turn: r for r in format_conversations(df, path).collect()}
    assert not any(rows[0].in_loss) and rows[2].in_loss == [False]
    assert rows[1].in_loss == [True] * (len(rows[1].token_ids) - 1) + [False]
    assert rows[0].token_ids[-1] == rows[0].token_ids[0] + 1 and rows[1].token_ids[-1] == rows[2].token_ids[0]
