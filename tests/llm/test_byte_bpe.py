import hashlib
import os
import random

import pytest
import tiktoken

from kiln.llm.byte_bpe import decode, encode, read_ranks, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def texts():
    """Invented texts with much white space, symbols, runs and rare characters."""
    draw = random.Random(8)
    parts = ["it's", "the", "é", "aaaa", "  ", " ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\x1c", "漢字", "🙂", "👩‍👩‍👧", "12", "½", "...", "<|endoftext|>", "'", "'LL", "\x00", "İ", "ab"]
    made = ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(800)]
    return [*made, None, "", " ", "\n", "a" * 70_000, "word \n " * 20_000, "ababababab" * 50]


def test_ids_equal_those_of_rank_merging(spark, path, reference):
    df = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts())], "doc_id int, text string, token_ids double")
    rows = decode(encode(df, path), path).collect()
    assert len(rows) == df.count()
    for r in rows:
        text = r.text or ""
        assert r.token_ids == reference.encode_ordinary(text), text[:80]
        assert bytes(r.decoded) == text.encode() and r.decoded_text == text


def test_digests(spark, path, reference):
    df = spark.createDataFrame([(1, "some text", "x"), (1, "some text", "x"), (None, None, "x")], "doc_id bigint, text string, n_tokens string")
    ids = reference.encode_ordinary("some text")
    of = lambda data: hashlib.sha256(data).hexdigest()
    expected = (1, len(ids), of(b"".join(i.to_bytes(4, "little") for i in ids)), of(b"some text"))
    assert sorted(map(tuple, token_digests(df, path).collect()), key=str) == sorted([expected, expected, (None, 0, of(b""), of(b""))], key=str)
    assert token_digests(df.limit(0), path).collect() == []


def test_offsets_cover_the_characters(spark, path, reference):
    df = spark.createDataFrame([("a 🙂é漢字",), ("",), ("x　y🙂🙂",)], "text string")
    for r in encode(df, path, with_offsets=True).collect():
        whole, at = r.text.encode(), 0
        for i, start, end in zip(r.token_ids, r.char_starts, r.char_ends):
            piece = reference.decode_single_token_bytes(i)
            covered = r.text[start:end].encode()
            assert piece in covered and len(whole[:at].decode("utf-8", "ignore")) == start
            at += len(piece)


def test_tokens_cut_inside_a_character(spark, path, reference):
    ids = reference.encode_ordinary("é🙂")
    df = spark.createDataFrame([(ids,), (ids[:-1],), (None,)], "token_ids array<int>")
    assert [r.decoded_text for r in decode(df, path).collect()] == ["é🙂", "é�", ""]
