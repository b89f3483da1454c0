"""Byte-level BPE encoding and decoding of text columns.

The vocabulary is a file of ranks, one token's bytes in base64 and its id per line. The
tokenizers library works on characters, so every byte is given a printable character of its
own, and decoding turns that table around.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kiln.llm._store import table, with_workers
from kiln.llm._words import chunks, span_hashes, text_buffers

CHUNK_BYTES = 2 << 20
MEMORY_PARTS = 1 << 20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space outside ASCII, as UTF-8.
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else the next
    free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A tokenizer that joins, again and again, the two neighbours whose union has the lowest
    rank. That is a list of merges: every way to cut a token in two known tokens, by rank."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    names = byte_characters()

    def spell(token: bytes) -> str:
        return "".join(names[b] for b in token)

    merges = [
        (rank, ranks[token[:k]], token[:k], token[k:])
        for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
    ]
    merges.sort()
    model = models.BPE(
        vocab={spell(token): rank for token, rank in ranks.items()},
        merges=[(spell(a), spell(b)) for _, _, a, b in merges], ignore_merges=True,
    )
    made = Tokenizer(model)
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made.to_str()


@cache
def _tokenizer(json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(json)


class TokenBytes:
    """The bytes of every token, from the characters of a tokenizer's vocabulary."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        byte = {c: b for b, c in enumerate(byte_characters())}
        spelled = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            if all(c in byte for c in token):
                spelled[i] = bytes(byte[c] for c in token)
        self.sizes = np.array([len(x) for x in spelled], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def join(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, ends): all tokens' bytes in a row, and where each token ends."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def _units(offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Where a chunk of texts can be cut so that encoding the parts gives the tokens of the whole.

    The splitting pattern lets a word take one space before it, and leaves the last white-space
    character before a word to it, or to itself if it isn't a space.
    """
    n = len(raw)
    space = _SPACE[raw]
    begin = np.zeros(n + 1, dtype=bool)
    begin[1:n] = (space[1:] & ~space[:-1]) | (~space[1:] & space[:-1] & (raw[:-1] != 32))
    begin[: n - 1] |= space[:-1] & ~space[1:]
    for match in _OTHER_SPACE.finditer(raw.tobytes()):
        text = int(np.searchsorted(offsets, match.start(), side="right")) - 1
        begin[offsets[text]: offsets[text + 1]] = False  # this text stays whole
    begin[offsets[:-1]] = True
    return np.flatnonzero(begin[:n])


class Encoder:
    """Encodes chunks of texts part by part. Parts that occur again, in this chunk or a later
    one, are encoded once; up to ``MEMORY_PARTS`` parts are remembered, then all are forgotten."""

    def __init__(self, json: str) -> None:
        self.tokenizer = _tokenizer(json)
        self._forget()

    def _forget(self) -> None:
        self.names = np.zeros(0, dtype=np.uint64)
        self.begins = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _learn(self, names: np.ndarray, parts: list[str]) -> None:
        """Encodes new parts; ``names`` are sorted."""
        flat, sizes = [self.ids], []
        for k in range(0, len(parts), 8192):
            lists = [x.ids for x in self.tokenizer.encode_batch_fast(parts[k: k + 8192], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, lists), dtype=np.int64, count=len(lists)))
            flat.append(np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=int(sizes[-1].sum())))
        new = np.concatenate(sizes)
        begins = len(self.ids) + np.cumsum(new) - new
        at = np.searchsorted(self.names, names)
        self.names, self.begins, self.sizes = np.insert(self.names, at, names), np.insert(self.begins, at, begins), np.insert(self.sizes, at, new)
        self.ids = np.concatenate(flat)

    def chunk(self, offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the tokens of consecutive texts; text i has ``ids[first[i]:first[i + 1]]``."""
        if not len(raw):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        starts = _units(offsets, raw)
        ends = np.append(starts[1:], len(raw))
        names, one, which = np.unique(span_hashes(raw, starts, ends, _BYTE_VALUES), return_index=True, return_inverse=True)
        if len(self.names) > MEMORY_PARTS:
            self._forget()
        known = np.searchsorted(self.names, names)
        new = np.ones(len(names), dtype=bool)
        if len(self.names):
            new = self.names[np.minimum(known, len(self.names) - 1)] != names
        if new.any():
            one = one[new]
            self._learn(names[new], [raw[a:b].tobytes().decode() for a, b in zip(starts[one].tolist(), ends[one].tolist())])
        at = np.searchsorted(self.names, names)[which]
        begin, size = self.begins[at], self.sizes[at]
        until = np.cumsum(size)
        ids = self.ids[np.repeat(begin - until + size, size) + np.arange(until[-1])]
        return ids, np.concatenate([[0], until])[np.searchsorted(starts, offsets)]


@cache
def _encoder_of(json: str) -> Encoder:
    return Encoder(json)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32, copy=False)))


def _encoder(sent, text: str, with_offsets: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(sent.value)
        spelled = TokenBytes(encoder.tokenizer.get_vocab()) if with_offsets else None
        for batch in batches:
            offsets, raw = text_buffers(batch.column(text))
            for i, j in chunks(offsets, CHUNK_BYTES):
                at, part = offsets[i: j + 1] - offsets[i], raw[offsets[i]: offsets[j]]
                ids, first = encoder.chunk(at, part)
                own = batch.slice(i, j - i)
                columns = {**dict(zip(own.schema.names, own.columns)), "token_ids": _lists(ids, first)}
                if with_offsets:
                    # characters begun up to each byte, counted from the start of its text
                    begun = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                    _, ends = spelled.join(ids)
                    starts = ends - spelled.sizes[ids]
                    before = np.repeat(begun[at[:-1]], np.diff(first))
                    inside = (part[np.minimum(starts, len(part) - 1)] & 0xC0) == 0x80 if len(ids) else np.zeros(0, dtype=bool)
                    columns["char_starts"] = _lists(begun[starts] - before - inside, first)
                    columns["char_ends"] = _lists(begun[ends] - before, first)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def encode(df: DataFrame, ranks_path: str, text: str = "text", with_offsets: bool = False) -> DataFrame:
    """``df`` plus token_ids, the ids of the whole text, and on demand char_starts and char_ends,
    the characters that each token covers; a character split over several tokens belongs to
    each of them. The new columns replace columns of those names.

    Null and empty texts have no tokens. Strings that look like special tokens are ordinary
    text. Every row is encoded by itself, so repeated rows get equal results.
    """
    new = ["token_ids", "char_starts", "char_ends"] if with_offsets else ["token_ids"]
    df = with_workers(df).drop(*new)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"{name} array<int>" for name in new]
    sent = df.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path)))
    return df.mapInArrow(_encoder(sent, text, with_offsets), ", ".join(kinds))


def decoded_chunks(batch: pa.RecordBatch, column: str, spelled: TokenBytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of rows with their bytes in a row and where each row's begin and end."""
    lists = batch.column(column)
    first = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))]).astype(np.int64)
    ids = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    for i, j in chunks(first, CHUNK_BYTES // 4):
        data, ends = spelled.join(ids[first[i]: first[j]])
        yield i, j, data, np.concatenate([[0], ends])[first[i: j + 1] - first[i]]


def _decoder(sent, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = TokenBytes(_tokenizer(sent.value).get_vocab())
        for batch in batches:
            for i, j, data, at in decoded_chunks(batch, column, spelled):
                own = batch.slice(i, j - i)
                joined = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
                whole = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, joined, whole], [*own.schema.names, "decoded", "decoded_text"])

    return run


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """``df`` plus decoded, the bytes of its tokens in a row, and decoded_text, the same as text.

    Bytes of a character whose tokens lie side by side come together again; what is left of a
    character cut off at either end becomes U+FFFD in decoded_text. Null lists decode to nothing.
    """
    df = with_workers(df).drop("decoded", "decoded_text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    sent = df.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path)))
    return df.mapInArrow(_decoder(sent, ids), f"{kinds}, decoded binary, decoded_text string")


def _digests(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = TokenBytes(_tokenizer(sent.value).get_vocab())
        for batch in batches:
            for i, j, data, ends in decoded_chunks(batch, "token_ids", spelled):
                lists = batch.column("token_ids").slice(i, j - i)
                at = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]) * 4
                ids = memoryview(lists.flatten().to_numpy().astype("<u4")).cast("B")
                decoded = memoryview(data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(np.diff(at) // 4),
                     pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
                     pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many tokens it has, the digest of its ids as
    little-endian 32-bit integers, and that of what they decode to. They show whether two runs
    or two tokenizers agree."""
    encoded = encode(docs.select("doc_id", "text"), ranks_path).select("doc_id", "token_ids")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(_digests(sent), f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of all documents with the multilingual vocabulary of ``TOKENIZER_DIR``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(table(spark, folder, "documents"), path)
