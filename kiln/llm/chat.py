"""Formatting conversations as token sequences with a loss mask.

A turn is assembled from tokens: its text is encoded by itself, and ids reserved for control
strings are put around it. Text can therefore never turn into control tokens. So that the
formatted text can be read back too, control strings that occur in a text are escaped.

    user        [INST] text [/INST]
    assistant   text </s>
    any other   [ROLE] name [/ROLE] text </s>

(without the spaces). Only the texts of assistants count for the loss.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm._store import with_workers
from kiln.llm.byte_bpe import TokenBytes

CONTROL = ("</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
END, USER, USER_END, ROLE, ROLE_END = range(len(CONTROL))
TURNS_AT_ONCE = 256

_FRAGILE = re.compile(r"([<\[])(\\*)(?=/s>|/?INST\]|/?ROLE\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/s>|/?INST\]|/?ROLE\])")


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its first character, and so
    does each that looks escaped already."""
    return _FRAGILE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class Codec:
    """Encodes texts with a vocabulary file of the tokenizers library; control string k has the
    k-th id after the vocabulary's last."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        known = self.tokenizer.get_vocab()
        self.first_control = max(known.values()) + 1
        self.spelled = TokenBytes(known)

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, in_loss, first) of consecutive turns (role, text)."""
        segments: list[str | int] = []
        counts, sizes = [], []
        for role, text in turns:
            before = len(segments)
            if role == "user":
                segments += [USER, escape(text), USER_END]
            elif role == "assistant":
                segments += [escape(text), END]
            else:
                segments += [ROLE, escape(role), ROLE_END, escape(text), END]
            sizes.append(len(segments) - before)
            counts.append(role == "assistant")
        texts = [s for s in segments if isinstance(s, str)]
        encoded = iter(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        parts = [[self.first_control + s] if isinstance(s, int) else next(encoded).ids for s in segments]
        ends = np.cumsum([len(p) for p in parts])
        ids = np.fromiter((i for p in parts for i in p), dtype=np.int32, count=int(ends[-1]) if len(ends) else 0)
        turn_ends = np.cumsum(sizes).astype(np.int64)
        first = np.concatenate([[0], ends[turn_ends - 1]]) if len(turns) else np.zeros(1, dtype=np.int64)
        # the mask is the running sum of +1 where a text in the loss begins and -1 where it ends
        change = np.zeros(len(ids) + 1, dtype=np.int8)
        own = np.flatnonzero(counts)
        np.add.at(change, first[own], 1)
        np.add.at(change, first[own + 1] - 1, -1)
        return ids, np.cumsum(change)[:-1].astype(bool), first

    def text(self, ids: np.ndarray) -> str:
        return self.spelled.join(ids)[0].tobytes().decode()

    def read(self, ids: np.ndarray, in_loss: np.ndarray) -> tuple[str, str, str, int]:
        """(role, text, text in the loss, formatted characters) of one turn, from its tokens."""
        at = np.flatnonzero(ids >= self.first_control)
        kinds = (ids[at] - self.first_control).tolist()
        parts = [self.text(p) for p in np.split(ids, np.sort(np.concatenate([at, at + 1])))[::2]]
        size = sum(map(len, parts)) + sum(len(CONTROL[k]) for k in kinds)
        trained = unescape(self.text(ids[in_loss])) if in_loss.any() else ""
        if kinds == [USER, USER_END]:
            return "user", unescape(parts[1]), trained, size
        if kinds == [END]:
            return "assistant", unescape(parts[0]), trained, size
        return unescape(parts[1]), unescape(parts[2]), trained, size


@cache
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def _formatter(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            for i in range(0, batch.num_rows, TURNS_AT_ONCE):
                own = batch.slice(i, TURNS_AT_ONCE)
                ids, in_loss, first = codec.assemble(list(zip(own.column("role").to_pylist(), own.column("text").to_pylist())))
                first = pa.array(first.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [own.column("conv_id"), own.column("turn"), own.column("role"),
                     pa.ListArray.from_arrays(first, pa.array(ids)), pa.ListArray.from_arrays(first, pa.array(in_loss))],
                    ["conv_id", "turn", "role", "token_ids", "in_loss"],
                )

    return run


def format_conversations(turns: DataFrame, vocabulary_path: str) -> DataFrame:
    """(conv_id, turn, role, token_ids, in_loss), one row per row of ``turns`` (conv_id, turn, role, text).

    The tokens of a conversation are those of its rows by turn, one after the other; ``in_loss``
    marks the tokens to learn. A conversation stays in pieces because one alone may hold more
    text than a row can. Rows of one turn follow each other by role, then by tokens. Null roles
    and texts are empty ones; rows without a conv_id form a conversation of their own. Other
    columns are ignored, and an empty table gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = with_workers(turns).sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(
        _formatter(sent), f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, token_ids array<int>, in_loss array<boolean>",
    )


def _summary(codec: Codec, pieces: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple:
    """Digests of one conversation, fed piece by piece."""
    turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for ids, in_loss in pieces:
        role, text, trained, size = codec.read(ids, in_loss)
        turns.update(f"{role}\n{text}\n".encode())
        loss.update(trained.encode())
        n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + size
    return n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _reader(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        codec = _codec(sent.value)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids, in_loss = batch.column("token_ids"), batch.column("in_loss")
                at = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths()))])
                ids, in_loss = ids.flatten().to_numpy(), in_loss.flatten().to_numpy(zero_copy_only=False).astype(bool)
                for k, conversation in enumerate(batch.column("conv_id").to_pylist()):
                    yield conversation, ids[at[k]: at[k + 1]], in_loss[at[k]: at[k + 1]]

        kind = pa.int64()
        done = []
        for conversation, own in groupby(rows(), key=lambda r: r[0]):
            done.append((conversation, *_summary(codec, ((i, m) for _, i, m in own))))
            if len(done) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind if k in (0, 1, 3, 5) else pa.string()) for k, c in enumerate(zip(*done))], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind if k in (0, 1, 3, 5) else pa.string()) for k, c in enumerate(zip(*done))], names)

    return run


def read_back(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per conversation of ``format_conversations``, recovered from its tokens: n_turns,
    a digest of all roles and texts, length and digest of the text in the loss, and the length
    of the formatted text.

    A conversation's turns arrive in order and are digested as they come, so memory doesn't
    grow with its length.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = formatted.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    ordered = formatted.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "token_ids")
    return ordered.select("conv_id", "token_ids", "in_loss").mapInArrow(
        _reader(sent), "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
