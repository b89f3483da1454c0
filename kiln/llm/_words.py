"""Word splitting over Arrow text columns, a whole batch at a time.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased:
``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+``.  In UTF-8 that is a property of single bytes, so
splitting is a table lookup over the column's buffer, and the hash of every word falls out of
one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
SUM_BYTES = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTE = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    WORD_BYTE[_low:_high] = True

_draw = np.random.Generator(np.random.PCG64(20260101))
_BYTE_VALUE = np.where(WORD_BYTE, _draw.integers(1, 1 << 63, 256, dtype=np.uint64), 0).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, 1 << 10), "down": _powers(_INVERSE, 1 << 10)}


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, by running sums over ``values`` of the bytes.

    Spans are sorted and don't overlap. A sum runs over about ``SUM_BYTES`` at a time, so long
    texts need no longer tables.
    """
    out, i = np.empty(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + SUM_BYTES, side="right")))
        if ends[j - 1] - low > SUM_BYTES:  # one span that is longer
            whole = 0
            for at in range(low, int(ends[i]), SUM_BYTES):
                part = data[at: min(at + SUM_BYTES, int(ends[i]))]
                whole += int((values[part] * powers_to(len(part))[0][: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at - low, 1 << 64)
            out[i] = whole & 0xFFFFFFFFFFFFFFFF
        else:
            part = data[low: int(ends[j - 1])]
            up, down = powers_to(len(part) + 1)
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(values[part] * up[: len(part)], out=total[1:])
            out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` are those of text i, and
    ``data[starts[w]:ends[w]]`` are the lower-cased bytes of word w."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string array; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at - at[0], raw[at[0]: at[-1]]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes each; a longer text has a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = j


def split_words(offsets: np.ndarray, raw: np.ndarray) -> Words:
    """The words of one chunk of texts."""
    n = len(raw)
    data = LOWER[raw]
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = WORD_BYTE[data]
    step = np.diff(inside)
    is_start, is_end = step == 1, step == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # words that touch across two texts
    is_start[joined] = is_end[joined] = True
    starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end)
    return Words(span_hashes(data, starts, ends, _BYTE_VALUE), np.searchsorted(starts, offsets), starts, ends, data)


def word_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Each chunk of rows with its words, in order and without gaps."""
    offsets, raw = text_buffers(texts)
    for i, j in chunks(offsets, limit):
        yield i, j, split_words(offsets[i: j + 1] - offsets[i], raw[offsets[i]: offsets[j]])
