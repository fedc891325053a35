"""Words of whole texts as NumPy arrays: byte spans and 64-bit codes.

An Arrow string column is one run of UTF-8 bytes plus offsets, so words of many texts are found and coded
together.  Work goes through the column a block at a time, which keeps the temporary arrays small; a text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def spread(codes: np.ndarray) -> np.ndarray:
    """Mix 64-bit codes so that every bit of the result depends on every bit of the code."""
    x = codes ^ (codes >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = spread(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def byte_set(members: bytes | range) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


SPACES = byte_set(b" \t\n\x0b\x0c\r")
NOT_SPACES = ~SPACES
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a block of texts, in reading order."""

    text: np.ndarray  # position in the block of the text that holds the word
    start: np.ndarray  # first byte, counted from the start of the block
    end: np.ndarray  # byte after the last
    code: np.ndarray  # equal words have equal codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``block_bytes``; a longer text is a slice of its own."""
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for step in (_STEP, pow(_STEP, -1, 2**64)):
        powers = np.full(size, step, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of each span of bytes: equal spans have equal codes."""
    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return spread((sums[end] - sums[start]) * inverses[start])


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    """The longest runs of bytes flagged by ``in_word`` within each text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(text, start, end, span_codes(data, start, end))


def gram_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words, by first word, and whether the run lies within one text."""
    count = max(0, len(words.code) - size + 1)
    codes = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        codes *= np.uint64(_STEP)
        codes += words.code[i:i + count]
    return spread(codes), words.text[:count] == words.text[size - 1:size - 1 + count]
