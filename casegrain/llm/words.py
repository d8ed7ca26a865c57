"""Words of many texts at once: their places and 64-bit hashes, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomials over a random 64-bit value per byte, so all words of
a block come from one running sum instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits.
IS_PUNCTUATION_OR_SPACE = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 2 ** 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1
#: Texts are handled in blocks of about this many bytes, to bound memory.
BLOCK_BYTES = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 2 ** 64): np.ones(1, np.uint64)}


def _powers(base: int, count: int) -> np.ndarray:
    if len(_POWERS[base]) < count:
        steps = np.full(max(count, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:count]


def blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about BLOCK_BYTES in all, with the first one's position."""
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield first, texts[first:k + 1]
            first, size = k + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The :func:`blocks` of a text column as UTF-8, NULL as empty; only one block is unpacked at a time."""
    first = size = 0
    for k, length in enumerate(pc.binary_length(column).to_pylist(), 1):
        size += length or 0
        if size >= BLOCK_BYTES or k == len(column):
            yield first, [text or b"" for text in column.slice(first, k - first).cast(pa.binary()).to_pylist()]
            first, size = k, 0


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``data`` holds the texts' bytes, each text followed by a line feed; ``text_starts`` has
    one more entry than there are texts. ``text_of`` is each word's text.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    hashes: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=len(self.text_starts) - 1)


def words_of(texts: list[bytes], lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Find and hash all words; ``lower`` turns A-Z into a-z first.

    ``separators`` says which bytes stand between words; a line feed must be one.
    """
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    if lower:
        data = LOWER_ASCII[data]
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    space = np.concatenate(([True], separators[data]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 2 ** 64), len(data) + 1)[starts]
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts)))
    return Words(data, text_starts, starts, ends, text_of, mixed(hashes))


def window_hashes(words: Words, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at ``offsets`` from each word, where the last one is in the same text.

    Returns the first words' positions and the hashes.
    """
    span = offsets[-1]
    if len(words.hashes) <= span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(words.text_of[span:] == words.text_of[:len(words.text_of) - span])
    total = np.zeros(len(first), np.uint64)
    for offset in offsets:
        total = total * np.uint64(BASE) + words.hashes[first + offset]
    return first, mixed(total)
