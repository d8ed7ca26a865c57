"""64-bit SimHash fingerprints of texts over word shingles."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLE_SEED = 42
EVERY_EIGHTH_BIT = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every run of ``words_per_shingle`` words, repeats included.

    A text with fewer words gives one hash of all its words, a text without words none.
    """
    words = WORD.findall(text.translate(LOWER_ASCII))
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - words_per_shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    return np.fromiter((xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans),
                       np.uint64, last)


def set_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set, lowest bit first.

    Eight bit positions, one in each byte, are added up at once; blocks of 255 hashes keep
    a byte's sum from overflowing.
    """
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & EVERY_EIGHTH_BIT
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def simhash(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint: a bit is 1 if it is set in over half the shingle hashes.

    NULL and texts without words have fingerprint zero.
    """
    hashes = shingle_hashes((text or "").encode(), words_per_shingle)
    if not len(hashes):
        return 0
    bits = set_bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])
