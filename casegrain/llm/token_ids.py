"""Token ids of texts with a ready tokenizer file, encoding each distinct piece once.

Byte-level BPE first splits a text where white space, letters, digits and other characters meet,
and never joins what stands on both sides. Texts are cut at those places that two neighbouring
bytes show. The tokenizers library encodes each distinct piece once; NumPy finds the pieces,
looks their ids up by a 64-bit hash, and joins them.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from casegrain.llm.words import BASE, BYTE_VALUES, IS_SPACE, _powers, mixed

#: Texts with white space beyond ASCII, or with control characters that some count as such, are
#: encoded whole.
ENCODED_WHOLE = re.compile(
    r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Pieces are found in stretches of this many bytes, to bound memory.
STRETCH = 1 << 21
SLOTS = 1 << 21
IDS_KEPT = 1 << 22


def _cuts() -> np.ndarray:
    """Whether a piece ends between two bytes, for the number first * 256 + second.

    An apostrophe may begin a contraction, so it stays with what follows. Bytes beyond ASCII
    may be anything, so only white space after them begins a new piece.
    """
    kind = np.array([0 if IS_SPACE[c] else 4 if c > 127 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3
                     for c in range(256)])
    first, second = kind[:, None], kind[None, :]
    cut = (first != second) & (first > 0) & ((second == 0) | (first < 4) & (second < 4))
    cut[ord("'"), second[0] > 0] = False
    return cut.ravel()


CUTS = _cuts()


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.splitting = self.tokenizer.pre_tokenizer
        # Pieces of letters alone need no more splitting, which takes a third of the time.
        self.unsplit = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.hashes = np.zeros(SLOTS, np.uint64)
        self.starts, self.counts = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(2 * IDS_KEPT, np.uint32), 0

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and keep their ids; returns where each one's ids start, and their number."""
        letters = np.array([(p[1:] if p[0] == " " else p).isalpha() for p in pieces])
        order, ids = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)]), []
        words, others = np.split(order, [letters.sum()])
        for chosen, splitting in ((words, self.unsplit), (others, self.splitting)):
            self.tokenizer.pre_tokenizer = splitting
            ids += [e.ids for e in self.tokenizer.encode_batch_fast([pieces[k] for k in chosen.tolist()], add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())
        back = np.argsort(order)
        starts, counts = (np.cumsum(counts) - counts)[back], counts[back]
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(len(new), np.uint32)])
        self.ids[self.used:self.used + len(new)] = new
        self.used += len(new)
        return starts + self.used - len(new), counts

    def _encode_stretch(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, which end at ``cuts``, and the number of each piece's ids."""
        if self.used > IDS_KEPT:
            self.hashes[:], self.used = 0, 0
        begin = np.concatenate(([0], cuts[:-1]))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
        hashes = mixed((sums[cuts] - sums[begin]) * _powers(pow(BASE, -1, 2 ** 64), len(data) + 1)[begin]) | np.uint64(1)
        slots = (hashes >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)
        starts, counts = self.starts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        unknown = np.flatnonzero(self.hashes[slots] != hashes)
        if len(unknown):
            new, example, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            places, raw = unknown[example], data.tobytes()
            first, number = self._learn([raw[a:b].decode() for a, b in zip(begin[places].tolist(), cuts[places].tolist())])
            starts[unknown], counts[unknown] = first[which], number[which]
            self.hashes[slots[places]], self.starts[slots[places]], self.counts[slots[places]] = new, first, number
        ends = np.cumsum(counts)
        return self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])], counts

    def _encode_cut(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts in which neighbouring bytes show all cuts used."""
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        limits = np.cumsum([0, *map(len, raw)])
        ids, made, start = [], np.zeros(len(data) + 1, np.int64), 0
        while start < len(data):
            length = STRETCH
            while True:  # until the stretch holds a whole piece
                part = data[start:start + length + 1]
                cut = np.append(CUTS[part[:-1].astype(np.uint16) << 8 | part[1:]], start + length >= len(data))
                inside = limits[np.searchsorted(limits, start + 1):np.searchsorted(limits, start + len(cut), "right")]
                cut[inside - start - 1] = True
                cuts = np.flatnonzero(cut) + 1
                if len(cuts):
                    break
                length *= 2
            found, counts = self._encode_stretch(data[start:start + cuts[-1]], cuts)
            made[start + cuts] = counts
            ids.append(found)
            start += int(cuts[-1])
        ends = np.cumsum(made)[limits]
        return np.split(np.concatenate(ids), ends[1:-1]) if ids else [np.zeros(0, np.uint32)] * len(texts)

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [k for k, text in enumerate(texts) if ENCODED_WHOLE.search(text)]
        ids = dict(zip(whole, self.encode_whole([texts[k] for k in whole])))
        cut = [k for k in range(len(texts)) if k not in ids]
        ids.update(zip(cut, self._encode_cut([texts[k] for k in cut])))
        return [ids[k].astype("<u4").tobytes() for k in range(len(texts))]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return PieceEncoder(tokenizer_file)
