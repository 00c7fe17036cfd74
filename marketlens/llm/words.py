"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The word-based operators see an Arrow batch of texts as one byte buffer.  Word bounds,
word hashes and hashes of word windows are array expressions over that buffer, so the
cost per word is a few machine operations, whatever the texts' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_WINDOW = np.random.default_rng(20240602).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@dataclass
class Texts:
    """Texts ``first .. first + len(offsets) - 2`` of a batch, as UTF-8 bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def _prefix(self) -> np.ndarray:
        terms = _BYTE[self.data] * _power(_BASE, len(self.data))[: len(self.data)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes ``start[i]:end[i]``, the same wherever they stand."""
        back = _power(_INVERSE, len(self.data))[start]
        return mix((self._prefix[end] - self._prefix[start]) * back + (end - start).astype(np.uint64))

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words; no word crosses from one text into the next."""
        word = self.in_word
        first = np.zeros(len(word) + 1, dtype=bool)
        first[self.offsets] = True
        starts = word & (first[:-1] | ~np.concatenate([[False], word[:-1]]))
        ends = word & (first[1:] | ~np.concatenate([word[1:], [False]]))
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def words(self) -> np.ndarray:
        return self.hashes(*self.bounds)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Position of each text's first word among all words."""
        return np.searchsorted(self.bounds[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``n`` words within one text."""
        count = len(self.words) - n + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.word_text[:count] == self.word_text[n - 1 :])
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total += self.words[i : i + count] * _WINDOW[i]
        return at, mix(total[at])

    def sequences(self, n: int, salt: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on, for any ``n`` at the same cost.

        Sequences may cross into the next text.  Another ``salt`` gives independent hashes.
        """
        count = len(self.words) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        words = mix(self.words ^ np.uint64(salt)) if salt else self.words
        total = np.cumsum(words * _power(_BASE, len(words))[: len(words)], dtype=np.uint64)
        total = np.concatenate([np.zeros(1, np.uint64), total])
        return mix((total[n:] - total[:count]) * _power(_INVERSE, len(words))[:count])


def texts(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text is a block."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, data = column.buffers()
    where = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(where, where[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, where[first : last + 1] - where[first], data[where[first] : where[last]])
        first = last
