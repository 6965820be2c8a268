"""Words of whole Arrow batches as NumPy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Hashing takes about 40 bytes of memory for each of these.
_BLOCK_BYTES = 512 << 10
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# All ASCII characters but letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(n: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), factor, np.uint64))


@dataclass
class Block:
    """Some consecutive rows of a batch: the hashes of their words, and for
    row ``first + i`` the words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        for i in range(len(self.bounds) - 1):
            yield self.first + i, int(self.bounds[i]), int(self.bounds[i + 1])

    def windows(self, size: int) -> np.ndarray:
        """For each word the hash of it and the ``size - 1`` after it; those
        that reach beyond their row mean nothing."""
        out = np.zeros(len(self.hashes), np.uint64)
        for k, factor in enumerate(_powers(size)):
            out[: len(out) - k] += self.hashes[k:] * factor
        return mix(out)


def word_blocks(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Iterator[Block]:
    """Split the rows of ``texts`` at the bytes marked in ``between``, half a
    MB at a time. A longer row is one block, but hashed in such pieces.

    Null counts as empty. With ``lower``, A to Z are folded to lower case.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, places, chars = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(chars, np.uint8) if chars else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1)
        own = offsets[first: last + 1]
        yield _block(first, data[own[0]: own[-1]], own - own[0], lower, between)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, between: np.ndarray) -> Block:
    space = between[data]
    begins = ~space
    begins[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = ~space[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Block(first, data, offsets, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        after = max(word + 1, int(np.searchsorted(starts, starts[word] + _BLOCK_BYTES)))
        end = starts[after] if after < len(starts) else len(data)
        own = slice(starts[word], end)
        hashes[word: after] = _hash_words(data[own], space[own], starts[word: after] - starts[word], lower)
        word = after
    return Block(first, data, offsets, hashes, np.searchsorted(starts, offsets))


def _hash_words(letters: np.ndarray, space: np.ndarray, starts: np.ndarray, lower: bool) -> np.ndarray:
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    values = (_LOWER[letters] if lower else letters.astype(np.uint64)) + np.uint64(1)
    values *= _powers(int(lengths.max()))[place]
    values[space] = 0
    return mix(np.add.reduceat(values, starts))
