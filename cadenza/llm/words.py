"""Hashes of words and of word sequences, for whole Arrow batches at a time.

Comparing texts by their words needs one number per word, and Python cannot
afford a step per word of a large corpus.  Here numpy works on the bytes of a
batch: white space is found by table, and each word's hash is a difference of
running sums of its bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once.
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # any odd number: it has an inverse modulo 2 ** 64
_SPACES = b"\x20\x09\x0A\x0B\x0C\x0D"

_byte = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
_IS_SPACE = np.isin(_byte, np.frombuffer(_SPACES, np.uint8))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_WEIGHTS = np.random.default_rng(2).integers(1, 1 << 63, 1 << 12, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """The words of a batch: ``hashes`` in order, those of text ``i`` from
    ``first[i]`` to ``first[i + 1]``, and each word's ``start`` and ``end`` byte
    in the batch.  Text ``i`` begins at byte ``offsets[i]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last one ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes of text each."""
    offsets = text_bytes(batch.column(column))[1]
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def hash_words(texts: pa.Array, byte_values: np.ndarray = BYTE_VALUES) -> Words:
    """Hash every word of ``texts`` (no nulls), A-Z counting as a-z.

    Bytes with equal ``byte_values`` count as equal; those with 0 do not count at
    the end of a word."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge
    start = np.flatnonzero(inside & ~before)
    ends = np.concatenate(([False], inside[:-1])) & (~inside | edge)
    end = np.flatnonzero(ends)
    hashes = np.empty(len(start), np.uint64)
    word = 0
    while word < len(start):
        stop = max(word + 1, int(np.searchsorted(end, start[word] + WINDOW, side="right")))
        a, b = start[word], end[stop - 1]
        n = max(WINDOW, 1 << int(b - a).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_values[data[a:b]] * _powers(_BASE, n)[:b - a])))
        s = start[word:stop] - a
        hashes[word:stop] = (sums[end[word:stop] - a] - sums[s]) * _powers(pow(_BASE, -1, 1 << 64), n)[s]
        word = stop
    return Words(scatter(hashes), np.searchsorted(start, offsets), start, end, offsets)


def hash_runs(words: Words, length: int) -> np.ndarray:
    """The hash of the ``length`` words that begin at each word of the batch.
    The last ``length - 1`` words of a text have no such run; their value means
    nothing."""
    total = np.zeros(len(words.hashes), np.uint64)
    for i in range(min(length, len(total))):
        total[:len(total) - i] += words.hashes[i:] * _WEIGHTS[i]
    return scatter(total)


def shingle_sets(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words of each text, sorted by hash, and
    where each text's begin.  A text with fewer words has one: all its words."""
    runs = hash_runs(words, length)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    whole = (np.arange(len(runs)) - words.first[owner]) <= (count[owner] - length)
    for i in np.flatnonzero((count > 0) & (count < length)):
        a, n = words.first[i], int(count[i])
        runs[a] = scatter((words.hashes[a:a + n] * _WEIGHTS[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))[0]
        whole[a] = True
    runs, owner = runs[whole], owner[whole]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[new], owner[new]
    return runs, np.searchsorted(owner, np.arange(len(count) + 1))
