"""Words of a text as 64-bit hashes, and the hashes of its runs of consecutive words.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return: exactly what ``bytes.split()``
cuts UTF-8 text into. These helpers run inside Spark tasks, one text at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACE = re.compile(rb"[\x20\x09-\x0d]")
_PIECE_BYTES = 1 << 20
_REMEMBERED = 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of each word seen; forgets everything when full, so that memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about a megabyte that never cut a word."""
    start = 0
    while start < len(data):
        cut = SPACE.search(data, start + _PIECE_BYTES) if len(data) - start > _PIECE_BYTES else None
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One unsigned 64-bit hash per word, in order."""
    parts = []
    for piece in pieces(data):
        words = piece.split()
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits of its result (one-to-one)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by start; empty if there are fewer words."""
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= _FACTOR
        total += words[k : k + n]
    return mixed(total)


def shingles(data: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run, a text without words none."""
    words = word_hashes(data)
    if 0 < len(words) < length:
        return run_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(run_hashes(words, length))


def texts(column: pa.Array) -> Iterable[bytes]:
    """UTF-8 bytes of a text column, one row at a time; null becomes empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
