"""Word-level helpers shared by the text operators.

A word is a run of bytes other than ASCII white space (0x20 and 0x09-0x0D),
which is how ``bytes.split()`` cuts UTF-8 text. Large corpora repeat their
words, so tasks compute what depends on a word alone once per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash


class WordTable(dict):
    """Maps a word to a value computed on first use; forgets all when ``limit`` words are held.

    The limit bounds a task's memory. It never changes a value, only how often it is computed.
    """

    def __init__(self, compute: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: bytes):
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value


_hashes = WordTable(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in ascending order, of the runs of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    rows = len(hashes) - size + 1
    combined = np.full(rows, size, np.uint64)
    for offset in range(size):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + rows]
    return np.unique(mix(combined))


def texts_of(column: pa.Array) -> list[bytes]:
    """Texts of a binary Arrow column, a null one as empty."""
    return [text or b"" for text in column.to_pylist()]


def lists_of(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrow list column from one array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
