"""Word hashes of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ODD = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes the words of joined texts.

    ``table`` translates bytes before hashing and turns separators into zero. A
    word's hash is a polynomial of its bytes modulo 2^64, scrambled at the end.
    """

    def __init__(self, table: bytes):
        self.table = table
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.values[0] = 0
        self.size = 0

    def _reserve(self, size: int) -> None:
        if size > self.size:
            self.size = max(size, CHUNK_BYTES * 2)
            self.up, self.down = _powers(ODD, self.size), _powers(pow(ODD, -1, 1 << 64), self.size)

    def hashes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start byte and hash of every word."""
        self._reserve(len(text) + 1)
        raw = np.frombuffer(text.translate(self.table), np.uint8)
        inside = np.concatenate([[False], raw != 0])
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        if not len(starts):
            return starts, np.empty(0, np.uint64)
        terms = self.values[raw]
        terms *= self.up[:len(terms)]
        return starts, scramble(np.add.reduceat(terms, starts) * self.down[starts])


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of some consecutive rows: text ``i`` has the hashes ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The text that each word is from."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_chunks(texts: pa.Array, hasher: WordHasher, separator: bytes) -> Iterator[Words]:
    """Words of all texts, a megabyte of text at a time (a longer text by itself). Null has no words."""
    first, held, size = 0, [], 0

    def words() -> Words:
        edges = np.cumsum([0] + [len(t) + len(separator) for t in held])
        starts, hashes = hasher.hashes(separator.join(held))
        return Words(first, np.searchsorted(starts, edges), hashes)

    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield words()
            first, held, size = first + len(held), [], 0
    if held:
        yield words()


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; runs over the end of a text are for the caller to leave out."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total *= np.uint64(ODD)
        total += hashes[i:i + count]
    return scramble(total)
