"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random number for each byte, an odd base and its inverse modulo 2^64.
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (and the last one's end).

    Words are runs of anything but blanks, A-Z in lower case.  All are hashed
    at once from running sums of a polynomial.
    """
    data = [t.encode() for t in texts]
    text = _LOWER[np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)]
    inside = np.concatenate([[False], ~_BLANKS[text]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[text] * _powers(_BASE, len(text)))])
    word = mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(text))[start])
    return word, np.searchsorted(start, np.cumsum([0] + [len(d) + 1 for d in data]))


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of so many words, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    word, of_text = word_hashes(texts)
    long = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        long = mixed(long + word[k : k + len(long)] + np.uint64(k))
    sets = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(long[a : b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                short = mixed(short + word[k] + np.uint64(1 << 32))
            sets.append(short)
    return sets


def text_blocks(texts: list[str], most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` characters each, one text at least."""
    return _blocks(map(len, texts), len(texts), most)


def batch_parts(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``most`` characters of text each, one row at least.  The texts are its last column."""
    lengths = pc.utf8_length(batch.column(batch.num_columns - 1)).to_pylist()
    return (batch.slice(a, b - a) for a, b in _blocks(lengths, len(lengths), most))


def _blocks(lengths: Iterable[int], n: int, most: int) -> Iterator[tuple[int, int]]:
    begin, size = 0, 0
    for i, length in enumerate(lengths):
        size += length
        if size >= most or i == n - 1:
            yield begin, i + 1
            begin, size = i + 1, 0
