"""Words of whole texts as numpy arrays.

Texts are joined into slices of about ``SLICE_BYTES`` and cut into words with array
operations, so memory stays bounded while a text of any length is taken whole.
Each word gets a 64-bit hash of its bytes. A table of 256 classes says how to cut:
a word is a run of bytes of one class, and bytes of class 0 belong to no word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10

#: Words that white space separates.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: Words of letters, digits and all characters outside ASCII; for texts in lower case.
ALNUM = np.zeros(256, np.uint8)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Words of letters and digits, and runs of symbols as words of their own.
MARKS = 2 * SPACED
MARKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs have equal hashes."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN(len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts, in order: byte range in ``data``, hash, and the bounds of each text's words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def cut_words(texts: list[bytes | None], classes: np.ndarray, lower: bool = False) -> Words:
    """Cut texts into words by byte classes; ``lower`` lower-cases A-Z first. A null text has no words."""
    texts = [t or b"" for t in texts]
    data = b"\n".join(texts) + b"\n"  # the last byte is in no word, so each word has an end
    data = data.lower() if lower else data
    raw = np.frombuffer(data, np.uint8)
    kinds = classes[raw]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    edges = np.concatenate([[0], edges]) if kinds[0] else edges
    inside = np.flatnonzero(kinds[edges])
    starts, ends = edges[inside], edges[np.minimum(inside + 1, len(edges) - 1)]
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, run_hashes(raw.astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, firsts))


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive texts of about ``SLICE_BYTES`` together, with the index of the first."""
    return sliced(text.as_py() for text in texts.cast(pa.binary()))


def sliced(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes | None]]]:
    """The same for texts that are Python values."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        if part and size + len(text or b"") > SLICE_BYTES:
            yield first, part
            first, size, part = i, 0, []
        part.append(text)
        size += len(text or b"")
    if part:
        yield first, part


def windows(words: Words, length: int) -> np.ndarray:
    """Indices of the words that start ``length`` consecutive words of one text."""
    last = np.repeat(words.bounds[1:], words.counts) - length
    return np.flatnonzero(np.arange(len(words.starts)) <= last)
