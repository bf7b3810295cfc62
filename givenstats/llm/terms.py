"""Hashed terms of texts: word n-grams counted in a fixed number of buckets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from givenstats.llm.words import MARKS, cut_words, mix, run_hashes, sliced

#: Stands for a word that repeats the one before it, whichever word it is.
_AGAIN = np.uint64(0x5DEECE66D)


@dataclass
class Terms:
    """Buckets of the terms that occur in each text and how often; text i has ``bounds[i]:bounds[i + 1]``."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value (or row) per term over each text; 0 for a text without terms."""
        total = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hashed_terms(texts: list[bytes | None], bits: int, longest: int = 1, stem: int = 0) -> Terms:
    """Word n-grams of 1 to ``longest`` words in ``2**bits`` buckets, in lower case.

    Runs of symbols count as words. With ``stem``, the first ``stem`` bytes of longer
    words are terms too, so that forms of a word share one. A text that is null or
    blank has no terms.
    """
    parts = [_slice_terms(part, bits, longest, stem) for _, part in sliced(texts)]
    if len(parts) == 1:
        return parts[0]
    sizes = [np.diff(p.bounds) for p in parts]
    none = np.zeros(0, np.int64)
    return Terms(*(np.concatenate([none, *(getattr(p, name) for p in parts)]) for name in ("buckets", "counts")), np.cumsum(np.concatenate([[0], *sizes])))


def _slice_terms(texts: list[bytes | None], bits: int, longest: int, stem: int) -> Terms:
    words = cut_words(texts, MARKS, lower=True)
    owner, hashes = words.owner, words.hashes
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    hashes = np.where(again, _AGAIN, hashes)
    keys, gram, whole = [], np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
    for n in range(longest):
        gram = mix(gram * np.uint64(3) + np.concatenate([hashes[n:], np.zeros(min(n, len(hashes)), np.uint64)]))
        if n:
            whole[-n:] = False
            whole[:-n] &= owner[n:] == owner[:-n]
        keys.append(owner[whole] << bits | (gram[whole] >> np.uint64(64 - bits)).astype(np.int64))
    if stem:
        long = words.ends - words.starts > stem
        raw = np.frombuffer(words.data, np.uint8).astype(np.uint64) + np.uint64(1)
        stems = mix(~run_hashes(raw, words.starts[long], words.starts[long] + stem))
        keys.append(owner[long] << bits | (stems >> np.uint64(64 - bits)).astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return Terms(keys & ((1 << bits) - 1), counts, np.searchsorted(keys, np.arange(len(texts) + 1) << bits))
